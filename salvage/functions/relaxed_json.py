"""Reading text that is almost a JSON object: the words of it are kept, the punctuation is set right."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salvage.functions.bind import let
from salvage.functions.json import STRING_LITERAL, kind, strict_json
from salvage.functions.text import strip_ws

# Whole string literals first, so that nothing inside one is taken for punctuation; then punctuation, then bare words.
SINGLE_QUOTED = r"'[^'\\]*+(?:\\.[^'\\]*+)*+'"
BARE = r"""[^\s{}\[\]:,"'](?:[^{}\[\]:,"\n\r]*[^\s{}\[\]:,"])?"""
TOKEN = rf"""{STRING_LITERAL}|{SINGLE_QUOTED}|[{{}}\[\]:,"']|{BARE}"""
LITERAL = r"^(?:true|false|null|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)$"


def _quoted(word: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(F.replace(word, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"')), F.lit('"'))


def _as_json(token: Column) -> Column:
    single = F.replace(F.substring(token, F.lit(2), F.length(token) - 2), F.lit("\\'"), F.lit("'"))
    return (
        F.when((F.length(token) == 1) & token.isin("{", "}", "[", "]", ":", '"', "'") | token.startswith('"') | token.rlike(LITERAL), token)
        .when(token.startswith("'"), _quoted(single))
        .otherwise(_quoted(token))
    )


def _missing_ends(tokens: Column) -> Column:
    """The closing brackets still due at the end, innermost first; ``!`` among them if one closes nothing."""
    return F.aggregate(tokens, F.lit(""), lambda due, t: F.when(t == "{", F.concat(F.lit("}"), due)).when(t == "[", F.concat(F.lit("]"), due)).when(
        t.isin("}", "]"), F.when(F.substring(due, 1, 1) == t, F.substring(due, F.lit(2), F.length(due))).otherwise(F.concat(F.lit("!"), due))).otherwise(due))


def mend_object(text: Column) -> Column:
    """struct(text, note) with the one JSON object that ``text`` was meant to be, or null.

    Bare and single-quoted words become strings, commas are put between
    members and nowhere else, and brackets left open are closed. Text that is
    a JSON string holding an object gives that object. The note names what was
    done. Unclosed quotes, stray closing brackets and words in odd places are
    not guessed at.
    """
    def rebuild(tokens: Column, source: Column) -> Column:
        words = F.filter(tokens, lambda t: t != ",")

        def joined(json: Column) -> Column:
            def part(t: Column, i: Column) -> Column:
                before = F.try_element_at(json, i)  # counts from one: the token before
                apart = (i > 0) & ~before.isin("{", "[", ":") & ~t.isin("}", "]", ":")
                return F.concat(F.when(apart, F.lit(",")).otherwise(F.lit("")), t)

            return F.array_join(F.transform(json, part), "")

        def checked(found: Column) -> Column:
            ends, json = found["ends"], found["json"]
            whole = F.concat(joined(json), ends)
            note = F.concat_ws("_and_", F.when(found["unwrapped"], F.lit("unwrapped_json_string")), F.when(ends != "", F.lit("closed_open_brackets")), F.when(json != words, F.lit("quoted_bare_words")),
                               F.when(F.replace(joined(words), F.lit(" "), F.lit("")) != F.replace(F.array_join(tokens, ""), F.lit(" "), F.lit("")), F.lit("set_commas")))
            return let(whole, lambda w: F.when(~F.contains(ends, F.lit("!")) & (kind(strict_json(w)) == "object"), F.struct(w.alias("text"), note.alias("note"))))

        return let(F.struct(_missing_ends(words).alias("ends"), F.transform(words, _as_json).alias("json"), source["unwrapped"].alias("unwrapped")), checked)

    def read(source: Column) -> Column:
        return let(F.regexp_extract_all(source["text"], F.lit(TOKEN), F.lit(0)), lambda tokens: F.when(tokens[0] == "{", rebuild(tokens, source)))

    trimmed = strip_ws(text)
    inner = F.when(trimmed.startswith('"'), strict_json(trimmed).try_cast("string"))
    return F.when(trimmed.rlike(r'^[{"]'), let(F.struct(F.coalesce(inner, trimmed).alias("text"), inner.isNotNull().alias("unwrapped")), read))
