"""JSON column functions: strict parsing, value kinds, canonical text and depth.

Payloads are held as ``map<string, variant>``: the map keeps the keys in the
order the message wrote them, the variant keeps each value's JSON kind, so
rules can tell an absent key (SQL null) from a JSON null (variant null) and
from an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string item appended after the message when checking that it is exactly one JSON value.
_SENTINEL_TEXT = "\\u0000salvage:end"
_SENTINEL_VALUE = "\u0000salvage:end"

PAYLOAD_TYPE = "map<string,variant>"

# Kinds by the first letters of a variant's type; every other type is a number.
_KINDS = "map('OB', 'object', 'AR', 'array', 'ST', 'string', 'BO', 'boolean', 'VO', 'null')"

# A JSON string literal, written so that the regex engine does not recurse per character.
STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def strict_json(raw: Column) -> Column:
    """The variant of ``raw`` when it is exactly one RFC 8259 JSON value, else null.

    ``try_parse_json`` ignores text after the first value, so the message is
    parsed inside an array followed by a sentinel string that must come back
    as the second and last item.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), raw, F.lit(f'\n,"{_SENTINEL_TEXT}"]')))
    ok = (
        F.try_variant_get(wrapped, "$[1]", "string").eqNullSafe(F.lit(_SENTINEL_VALUE))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def kind(v: Column) -> Column:
    """JSON kind of a variant: absent, null, object, array, string, boolean or number."""
    # One look at the type's first letters: rules ask for the kind of every value many times over.
    head = F.substring(F.schema_of_variant(v), 1, 2)
    return F.coalesce(F.try_element_at(F.expr(_KINDS), head), F.when(v.isNotNull(), F.lit("number")), F.lit("absent"))


def parse_error(raw: Column, v: Column) -> Column:
    """Why a message is not one JSON object, null when it is."""
    return (
        F.when(raw.isNull(), F.lit("unsupported_original_message_type"))
        .when(v.isNull(), F.lit("invalid_json"))
        .when(kind(v) == "object", F.lit(None).cast("string"))
        .otherwise(F.lit("original_message_not_json_object"))
    )


def object_map(raw: Column) -> Column:
    """Ordered map of a text already known to be one JSON object."""
    return F.from_json(raw, PAYLOAD_TYPE)


def variant_text(v: Column) -> Column:
    """Text of a value: strings as is, other values as compact JSON, JSON null as null."""
    return F.when(F.is_variant_null(v), F.lit(None).cast("string")).otherwise(v.cast("string"))


def vstr(s) -> Column:
    """A JSON string value."""
    if not isinstance(s, Column):
        s = F.lit(s)
    return s.cast("string").cast("variant")


def vnull() -> Column:
    return F.parse_json(F.lit("null"))


# A number with a point or an exponent, outside string literals.
SPELLED_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"


#: Digits of the largest integers that are written without an exponent.
PLAIN_DIGITS = 60
#: Digits that every parsed number keeps, on either side of the point; others may be rounded.
SAFE_DIGITS = 15


def keep_long_numbers(text: Column) -> Column:
    """JSON text whose long numbers are strings with a mark, so that parsing cannot round them; equal values stay equal."""
    tokens = F.regexp_extract_all(text, F.lit(rf'{STRING_LITERAL}|{SPELLED_NUMBER}|[^"0-9-]+|-'), F.lit(0))

    def kept(token: Column) -> Column:
        number = canonical_number(token)
        far = F.abs(F.regexp_extract(number, "e(.*)", 1).try_cast("bigint")) > SAFE_DIGITS
        return F.when(token.rlike(rf"^{SPELLED_NUMBER}$") & ((F.length(number) > SAFE_DIGITS) | F.coalesce(far, F.lit(False))), F.concat(F.lit('"\\u0000number '), number, F.lit('"'))).otherwise(token)

    long = F.regexp_replace(text, STRING_LITERAL, "").rlike(rf"[0-9.]{{{SAFE_DIGITS + 1}}}|[0-9][eE]")
    return F.when(long, F.array_join(F.transform(tokens, kept), "")).otherwise(text)


def canonical_number(token: Column) -> Column:
    """One text for each value: plain digits for an integer, else digits without outer zeros and an exponent."""
    part = lambda i: F.regexp_extract(token, r"^(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([-+]?[0-9]+))?$", i)
    every = F.concat(part(2), part(3))
    digits = F.regexp_replace(every, "^0+|0+$", "")
    zeros = F.length(every) - F.length(F.regexp_replace(every, "0+$", ""))
    power = F.coalesce(part(4).try_cast("bigint"), F.lit(0)) - F.length(part(3)) + zeros
    short = (power >= 0) & (F.length(digits) + power <= PLAIN_DIGITS)
    plain = F.concat(part(1), digits, F.repeat(F.lit("0"), F.when(short, power).otherwise(0).cast("int")))
    return F.when(digits == "", F.lit("0")).when(short, plain).otherwise(F.concat(part(1), digits, F.lit("e"), power.cast("string")))


def canonical_json(v: Column) -> Column:
    """Compact JSON text with sorted keys, equal exactly for equal JSON values.

    Variants sort keys and escape strings one way. Numbers with a point or an
    exponent can be spelled in several ways; each is rewritten to one form.
    """
    text = F.to_json(v)
    tokens = F.regexp_extract_all(text, F.lit(rf'{STRING_LITERAL}|{SPELLED_NUMBER}|[^"0-9-]+|-'), F.lit(0))
    spelled = F.regexp_replace(text, STRING_LITERAL, "").rlike(r"[0-9][.eE]")
    return F.when(spelled, F.array_join(F.transform(tokens, lambda t: F.when(t.rlike(rf"^{SPELLED_NUMBER}$"), canonical_number(t)).otherwise(t)), "")).otherwise(text)


def fingerprint(text: Column) -> Column:
    """40-hex SHA-1 of the canonical form of a JSON text, equal exactly for equal values."""
    return F.sha1(F.encode(canonical_json(strict_json(keep_long_numbers(text))), "UTF-8"))


# The escape of half a surrogate pair without its other half; what comes before keeps backslashes in pairs.
_HIGH, _LOW = r"\\u[dD][89abAB][0-9a-fA-F]{2}", r"\\u[dD][c-fC-F][0-9a-fA-F]{2}"
_PAIRS = rf"((?:[^\\]|\\[^u]|{_HIGH}{_LOW}|\\u(?![dD][89a-fA-F])[0-9a-fA-F]{{4}})*+)"


def has_surrogates(text: Column) -> Column:
    return text.rlike(r"\\u[dD][89a-fA-F]")


def drop_lone_surrogates(text: Column) -> Column:
    """JSON text without escapes that stand for half a character; they would be read as question marks."""
    return F.regexp_replace(text, rf"\G{_PAIRS}(?:{_HIGH}|{_LOW})", "$1")


def nesting_depth_of_text(json_text: Column) -> Column:
    """Depth of a JSON text: 0 for a scalar, 1 for an empty container, brackets in strings ignored."""
    brackets = F.regexp_replace(F.regexp_replace(json_text, STRING_LITERAL, ""), r"[^\[\]{}]", "")
    steps = F.transform(
        F.split(brackets, ""), lambda ch: F.when(ch.isin("{", "["), F.lit(1)).when(ch.isin("}", "]"), F.lit(-1)).otherwise(F.lit(0))
    )
    state = F.aggregate(
        steps,
        F.struct(F.lit(0).alias("cur"), F.lit(0).alias("top")),
        lambda acc, s: F.struct((acc["cur"] + s).alias("cur"), F.greatest(acc["top"], acc["cur"] + s).alias("top")),
    )
    return F.when(F.length(brackets) == 0, F.lit(0)).otherwise(state["top"])


def depth_exceeds(json_text: Column, limit: int) -> Column:
    """Whether the depth is above ``limit``; cheap when few containers open."""
    opens = F.length(json_text) - F.length(F.regexp_replace(json_text, r"[\[{]", ""))
    return F.when(opens <= limit, F.lit(False)).otherwise(nesting_depth_of_text(json_text) > limit)
