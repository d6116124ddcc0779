"""Number and boolean cleaners for dirty text: all built-in Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salvage.functions.bind import let
from salvage.functions.text import strip_ws

# Currency words dropped before a number is read (whole words, any case).
CURRENCY_WORDS = ("usd", "dollar", "dollars", "eur", "inr", "rupee", "rupees")

# English number words: units and teens, then tens, then the scale words.
UNIT_WORDS = {
    "zero": 0, "one": 1, "two": 2, "three": 3, "four": 4, "five": 5, "six": 6, "seven": 7, "eight": 8,
    "nine": 9, "ten": 10, "eleven": 11, "twelve": 12, "thirteen": 13, "fourteen": 14, "fifteen": 15,
    "sixteen": 16, "seventeen": 17, "eighteen": 18, "nineteen": 19,
}
TENS_WORDS = {"twenty": 20, "thirty": 30, "forty": 40, "fifty": 50, "sixty": 60, "seventy": 70, "eighty": 80, "ninety": 90}
SCALE_WORDS = {"thousand": 1000, "million": 1_000_000, "billion": 1_000_000_000}

# Largest magnitude of a BIGNUMERIC value, as integer digits and 38 fraction digits.
BIGNUMERIC_MAX_INT = "578960446186580977117854925043439539266"
BIGNUMERIC_MAX_FRAC = "34992332820282019728792003956564819967"

_CURRENCY_RE = r"(?i)\b(?:" + "|".join(CURRENCY_WORDS) + r")\b"
_NUMBER_RE = r"[-+]?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
_INT_RE = r"[-+]?[0-9]+(?:\.[0-9]+)?"


def _strip_currency(s: Column) -> Column:
    return F.regexp_replace(s, _CURRENCY_RE, " ")


def spelled_number(raw: Column) -> Column:
    """English number words as a bigint, null when a word is unknown or misplaced."""
    return let(raw, _spelled_number)


def _spelled_number(raw: Column) -> Column:
    s = F.lower(raw)
    s = F.regexp_replace(s, r"\b(?:dollar|dollars|usd|eur|inr|rupees|rupee|only)\b", " ")
    s = F.regexp_replace(s, r"[^a-z]+", " ")
    return let(F.filter(F.split(F.trim(s), " "), lambda w: (w != "") & (w != "and")), lambda words: _sum_words(raw, words))


def _sum_words(raw: Column, words: Column) -> Column:
    values = F.create_map(*[x for k, v in {**UNIT_WORDS, **TENS_WORDS}.items() for x in (F.lit(k), F.lit(v).cast("bigint"))])
    scales = F.create_map(*[x for k, v in SCALE_WORDS.items() for x in (F.lit(k), F.lit(v).cast("bigint"))])
    init = F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(0).cast("bigint").alias("cur"), F.lit(True).alias("ok"))

    def step(acc, w):
        add = F.try_element_at(values, w)
        scale = F.try_element_at(scales, w)
        cur, total, ok = acc["cur"], acc["total"], acc["ok"]
        bad = F.struct(total.alias("total"), cur.alias("cur"), F.lit(False).alias("ok"))
        return (
            F.when(~ok, acc)
            .when(add.isNotNull(), F.struct(total.alias("total"), F.try_add(cur, add).alias("cur"), F.try_add(cur, add).isNotNull().alias("ok")))
            .when(w == "hundred", F.when(cur == 0, bad).otherwise(
                F.struct(total.alias("total"), F.try_multiply(cur, F.lit(100)).alias("cur"), F.try_multiply(cur, F.lit(100)).isNotNull().alias("ok"))))
            .when(scale.isNotNull(), F.when(cur == 0, bad).otherwise(
                F.struct(F.try_add(total, F.try_multiply(cur, scale)).alias("total"), F.lit(0).cast("bigint").alias("cur"),
                         F.try_add(total, F.try_multiply(cur, scale)).isNotNull().alias("ok"))))
            .otherwise(bad)
        )

    has_letters = raw.rlike("[A-Za-z]")
    return let(F.aggregate(words, init, step), lambda state: F.when(
        has_letters & (F.size(words) > 0) & state["ok"], F.try_add(state["total"], state["cur"])))


def clean_integer(raw: Column) -> Column:
    """Integer text to bigint: commas and currency words dropped, first number truncated, else number words."""
    def body(s):
        return let(F.regexp_extract(s, _INT_RE, 0), lambda token: F.when(s.isNull(), F.lit(None).cast("bigint")).when(
            token != "", F.regexp_extract(token, r"^[-+]?[0-9]+", 0).try_cast("bigint")
        ).otherwise(spelled_number(s)))

    return let(_strip_currency(F.regexp_replace(strip_ws(raw), ",", "")), body)


def number_token(raw: Column) -> Column:
    """The number a dirty text holds, as text with an optional exponent; null when none."""
    def body(s):
        return let(F.regexp_extract(s, _NUMBER_RE, 0), lambda token: F.when(s.isNull(), F.lit(None).cast("string"))
                   .when(token != "", token).otherwise(spelled_number(s).cast("string")))

    return let(_strip_currency(F.regexp_replace(F.regexp_replace(strip_ws(raw), ",", ""), r"^\$", "")), body)


def clean_float(raw: Column, token: Column | None = None) -> Column:
    """Decimal-number text to a finite double, else null."""
    return let((number_token(raw) if token is None else token).try_cast("double"), lambda d: F.when(
        d.isNull() | F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(d))


def _decimal_parts(token: Column):
    pat = r"^([-+]?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([-+]?[0-9]+))?$"
    ex_text = F.regexp_extract(token, pat, 4)
    # Beyond a million the exponent only tells that the value is out of range, or zero.
    far = F.when(ex_text.startswith("-"), -1_000_000).otherwise(1_000_000)
    ex = F.when(ex_text == "", F.lit(0)).otherwise(F.coalesce(F.greatest(F.least(ex_text.try_cast("int"), F.lit(1_000_000)), F.lit(-1_000_000)), far))
    fp = F.regexp_extract(token, pat, 3)
    return F.struct(
        F.regexp_extract(token, pat, 1).alias("sign"), F.regexp_extract(token, pat, 2).alias("ip"), fp.alias("fp"),
        ex.alias("ex"), F.greatest(F.length(fp) - ex, F.lit(0)).alias("scale"),
    )


def clean_decimal(raw: Column, token: Column | None = None) -> Column:
    """Exact decimal text to decimal(38,9); more than 9 fraction digits or 29 integer digits gives null.

    Pass ``token`` (a column holding ``number_token(raw)``) to reuse a token computed once.
    """
    def body(token):
        return let(_decimal_parts(token), lambda p: F.when(
            (p["ip"] != "") & F.concat(p["ip"], p["fp"]).rlike("^0+$"), F.lit(0).cast("decimal(38,9)")).when(
            (p["ip"] != "") & (p["scale"] <= 9), token.try_cast("decimal(38,9)")))

    return let(number_token(raw) if token is None else token, body)


def clean_big_decimal(raw: Column, token: Column | None = None) -> Column:
    """Exact decimal text within BIGNUMERIC range and scale, as plain decimal text."""
    return let(_decimal_parts(number_token(raw) if token is None else token), _big_decimal_text)


def _big_decimal_text(p: Column) -> Column:
    """Plain text of a value given by its sign, digits and exponent."""
    every = F.concat(p["ip"], p["fp"])
    digits = F.regexp_replace(every, "^0+", "")
    point = F.length(p["ip"]) + p["ex"] - (F.length(every) - F.length(digits))  # digits before the point; negative: zeros after it
    fits = (point <= 39) & (p["scale"] <= 38)  # also bounds the zeros written below
    return let(F.struct(digits.alias("digits"), point.alias("point")), lambda d: F.when(p["ip"] == "", F.lit(None).cast("string")).when(
        d["digits"] == "", F.lit("0")).when(fits, _placed(p["sign"], d["digits"], d["point"])))


def _placed(sign: Column, digits: Column, point: Column) -> Column:
    whole = F.when(point <= 0, F.lit("0")).otherwise(F.rpad(F.substring(digits, F.lit(1), point), point, F.lit("0")))
    part = F.when(point <= 0, F.concat(F.repeat(F.lit("0"), -point), digits)).otherwise(F.substring(digits, point + 1, F.length(digits)))
    largest = F.lit(BIGNUMERIC_MAX_INT + BIGNUMERIC_MAX_FRAC)

    def written(n: Column) -> Column:
        fits = (F.length(n["whole"]) < 39) | (F.concat(n["whole"], F.rpad(n["part"], 38, "0")) <= largest)
        return F.when(fits, F.concat(F.when(sign == "-", F.lit("-")).otherwise(F.lit("")), n["whole"], F.when(n["part"] == "", F.lit("")).otherwise(F.concat(F.lit("."), n["part"]))))

    return let(F.struct(whole.alias("whole"), part.alias("part")), written)


TRUE_WORDS = ("true", "1", "t", "yes", "y")
FALSE_WORDS = ("false", "0", "f", "no", "n")


def clean_boolean(raw: Column) -> Column:
    """Yes/no style text to boolean, else null."""
    return let(F.lower(strip_ws(raw)), lambda s: F.when(s.isin(*TRUE_WORDS), F.lit(True)).when(s.isin(*FALSE_WORDS), F.lit(False)))
