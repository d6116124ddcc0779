"""Number and boolean cleaners against worked examples, including odd inputs."""

import pytest
from pyspark.sql import functions as F

from salvage.functions import numbers as N


def run(spark, fn, values, tokenized=False):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    col = fn(F.col("raw"), N.number_token(F.col("raw"))) if tokenized else fn(F.col("raw"))
    rows = df.select("i", col.alias("out")).collect()
    return [r["out"] for r in sorted(rows, key=lambda r: r["i"])]


INTEGERS = {
    "1,234 USD": 1234,
    "-12.9": -12,
    "$123@%": 123,
    "9223372036854775808": None,
    "1e3": 1,
    "  42  ": 42,
    "two hundred and five": 205,
    "Five Dollars": 5,
    "abc": None,
    "": None,
    None: None,
}


def test_clean_integer(spark):
    assert run(spark, N.clean_integer, list(INTEGERS)) == list(INTEGERS.values())


SPELLED = {
    "two hundred and five": 205,
    "one million two hundred thousand": 1_200_000,
    "nineteen": 19,
    "ninety nine": 99,
    "three billion": 3_000_000_000,
    "hundred": None,
    "seven apples": None,
    "12": None,
}


def test_spelled_number(spark):
    assert run(spark, N.spelled_number, list(SPELLED)) == list(SPELLED.values())


FLOATS = {"1,234.5 USD": 1234.5, "$3.25": 3.25, "-1e3": -1000.0, "twelve": 12.0, "x": None, None: None}


def test_clean_float(spark):
    assert run(spark, N.clean_float, list(FLOATS), tokenized=True) == list(FLOATS.values())


def test_clean_decimal_rejects_scale_over_nine(spark):
    from decimal import Decimal

    out = run(spark, N.clean_decimal, ["12.5", "0.1234567891", "1e-3", "abc"], tokenized=True)
    assert out[0] == Decimal("12.5") and out[1] is None and out[2] == Decimal("0.001") and out[3] is None


def test_clean_big_decimal_keeps_exact_text(spark):
    out = run(spark, N.clean_big_decimal, ["123.4500", "1e2", "-0.5", "1" * 40], tokenized=True)
    assert out == ["123.4500", "100", "-0.5", None]


@pytest.mark.parametrize("raw,want", [("yes", True), (" N ", False), ("TRUE", True), ("0", False), ("maybe", None), (None, None)])
def test_clean_boolean(spark, raw, want):
    assert run(spark, N.clean_boolean, [raw]) == [want]
