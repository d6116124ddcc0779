"""Timestamp, date, date-time and time cleaners against worked examples."""

import datetime as dt

from pyspark.sql import functions as F

from salvage.functions import temporal as TM


def run(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    rows = df.select("i", fn(F.col("raw")).alias("out")).collect()
    return [r["out"] for r in sorted(rows, key=lambda r: r["i"])]


TIMESTAMPS = {
    "2024-01-02 03:04:05+05:30": "2024-01-01T21:34:05Z",
    "2024-01-02": "2024-01-02T00:00:00Z",
    "2024": None,
    "20240102T030405Z": "2024-01-02T03:04:05Z",
    "2024-03-01T10:00:00.250Z": "2024-03-01T10:00:00.250000Z",
    "2024-W01-1": "2024-01-01T00:00:00Z",
    "2024-02-30": None,
    "yesterday": None,
    " 2024-01-02T03:04 ": "2024-01-02T03:04:00Z",
    None: None,
}


def test_clean_timestamp(spark):
    assert run(spark, TM.clean_timestamp, list(TIMESTAMPS)) == list(TIMESTAMPS.values())


def test_clean_date(spark):
    out = run(spark, TM.clean_date, ["2024-3-5", "2024-01-01T23:30:00-02:00", "2024-13-01", None])
    assert out == [dt.date(2024, 3, 5), dt.date(2024, 1, 2), None, None]


def test_clean_time(spark):
    out = run(spark, TM.clean_time, ["1:2:3", "10:00:00.5", "10:00:00.000", "25:00:00", "noon"])
    assert out == ["01:02:03", "10:00:00.500000", "10:00:00", None, None]


def test_ambiguous_time(spark):
    out = run(spark, TM.ambiguous_time, ["yesterday", "Jan 2", "2024-01-02T00:00:00Z", "12:00 UTC", None])
    assert out == [True, True, False, False, None]
