"""Work on whole messages is planned once, however often its result is used."""

import datetime as dt

from pyspark.sql import functions as F

from salvage import jobs
from salvage.operators import recover
from salvage.sources.tables import DLQ_COLUMNS


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_base64_readings_trim_a_message_once(spark):
    rows = spark.createDataFrame([("e30=",), (" e30 ",), ("{}",), (None,)], "m string")
    found = rows.select("m", recover.base64_candidates(F.col("m")).alias("c"))
    assert optimized(found).count("regexp_replace") == 1
    assert {r.m: r.c and [(bytes(x.bytes), x.path) for x in r.c] for r in found.collect()} == {
        "e30=": [(b"{}", "decoded_base64_standard")], " e30 ": [(b"{}", "decoded_base64_with_padding")], "{}": [], None: None}


def test_repeated_payloads_are_fingerprinted_once(spark, tmp_path):
    at = dt.datetime(2024, 3, 1, 12)
    rows = [(i, m, "SCHEMA_MISMATCH", "", "{}", at, "job", 0, "events", False, None, None, None, None)
            for i, m in (("a", '{"x": 1, "y": 2}'), ("b", '{"y": 2, "x": 1}'), ("c", '{"x": 2}'))]
    spark.createDataFrame(rows, ", ".join(f"{n} {t.simpleString()}" for n, t in DLQ_COLUMNS)).write.parquet(str(tmp_path / "dead_letters.parquet"))
    found = jobs.duplicate_payload_members(spark, str(tmp_path))
    assert "sha" not in optimized(found)
    assert sorted((r.dlq_id, r.first_dlq_id) for r in found.collect()) == [("a", "a"), ("b", "a")]
