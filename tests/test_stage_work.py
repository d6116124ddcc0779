"""Repair and triage look at a row as seldom as they can."""

import datetime as dt

from pyspark.sql import functions as F

from salvage import jobs
from salvage.functions import temporal as TM
from salvage.functions.json import object_map
from salvage.operators import recover, triage
from salvage.operators.targets import Target
from salvage.session import materialize
from salvage.sources.tables import DLQ_COLUMNS


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_timestamp_is_matched_once_for_all_its_parts(spark):
    rows = spark.createDataFrame([("2024-03-01T10:00:00.5+02:00",), ("2024-W09-5",), ("20240301 10",), ("a|b",), (None,)], "s string")
    found = rows.select(TM.clean_timestamp(F.col("s")).alias("t"))
    assert "regexp_extract" not in optimized(found)
    assert [r.t for r in found.collect()] == ["2024-03-01T08:00:00.500000Z", "2024-03-01T00:00:00Z", "2024-03-01T10:00:00Z", None, None]


def test_triage_is_not_repeated_for_each_reader(spark, tmp_path):
    at = dt.datetime(2024, 3, 1, 12)
    rows = [("a", '{"x": 1}', "SCHEMA_MISMATCH", "", "{}", at, "job", 0, "events", False, None, None, None, None)]
    spark.createDataFrame(rows, ", ".join(f"{n} {t.simpleString()}" for n, t in DLQ_COLUMNS)).write.parquet(str(tmp_path / "dead_letters.parquet"))
    bound = jobs._repair_bound(spark, str(tmp_path))
    assert "CASE" not in optimized(bound)
    assert [r.dlq_id for r in bound.collect()] == ["a"]


def test_written_rows_are_compiled_for_each_projection(spark, monkeypatch):
    name, df = "spark.sql.codegen.wholeStage", spark.range(1)
    before = spark.conf.get(name)
    with monkeypatch.context() as patched:
        patched.setattr(type(df), "checkpoint", lambda self, eager: spark.conf.get(name))
        assert materialize(df) == "false"
    assert spark.conf.get(name) == before


def test_triage_tries_a_rule_once_for_each_row(spark):
    rows = spark.createDataFrame([(" dlq_publish_failed\u3000", "m", None, None), ("OTHER", None, None, 2)], "error_type string, error_message string, error_details string, retry_count bigint").localCheckpoint()
    found = triage.triage(rows, jobs.DEPLOYMENT)
    assert optimized(found).count("= DLQ_PUBLISH_FAILED") == 1
    assert [(r.route, r.rule, r.decision, r.retry_count_after) for r in found.collect()] == [("manual", "publish_failed", "DISCARD", 0), ("repair", None, None, 2)]


def test_messages_that_cannot_be_base64_are_not_decoded(spark):
    rows = spark.createDataFrame([('{"a": "e30="}',), ("\u3000e30=\n",), ("_-8",), (" ",)], "m string").localCheckpoint()
    found = rows.select(recover.base64_candidates(F.col("m")).alias("c"))
    assert ", [A-Za-z0-9+/_-])" in optimized(found)
    assert [r.c and [bytes(x.bytes) for x in r.c] for r in found.collect()] == [[], [b"{}"], [b"\xff\xef"], None]
