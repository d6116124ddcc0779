"""Run numbering of the backlog drain and the destination merge, against brute-force versions."""

import datetime as dt
import json

from pyspark.sql import functions as F

from salvage.operators import upsert as U
from salvage.operators.targets import Field, Target
from salvage.plans import replay

T0 = dt.datetime(2024, 3, 1)


def _target():
    fields = [Field("event_id", "STRING", "REQUIRED", 1), Field("value", "FLOAT64", "NULLABLE", 2), Field("note", "STRING", "NULLABLE", 3)]
    return Target("p.d.events", fields, "event_id")


def test_upsert_batch_matches_brute_force(spark):
    target = spark.createDataFrame(
        [("a", 1.0, "x"), ("a", 2.0, "y"), ("b", 3.0, "z"), ("c", None, None)],  # key a repeats in the target
        "event_id string, value double, note string",
    )
    payloads = [{"event_id": "a", "value": 9.5}, {"event_id": "d", "value": 4.0, "note": "new"}, {"event_id": "c", "note": "n"}]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, j map<string,string>").select(
        "i", F.transform_values("j", lambda k, v: F.when(k == "value", v.cast("double").cast("variant")).otherwise(v.cast("variant"))).alias("payload")
    )
    got = [tuple(r) for r in U.upsert_batch(target, rows, _target()).collect()]
    carried = {"event_id", "value", "note"}
    by_key = {p["event_id"]: p for p in payloads}
    want = []
    for key, value, note in [("a", 1.0, "x"), ("a", 2.0, "y"), ("b", 3.0, "z"), ("c", None, None)]:
        p = by_key.get(key)
        if p is None:
            want.append((key, value, note))
        else:
            want.append((key, p.get("value") if "value" in carried else value, p.get("note") if "note" in carried else note))
    want += [("d", 4.0, "new")]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_split_rows_note_repair_then_splitting_then_reading(spark):
    target = Target("p.d.events", _target().fields, "event_id", [("note", "fanout", None)])
    texts = [("two", '{"event_id": "a", "note": ["x", "y"]}'), ("one", '{"event_id": "b", "note": ["x"]}'), ("none", "{}")]
    rows = spark.createDataFrame(texts, "dlq_id string, text string").select(
        "dlq_id", F.lit("p.d.events").alias("target_table"), F.from_json("text", "map<string,variant>").alias("payload"),
        F.array(F.lit("repaired")).alias("notes"), F.struct(F.array(F.lit("read")).alias("notes")).alias("recovered"))
    got = {r.dlq_id: r for r in replay.split_items(rows, {target.table: target}).select("dlq_id", "notes", F.to_json("children").alias("children")).collect()}
    assert got["two"].notes == ["repaired", "fanout_note_2", "read"]
    assert json.loads(got["two"].children) == [{"event_id": "a__fanout_note_0", "note": "x"}, {"event_id": "a__fanout_note_1", "note": "y"}]
    assert got["one"].notes == got["none"].notes == ["repaired", "read"]
    assert json.loads(got["one"].children) == [{"event_id": "b", "note": ["x"]}] and json.loads(got["none"].children) == [{}]
