"""Message recovery: encoded payloads round-trip exactly; broken and odd messages are labelled."""

import base64
import gzip
import json
import zlib

from pyspark.sql import functions as F

from salvage.functions import json as J
from salvage.jobs import DEPLOYMENT
from salvage.operators import recover


def recovered(spark, rows):
    df = spark.createDataFrame(rows, "i int, original_message string, error_type string")
    out = recover.with_recovered(df, DEPLOYMENT).select("i", "recovered.text", "recovered.parse_error", "recovered.notes")
    return {r["i"]: r for r in out.collect()}


def test_encoded_payloads_round_trip(spark):
    obj = {"event_id": "e1-2", "value": 3.5, "note": "héllo", "tags": ["a", "b"]}
    text = json.dumps(obj, ensure_ascii=False)
    raw = text.encode("utf-8")
    rows = [
        (1, base64.b64encode(raw).decode(), "BASE64_DECODE_ERROR"),
        (2, base64.b64encode(gzip.compress(raw)).decode(), "COMPRESSION_ERROR"),
        (3, base64.b64encode(zlib.compress(raw)).decode(), "compression_error "),
        (4, base64.urlsafe_b64encode(raw).decode().rstrip("="), "BASE64_DECODE_ERROR"),
    ]
    out = recovered(spark, rows)
    for i in range(1, 5):
        assert out[i]["text"] is not None, i
        assert json.loads(out[i]["text"]) == obj, i


def test_plain_and_broken_messages(spark):
    rows = [
        (1, '{"a": 1}', "SCHEMA_MISMATCH"),
        (2, '{"a": 1, "b": 2', "SCHEMA_MISMATCH"),
        (3, "", "SCHEMA_MISMATCH"),
        (4, "[1, 2]", "SCHEMA_MISMATCH"),
        (5, None, "SCHEMA_MISMATCH"),
    ]
    out = recovered(spark, rows)
    assert json.loads(out[1]["text"]) == {"a": 1} and out[1]["parse_error"] is None
    assert json.loads(out[2]["text"]) == {"a": 1, "b": 2}
    assert json.loads(out[3]["text"]) == {"_empty_payload": True}
    assert json.loads(out[4]["text"]) == {"_array_payload": [1, 2]}


def test_fingerprint_ignores_key_order_and_spacing(spark):
    df = spark.createDataFrame(
        [(1, '{"a": 1, "b": [1, {"c": 2}]}'), (2, '{"b":[1,{"c":2}],"a":1}'), (3, '{"a": 2, "b": [1, {"c": 2}]}')],
        "i int, raw string",
    )
    fp = {r["i"]: r["fp"] for r in df.select("i", J.fingerprint(F.col("raw")).alias("fp")).collect()}
    assert fp[1] == fp[2] and fp[1] != fp[3]


def test_nesting_depth(spark):
    df = spark.createDataFrame([(1, '{"a": 1}'), (2, '{"a": {"b": [1]}}'), (3, '{"a": "{[[["}')], "i int, raw string")
    depth = {r["i"]: r["d"] for r in df.select("i", J.nesting_depth_of_text(F.col("raw")).alias("d")).collect()}
    assert depth == {1: 1, 2: 3, 3: 1}
