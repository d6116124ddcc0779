"""Exact values at the edges of types, messages mended by their string literals, and marks that touch only their rows."""

import base64
import json
import zlib

import pytest
from pyspark.sql import functions as F

from salvage import jobs
from salvage.functions import json as J
from salvage.functions import numbers as N
from salvage.functions.relaxed_json import mend_object
from salvage.operators import marks, recover


def column(spark, texts, expression):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, s string").select("i", expression(F.col("s")).alias("v"))
    return [r.v for r in rows.orderBy("i").collect()]


# Made-up messages with the damage that hand-written JSON has.
@pytest.mark.parametrize("text, value", [
    ('{"a":"see note: x", b:1}', {"a": "see note: x", "b": 1}),
    ('{"a": "keep {this, } as: it is" "b": [1, 2,]', {"a": "keep {this, } as: it is", "b": [1, 2]}),
    ("{'name': 'it\\'s', city: New York,, }", {"name": "it's", "city": "New York"}),
    ('{"a": 1\n "b": {"c": true', {"a": 1, "b": {"c": True}}),
    (json.dumps('{"a": 1}'), {"a": 1}),
    ('{"a": "open', None), ('{"a": 1]}', None), ("[1, 2", None), ("plain text", None), ("", None), (None, None),
])
def test_mended_objects(spark, text, value):
    found = column(spark, [text], mend_object)[0]
    assert (json.loads(found["text"]) if found else None) == value


def test_equal_numbers_have_equal_fingerprints(spark):
    same = [['{"a":1e7}', '{"a":10000000}', '{"a":1.0E+7}'], ['{"a":1e-4}', '{"a":0.0001}', '{"a":0.00010}'], ['{"a":0}', '{"a":0.0}'], ['{"a":"1.0"}'], ['{"a":"1"}'], ['{"a":1.5}']]
    prints = [column(spark, group, J.fingerprint) for group in same]
    assert all(len(set(p)) == 1 for p in prints) and len({p[0] for p in prints}) == len(same)


def test_decimals_of_any_exponent(spark):
    texts = ["0e500", "-0e-99999999999", "1e38", "1" + "0" * 250 + "e-250", "1e-38", "1e-39", "1e99999999999", "12.50", "-0.05"]
    assert column(spark, texts, N.clean_big_decimal) == ["0", "0", "1" + "0" * 38, None, "0." + "0" * 37 + "1", None, None, "12.50", "-0.05"]


def test_zlib_windows_of_all_sizes(spark):
    content = b'{"a": 1}' * 50
    packed = [(p := zlib.compressobj(wbits=w)).compress(content) + p.flush() for w in (9, 10, 12, 15)]
    texts = [base64.b64encode(p).decode() for p in packed] + [base64.b64encode(packed[0][:-3]).decode()]
    found = column(spark, texts, lambda s: recover.decompress(F.unbase64(s)))
    assert [f and bytes(f["bytes"]) for f in found[:4]] == [content] * 4 and (found[4] is None or found[4]["bytes"] is None)


@pytest.mark.parametrize("job, decisions", [
    (jobs.mark_terminal, {"DISCARD", "CDC_PENDING_ROUTED"}), (jobs.mark_requeued, {"REQUEUED_TO_INPUT_TOPIC"})])
def test_marks_leave_other_rows_alone(spark, small, job, decisions):
    stored = jobs._dlq(spark, small).select(*marks.MARK_COLUMNS)
    changed = job(spark, small).exceptAll(stored).collect()
    assert changed and {r.decision for r in changed} <= decisions and all(r.reprocessed for r in changed)


def test_failed_attempts_count_once(spark, small):
    dlq = jobs._dlq(spark, small)
    failed = marks.retry_policy(spark.read.parquet(f"{small}/write_failures.parquet"), dlq, jobs.DEPLOYMENT).where("decision = 'RETRY_PENDING'")
    once = marks.mark_retry_pending(dlq, failed).checkpoint()
    before = {r.dlq_id: r for r in dlq.select(*marks.MARK_COLUMNS).collect()}
    changed = {r.dlq_id for r in once.collect() if r != before[r.dlq_id]}
    assert changed == {r.dlq_id for r in failed.collect()} != set()
    assert {r.dlq_id: r for r in marks.mark_retry_pending(once, failed).collect()} == {r.dlq_id: r for r in once.collect()}


def test_group_members(spark, small):
    rows = jobs.duplicate_payload_members(spark, small).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.target_table, r.fingerprint), []).append(r)
    assert all(len(g) > 1 and {r.first_dlq_id for r in g} == {min(r.dlq_id for r in g)} for g in groups.values())
