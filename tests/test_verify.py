"""Replayed rows looked up by their key and by the keys of rows split off them, against comparing all pairs."""

from salvage.operators.verify import verify_replayed


def test_every_pair(spark):
    stored = ["a", "b__fanout_tags_0", "c__fanout_tags_1__fanout_parts_2", "d__fanout__fanout_", "__fanout_x", "B", "e ", None, "a"]
    asked = ["a", "b", "c", "c__fanout_tags_1", "c__fanout_tags_1__fanout_parts_2", "c__fanout_tags", "d", "d__fanout_", "", "A", "b__fanout_", "e", None, "a"]
    rows = spark.createDataFrame([(i, t, k) for i, k in enumerate(asked) for t in ("one", "two", None)], "dlq_id int, target_table string, merge_key_value string")
    tables = {"one": spark.createDataFrame([(k,) for k in stored], "id string"), "two": spark.createDataFrame([("b",)], "key string")}
    held = {"one": stored, "two": ["b"], None: []}
    found = verify_replayed(rows, tables).collect()
    assert len(found) == len(asked) * 3
    for r in found:
        key = r.merge_key_value
        there = key is not None and any(s == key or s.startswith(f"{key}__fanout_") for s in held[r.target_table] if s is not None)
        assert r.status == ("unverifiable" if key is None else "found" if there else "missing"), r
