"""Values that parsing would round or replace, and rules that depend on the first value there is."""

import json

from pyspark.sql import functions as F

from salvage.functions import json as J
from salvage.operators.targets import Target


def column(spark, texts, expression):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, s string").select("i", expression(F.col("s")).alias("v"))
    return [r.v for r in rows.orderBy("i").collect()]


def payloads(spark, texts, **columns):
    rows = spark.createDataFrame([(t,) for t in texts], "original_message string").select(
        F.struct(F.col("original_message").alias("text")).alias("recovered"), J.object_map(F.col("original_message")).alias("payload"),
        F.array().cast("array<string>").alias("notes"), F.lit("t").alias("target_table"), *(F.lit(v).alias(k) for k, v in columns.items()))
    return rows


def test_fingerprints_differ_exactly_where_values_do(spark):
    base = "123456789012345678901234567890123456789"
    groups = [  # each holds spellings of one value
        [f'{{"a": {base}012}}', f'{{"a":{base}012.000}}', f'{{"a": {base[0]}.{base[1:]}012e41}}'], [f'{{"a": {base}013}}'], [f'{{"a": "{base}012"}}'], [f'{{"a": -{base}012}}'],
        ['{"a": 1e400}', '{"a": 10E399}', '{"a": 1' + "0" * 400 + "}"], ['{"a": 1e500}'], ['{"a": 1e-400}'], ['{"a": 0e999999999}', '{"a": 0}', '{"a": 0.0}'],
        ['{"a": 100}', '{"a": 1e2}', '{"a": 100.00}'], ['{"a": 1e999999999}'], ['{"a": 0.1000000000000000055511151231257827}'], ['{"a": 0.1}', '{"a": 1e-1}'],
        ['{"b": [1, 12345678901234567], "a": "1e5"}', '{"a": "1e5", "b": [1.0, 12345678901234567.0]}'], ['{"b": [1, 12345678901234568], "a": "1e5"}'],
    ]
    found = column(spark, [t for g in groups for t in g], J.fingerprint)
    assert None not in found
    by_group = [{found.pop(0) for _ in g} for g in groups]
    assert all(len(g) == 1 for g in by_group) and len(set.union(*by_group)) == len(groups)
