"""Latest payload per key, typed casts to the target schema, and key-based upserts.

Upserts never shuffle the target table: the target is left-joined with the
(far smaller) payload set, which AQE broadcasts when its measured size allows,
and new keys are found with an anti join on the target's key column alone.
The result is a new snapshot of the table, written beside the old one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salvage.functions import numbers as N
from salvage.functions import temporal as TM
from salvage.functions.json import kind, variant_text
from salvage.functions.payload import blank, get, text
from salvage.operators.repair import per_target
from salvage.operators.targets import Field, Target

_SPARK_TYPES = {
    "STRING": "string", "INT64": "bigint", "FLOAT64": "double", "NUMERIC": "decimal(38,9)", "BIGNUMERIC": "string",
    "BOOL": "boolean", "TIMESTAMP": "timestamp", "DATE": "date", "DATETIME": "timestamp_ntz", "TIME": "string",
    "BYTES": "string", "JSON": "string",
}


def spark_type(f: Field) -> str:
    if f.type == "RECORD":
        inner = ",".join(f"{c.name}:{spark_type(c)}" for c in f.children)
        base = f"struct<{inner}>"
    else:
        base = _SPARK_TYPES.get(f.type, "string")
    return f"array<{base}>" if f.repeated else base


def empty_content(spark: SparkSession, t: Target) -> DataFrame:
    """An empty destination table with the declared column types."""
    return spark.range(0).select(*[F.lit(None).cast(spark_type(f)).alias(f.name) for f in t.fields])


def has_key(targets: dict[str, Target]) -> Column:
    """Whether the payload names the row that it belongs to."""
    return F.coalesce(per_target(targets, lambda t: ~blank(get(t.merge_key))), F.lit(False))


def latest_per_key(df: DataFrame, targets: dict[str, Target], within: tuple[str, ...] = ()) -> DataFrame:
    """Keep the latest failure per target and merge-key text (ties to the largest row id), and per value of ``within``.

    ``row_number() = 1`` is planned as a window group limit, so each map
    task keeps one row per key before the shuffle, even for hot keys.
    """
    key = per_target(targets, lambda t: get(t.merge_key))
    df = df.withColumn("_k", key).filter(F.col("_k").isNotNull() & ~blank(F.col("_k")))
    df = df.withColumn("merge_key_value", variant_text(F.col("_k"))).drop("_k")
    w = Window.partitionBy("target_table", "merge_key_value", *within).orderBy(F.col("failed_timestamp").desc(), F.col("dlq_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def cast_value(f: Field, v: Column, element: bool = False) -> Column:
    """A validated variant value as the field's Spark type (null when absent or JSON null)."""
    if f.repeated and not element:
        items = F.try_variant_get(v, "$", "array<variant>")
        return F.transform(items, lambda x: cast_value(f, x, element=True))
    k = kind(v)
    s = text(v)
    t = f.type
    if t == "RECORD":
        fields = [cast_value(c, F.try_variant_get(v, f"$['{c.name}']", "variant")).alias(c.name) for c in f.children]
        return F.when(k == "object", F.struct(*fields))
    if t in ("STRING", "BYTES"):
        out = F.when(k == "string", s).when(k.isin("object", "array", "number", "boolean"), F.to_json(v))
    elif t == "JSON":
        out = F.when(k.isin("object", "array", "number", "boolean", "string"), F.to_json(v))
    elif t == "INT64":
        out = F.when(k == "number", v.try_cast("decimal(38,9)").try_cast("bigint")).when(
            k == "string", F.regexp_replace(s, r"^\s+|\s+$", "").try_cast("bigint"))
    elif t == "FLOAT64":
        out = F.when(k == "number", v.try_cast("double")).when(k == "string", F.regexp_replace(s, r"^\s+|\s+$", "").try_cast("double"))
    elif t == "NUMERIC":
        out = F.when(k.isin("number", "string"), N.clean_decimal(s))
    elif t == "BIGNUMERIC":
        out = F.when(k.isin("number", "string"), N.clean_big_decimal(s))
    elif t == "BOOL":
        out = F.when(k == "boolean", v.try_cast("boolean")).when(k == "string", N.clean_boolean(s))
    elif t == "TIMESTAMP":
        out = F.when(k == "string", TM.parse_timestamp(s))
    elif t == "DATE":
        out = F.when(k == "string", TM.parse_ymd(s))
    elif t == "DATETIME":
        out = F.when(k == "string", TM.clean_datetime(s))
    elif t == "TIME":
        out = F.when(k == "string", TM.clean_time(s))
    else:
        out = F.when(k != "null", s)
    return out.cast(_SPARK_TYPES.get(t, "string"))


def cast_rows(rows: DataFrame, t: Target) -> DataFrame:
    """Typed target columns, plus ``_has_<field>`` flags telling which keys each payload carries."""
    cols = [cast_value(f, get(f.name)).cast(spark_type(f)).alias(f.name) for f in t.fields]
    flags = [get(f.name).isNotNull().alias(f"_has_{f.name}") for f in t.fields]
    return rows.select("*", *cols, *flags) if "dlq_id" in rows.columns else rows.select(*cols, *flags)


def _prepare(target: DataFrame, rows: DataFrame, t: Target) -> tuple[DataFrame, list[str]]:
    names = [f.name for f in t.fields]
    typed = cast_rows(rows.drop(*[c for c in names if c in rows.columns]), t)
    p = typed.select(*[F.col(n).alias(f"p_{n}") for n in names], *[F.col(f"_has_{n}").alias(f"h_{n}") for n in names])
    for n in names:
        if n in target.columns:
            p = p.withColumn(f"p_{n}", F.col(f"p_{n}").cast(dict(target.dtypes)[n]))
    return p, names


def _merge(target: DataFrame, rows: DataFrame, t: Target, patch: bool) -> DataFrame:
    p, names = _prepare(target, rows, t)
    k = t.merge_key
    if patch:
        carried = set(names)
    else:
        present = p.agg(*[F.max(F.col(f"h_{n}").cast("int")).alias(n) for n in names]).collect()[0]
        carried = {n for n in names if present[n]}
    joined = target.join(p, target[k] == p[f"p_{k}"], "left")
    matched = F.col(f"p_{k}").isNotNull()
    updated = []
    for n in target.columns:
        if n not in names:
            updated.append(F.col(n))
        elif patch:
            updated.append(F.when(matched & F.col(f"h_{n}"), F.col(f"p_{n}")).otherwise(F.col(n)).alias(n))
        elif n in carried:
            updated.append(F.when(matched, F.col(f"p_{n}")).otherwise(F.col(n)).alias(n))
        else:
            updated.append(F.col(n))
    kept = joined.select(*updated)
    # Payload keys that found a row, taken from the same join: the target's
    # keys are never shuffled on their own, and when the payloads are small
    # enough to broadcast the target is not shuffled at all.
    found = joined.filter(matched).select(F.col(f"p_{k}").alias("_found")).distinct()
    inserts = p.join(found, F.col(f"p_{k}") == F.col("_found"), "left_anti")
    inserts = inserts.select(*[(F.col(f"p_{n}") if n in names else F.lit(None).cast(dict(target.dtypes)[n])).alias(n) for n in target.columns])
    return kept.unionByName(inserts)


def upsert_batch(target: DataFrame, rows: DataFrame, t: Target) -> DataFrame:
    """Matched rows take, for every column any payload carries, the payload's value (null if it lacks the key)."""
    return _merge(target, rows, t, patch=False)


def upsert_patch(target: DataFrame, rows: DataFrame, t: Target) -> DataFrame:
    """Matched rows take only the keys each payload carries; an explicit null overwrites."""
    return _merge(target, rows, t, patch=True)
