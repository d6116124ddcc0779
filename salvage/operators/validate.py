"""Validation of repaired payloads against the target schema and field rules.

Every check yields an ``array<string>`` of errors; the per-key checks follow
the payload's key order, evaluated in one ``transform`` over its keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salvage.functions.json import kind
from salvage.functions.payload import PAYLOAD, blank, get, text
from salvage.operators.repair import none, missing_nested, per_target, valid_for_type
from salvage.operators.targets import Field, Target


def required_errors(t: Target, m: str = PAYLOAD) -> Column:
    k = t.merge_key
    names = [f.name for f in t.fields if f.required]
    for n in [k, *t.required_rules()]:
        if n not in names:
            names.append(n)
    parts = [F.when(blank(get(k, m)), F.array(F.lit(f"merge_key_null:{k}"))).otherwise(none())]
    parts += [F.when(blank(get(n, m)), F.array(F.lit(f"missing_required_field:{n}"))).otherwise(none()) for n in names]
    return F.concat(*parts)


def pattern_errors(t: Target, m: str = PAYLOAD) -> Column:
    parts = []
    for name, pattern in t.regex_rules():
        v = get(name, m)
        k = kind(v)
        present = v.isNotNull() & ~F.is_variant_null(v)
        parts.append(
            F.when(present & (k != "string"), F.array(F.lit(f"regex_not_string:{name}")))
            .when(present & ~text(v).rlike(rf"\A(?:{pattern})\z"), F.array(F.lit(f"regex_mismatch:{name}")))
            .otherwise(none())
        )
    return F.concat(*parts) if parts else none()


def shape_errors_of(f: Field, v: Column) -> Column:
    k = kind(v)
    if f.repeated:
        if f.type == "RECORD":
            items = F.try_variant_get(v, "$", "array<variant>")
            bad = F.filter(F.transform(items, lambda x, i: F.when(kind(x) != "object", F.concat(
                F.lit(f"type_mismatch:{f.name}["), i.cast("string"), F.lit("]:expected_record")))), lambda e: e.isNotNull())
            return F.when(k != "array", F.array(F.lit(f"type_mismatch:{f.name}:expected_list"))).otherwise(F.coalesce(bad, none()))
        return F.when(k != "array", F.array(F.lit(f"type_mismatch:{f.name}:expected_list"))).otherwise(none())
    if f.type == "RECORD":
        return (
            F.when(k == "null", F.array(F.lit(f"missing_required_field:{f.name}")) if f.required else none())
            .when(k != "object", F.array(F.lit(f"type_mismatch:{f.name}:expected_record")))
            .otherwise(none())
        )
    return none()


def nested_errors_of(f: Field, v: Column) -> Column:
    if f.type != "RECORD":
        return none()
    k = kind(v)
    if f.repeated:
        items = F.try_variant_get(v, "$", "array<variant>")
        per = F.transform(items, lambda x, i: F.when(kind(x) == "object", missing_nested(
            f, x, F.concat(F.lit(f"{f.name}["), i.cast("string"), F.lit("]")))).otherwise(none()))
        paths = F.when(k == "array", F.flatten(per)).otherwise(none())
    else:
        paths = F.when(k == "object", missing_nested(f, v, F.lit(f.name))).otherwise(none())
    return F.transform(paths, lambda p: F.concat(F.lit("missing_required_nested_field:"), p))


def type_errors_of(f: Field, v: Column) -> Column:
    if f.repeated or f.type == "RECORD":
        return none()
    present = v.isNotNull() & ~F.is_variant_null(v)
    return F.when(present & ~valid_for_type(f.type, v), F.array(F.lit(f"type_mismatch:{f.name}:expected_{f.type}"))).otherwise(none())


def per_key(t: Target, checks, m: str = PAYLOAD) -> Column:
    """Concatenate, for each payload key in order that is a target field, the errors of ``checks``."""
    def pick(key):
        e = none()
        for f in reversed(t.fields):
            v = get(f.name, m)
            parts = [c(f, v) for c in checks]
            e = F.when(key == f.name, F.concat(*parts)).otherwise(e)
        return e

    return F.flatten(F.transform(F.map_keys(F.col(m)), pick))


def validate(df: DataFrame, targets: dict[str, Target], which: str, m: str = PAYLOAD) -> DataFrame:
    """Add ``errors`` for one check: required, patterns, shapes, nested, types or all."""
    if which == "required":
        fn = lambda t: required_errors(t, m)
    elif which == "patterns":
        fn = lambda t: pattern_errors(t, m)
    elif which == "shapes":
        fn = lambda t: per_key(t, [shape_errors_of], m)
    elif which == "nested":
        fn = lambda t: per_key(t, [nested_errors_of], m)
    elif which == "types":
        fn = lambda t: per_key(t, [type_errors_of], m)
    else:
        fn = lambda t: F.concat(required_errors(t, m), pattern_errors(t, m), per_key(t, [shape_errors_of, nested_errors_of, type_errors_of], m))
    return df.withColumn("errors", per_target(targets, fn, none()))


def validation_gate(children: DataFrame) -> DataFrame:
    """One row per dead letter: valid when every child validates, else the first failing child's errors.

    ``children`` has dlq_id, child and errors. ``min_by`` keeps the work a
    partial aggregate, so a dead letter with many children never gathers them.
    """
    failing = F.when(F.size(F.col("errors")) > 0, F.struct(F.col("child"), F.col("errors")))
    agg = children.groupBy("dlq_id").agg(F.min(failing).alias("first"))
    bad = F.col("first").isNotNull()
    return agg.select(
        "dlq_id",
        (~bad).alias("valid"),
        F.when(bad, F.lit("DISCARD")).alias("decision"),
        F.when(bad, F.array_join(F.slice(F.col("first.errors"), 1, 5), ";")).alias("reason"),
    )
