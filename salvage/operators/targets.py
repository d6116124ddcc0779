"""Destination routing: qualify table names and look them up in the schema registry.

The registry (one row per declared field) is catalog metadata of a handful of
tables. It is read once on the driver to build the per-target expressions of
the repair and validation stages, and never joined to rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salvage.functions.text import strip_ws
from salvage.policy import Policy


@dataclass
class Field:
    name: str
    type: str
    mode: str
    ordinal: int
    children: list["Field"] = field(default_factory=list)

    @property
    def required(self) -> bool:
        return self.mode == "REQUIRED"

    @property
    def repeated(self) -> bool:
        return self.mode == "REPEATED"


@dataclass
class Target:
    table: str
    fields: list[Field]
    merge_key: str
    rules: list[tuple[str, str, str | None]] = field(default_factory=list)

    def get(self, name: str) -> Field | None:
        for f in self.fields:
            if f.name == name:
                return f
        return None

    def regex_rules(self) -> list[tuple[str, str]]:
        return sorted((f, p) for f, r, p in self.rules if r == "regex")

    def required_rules(self) -> list[str]:
        return sorted(f for f, r, _ in self.rules if r == "required")

    def fanout_fields(self) -> list[str]:
        return sorted(f for f, r, _ in self.rules if r == "fanout")


def normalise_type(t: str) -> str:
    t = (t or "").upper()
    return {"INTEGER": "INT64", "FLOAT": "FLOAT64", "BOOLEAN": "BOOL", "STRUCT": "RECORD"}.get(t, t)


def load_registry(fields_df: DataFrame, rules_df: DataFrame | None, policy: Policy) -> dict[str, Target]:
    """Build the per-target schema tree from registry rows (and optional field rules)."""
    rows = fields_df.select("target_table", "field_path", "ordinal", "field_type", "field_mode").distinct().collect()
    by_table: dict[str, list] = {}
    for r in rows:
        by_table.setdefault(r["target_table"], []).append(r)
    rules: dict[str, list] = {}
    if rules_df is not None:
        for r in rules_df.select("target_table", "field_name", "rule", "pattern").distinct().collect():
            rules.setdefault(r["target_table"], []).append((r["field_name"], r["rule"], r["pattern"]))
    out = {}
    for table, rs in by_table.items():
        rs = sorted(rs, key=lambda r: (r["ordinal"], r["field_path"]))
        nodes: dict[str, Field] = {}
        top: list[Field] = []
        for r in rs:
            path = r["field_path"]
            f = Field(path.rsplit(".", 1)[-1], normalise_type(r["field_type"]), (r["field_mode"] or "NULLABLE").upper(), r["ordinal"])
            nodes[path] = f
            if "." in path and path.rsplit(".", 1)[0] in nodes:
                nodes[path.rsplit(".", 1)[0]].children.append(f)
            elif "." not in path:
                top.append(f)
        out[table] = Target(table, top, policy.merge_key(table), rules.get(table, []))
    return out


def registry(spark: SparkSession, fields_df: DataFrame, rules_df: DataFrame | None, policy: Policy) -> dict[str, Target]:
    return load_registry(fields_df, rules_df, policy)


def qualify(name: Column, policy: Policy) -> tuple[Column, Column]:
    """Fully qualified destination name and, for names that cannot be qualified, the reason."""
    r = strip_ws(F.coalesce(name, F.lit("")))
    r0 = F.when(r == "", F.lit(policy.default_table)).otherwise(r)
    norm = F.translate(r0, ":", ".")
    dots = F.length(norm) - F.length(F.translate(norm, ".", ""))
    qualified = (
        F.when(dots == 2, norm)
        .when(dots == 1, F.concat(F.lit(policy.project + "."), norm))
        .when(dots == 0, F.concat(F.lit(f"{policy.project}.{policy.dataset}."), norm))
    )
    reason = F.when(dots >= 3, F.concat(F.lit("unmapped_table_name:"), F.when(r == "", F.lit("empty")).otherwise(r)))
    return qualified, reason


def resolve_target_names(df: DataFrame, policy: Policy) -> DataFrame:
    q, reason = qualify(F.col("table_name"), policy)
    return df.withColumn("resolved_table", q).withColumn("route_reason", reason)


def route_to_targets(df: DataFrame, targets: dict[str, Target], policy: Policy, attempted: Column) -> DataFrame:
    """Add target_table (null unless found in the registry) and route_reason.

    The registry is a literal set of a few names, so the lookup is an ``isin``
    on the row, not a join.
    """
    names = sorted(targets)
    q, unmapped = qualify(F.col("table_name"), policy)
    aq, a_unmapped = qualify(attempted, policy)
    in_reg = q.isin(*names) if names else F.lit(False)
    a_in_reg = aq.isin(*names) if names else F.lit(False)
    target = F.when(unmapped.isNull() & in_reg, q).when(
        unmapped.isNull() & attempted.isNotNull() & a_unmapped.isNull() & a_in_reg, aq
    )
    reason = (
        F.when(unmapped.isNotNull(), unmapped)
        .when(in_reg, F.lit(None).cast("string"))
        .when(attempted.isNotNull() & a_unmapped.isNotNull(), F.concat(F.lit("unmapped_attempted_table:"), attempted))
        .when(attempted.isNotNull() & a_in_reg, F.lit(None).cast("string"))
        .when(attempted.isNotNull(), F.concat(F.lit("destination_table_not_found:"), aq))
        .otherwise(F.concat(F.lit("destination_table_not_found:"), q))
    )
    return df.withColumn("target_table", target).withColumn("route_reason", reason)
