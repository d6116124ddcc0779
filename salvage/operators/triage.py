"""Eligibility and triage: which dead letters a run takes, and where each one goes first.

The nine triage rules form one first-match CASE evaluated per row; no rule
needs data from another row, so triage is a narrow projection that fuses
with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salvage import policy as P
from salvage.functions.text import contains_any, norm_type, ts_lit, upper_type
from salvage.policy import Policy


def is_eligible(policy: Policy) -> Column:
    """True for unprocessed rows older than the grace period, not of a skipped type, optionally of one table."""
    cond = (F.col("reprocessed") == F.lit(False)) & (F.col("failed_timestamp") <= ts_lit(policy.cutoff_utc))
    if policy.skip_error_types:
        cond = cond & F.col("error_type").isNotNull() & ~F.col("error_type").isin(*policy.skip_error_types)
    if policy.table_filter is not None:
        cond = cond & (F.col("table_name") == F.lit(policy.table_filter))
    return cond


def eligible_rows(dlq: DataFrame, policy: Policy) -> DataFrame:
    return dlq.filter(is_eligible(policy))


def oldest_first_batch(eligible: DataFrame, policy: Policy, limit: int | None = None) -> DataFrame:
    """The oldest ``min(limit or batch size, max records)`` eligible rows, with their position."""
    n = min(limit or policy.batch_size, policy.max_records)
    top = eligible.orderBy(F.col("failed_timestamp").asc(), F.col("dlq_id").asc()).limit(n)
    w = Window.orderBy(F.col("failed_timestamp").asc(), F.col("dlq_id").asc())
    return top.withColumn("position", F.row_number().over(w))


def _retry() -> Column:
    return F.coalesce(F.col("retry_count"), F.lit(0).cast("bigint"))


def _msg200() -> Column:
    return F.substring(F.coalesce(F.col("error_message"), F.lit("")), 1, 200)


def _stored_type() -> Column:
    return F.coalesce(F.col("error_type"), F.lit(""))


def rule_poison_type(policy: Policy) -> tuple[Column, Column]:
    return (
        norm_type(F.col("error_type")).isin(*P.POISON_TYPES),
        F.concat(F.lit("manual_intervention_poison_pill_error_type:"), _stored_type()),
    )


def rule_max_retry(policy: Policy) -> tuple[Column, Column]:
    return (
        _retry() >= policy.max_retry_count,
        F.concat(F.lit("manual_intervention_poison_pill_max_retry_exceeded:"), _retry().cast("string")),
    )


def is_operational_insert_error(error_type: Column, error_message: Column) -> Column:
    """An insert that failed for a retryable reason (quota, backend, permissions...)."""
    return (upper_type(error_type) == "BIGQUERY_INSERT_FAILED") & contains_any(
        F.lower(F.coalesce(error_message, F.lit(""))), P.OPERATIONAL_INSERT_PHRASES
    )


def rule_retry_loop(policy: Policy) -> tuple[Column, Column]:
    return (
        is_operational_insert_error(F.col("error_type"), F.col("error_message")) & (_retry() >= policy.loop_threshold),
        F.concat(F.lit("manual_intervention_poison_pill_reprocessing_loop_detected:"), _retry().cast("string")),
    )


def rule_cdc(policy: Policy, parse_error: Column | None = None) -> tuple[Column, Column]:
    reason = F.concat(F.lit("cdc_pending_routed:"), _stored_type())
    if parse_error is not None:
        reason = F.when(parse_error.isNotNull(), F.concat(reason, F.lit(":parse_note:"), parse_error)).otherwise(reason)
    return norm_type(F.col("error_type")).isin(*P.CDC_TYPES), reason


def rule_publish_failed(policy: Policy) -> tuple[Column, Column]:
    return (
        norm_type(F.col("error_type")) == "DLQ_PUBLISH_FAILED",
        F.concat(F.lit("manual_intervention_dlq_publish_failed:"), _msg200()),
    )


def rule_observability(policy: Policy) -> tuple[Column, Column]:
    return (
        norm_type(F.col("error_type")).isin(*P.OBSERVABILITY_TYPES),
        F.concat(F.lit("manual_intervention_observability_error_type:"), _stored_type(), F.lit(":"), _msg200()),
    )


def rule_partition_decorator(policy: Policy) -> tuple[Column, Column]:
    x = F.lower(F.concat_ws(" ", F.coalesce(F.col("error_message"), F.lit("")), F.coalesce(F.col("error_details"), F.lit(""))))
    cond = (
        contains_any(x, P.DECORATOR_PHRASES)
        | x.rlike(r"\$[0-9]{8}\b")
        | ((norm_type(F.col("error_type")) == "PARTITION_ERROR") & (F.instr(x, "decorator") > 0))
    )
    return cond, F.concat(F.lit("manual_intervention_partition_decorator_failure:"), _msg200())


def rule_business_rule(policy: Policy) -> tuple[Column, Column]:
    return (
        norm_type(F.col("error_type")).isin(*P.BUSINESS_RULE_TYPES),
        F.concat(F.lit("manual_intervention_error_type:"), _stored_type(), F.lit(":"), _msg200()),
    )


def rule_requeue(policy: Policy) -> tuple[Column, Column]:
    cond = norm_type(F.col("error_type")).isin(*P.REQUEUE_TYPES)
    if not policy.retry_topic:
        cond = F.lit(False)
    return cond, F.concat(F.lit("requeued_by_error_type:"), _stored_type())


def next_retry_count() -> Column:
    return F.greatest(F.lit(0).cast("bigint"), _retry()) + 1


# Rules in precedence order, with the route each one takes.
RULES = (
    ("poison_type", rule_poison_type, "manual"),
    ("max_retry", rule_max_retry, "manual"),
    ("retry_loop", rule_retry_loop, "manual"),
    ("cdc", rule_cdc, "cdc"),
    ("publish_failed", rule_publish_failed, "manual"),
    ("observability", rule_observability, "manual"),
    ("partition_decorator", rule_partition_decorator, "manual"),
    ("business_rule", rule_business_rule, "manual"),
    ("requeue", rule_requeue, "requeue"),
)

ROUTE_DECISION = {"manual": "DISCARD", "cdc": "CDC_PENDING_ROUTED", "requeue": "REQUEUED_TO_INPUT_TOPIC"}


def rule_matches(df: DataFrame, name: str, policy: Policy) -> DataFrame:
    """Rows that one rule matches on its own, with the rule's reason."""
    fn = dict((n, f) for n, f, _ in RULES)[name]
    cond, reason = fn(policy)
    out = df.filter(cond).select("dlq_id", reason.alias("reason"))
    if name == "requeue":
        out = df.filter(cond).select("dlq_id", reason.alias("reason"), next_retry_count().alias("next_retry_count"))
    return out


def triage(df: DataFrame, policy: Policy, parse_error: Column | None = None) -> DataFrame:
    """Add route, decision, reason, rule and retry_count_after: the first rule that matches wins."""
    def found(route: str, reason: Column, rule: str | None) -> Column:
        return F.struct(F.lit(route).alias("route"), reason.alias("reason"), F.lit(rule).cast("string").alias("rule"))

    # One CASE for all three, so that each rule is tried once for a row.
    first = found("repair", F.lit(None).cast("string"), None)
    for name, fn, target in reversed(RULES):
        cond, why = fn(policy, parse_error) if name == "cdc" else fn(policy)
        first = F.when(cond, found(target, why, name)).otherwise(first)
    decision = F.create_map(*[x for k, v in ROUTE_DECISION.items() for x in (F.lit(k), F.lit(v))])
    out = df.withColumn("_first", first)
    for name in ("route", "reason", "rule"):
        out = out.withColumn(name, F.col("_first")[name])
    return out.drop("_first").withColumn("decision", F.try_element_at(decision, F.col("route"))).withColumn(
        "retry_count_after", F.when(F.col("route") == "requeue", next_retry_count()).otherwise(_retry())
    )
