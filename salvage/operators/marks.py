"""Outcome marks on the dead-letter table and the policy for failed destination writes.

Marks are computed as a projection of the dead-letter rows joined (by row id)
with the run's outcomes; the table is rewritten as a new snapshot rather than
updated in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salvage import policy as P
from salvage.functions.text import contains_any, ts_lit
from salvage.policy import Policy

MARK_COLUMNS = ("dlq_id", "reprocessed", "reprocessed_timestamp", "retry_count", "decision", "fix_applied", "discard_reason")


def classify_write_errors(failures: DataFrame) -> DataFrame:
    """Label each write failure payload, operational or unknown (payload phrases win)."""
    m = F.lower(F.coalesce(F.col("error"), F.lit("")))
    kind = (
        F.when(contains_any(m, P.PAYLOAD_WRITE_PHRASES), F.lit("payload"))
        .when(contains_any(m, P.OPERATIONAL_WRITE_PHRASES), F.lit("operational"))
        .otherwise(F.lit("unknown"))
    )
    return failures.withColumn("kind", kind)


def latest_failure(failures: DataFrame, by: Sequence[str] = ("dlq_id",)) -> DataFrame:
    """Per row id (or other key) the failure that counts: latest attempt, ties to the largest error text.

    A map-side partial aggregate collapses repeated reports before the shuffle.
    """
    best = F.max(F.struct(F.col("attempted_at"), F.coalesce(F.col("error"), F.lit("")).alias("e"), F.col("error"), F.col("target_table")))
    rest = [c for c in ("attempted_at", "error", "target_table") if c not in by]
    return failures.groupBy(*by).agg(best.alias("_b")).select(*by, *(F.col("_b")[c].alias(c) for c in rest))


def after_failure(kind: Column, retry_count: Column, error: Column, policy: Policy, unknown: str) -> tuple[Column, Column, Column]:
    """Decision, reason and new retry count after a write failed; a payload to be repaired has no decision.

    ``unknown`` names the reason for errors of unknown kind.
    """
    n = F.coalesce(retry_count, F.lit(0).cast("bigint"))
    operational, requeue = kind == "operational", bool(policy.retry_topic)
    at_limit = operational & (n + 1 >= policy.max_retry_count)
    decision = (
        F.when(at_limit, F.lit("DISCARD"))
        .when(operational, F.lit("REQUEUED_TO_INPUT_TOPIC" if requeue else "RETRY_PENDING"))
        .when(kind == "unknown", F.lit("RETRY_PENDING"))
    )
    reason = (
        F.when(at_limit, F.concat(F.lit("manual_intervention_poison_pill_dlq_requeue_limit_hit:"), (n + 1).cast("string")))
        .when(operational, F.lit("requeued_after_operational_merge_error" if requeue else "retry_pending_operational_merge_error"))
        .when(kind == "unknown", F.concat(F.lit(f"{unknown}:"), F.substring(F.coalesce(error, F.lit("")), 1, 200)))
    )
    counted = decision.isin("REQUEUED_TO_INPUT_TOPIC", "RETRY_PENDING")
    return decision, reason, F.when(counted, n + 1).otherwise(n)


def retry_policy(failures: DataFrame, dlq: DataFrame, policy: Policy) -> DataFrame:
    """Next step for rows whose replay write failed: manual at the limit, requeue, repair again or retry later."""
    latest = classify_write_errors(latest_failure(failures))
    rows = latest.join(dlq.select("dlq_id", "retry_count"), "dlq_id")
    decision, reason, after = after_failure(F.col("kind"), F.col("retry_count"), F.col("error"), policy, "retry_pending_operational_merge_error")
    return rows.select(
        "dlq_id", "kind", decision.alias("decision"), reason.alias("reason"), after.alias("retry_count_after"),
        (F.col("kind") == "unknown").alias("failed"), "error", "target_table", "attempted_at",
    )


def stored_marks(rows: DataFrame, decision: Column, reason: Column, retries: Column, finished: Column, policy: Policy) -> DataFrame:
    """Marks as runs keep them beside the dead letters: one row for each time a dead letter was handled."""
    return rows.select(
        "dlq_id", ts_lit(policy.as_of_utc).alias("marked_at"), decision.alias("mark"), reason.alias("mark_reason"),
        retries.cast("bigint").alias("retries"), finished.alias("finished"))


def apply_marks(dlq: DataFrame, outcomes: DataFrame, policy: Policy) -> DataFrame:
    """The mark columns of every dead-letter row after a run.

    ``outcomes`` has dlq_id, decision, fix_applied, discard_reason, terminal
    (bool) and retry_count_after. Terminal rows become reprocessed at
    ``as_of``; retry-pending rows count the attempt but stay eligible. A row
    that is already reprocessed keeps its stored values, so a rerun with the
    same input changes nothing.
    """
    o = outcomes.select(
        "dlq_id", F.col("decision").alias("_d"), F.col("fix_applied").alias("_f"), F.col("discard_reason").alias("_r"),
        F.col("terminal").alias("_t"), F.col("retry_count_after").alias("_n"),
    )
    j = dlq.join(o, "dlq_id", "left")
    hit = F.col("_d").isNotNull() & ~F.coalesce(F.col("reprocessed"), F.lit(False))
    as_of = ts_lit(policy.as_of_utc)
    return j.select(
        "dlq_id",
        F.when(hit & F.col("_t"), F.lit(True)).otherwise(F.col("reprocessed")).alias("reprocessed"),
        F.when(hit & F.col("_t"), as_of).otherwise(F.col("reprocessed_timestamp")).alias("reprocessed_timestamp"),
        F.when(hit, F.col("_n")).otherwise(F.col("retry_count")).alias("retry_count"),
        F.when(hit, F.col("_d")).otherwise(F.col("decision")).alias("decision"),
        F.when(hit, F.col("_f")).otherwise(F.col("fix_applied")).alias("fix_applied"),
        F.when(hit, F.col("_r")).otherwise(F.col("discard_reason")).alias("discard_reason"),
    )


def mark_retry_pending(dlq: DataFrame, failed: DataFrame) -> DataFrame:
    """The mark columns of every row, with the attempt of each row in ``failed`` counted once.

    The note holds the time of the attempt, so a rerun over the same failures
    finds it there and leaves the row alone.
    """
    note = F.concat(F.lit("retry_pending_after_merge_failure:"), F.date_format("attempted_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    new = failed.select("dlq_id", F.struct(F.col("reason").alias("reason"), note.alias("note")).alias("new"))
    hit = F.col("new").isNotNull() & ~F.col("fix_applied").eqNullSafe(F.col("new.note"))
    return dlq.join(new, "dlq_id", "left").select(
        "dlq_id", "reprocessed", "reprocessed_timestamp",
        F.when(hit, F.coalesce("retry_count", F.lit(0).cast("bigint")) + 1).otherwise(F.col("retry_count")).alias("retry_count"),
        F.when(hit, F.lit("RETRY_PENDING")).otherwise(F.col("decision")).alias("decision"),
        F.when(hit, F.col("new.note")).otherwise(F.col("fix_applied")).alias("fix_applied"),
        F.when(hit, F.col("new.reason")).otherwise(F.col("discard_reason")).alias("discard_reason"),
    )


def keep_stored(dlq: DataFrame) -> DataFrame:
    """Put the stored marks aside, before triage adds columns of the same names."""
    return dlq.withColumn("stored", F.struct(*(c for c in MARK_COLUMNS if c != "dlq_id")))


def mark_in_place(dlq: DataFrame, hit: Column, decision: Column, fix: Column, reason: Column, retry_after: Column, policy: Policy) -> DataFrame:
    """Final marks for outcomes computed on the same rows (no join); other rows get back what ``keep_stored`` put aside."""
    new = {
        "reprocessed": F.lit(True), "reprocessed_timestamp": ts_lit(policy.as_of_utc), "retry_count": retry_after,
        "decision": decision, "fix_applied": fix, "discard_reason": reason,
    }
    hit = F.coalesce(hit, F.lit(False))
    return dlq.select("dlq_id", *(F.when(hit, v).otherwise(F.col("stored")[c]).alias(c) for c, v in new.items()))
