"""The recovery run as one Spark plan.

Every eligible dead letter gets exactly one outcome: triage sends it to
manual review, change-event parking or the input topic, or to repair; a
repaired payload that passes the manual gate and validation is merged into
its destination. The outcome rows drive the dead-letter marks, the run
counters, the fix audit and the new content of each destination table.

A dry run, a preview and a real run share the plan: it changes no table, and
destinations are merged only when their new content is asked for.
``write_results`` and ``finish_run`` are the only writers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salvage.functions.payload import PAYLOAD
from salvage.functions.text import norm_type
from salvage.operators import marks, metrics, recover, sinks, targets, triage
from salvage.operators import repair as R
from salvage.operators import upsert as U
from salvage.operators import validate as V
from salvage.operators import cdc
from salvage.policy import CDC_TYPES, Policy
from salvage.session import materialize

# Fix notes that stop a repaired row from being written: it goes to manual review instead.
BLOCKING_NOTE = "manual_intervention_required_"

OUTCOME_COLUMNS = (
    "dlq_id", "decision", "fix_applied", "discard_reason", "target_table", "manual", "terminal",
    "retry_count_after", "merge_failed", "failed",
)


@dataclass
class Run:
    """What one recovery run decides, before anything is written."""

    outcomes: DataFrame
    audit: DataFrame
    accepted: DataFrame
    merge: Callable[[], dict[str, DataFrame]]
    pending: DataFrame | None = None

    @cached_property
    def targets(self) -> dict[str, DataFrame]:
        """The new content of each destination, by short name."""
        return self.merge()

    @cached_property
    def counters(self) -> DataFrame:
        return metrics.run_counters(self.outcomes)


def _c(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def _outcome(df: DataFrame, decision, fix, reason, target, manual, retry_after=None) -> DataFrame:
    """Outcome rows in one layout; plain values become literals."""
    return df.select(
        "dlq_id",
        _c(decision).cast("string").alias("decision"),
        _c(fix).cast("string").alias("fix_applied"),
        _c(reason).cast("string").alias("discard_reason"),
        _c(target).cast("string").alias("target_table"),
        _c(manual).cast("boolean").alias("manual"),
        F.lit(True).alias("terminal"),
        (retry_after if retry_after is not None else F.coalesce(F.col("retry_count"), F.lit(0).cast("bigint"))).alias("retry_count_after"),
        F.lit(False).alias("merge_failed"),
        F.lit(False).alias("failed"),
    )


def split_direct(rows: DataFrame, reg: dict[str, targets.Target]) -> tuple[DataFrame, DataFrame]:
    """Rows that only met an outage, fit their destination as they are and have a key, and the rest, which need repair."""
    shaped = R.project_to_schema(rows.withColumn("whole_payload", F.col(PAYLOAD)), reg)
    errors = R.per_target(reg, lambda t: V.per_key(t, [V.type_errors_of, V.shape_errors_of]), R.none())
    outage = triage.is_operational_insert_error(F.col("error_type"), F.col("error_message"))
    as_sent = F.size("recovered.notes") == 0
    checked = materialize(shaped.withColumn("fits", F.coalesce(outage & as_sent & (F.size(errors) == 0) & U.has_key(reg), F.lit(False))))
    rest = checked.where(~F.col("fits")).withColumn(PAYLOAD, F.col("whole_payload"))
    return checked.where("fits").drop("fits", "whole_payload"), rest.drop("fits", "whole_payload")


def split_items(repaired: DataFrame, reg: dict[str, targets.Target]) -> DataFrame:
    """Repaired rows with the payloads they are split into (``children``).

    Notes are in the order of the work on the payload, those on reading the message last.
    """
    return R.fan_out(repaired, reg).withColumn("notes", F.concat("notes", "recovered.notes"))


def settle_failures(written: DataFrame, failures: DataFrame, dlq: DataFrame, policy: Policy) -> DataFrame:
    """Outcomes of written rows, with those that the destination rejected settled by the retry policy.

    A payload that is rejected although it was repaired is discarded.
    """
    answer = marks.retry_policy(failures, dlq, policy).select(
        F.col("dlq_id").alias("failed_id"), F.col("kind"), F.col("decision").alias("next"), F.col("reason"), F.col("retry_count_after").alias("retries"), F.col("failed").alias("unknown"), "error")
    rejected = F.col("kind").isNotNull()
    decision = F.when(rejected, F.coalesce("next", F.lit("DISCARD"))).otherwise(F.col("decision"))
    reason = F.coalesce("reason", F.concat(F.lit("payload_rejected_by_destination:"), F.substring(F.coalesce("error", F.lit("")), 1, 200)))
    new = {
        "decision": decision, "discard_reason": F.when(rejected, reason).otherwise(F.col("discard_reason")),
        "manual": F.col("manual") | (rejected & F.coalesce(F.col("next") == "DISCARD", F.lit(False))), "terminal": decision != "RETRY_PENDING",
        "retry_count_after": F.coalesce("retries", "retry_count_after"), "merge_failed": rejected, "failed": F.coalesce("unknown", F.lit(False)),
    }
    joined = written.join(answer, F.col("dlq_id") == F.col("failed_id"), "left")
    return joined.select(*(new.get(c, F.col(c)).alias(c) for c in OUTCOME_COLUMNS))


def plan_run(spark: SparkSession, dlq: DataFrame, fields: DataFrame, rules: DataFrame | None,
             contents: dict[str, DataFrame], policy: Policy, eligible: DataFrame | None = None,
             pending_store: DataFrame | None = None, write_failures: DataFrame | None = None) -> Run:
    """Plan one run over ``dlq`` (deduplicated envelope rows).

    ``contents`` maps a destination's short name (``events``) to its current
    rows; destinations without content start empty. ``eligible`` overrides
    the rows the run handles (a bounded batch, for example).
    ``write_failures`` are the destinations' answers to rows they rejected.
    """
    reg = targets.load_registry(fields, rules, policy)
    rows = triage.eligible_rows(dlq, policy) if eligible is None else eligible
    # Recovery and triage are expensive per-row work, and every route reads them: compute them once and cut the lineage.
    rec = recover.with_hints(recover.with_recovered(rows, policy))
    cdc_error = F.when(norm_type(F.col("error_type")).isin(*CDC_TYPES), F.col("recovered.parse_error"))
    t = materialize(triage.triage(rec, policy, parse_error=cdc_error))

    early = t.filter(F.col("route") != "repair")
    early_out = _outcome(
        early, F.col("decision"), F.concat(F.col("rule"), F.lit("_route")), F.col("reason"), F.col("table_name"),
        F.col("route") == "manual", F.col("retry_count_after"),
    )

    bound = t.filter(F.col("route") == "repair")
    unparsed = recover.route_unparseable(bound)
    unparsed_out = _outcome(
        unparsed.join(bound.select("dlq_id", "retry_count", "table_name"), "dlq_id"),
        F.col("decision"), F.lit("deserialization_repair_failed"), F.col("reason"), F.col("table_name"), F.col("manual"),
    )

    routed = targets.route_to_targets(bound.filter(F.col("recovered.text").isNotNull()), reg, policy, F.col("attempted_table"))
    unrouted_out = _outcome(
        routed.filter(F.col("target_table").isNull()), "DISCARD", "target_not_resolved", F.col("route_reason"), F.col("table_name"), False,
    )

    direct, broken = split_direct(R.repair_context(routed.filter(F.col("target_table").isNotNull())), reg)
    direct_out = _outcome(direct, "REPLAY", "operational_error_direct_merge_attempt", None, F.col("target_table"), False)
    repaired = materialize(R.repair_chain(broken, reg, policy))
    repaired = materialize(split_items(repaired, reg))
    notes = F.array_join(F.col("notes"), ";")
    blocking = F.filter(F.col("notes"), lambda n: n.startswith(BLOCKING_NOTE))
    gated = repaired.withColumn("_manual", F.size(blocking) > 0)
    manual_out = _outcome(
        gated.filter(F.col("_manual")), "DISCARD", notes, F.array_join(F.slice(blocking, 1, 5), ";"), F.col("target_table"), True,
    )

    passing = gated.filter(~F.col("_manual"))
    kids = passing.select("*", F.posexplode("children").alias("child", "kid")).drop("children")
    kids = R.project_to_schema(kids.withColumn(PAYLOAD, F.col("kid")).drop("kid"), reg)
    kids = V.validate(kids, reg, "all")
    gate = V.validation_gate(kids.select("dlq_id", "child", "errors"))
    judged = passing.join(gate.select("dlq_id", "valid", F.col("reason").alias("_invalid")), "dlq_id")
    invalid_out = _outcome(judged.filter(~F.col("valid")), "DISCARD", notes, F.col("_invalid"), F.col("target_table"), False)
    valid = judged.filter(F.col("valid"))
    valid_out = _outcome(
        valid, F.when(F.size(F.col("notes")) > 0, F.lit("FIX_AND_REPLAY")).otherwise(F.lit("REPLAY")), notes, None,
        F.col("target_table"), False,
    )

    written_out = valid_out.unionByName(direct_out)
    if write_failures is not None:
        written_out = settle_failures(written_out, write_failures, dlq, policy)
    outcomes = early_out
    for part in (unparsed_out, unrouted_out, manual_out, invalid_out, written_out):
        outcomes = outcomes.unionByName(part)
    outcomes = materialize(outcomes)

    columns = ["dlq_id", "target_table", "failed_timestamp", PAYLOAD]
    accepted = kids.select(columns).unionByName(direct.select(columns)).join(
        outcomes.where(F.col("decision").isin("REPLAY", "FIX_AND_REPLAY")).select("dlq_id"), "dlq_id", "left_semi")

    def merge() -> dict[str, DataFrame]:
        latest = materialize(U.latest_per_key(accepted, reg))
        found = {}
        for name, target in reg.items():
            short = name.rsplit(".", 1)[-1]
            current = contents[short] if short in contents else U.empty_content(spark, target)
            found[short] = U.upsert_patch(current, latest.filter(F.col("target_table") == name), target)
        return found

    audit = passing.select(
        F.col("original_message").alias("raw_original_message"),
        F.col("recovered.text").alias("original_message"),
        F.to_json(F.col(PAYLOAD)).alias("fixed_message"),
        notes.alias("fixes_applied"),
        "error_type", "error_message",
        F.lit("PENDING_REPLAY").alias("decision"),
        F.lit(None).cast("string").alias("discard_reason"),
    )
    pending = None
    if pending_store is not None:
        parked = cdc.parked_payloads(t.filter(F.col("route") == "cdc"))
        incoming = cdc.incoming_rows(cdc.cdc_extract(parked, policy), policy)
        pending = cdc.cdc_pending_upsert(pending_store, incoming, policy)
    return Run(outcomes=outcomes, audit=audit, accepted=accepted, merge=merge, pending=pending)


def mark(dlq: DataFrame, run: Run, policy: Policy) -> DataFrame:
    """The dead-letter table after the run: every outcome row marked, the rest unchanged."""
    return marks.apply_marks(dlq, run.outcomes, policy)


def quarantine(run: Run, dlq: DataFrame, policy: Policy) -> DataFrame:
    """Quarantine rows of the run's discards that need a person."""
    manual = run.outcomes.filter(F.col("manual")).select("dlq_id", F.col("discard_reason").alias("why"), F.col("target_table").alias("destination"))
    return sinks.quarantine_rows(dlq.join(manual, "dlq_id"), F.col("why"), policy, target=F.col("destination"))


def write_results(run: Run, out: str) -> None:
    """Write what a run decided and the destinations' new content below ``out``, in that order.

    ``out`` must be a new folder: nothing is appended or overwritten, and the
    tables the run read stay as they are until readers switch to it.
    """
    run.outcomes.write.parquet(f"{out}/outcomes")
    for short, content in run.targets.items():
        content.write.parquet(f"{out}/targets/{short}")


def finish_run(spark: SparkSession, dlq: DataFrame, out: str, policy: Policy) -> DataFrame:
    """The dead-letter marks of a run whose results are below ``out``, also after it stopped there.

    Marks follow from the decisions as written, so a restart repairs nothing
    again and ends as an uninterrupted run would.
    """
    return marks.apply_marks(dlq, spark.read.parquet(f"{out}/outcomes"), policy)
