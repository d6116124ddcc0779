"""Triage night after night over a growing dead-letter table, each dead letter handled once.

A night decides first and writes its decisions down, then fills the sinks from
them, and marks the dead letters last. What it finds in the store is not done
again, so a night that stopped can be started again, and a finished one
changes nothing if it runs twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salvage.functions.text import norm_type
from salvage.operators import cdc, marks, recover, sinks, triage
from salvage.policy import CDC_TYPES, Policy
from salvage.session import materialize
from salvage.sources.store import RunStore

#: What a night fills, by the route whose dead letters go there.
SINKS = {"manual": "quarantine", "cdc": "pending", "requeue": "outbox"}


def first_deliveries(known: DataFrame, arrived: DataFrame) -> DataFrame:
    """``known`` dead letters and those of ``arrived`` with a new id: a second delivery never changes a row."""
    return known.unionByName(arrived.join(known.select("dlq_id"), "dlq_id", "left_anti"))


def triage_night(store: RunStore, dead_letters: DataFrame, policy: Policy) -> None:
    """Triage all open ``dead_letters`` (one row per id) and send them to review, parking or the input topic.

    Rows bound for repair stay open. The night's name is its ``as_of``.
    """
    run = policy.as_of_utc.isoformat()
    if not store.has(run, "decisions"):
        marked = store.read("marks")
        still_open = triage.eligible_rows(dead_letters, policy)
        if marked is not None:
            still_open = still_open.join(marked.where("finished").select("dlq_id"), "dlq_id", "left_anti")
        # Only parked rows note why their message could not be read.
        text = recover.recover_text(F.col("original_message"), policy)
        parked = norm_type(F.col("error_type")).isin(*CDC_TYPES)
        read = materialize(still_open.withColumn("unread", F.when(parked, text["parse_error"])))
        found = triage.triage(read, policy, parse_error=F.col("unread"))
        routed = found.where(F.col("route").isin(*SINKS))
        store.append(run, "decisions", routed.select("dlq_id", "route", "decision", "reason", "rule", "retry_count_after"), ["dlq_id"])

    decided = store.read("decisions", run)
    rows = dead_letters.drop("decision", "reason").join(decided.drop("run"), "dlq_id")
    route = lambda name: rows.where(F.col("route") == name)
    store.append(run, "quarantine", sinks.quarantine_rows(route("manual"), F.col("reason"), policy), ["dlq_id"])
    if not store.has(run, "pending"):
        read = materialize(route("cdc").withColumn("recovered", recover.recover_text(F.col("original_message"), policy)))
        waiting = cdc.incoming_rows(cdc.cdc_extract(materialize(cdc.parked_payloads(read)), policy), policy)
        store.append(run, "pending", waiting.withColumn("dlq_id", F.col("source_dlq_row_id")), ["pending_key"])
    # A message may be sent again after another failure, which its retry count tells.
    store.append(run, "outbox", sinks.requeue_outbox(route("requeue"), policy), ["dlq_id", "retry_count"])
    retries = F.when(F.col("route") == "requeue", F.col("retry_count_after")).otherwise(F.col("retry_count"))
    store.append(run, "marks", marks.stored_marks(rows, F.col("decision"), F.col("reason"), retries, F.lit(True), policy))


def after_nights(store: RunStore, dead_letters: DataFrame) -> DataFrame:
    """Every dead letter as one night or more left it, with the number of the ``night`` that marked it (null if none did)."""
    nights = sorted({s["run"] for s in store.steps() if s["table_name"] == "marks"})
    number = F.coalesce(*(F.when(F.col("run") == run, F.lit(i)) for i, run in enumerate(nights, 1)), F.lit(None).cast("int"))
    found = store.read("marks").where("finished")
    kept = lambda new, old: F.when(F.col("finished"), F.col(new)).otherwise(F.col(old)).alias(old)
    return dead_letters.join(found, "dlq_id", "left").select(
        "dlq_id", number.alias("night"), kept("finished", "reprocessed"), kept("marked_at", "reprocessed_timestamp"),
        kept("retries", "retry_count"), kept("mark", "decision"), kept("mark_reason", "discard_reason"))
