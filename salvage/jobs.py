"""Ready-to-run jobs: each reads the recovery tables under a folder and returns a DataFrame.

Every function takes ``(spark, root)`` where ``root`` holds one Parquet file
per table (``dead_letters.parquet``, ``target_fields.parquet``, ...). They use
``DEPLOYMENT``, the policy of the ingest these tables come from; build your
own ``Policy`` and call the operators directly for another deployment.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salvage.functions import json as J
from salvage.functions import numbers as N
from salvage.functions import temporal as TM
from salvage.functions.payload import PAYLOAD
from salvage.functions.text import norm_type, ts_lit
from salvage.operators import cdc, changes, marks, metrics, recover, sinks, targets, triage, verify
from salvage.operators import repair as R
from salvage.operators import upsert as U
from salvage.operators import validate as V
from salvage.plans import drain as DR
from salvage.plans import nightly, outage
from salvage.plans import replay as RP
from salvage.policy import CDC_TYPES, TRANSPORT_TYPES, Policy
from salvage.session import ensure_checkpoint_dir, materialize, scratch_path, store_path, use_utc
from salvage.sources.store import RunStore
from salvage.sources.tables import dead_letters, read_table, stream_path
from salvage.sources.tables import scan_dead_letters as scan_envelope
from salvage.streaming import counter_stream, triage_stream

# Policy of the deployment: project, default dataset and table, merge keys, retry topic, run time.
DEPLOYMENT = Policy(
    as_of=datetime(2024, 4, 1, tzinfo=timezone.utc),
    project="acme-ops",
    dataset="stream_ingest",
    default_table="events",
    retry_topic="ingest-retry",
    merge_keys=(("events", "event_id"), ("typed", "event_id"), ("orders_v2", "order_id"), ("sessions", "session_id")),
    dlq_table="acme-ops.stream_ingest.ingest_dead_letters",
)


def _dlq(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return dead_letters(spark, root)


def _eligible(spark: SparkSession, root: str) -> DataFrame:
    # Copies of a row are identical, so eligibility can be decided before the
    # copies are collapsed: the filter then reaches the Parquet scan.
    use_utc(spark)
    return scan_envelope(triage.eligible_rows(read_table(spark, root, "dead_letters"), DEPLOYMENT))


# ---- scan, eligibility, batch ---------------------------------------------------------------

def scan_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    return _dlq(spark, root)


def eligible_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    return _eligible(spark, root).select("dlq_id", "error_type", "table_name", "retry_count", "failed_timestamp")


def oldest_first_batch(spark: SparkSession, root: str) -> DataFrame:
    return triage.oldest_first_batch(_eligible(spark, root), DEPLOYMENT).select("dlq_id", "failed_timestamp", "position")


# ---- triage ------------------------------------------------------------------------------------

def _rule(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return triage.rule_matches(_eligible(spark, root), name, DEPLOYMENT)

    job.__name__ = f"triage_{name}"
    job.__doc__ = f"Rows the {name.replace('_', ' ')} triage rule matches on its own, with its reason."
    return job


triage_poison_type = _rule("poison_type")
triage_max_retry = _rule("max_retry")
triage_retry_loop = _rule("retry_loop")
triage_publish_failed = _rule("publish_failed")
triage_observability = _rule("observability")
triage_partition_decorator = _rule("partition_decorator")
triage_business_rule = _rule("business_rule")
triage_requeue = _rule("requeue")


def _recovered_error(df: DataFrame) -> DataFrame:
    """Recovery of the message, computed only for change-event rows (their reason notes a parse error)."""
    cdc_rows = norm_type(F.col("error_type")).isin(*CDC_TYPES)
    rec = recover.recover_text(F.col("original_message"), DEPLOYMENT)
    return df.withColumn("_cdc_error", F.when(cdc_rows, rec["parse_error"]))


def _triaged(spark: SparkSession, root: str) -> DataFrame:
    df = _recovered_error(_eligible(spark, root))
    return triage.triage(df, DEPLOYMENT, parse_error=F.col("_cdc_error"))


def triage_cdc(spark: SparkSession, root: str) -> DataFrame:
    df = _recovered_error(_eligible(spark, root))
    cond, reason = triage.rule_cdc(DEPLOYMENT, F.col("_cdc_error"))
    return df.filter(cond).select("dlq_id", reason.alias("reason"))


def triage_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    return _triaged(spark, root).select("dlq_id", "route", "decision", "reason", "retry_count_after")


# ---- routing and hints -------------------------------------------------------------------------

def resolve_target_names(spark: SparkSession, root: str) -> DataFrame:
    q, reason = targets.qualify(F.col("table_name"), DEPLOYMENT)
    return _dlq(spark, root).select("dlq_id", q.alias("target_table"), reason.alias("reason"))


def extract_error_hints(spark: SparkSession, root: str) -> DataFrame:
    return recover.with_hints(_dlq(spark, root)).select(
        "dlq_id", "missing_fields", "partition_column", "attempted_table", "key_hint", "bad_value"
    )


# ---- parsing and recovery ------------------------------------------------------------------

def parse_payloads(spark: SparkSession, root: str) -> DataFrame:
    raw = F.col("original_message")
    v = J.strict_json(raw)
    err = J.parse_error(raw, v)
    return _dlq(spark, root).select("dlq_id", F.when(err.isNull(), raw).alias("payload"), err.alias("parse_error"))


def _objects(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters whose message is one JSON object, with the ordered payload map."""
    raw = F.col("original_message")
    return _dlq(spark, root).filter(recover.object_ok(raw)).select("*", J.object_map(raw).alias("payload"))


def _string_fields(spark: SparkSession, root: str) -> DataFrame:
    """One row per object payload and top-level key holding a JSON string."""
    df = _objects(spark, root).select("dlq_id", F.explode(F.map_entries(F.col("payload"))).alias("e"))
    return df.filter(J.kind(F.col("e.value")) == "string").select(
        "dlq_id", F.col("e.key").alias("field"), F.col("e.value").cast("string").alias("raw")
    )


def _cleaner(fn, name, tokenized=False):
    def job(spark: SparkSession, root: str) -> DataFrame:
        df = _string_fields(spark, root)
        if tokenized:
            df = df.withColumn("_tok", N.number_token(F.col("raw")))
            return df.withColumn("value", fn(F.col("raw"), F.col("_tok"))).drop("_tok")
        return df.withColumn("value", fn(F.col("raw")))

    job.__name__ = name
    job.__doc__ = f"{name}: every top-level string of every object payload, cleaned."
    return job


clean_integers = _cleaner(N.clean_integer, "clean_integers")
clean_floats = _cleaner(N.clean_float, "clean_floats", tokenized=True)
clean_decimals = _cleaner(N.clean_decimal, "clean_decimals", tokenized=True)
clean_big_decimals = _cleaner(N.clean_big_decimal, "clean_big_decimals", tokenized=True)
clean_spelled_numbers = _cleaner(N.spelled_number, "clean_spelled_numbers")
clean_booleans = _cleaner(N.clean_boolean, "clean_booleans")
clean_timestamps = _cleaner(TM.clean_timestamp, "clean_timestamps")
clean_dates = _cleaner(TM.clean_date, "clean_dates")
clean_datetimes = _cleaner(TM.clean_datetime, "clean_datetimes")
clean_times = _cleaner(TM.clean_time, "clean_times")


def flag_ambiguous_times(spark: SparkSession, root: str) -> DataFrame:
    return _string_fields(spark, root).withColumn("ambiguous", TM.ambiguous_time(F.col("raw")))


def profile_nesting_depth(spark: SparkSession, root: str) -> DataFrame:
    raw = F.col("original_message")
    return _dlq(spark, root).filter(recover.object_ok(raw)).select("dlq_id", J.nesting_depth_of_text(raw).alias("depth"))


def fingerprint_payloads(spark: SparkSession, root: str) -> DataFrame:
    raw = F.col("original_message")
    return _dlq(spark, root).filter(recover.object_ok(raw)).select("dlq_id", J.fingerprint(raw).alias("fingerprint"))


def recover_control_chars(spark: SparkSession, root: str) -> DataFrame:
    raw = F.col("original_message")
    san = F.regexp_replace(raw, r"[\x00-\x1f]", "")
    v = J.strict_json(raw)
    cond = raw.isNotNull() & v.isNull() & raw.rlike(r"[\x00-\x1f]") & recover.object_ok(san)
    return _dlq(spark, root).filter(cond).select(
        "dlq_id", F.to_json(J.strict_json(san)).alias("payload"),
        F.lit("deserialization_repair_sanitized_json_control_chars").alias("note"),
    )


def wrap_non_objects(spark: SparkSession, root: str) -> DataFrame:
    raw = F.col("original_message")
    v = J.strict_json(raw)
    k = J.kind(v)
    blank = raw.isNull() | (F.regexp_replace(raw, r"^\s+|\s+$", "") == "")
    payload = (
        F.when(blank, F.lit('{"_empty_payload":true}'))
        .when(k == "array", F.to_json(F.create_map(F.lit("_array_payload"), v)))
        .when(k.isin("string", "number", "boolean"), F.to_json(F.create_map(F.lit("_scalar_payload"), v)))
    )
    note = (
        F.when(blank, F.lit("deserialization_repair_wrapped_empty_payload"))
        .when(k == "array", F.lit("deserialization_repair_wrapped_array_payload"))
        .otherwise(F.lit("deserialization_repair_wrapped_scalar_payload"))
    )
    return _dlq(spark, root).filter(payload.isNotNull()).select("dlq_id", payload.alias("payload"), note.alias("note"))


def recover_broken_json(spark: SparkSession, root: str) -> DataFrame:
    raw = F.col("original_message")
    rep = recover.repair_broken_json(raw)
    df = _dlq(spark, root).filter(raw.isNotNull() & ~recover.object_ok(raw)).select("dlq_id", rep.alias("r"))
    return df.filter(F.col("r").isNotNull()).select(
        "dlq_id", F.to_json(J.strict_json(F.col("r.text"))).alias("payload"), F.col("r.note").alias("note")
    )


def recover_base64(spark: SparkSession, root: str) -> DataFrame:
    c = recover.base64_candidates(F.col("original_message"))
    first = F.try_element_at(c, F.lit(1))
    # Written once: a filter on the decoded value would be moved below it and decode every message again.
    found = materialize(_dlq(spark, root).select("dlq_id", first.alias("b")))
    return found.filter(F.col("b").isNotNull()).select("dlq_id", F.col("b.bytes").alias("bytes"), F.col("b.path").alias("path"))


def recover_compressed(spark: SparkSession, root: str) -> DataFrame:
    return _decompressed(recover_base64(spark, root))


def _decompressed(decoded: DataFrame) -> DataFrame:
    """The rows whose decoded bytes are compressed, with the bytes that were packed."""
    df = decoded.select("dlq_id", recover.decompress(F.col("bytes")).alias("d"))
    return df.filter(F.col("d.bytes").isNotNull()).select("dlq_id", F.col("d.bytes").alias("bytes"), F.col("d.path").alias("path"))


def recover_charset(spark: SparkSession, root: str) -> DataFrame:
    decoded = recover_base64(spark, root)
    b = decoded.select("dlq_id", F.lit("base64").alias("stage"), "bytes")
    d = _decompressed(decoded).select("dlq_id", F.lit("decompressed").alias("stage"), "bytes")
    return b.unionByName(d).select(
        "dlq_id", "stage", recover.utf8_text(F.col("bytes")).alias("text"), F.is_valid_utf8(F.col("bytes")).alias("valid_utf8")
    )


def _with_recovery(df: DataFrame) -> DataFrame:
    return recover.with_recovered(df, DEPLOYMENT)


def recover_payloads(spark: SparkSession, root: str) -> DataFrame:
    df = _dlq(spark, root).filter(~norm_type(F.col("error_type")).isin(*TRANSPORT_TYPES))
    df = df.withColumn("recovered", recover.recover_text(F.col("original_message"), DEPLOYMENT))
    return df.select(
        "dlq_id", F.when(F.col("recovered.text").isNotNull(), F.to_json(J.object_map(F.col("recovered.text")))).alias("payload"),
        F.col("recovered.parse_error").alias("parse_error"), F.col("recovered.notes").alias("notes"),
    )


def recover_transport(spark: SparkSession, root: str) -> DataFrame:
    df = _dlq(spark, root).filter(norm_type(F.col("error_type")).isin(*TRANSPORT_TYPES))
    df = _with_recovery(df)
    return df.select(
        "dlq_id", F.to_json(F.col("payload")).alias("payload"),
        F.col("recovered.parse_error").alias("parse_error"), F.col("recovered.notes").alias("notes"),
    )


def _recovered(spark: SparkSession, root: str) -> DataFrame:
    """Eligible rows with their recovered payload, hints and triage route (all computed once)."""
    rec = recover.with_hints(_with_recovery(_eligible(spark, root)))
    cdc_error = F.when(norm_type(F.col("error_type")).isin(*CDC_TYPES), F.col("recovered.parse_error"))
    return materialize(triage.triage(rec, DEPLOYMENT, parse_error=cdc_error))


def _repair_bound(spark: SparkSession, root: str) -> DataFrame:
    """Eligible rows that triage sends to repair, with their recovered payloads and hints."""
    return _recovered(spark, root).filter(F.col("route") == "repair")


def route_unparseable(spark: SparkSession, root: str) -> DataFrame:
    return recover.route_unparseable(_repair_bound(spark, root))


def _registry(spark: SparkSession, root: str) -> dict:
    return targets.load_registry(read_table(spark, root, "target_fields"), read_table(spark, root, "field_rules"), DEPLOYMENT)


def _routed(spark: SparkSession, root: str) -> DataFrame:
    reg = _registry(spark, root)
    df = _repair_bound(spark, root).filter(F.col("recovered.text").isNotNull())
    return targets.route_to_targets(df, reg, DEPLOYMENT, F.col("attempted_table"))


def route_to_targets(spark: SparkSession, root: str) -> DataFrame:
    return _routed(spark, root).select("dlq_id", "target_table", F.col("route_reason").alias("reason"))


# ---- sinks -----------------------------------------------------------------------------------

def _store(spark: SparkSession, name: str) -> RunStore:
    """The tables that a job keeps between runs, if ``spark.salvage.store`` names a folder for them."""
    return RunStore(spark, store_path(spark, name))


def _appended(spark: SparkSession, rows: DataFrame, sink: str, step: str, keys: tuple[str, ...] = ("dlq_id",)) -> DataFrame:
    """Append rows to a sink table, each key once however often the job runs, and return what the table holds."""
    store = _store(spark, "sinks")
    store.append(f"{DEPLOYMENT.as_of_utc.isoformat()} {step}", sink, rows, keys)
    return store.read(sink).drop("run")


def quarantine_triaged(spark: SparkSession, root: str) -> DataFrame:
    t = _triaged(spark, root).filter(F.col("route") == "manual")
    return _appended(spark, sinks.quarantine_rows(t, F.col("reason"), DEPLOYMENT), "quarantine", "triage")


def archive_discards(spark: SparkSession, root: str) -> DataFrame:
    return _appended(spark, sinks.archive_discards(_dlq(spark, root), DEPLOYMENT), "quarantine", "discards")


def requeue_outbox(spark: SparkSession, root: str) -> DataFrame:
    rows = sinks.requeue_outbox(_triaged(spark, root).filter(F.col("route") == "requeue"), DEPLOYMENT)
    return _appended(spark, rows, "outbox", "triage", ("dlq_id", "retry_count")).drop("retry_count")


def manual_gate(spark: SparkSession, root: str) -> DataFrame:
    return sinks.manual_gate(read_table(spark, root, "fix_audit")).select("original_message", "fixes_applied", "manual", "reason")


def fix_audit_evolve(spark: SparkSession, root: str) -> DataFrame:
    return sinks.evolve_audit(read_table(spark, root, "fix_audit"))


# ---- marks and write failures -----------------------------------------------------------------

def classify_write_errors(spark: SparkSession, root: str) -> DataFrame:
    return marks.classify_write_errors(read_table(spark, root, "write_failures")).select("dlq_id", "target_table", "error", "attempted_at", "kind")


def retry_policy(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return marks.retry_policy(read_table(spark, root, "write_failures"), _dlq(spark, root), DEPLOYMENT).select(
        "dlq_id", "kind", "decision", "reason", "retry_count_after", "failed"
    )


def mark_retry_pending(spark: SparkSession, root: str) -> DataFrame:
    """Count the failed attempt of rows to be retried; they stay as eligible as they were."""
    dlq = _dlq(spark, root)
    failed = marks.retry_policy(read_table(spark, root, "write_failures"), dlq, DEPLOYMENT)
    return marks.mark_retry_pending(dlq, failed.where("decision = 'RETRY_PENDING'"))


def mark_terminal(spark: SparkSession, root: str) -> DataFrame:
    """Finish the rows that triage sends to review or parks."""
    found = triage.triage(marks.keep_stored(_recovered_error(_dlq(spark, root))), DEPLOYMENT, parse_error=F.col("_cdc_error"))
    hit = triage.is_eligible(DEPLOYMENT) & F.col("route").isin("manual", "cdc")
    return marks.mark_in_place(found, hit, F.col("decision"), F.concat(F.col("rule"), F.lit("_route")), F.col("reason"), F.col("retry_count"), DEPLOYMENT)


def mark_requeued(spark: SparkSession, root: str) -> DataFrame:
    """Finish the rows that went back to the input topic, and count the attempt."""
    found = triage.triage(marks.keep_stored(_dlq(spark, root)), DEPLOYMENT)
    hit = triage.is_eligible(DEPLOYMENT) & (F.col("route") == "requeue")
    return marks.mark_in_place(
        found, hit, F.lit("REQUEUED_TO_INPUT_TOPIC"), F.lit("requeue_by_error_type_to_input_topic"), F.col("reason"),
        triage.next_retry_count(), DEPLOYMENT,
    )


# ---- metrics -----------------------------------------------------------------------------------

def counter_timeline(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return metrics.counter_timeline(read_table(spark, root, "run_metrics"), 180)


def manual_volume_breaches(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return metrics.manual_volume_breaches(read_table(spark, root, "run_metrics"), 100, 300, 0)


def run_failure_breaches(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return metrics.run_failure_breaches(read_table(spark, root, "run_metrics"))


def dead_letter_backlog(spark: SparkSession, root: str) -> DataFrame:
    q, _ = targets.qualify(F.col("table_name"), DEPLOYMENT)
    return metrics.dead_letter_backlog(_eligible(spark, root).withColumn("target_table", q))


def approx_backlog_profile(spark: SparkSession, root: str) -> DataFrame:
    raw = F.col("original_message")
    ok = recover.object_ok(raw)
    v = J.strict_json(raw)
    ev = F.try_variant_get(v, "$.event_id", "variant")
    us = F.try_variant_get(v, "$.user_id", "variant")
    df = _dlq(spark, root).select(
        "pipeline_job_id", "error_type", "failed_timestamp",
        F.when(ok, J.variant_text(ev)).alias("event_text"),
        F.when(ok & ~F.is_variant_null(us), F.to_json(us)).alias("user_text"),
    )
    return metrics.approx_backlog_profile(df, DEPLOYMENT)


def cdc_pending_aging(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return metrics.cdc_pending_aging(read_table(spark, root, "cdc_pending"), DEPLOYMENT)


def cdc_pending_store(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return cdc.with_created_day(read_table(spark, root, "cdc_pending"))


def duplicate_payload_members(spark: SparkSession, root: str) -> DataFrame:
    """One row for each dead letter whose payload failed more than once for its destination.

    Only the groups' smallest ids are gathered and joined back, so a looping
    producer's group is never held in one row.
    """
    q, _ = targets.qualify(F.col("table_name"), DEPLOYMENT)
    raw = F.col("original_message")
    # Both sides of the join need the fingerprints, which cost far more than the few bytes that are kept of each row.
    members = materialize(_eligible(spark, root).filter(recover.object_ok(raw)).select("dlq_id", q.alias("target_table"), J.fingerprint(raw).alias("fingerprint")))
    groups = members.groupBy("target_table", "fingerprint").agg(F.min("dlq_id").alias("first_dlq_id"), F.max("dlq_id").alias("last")).where("first_dlq_id <> last")
    same = (F.col("m.fingerprint") == F.col("g.fingerprint")) & F.col("m.target_table").eqNullSafe(F.col("g.target_table"))
    return members.alias("m").join(groups.alias("g"), same).select("m.target_table", "m.fingerprint", "m.dlq_id", "g.first_dlq_id")


def duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    q, _ = targets.qualify(F.col("table_name"), DEPLOYMENT)
    raw = F.col("original_message")
    df = _eligible(spark, root).filter(recover.object_ok(raw)).select(
        "dlq_id", "failed_timestamp", "pipeline_job_id", q.alias("target_table"), J.fingerprint(raw).alias("fp")
    )
    g = df.groupBy("target_table", "fp").agg(
        F.min("dlq_id").alias("first_dlq_id"),
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("dlq_id")).alias("dlq_ids"),
        F.min("failed_timestamp").alias("first_failed"),
        F.max("failed_timestamp").alias("last_failed"),
        F.sort_array(F.collect_set("pipeline_job_id")).alias("jobs"),
    )
    return g.filter(F.col("copies") >= 2).drop("fp")


# ---- repair stages -----------------------------------------------------------------------------


repair_context = R.repair_context


def repair_input(spark: SparkSession, root: str):
    """Rows routed to an existing target with their recovered payload, and the registry."""
    reg = _registry(spark, root)
    df = targets.route_to_targets(
        _repair_bound(spark, root).filter(F.col("recovered.text").isNotNull()), reg, DEPLOYMENT, F.col("attempted_table")
    ).filter(F.col("target_table").isNotNull())
    return repair_context(df), reg


def _out(df: DataFrame) -> DataFrame:
    return df.select("dlq_id", F.to_json(F.col(PAYLOAD)).alias("payload"), "notes")


def _stage(apply, name):
    def job(spark: SparkSession, root: str) -> DataFrame:
        df, reg = repair_input(spark, root)
        return _out(apply(df, reg))

    job.__name__ = name
    job.__doc__ = f"{name}: the stage applied alone to each routed payload."
    return job


sanitize_text = _stage(lambda df, reg: R.sanitize_text(df), "sanitize_text")
flag_overdeep_payload = _stage(lambda df, reg: R.flag_overdeep_payload(df, DEPLOYMENT), "flag_overdeep_payload")
clean_event_id = _stage(lambda df, reg: R.clean_event_id(df, reg, DEPLOYMENT), "clean_event_id")
fill_reported_missing = _stage(lambda df, reg: R.fill_reported_missing(df, reg, DEPLOYMENT), "fill_reported_missing")
flag_unknown_fields = _stage(lambda df, reg: R.flag_unknown_fields(df, reg), "flag_unknown_fields")
fill_required = _stage(lambda df, reg: R.fill_required(df, reg, DEPLOYMENT), "fill_required")
coerce_on_type_error = _stage(lambda df, reg: R.coerce_on_type_error(df, reg), "coerce_on_type_error")
fix_reported_array = _stage(lambda df, reg: R.fix_reported_array(df, reg), "fix_reported_array")
fix_reported_non_record = _stage(lambda df, reg: R.fix_reported_non_record(df, reg), "fix_reported_non_record")
fix_reported_bad_value = _stage(lambda df, reg: R.fix_reported_bad_value(df, reg), "fix_reported_bad_value")
slim_oversize_rows = _stage(lambda df, reg: R.slim_oversize_rows(df, reg, DEPLOYMENT), "slim_oversize_rows")
fix_overdeep_fields = _stage(lambda df, reg: R.fix_overdeep_fields(df, reg, DEPLOYMENT), "fix_overdeep_fields")
repair_partition_columns = _stage(lambda df, reg: R.repair_partition_columns(df, reg), "repair_partition_columns")
backfill_event_time = _stage(lambda df, reg: R.backfill_event_time(df, reg), "backfill_event_time")
backfill_required_timestamps = _stage(lambda df, reg: R.backfill_required_timestamps(df, reg), "backfill_required_timestamps")
normalize_repeated = _stage(lambda df, reg: R.normalize_repeated(df, reg), "normalize_repeated")
parse_record_strings = _stage(lambda df, reg: R.parse_record_strings(df, reg), "parse_record_strings")
null_incomplete_records = _stage(lambda df, reg: R.null_incomplete_records(df, reg), "null_incomplete_records")
reconcile_shapes = _stage(lambda df, reg: R.reconcile_shapes(df, reg, skip=lambda t: t.fanout_fields()), "reconcile_shapes")
coerce_scalars = _stage(lambda df, reg: R.coerce_scalars(df, reg), "coerce_scalars")
normalize_timestamps = _stage(lambda df, reg: R.normalize_timestamps(df, reg), "normalize_timestamps")
recover_merge_key = _stage(lambda df, reg: R.recover_merge_key(df, reg), "recover_merge_key")
project_to_schema = _stage(lambda df, reg: R.project_to_schema(df, reg), "project_to_schema")


def synthesize_event_id(spark: SparkSession, root: str) -> DataFrame:
    df, reg = repair_input(spark, root)
    out = R.synthesize_event_id(df, reg, DEPLOYMENT)
    return out.select("dlq_id", R.text(F.try_element_at(F.col(PAYLOAD), F.lit(DEPLOYMENT.id_field))).alias("event_id"), "notes")


def _validation(which):
    def job(spark: SparkSession, root: str) -> DataFrame:
        df, reg = repair_input(spark, root)
        return V.validate(df, reg, which).select("dlq_id", "errors")

    job.__name__ = f"validate_{which}"
    return job


validate_required = _validation("required")
validate_patterns = _validation("patterns")
validate_shapes = _validation("shapes")
validate_nested_required = _validation("nested")
validate_types = _validation("types")


def fan_out(spark: SparkSession, root: str) -> DataFrame:
    df, reg = repair_input(spark, root)
    out = R.fan_out(df, reg)
    return out.select("dlq_id", F.posexplode("children").alias("child", "kid"), "notes").select(
        "dlq_id", F.col("child").cast("int").alias("child"), F.to_json(F.col("kid")).alias("payload"), "notes"
    )


def _children(df: DataFrame, reg: dict) -> DataFrame:
    out = R.fan_out(df, reg).select("*", F.posexplode("children").alias("child", "kid")).drop("children")
    return out.withColumn(PAYLOAD, F.col("kid")).drop("kid")


def validation_gate(spark: SparkSession, root: str) -> DataFrame:
    df, reg = repair_input(spark, root)
    kids = V.validate(_children(df, reg), reg, "all")
    return V.validation_gate(kids.select("dlq_id", "child", "errors"))


def repair_payloads(spark: SparkSession, root: str) -> DataFrame:
    df, reg = repair_input(spark, root)
    return R_chain(df, reg).select("dlq_id", "target_table", F.to_json(F.col(PAYLOAD)).alias("payload"), "notes")


def R_chain(df: DataFrame, reg: dict) -> DataFrame:
    return R.repair_chain(df, reg, DEPLOYMENT)


# ---- keys, casts and upserts ---------------------------------------------------------------

def _strict_payloads(spark: SparkSession, root: str):
    """Routed rows with the message's own object (strict parse), not the recovered one."""
    reg = _registry(spark, root)
    df = targets.route_to_targets(_repair_bound(spark, root), reg, DEPLOYMENT, F.col("attempted_table"))
    raw = F.col("original_message")
    df = df.filter(F.col("target_table").isNotNull()).withColumn(
        PAYLOAD, F.when(recover.object_ok(raw), J.object_map(raw))
    )
    return df, reg


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    df, reg = _strict_payloads(spark, root)
    return U.latest_per_key(df, reg).select("target_table", "merge_key_value", "dlq_id")


def _valid_latest(spark: SparkSession, root: str, table: str, checks: tuple[str, ...]) -> tuple[DataFrame, dict]:
    df, reg = _strict_payloads(spark, root)
    latest = U.latest_per_key(df, reg).filter(F.col("target_table") == table)
    latest = R.project_to_schema(latest, reg)
    t = reg[table]
    errs = F.concat(*[{
        "required": V.required_errors(t), "patterns": V.pattern_errors(t),
        "shapes": V.per_key(t, [V.shape_errors_of]), "nested": V.per_key(t, [V.nested_errors_of]),
        "types": V.per_key(t, [V.type_errors_of]),
    }[c] for c in checks])
    return latest.filter(F.size(errs) == 0), reg


EVENTS_TABLE = f"{DEPLOYMENT.project}.{DEPLOYMENT.dataset}.events"


def cast_to_target(spark: SparkSession, root: str) -> DataFrame:
    rows, reg = _valid_latest(spark, root, EVENTS_TABLE, ("required", "types", "shapes", "nested"))
    return U.cast_rows(rows, reg[EVENTS_TABLE]).select("dlq_id", *[f.name for f in reg[EVENTS_TABLE].fields])


def upsert_batch(spark: SparkSession, root: str) -> DataFrame:
    rows, reg = _valid_latest(spark, root, EVENTS_TABLE, ("required", "patterns", "shapes", "nested", "types"))
    rows = materialize(rows.select("dlq_id", PAYLOAD))  # the merge reads them several times
    return U.upsert_batch(read_table(spark, root, "target_events"), rows, reg[EVENTS_TABLE])


def upsert_patch(spark: SparkSession, root: str) -> DataFrame:
    rows, reg = _valid_latest(spark, root, EVENTS_TABLE, ("required", "patterns", "shapes", "nested", "types"))
    rows = materialize(rows.select("dlq_id", PAYLOAD))
    return U.upsert_patch(read_table(spark, root, "target_events"), rows, reg[EVENTS_TABLE])


def _outage_rows(spark: SparkSession, root: str) -> tuple[DataFrame, dict]:
    """Rows whose insert failed for an outage, their payload as sent, and whether it ``fits`` the destination."""
    df, reg = _strict_payloads(spark, root)
    df = df.filter(triage.is_operational_insert_error(F.col("error_type"), F.col("error_message")))
    df = R.project_to_schema(df, reg)
    errs = R.per_target(reg, lambda t: V.per_key(t, [V.type_errors_of, V.shape_errors_of]), R.none())
    fits = F.coalesce(F.col(PAYLOAD).isNotNull() & (F.size(errs) == 0), F.lit(False))
    kept = ("dlq_id", "target_table", "table_name", "failed_timestamp", "retry_count", "original_message", "error_type", "error_message", PAYLOAD)
    return materialize(df.select(*kept, fits.alias("fits"))), reg


def direct_replay(spark: SparkSession, root: str) -> DataFrame:
    """Outage rows that can be written again as they are."""
    fits = F.col("fits")
    return _outage_rows(spark, root)[0].select(
        "dlq_id", "target_table", "fits",
        F.when(fits, F.lit("REPLAY")).alias("decision"),
        F.when(fits, F.lit("operational_error_direct_merge_attempt")).alias("fix_applied"),
    )


def replay_operational_failures(spark: SparkSession, root: str) -> DataFrame:
    """Write every outage row that fits to its destination, and settle each by the answer in ``write_failures``."""
    rows, reg = _outage_rows(spark, root)
    store, reports = _store(spark, "outage"), read_table(spark, root, "write_failures")
    rows = rows.withColumn("fits", F.col("fits") & U.has_key(reg))  # without a key nothing can be merged
    outcomes = outage.replay_outage(store, rows, reports, _contents(spark, root), reg, DEPLOYMENT)
    return outcomes.select("dlq_id", "target_table", "kind", "decision", "reason", "retry_count_after", "finished")


# ---- parked change events ------------------------------------------------------------------

def _parked(spark: SparkSession, root: str) -> DataFrame:
    """Eligible rows that triage parks as change events, with their payload as text and map.

    The payload is the recovered object, or the raw message under
    ``_raw_original_message`` when nothing can be recovered.
    """
    t = _triaged(spark, root).filter(F.col("route") == "cdc")
    rec = recover.recover_text(F.col("original_message"), DEPLOYMENT)
    fallback = F.to_json(F.struct(F.col("original_message").alias("_raw_original_message")), {"ignoreNullFields": "false"})
    t = t.withColumn("payload_text", F.coalesce(F.when(rec["text"].isNotNull(), F.to_json(J.object_map(rec["text"]))), fallback))
    return t.withColumn("payload", J.object_map(F.col("payload_text")))


def cdc_extract(spark: SparkSession, root: str) -> DataFrame:
    return cdc.cdc_extract(_parked(spark, root), DEPLOYMENT).select(
        "dlq_id", "merge_key_value", "event_id", "operation", "event_version", "event_timestamp", "payload_hash", "pending_key"
    )


def cdc_pending_upsert(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    incoming = cdc.incoming_rows(cdc.cdc_extract(_parked(spark, root), DEPLOYMENT), DEPLOYMENT)
    return cdc.cdc_pending_upsert(read_table(spark, root, "cdc_pending"), incoming, DEPLOYMENT)


def apply_pending_changes(spark: SparkSession, root: str) -> DataFrame:
    """The events table after all parked change events for it, in the order of their versions."""
    store, run, t = _store(spark, "changes"), DEPLOYMENT.as_of_utc.isoformat(), _registry(spark, root)[EVENTS_TABLE]
    if not store.has(run, "cdc_pending"):
        pending = materialize(cdc_pending_upsert(spark, root))
        table, _ = targets.qualify(F.col("target_table"), DEPLOYMENT)
        fit = (F.col("merge_key_value") != "") & F.col("operation").isin("INSERT", "UPDATE", "DELETE") & F.col("event_version").isNotNull() & (F.col("status") == "PENDING")
        content = read_table(spark, root, "target_events")
        effects = materialize(changes.effective(changes.parked_changes(pending.where(fit & (table == EVENTS_TABLE)), t), content, t.merge_key))
        store.replace(run, "events", changes.apply_changes(content, effects, t.merge_key))
        store.replace(run, "cdc_pending", changes.resolve(pending, effects, ts_lit(DEPLOYMENT.as_of_utc)))
    return store.read("events")


# ---- whole recovery runs ---------------------------------------------------------------------


def _contents(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Current content of the destinations that have a content table."""
    return {"events": read_table(spark, root, "target_events"), "orders_v2": read_table(spark, root, "target_orders")}


def plan_run(spark: SparkSession, root: str, contents: dict[str, DataFrame] | None = None, with_store: bool = False):
    """The recovery run over the tables under ``root``: (run, deduplicated dead letters)."""
    use_utc(spark)
    dlq = _dlq(spark, root)
    store = read_table(spark, root, "cdc_pending") if with_store else None
    run = RP.plan_run(
        spark, dlq, read_table(spark, root, "target_fields"), read_table(spark, root, "field_rules"),
        _contents(spark, root) if contents is None else contents, DEPLOYMENT, pending_store=store,
    )
    return run, dlq


def dry_run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    run, _ = plan_run(spark, root)
    return run.outcomes.select("dlq_id", "decision", "fix_applied", "discard_reason", "target_table", "manual")


def run_counters(spark: SparkSession, root: str) -> DataFrame:
    return plan_run(spark, root)[0].counters


def preview_fixes(spark: SparkSession, root: str) -> DataFrame:
    """What repair would change, as audit rows that say no payload is waiting to be written."""
    return plan_run(spark, root)[0].audit.withColumn("decision", F.lit("FIX_ONLY"))


def fix_audit_log(spark: SparkSession, root: str) -> DataFrame:
    old = sinks.evolve_audit(read_table(spark, root, "fix_audit"))
    return old.unionByName(plan_run(spark, root)[0].audit)


def replay_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    run, dlq = plan_run(spark, root, with_store=True)
    return RP.mark(dlq, run, DEPLOYMENT)


def drain_dead_letter_backlog(spark: SparkSession, root: str) -> DataFrame:
    run, dlq = plan_run(spark, root)
    numbers = DR.run_numbers(triage.eligible_rows(dlq, DEPLOYMENT), DEPLOYMENT.batch_size)
    return DR.drain_counters(run.outcomes, numbers)


def isolate_failed_writes(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    rows = _routed(spark, root).filter(F.col("target_table").isNotNull()).select("dlq_id", "target_table")
    failures = marks.retry_policy(read_table(spark, root, "write_failures"), _dlq(spark, root), DEPLOYMENT)
    j = rows.join(failures.select("dlq_id", "kind", "decision", "reason"), "dlq_id", "left")
    accepted = F.col("kind").isNull()
    return j.select(
        "dlq_id", "target_table", accepted.alias("accepted"), "kind",
        F.when(accepted, F.lit("WRITTEN")).otherwise(F.col("decision")).alias("decision"), "reason",
    )


def verify_replayed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Whether each dead letter that is marked as replayed can be found in its destination."""
    replayed = _dlq(spark, root).where(F.col("reprocessed") & F.col("decision").isin("REPLAY", "FIX_AND_REPLAY"))
    reg = targets.load_registry(read_table(spark, root, "target_fields"), None, DEPLOYMENT)
    rows = targets.route_to_targets(recover.with_hints(replayed), reg, DEPLOYMENT, F.col("attempted_table"))
    stored = _contents(spark, root)
    keys = {t.table: t.merge_key for t in reg.values() if t.table.rsplit(".", 1)[-1] in stored}
    raw = F.col("original_message")
    message = F.when(recover.object_ok(raw), J.object_map(raw))
    key = F.coalesce(*(F.when(F.col("target_table") == table, F.try_element_at(message, F.lit(k))) for table, k in keys.items()))
    text = F.when(J.kind(key) == "string", key.cast("string"))
    is_id = F.col("target_table").isin(*(table for table, k in keys.items() if k == DEPLOYMENT.id_field))
    text = F.when(is_id & (F.col("decision") == "FIX_AND_REPLAY"), R.allowed_id(text)).otherwise(text)
    rows = rows.select("dlq_id", "decision", "target_table", F.when(text != "", text).alias("merge_key_value"))
    return verify.verify_replayed(rows, {table: stored[table.rsplit(".", 1)[-1]].select(k) for table, k in keys.items()})


def rerun_after_redelivery(spark: SparkSession, root: str) -> DataFrame:
    """Two nights of triage; before the second, dead letters arrive anew, some of them for the second time."""
    store, first = _store(spark, "nights"), _dlq(spark, root)
    nightly.triage_night(store, first, DEPLOYMENT)
    rows = nightly.first_deliveries(first, scan_envelope(read_table(spark, root, "redeliveries")))
    nightly.triage_night(store, rows, replace(DEPLOYMENT, as_of=DEPLOYMENT.as_of + timedelta(days=1)))
    return nightly.after_nights(store, rows)


def finish_run(spark: SparkSession, root: str, written: str) -> DataFrame:
    """Mark the dead letters of a run that wrote its results to the folder ``written`` and stopped there."""
    use_utc(spark)
    return RP.finish_run(spark, _dlq(spark, root), written, DEPLOYMENT)


def run_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The dead letters that a whole run sends to people, with the reason of each."""
    run, dlq = plan_run(spark, root)
    return RP.quarantine(run, dlq, DEPLOYMENT)


def replay_target_content(spark: SparkSession, root: str) -> DataFrame:
    """Every destination's rows after a whole run, as JSON text beside the destination's name."""
    return _as_json(plan_run(spark, root)[0].targets)


def drain_target_content(spark: SparkSession, root: str) -> DataFrame:
    """Every destination's rows after the backlog is drained in bounded runs, as JSON text beside the destination's name."""
    run, dlq = plan_run(spark, root)
    numbers = DR.run_numbers(triage.eligible_rows(dlq, DEPLOYMENT), DEPLOYMENT.batch_size)
    return _as_json(DR.drained_content(run.accepted, numbers, _contents(spark, root), _registry(spark, root)))


def _as_json(tables: dict[str, DataFrame]) -> DataFrame:
    rows = [t.select(F.lit(name).alias("target"), F.to_json(F.struct("*")).alias("row")) for name, t in sorted(tables.items())]
    content = rows[0]
    for more in rows[1:]:
        content = content.unionByName(more)
    return content


# ---- streams -----------------------------------------------------------------------------------


def stream_triage_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Triage the dead-letter table read as a stream; returns what the sink holds at the end."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    work = scratch_path(spark, "stream-triage")
    triage_stream.run_triage_stream(spark, stream_path(root, "dead_letters"), f"{work}/out", f"{work}/checkpoint", DEPLOYMENT)
    return spark.read.schema(", ".join(f"{c} {t}" for c, t in (
        ("dlq_id", "string"), ("route", "string"), ("decision", "string"), ("reason", "string"), ("retry_count_after", "bigint"),
    ))).parquet(f"{work}/out")


def stream_counter_timeline(spark: SparkSession, root: str) -> DataFrame:
    """The counter chart kept by the streaming job over the run_metrics table read as a stream."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    work = scratch_path(spark, "stream-counters")
    counter_stream.run_counter_stream(spark, stream_path(root, "run_metrics"), f"{work}/out", f"{work}/checkpoint")
    return counter_stream.current_timeline(spark.read.schema(counter_stream.OUTPUT_SCHEMA).parquet(f"{work}/out"))
