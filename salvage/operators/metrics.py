"""Run counters, their timeline, the two alert conditions and backlog profiles.

Counter samples are cumulative within a run, so a bucket's value per run is
the maximum sample; repeated deliveries of a sample do not change a maximum,
so no de-duplication shuffle is needed before aggregating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salvage.functions.text import norm_type, ts_lit
from salvage.policy import Policy

COUNTERS = (
    "fetched", "fixed_only", "replayed", "fixed_and_replayed", "discarded", "discarded_routed_to_manual",
    "manual_intervention_routed", "cdc_pending_routed", "merge_failed", "failed",
)


def bucket(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` width holding ``ts``."""
    s = F.unix_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def counter_timeline(samples: DataFrame, seconds: int = 180, metrics: tuple[str, ...] | None = None) -> DataFrame:
    """Per metric and bucket: the maximum per run, summed over runs."""
    df = samples
    if metrics:
        df = df.filter(F.col("metric").isin(*metrics))
    per_run = df.groupBy("metric", bucket(F.col("ts"), seconds).alias("bucket_start"), "run_id").agg(F.max("value").alias("v"))
    return per_run.groupBy("metric", "bucket_start").agg(F.sum("v").cast("bigint").alias("value"))


def manual_volume_breaches(samples: DataFrame, threshold: float = 100, seconds: int = 300, duration_seconds: int = 0) -> DataFrame:
    """Buckets where rows routed to manual review, summed over runs, exceed the threshold.

    With a duration, a bucket breaches only when every bucket in the
    preceding ``duration_seconds`` also breached (consecutive buckets).
    """
    t = counter_timeline(samples, seconds, ("discarded_routed_to_manual",)).filter(F.col("value") > threshold)
    t = t.select("bucket_start", "value")
    if duration_seconds > 0:
        from pyspark.sql import Window

        need = duration_seconds // seconds
        w = Window.orderBy("bucket_start")
        grp = F.unix_seconds(F.col("bucket_start")) / seconds - F.row_number().over(w)
        t = t.withColumn("_g", grp).withColumn("_n", F.row_number().over(Window.partitionBy("_g").orderBy("bucket_start")))
        t = t.filter(F.col("_n") > need).drop("_g", "_n")
    return t


def run_failure_breaches(samples: DataFrame, seconds: int = 300, threshold: float = 0.5) -> DataFrame:
    """Buckets where any run reported failure, with the failing runs."""
    per_run = samples.filter(F.col("metric") == "failed").groupBy(
        bucket(F.col("ts"), seconds).alias("bucket_start"), "run_id"
    ).agg(F.max("value").alias("v"))
    out = per_run.groupBy("bucket_start").agg(
        F.max("v").cast("bigint").alias("value"),
        F.sort_array(F.collect_list(F.when(F.col("v") > threshold, F.col("run_id")))).alias("runs"),
    )
    return out.filter(F.col("value") > threshold)


def dead_letter_backlog(eligible_resolved: DataFrame) -> DataFrame:
    """Open backlog per destination and normalised error type."""
    t = F.when(F.col("error_type").isNull(), F.lit(None)).otherwise(norm_type(F.col("error_type")))
    return eligible_resolved.groupBy(F.col("target_table"), t.alias("error_type")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("failed_timestamp").alias("oldest"),
        F.max("failed_timestamp").alias("newest"),
        F.max(F.coalesce(F.col("retry_count"), F.lit(0).cast("bigint"))).alias("max_retry"),
        F.countDistinct("pipeline_job_id").alias("jobs"),
    )


def approx_backlog_profile(rows: DataFrame, policy: Policy) -> DataFrame:
    """Per ingest job and error type: exact rows, estimated distinct ids and users, approximate median age.

    HyperLogLog++ sketches and a quantile sketch merge map-side, so a hot job
    id costs one small sketch per partition instead of a shuffle of its rows.
    """
    t = F.when(F.col("error_type").isNull(), F.lit(None)).otherwise(norm_type(F.col("error_type")))
    age_h = (F.unix_micros(ts_lit(policy.as_of_utc)) - F.unix_micros(F.col("failed_timestamp"))) / F.lit(3.6e9)
    return rows.groupBy(F.col("pipeline_job_id"), t.alias("error_type")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("event_text", 0.01).alias("distinct_events"),
        F.approx_count_distinct("user_text", 0.01).alias("distinct_users"),
        F.percentile_approx(age_h, 0.5, 10000).alias("median_age_hours"),
    )


def cdc_pending_aging(store: DataFrame, policy: Policy) -> DataFrame:
    """How long parked change events have waited, per status, error type, destination and age bucket."""
    age = F.unix_micros(ts_lit(policy.as_of_utc)) - F.unix_micros(F.col("created_at"))
    day = 86_400_000_000
    b = (
        F.when(F.col("created_at").isNull(), F.lit("unknown"))
        .when(age < day, F.lit("under_1d"))
        .when(age < 7 * day, F.lit("1d_to_7d"))
        .otherwise(F.lit("over_7d"))
    )
    return store.groupBy("status", "error_type", "target_table", b.alias("bucket")).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("merge_key_value").alias("keys"),
        F.min("created_at").alias("oldest"),
        F.max("retry_count").alias("max_retry"),
        F.count_if(F.col("operation").isNull()).alias("no_operation"),
        F.count_if(F.col("event_version").isNull()).alias("no_version"),
    )


def run_counters(outcomes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The run's counters from its outcome rows: one row of ten counts (per ``by`` group)."""
    d = F.col("decision")
    manual = F.col("manual")
    return outcomes.groupBy(*by).agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(d == "FIX_ONLY").alias("fixed_only"),
        F.count_if(d.isin("REPLAY", "REQUEUED_TO_INPUT_TOPIC")).alias("replayed"),
        F.count_if(d == "FIX_AND_REPLAY").alias("fixed_and_replayed"),
        F.count_if(d == "DISCARD").alias("discarded"),
        F.count_if((d == "DISCARD") & manual).alias("discarded_routed_to_manual"),
        F.count_if(manual).alias("manual_intervention_routed"),
        F.count_if(d == "CDC_PENDING_ROUTED").alias("cdc_pending_routed"),
        F.count_if(F.col("merge_failed")).alias("merge_failed"),
        F.count_if(F.col("failed")).alias("failed"),
    )


# The counter timeline in plain SQL over a table named run_metrics (180-second buckets from the epoch).
COUNTER_TIMELINE_SQL = """
WITH samples AS (SELECT DISTINCT run_id, ts, metric, value FROM run_metrics),
per_run AS (
    SELECT metric, make_timestamp(CAST(floor(epoch_us(ts) / 180000000) * 180000000 AS BIGINT)) AS bucket_start,
           run_id, max(value) AS v
    FROM samples GROUP BY 1, 2, 3
)
SELECT metric, bucket_start, CAST(sum(v) AS BIGINT) AS value FROM per_run GROUP BY 1, 2
"""


# The aging of parked change events in plain SQL over a table named cdc_pending, as of 2024-04-01T00:00:00Z.
CDC_PENDING_AGING_SQL = """
WITH aged AS (
    SELECT *, CASE
        WHEN created_at IS NULL THEN 'unknown'
        WHEN TIMESTAMP '2024-04-01 00:00:00' - created_at < INTERVAL 1 DAY THEN 'under_1d'
        WHEN TIMESTAMP '2024-04-01 00:00:00' - created_at < INTERVAL 7 DAY THEN '1d_to_7d'
        ELSE 'over_7d' END AS bucket
    FROM cdc_pending
)
SELECT status, error_type, target_table, bucket,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT merge_key_value) AS BIGINT) AS keys,
       min(created_at) AS oldest,
       CAST(max(retry_count) AS BIGINT) AS max_retry,
       CAST(count(*) FILTER (WHERE operation IS NULL) AS BIGINT) AS no_operation,
       CAST(count(*) FILTER (WHERE event_version IS NULL) AS BIGINT) AS no_version
FROM aged GROUP BY status, error_type, target_table, bucket
"""
