"""Triage dead letters continuously as they arrive.

Triage is a per-row decision, so the stream needs only one piece of state:
the row ids already seen, to drop repeated deliveries. Arrival order and
batch boundaries cannot change a row's route because every rule reads the
row alone and the grace period is measured against the policy's ``as_of``,
not the wall clock. The sink is the file sink, which commits each batch
once; a restart resumes from the checkpoint without duplicate output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salvage.functions.text import norm_type
from salvage.operators import recover, triage
from salvage.policy import CDC_TYPES, Policy
from salvage.sources.tables import DLQ_COLUMNS

TRIAGE_COLUMNS = ("dlq_id", "route", "decision", "reason", "retry_count_after")


def dead_letter_schema() -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in DLQ_COLUMNS])


def triage_stream(rows: DataFrame, policy: Policy) -> DataFrame:
    """A streaming DataFrame of dead-letter rows to its triage decisions, one per row id."""
    unique = rows.dropDuplicates(["dlq_id"])
    eligible = triage.eligible_rows(unique, policy)
    cdc_rows = norm_type(F.col("error_type")).isin(*CDC_TYPES)
    parse_error = F.when(cdc_rows, recover.recover_text(F.col("original_message"), policy)["parse_error"])
    return triage.triage(eligible, policy, parse_error=parse_error).select(*TRIAGE_COLUMNS)


def run_triage_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, policy: Policy,
                      files_per_batch: int | None = None, file_pattern: str | None = None) -> None:
    """Triage everything available under ``source`` into Parquet at ``sink``, then stop.

    Call again after more files arrive: the checkpoint holds the files and
    row ids already handled, so each new run only adds new decisions.
    """
    reader = spark.readStream.schema(dead_letter_schema())
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    query = (
        triage_stream(reader.parquet(source), policy)
        .writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )
    query.awaitTermination()
