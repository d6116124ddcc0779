"""Readers of the recovery tables: the dead-letter queue and its side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The dead-letter envelope: stored columns, their order and types.
DLQ_COLUMNS = (
    ("dlq_id", T.StringType()),
    ("original_message", T.StringType()),
    ("error_type", T.StringType()),
    ("error_message", T.StringType()),
    ("error_details", T.StringType()),
    ("failed_timestamp", T.TimestampType()),
    ("pipeline_job_id", T.StringType()),
    ("retry_count", T.LongType()),
    ("table_name", T.StringType()),
    ("reprocessed", T.BooleanType()),
    ("reprocessed_timestamp", T.TimestampType()),
    ("decision", T.StringType()),
    ("fix_applied", T.StringType()),
    ("discard_reason", T.StringType()),
)

# Columns without which a dead-letter table cannot be processed at all.
REQUIRED_DLQ = (
    "original_message", "error_type", "error_message", "error_details", "failed_timestamp",
    "pipeline_job_id", "retry_count", "table_name", "reprocessed", "reprocessed_timestamp",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stream_path(root: str, name: str) -> str:
    """Where a stream finds the files of a table, be it one file or a folder of many.

    A stream takes a plain path for a folder; the braces make it a pattern, which matches both.
    """
    return f"{root.rstrip('/')}/{{{name}}}.parquet"


def check_envelope(df: DataFrame, id_column: str = "dlq_id") -> None:
    """Fail on a missing envelope column or a column of the wrong type."""
    types = dict(df.dtypes)
    wanted = dict((n, t.simpleString()) for n, t in DLQ_COLUMNS)
    for name in REQUIRED_DLQ + (id_column,):
        if name not in types:
            raise ValueError(f"dead-letter table lacks column {name}")
    for name, typ in wanted.items():
        if name in types and types[name] != typ:
            raise TypeError(f"dead-letter column {name} is {types[name]}, expected {typ}")


def scan_dead_letters(df: DataFrame, id_column: str = "dlq_id") -> DataFrame:
    """The envelope columns, one row per row id; repeated deliveries collapse to one.

    Optional outcome columns (decision, fix_applied, discard_reason) are
    added as nulls when the table predates them.
    """
    check_envelope(df, id_column)
    cols = []
    for name, typ in DLQ_COLUMNS:
        src = id_column if name == "dlq_id" else name
        cols.append(F.col(src).alias(name) if src in df.columns else F.lit(None).cast(typ).alias(name))
    # Rows sharing a row id are exact copies, so de-duplicating on the id
    # alone is enough: the hash aggregate keys on 16 characters instead of
    # hashing every message, and keeps one copy map-side before the shuffle.
    # Storing the table bucketed by dlq_id removes that shuffle altogether.
    return df.select(*cols).dropDuplicates(["dlq_id"])


def dead_letters(spark: SparkSession, root: str) -> DataFrame:
    return scan_dead_letters(read_table(spark, root, "dead_letters"))


# The envelope scan in plain SQL over a table named dead_letters: one row per delivered row id.
SCAN_DEAD_LETTERS_SQL = """
SELECT DISTINCT dlq_id, original_message, error_type, error_message, error_details, failed_timestamp,
       pipeline_job_id, retry_count, table_name, reprocessed, reprocessed_timestamp, decision, fix_applied,
       discard_reason
FROM dead_letters
"""
