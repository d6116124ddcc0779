"""Keep the run-counter chart current from the stream of counter samples.

Samples are cumulative within a run, so a bucket's value is the sum over
runs of each run's maximum sample in the bucket. Samples may arrive late,
out of order or twice: a late sample must update its bucket, and a repeated
one must not change it. The state per (metric, bucket) is each run's
maximum so far, kept by ``applyInPandasWithState``; every batch emits the
new total of each bucket it touched. Maxima only grow, so a bucket's total
only grows, and its current value is the largest total emitted for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from salvage.operators.metrics import bucket

SAMPLE_SCHEMA = "run_id string, ts timestamp, metric string, value bigint"
OUTPUT_SCHEMA = "metric string, bucket_start timestamp, value bigint"
STATE_SCHEMA = "runs array<string>, maxima array<bigint>"


def _make_update():
    """The state function, built in a closure so that it ships to workers by value."""
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        maxima: dict[str, int] = {}
        if state.exists:
            runs, values = state.get
            maxima = dict(zip(runs, values))
        for pdf in batches:
            per_run = pdf.groupby("run_id")["value"].max()
            for run, value in per_run.items():
                if run not in maxima or value > maxima[run]:
                    maxima[run] = int(value)
        state.update((list(maxima), list(maxima.values())))
        metric, start = key
        yield pd.DataFrame({"metric": [metric], "bucket_start": [start], "value": [sum(maxima.values())]})

    return update


def counter_updates(samples: DataFrame, seconds: int = 180) -> DataFrame:
    """A streaming DataFrame of samples to bucket totals, re-emitted whenever a bucket changes."""
    keyed = samples.select("metric", bucket(F.col("ts"), seconds).alias("bucket_start"), "run_id", "value")
    return keyed.groupBy("metric", "bucket_start").applyInPandasWithState(
        _make_update(), OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout,
    )


def current_timeline(updates: DataFrame) -> DataFrame:
    """The chart as it stands: the largest total emitted per bucket."""
    return updates.groupBy("metric", "bucket_start").agg(F.max("value").cast("bigint").alias("value"))


def run_counter_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, seconds: int = 180,
                       files_per_batch: int | None = None, file_pattern: str | None = None) -> None:
    """Fold every sample file available under ``source`` into the updates at ``sink``, then stop."""
    reader = spark.readStream.schema(SAMPLE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    query = (
        counter_updates(reader.parquet(source), seconds)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: _append_batch(batch, batch_id, sink))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def _append_batch(batch: DataFrame, batch_id: int, sink: str) -> None:
    # A batch replayed after a restart overwrites its own folder, so it is counted once.
    batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={batch_id}")
