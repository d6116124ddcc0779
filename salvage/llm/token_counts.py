"""Token counts of texts, kept in a cache table by content and tokenizer digest."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salvage.llm.encoding import SharedTokenizer

CACHE = "content string, tokenizer string, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer: SharedTokenizer, cache: str, limit: int) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every text, null texts as empty ones.

    ``cache`` is a Parquet folder, created at first use, that grows with each
    run. Counts stored for the same content and tokenizer are joined; of the
    rest, one copy of each distinct text is encoded and its count appended.
    Repeated rows of ``docs`` give repeated rows. A run that fails before its
    append is committed leaves the cache as it was.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("content"))
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)  # so that a new cache can be read
    stored = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == tokenizer.digest)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tokenizer.encoder() as encoder:
            for batch in batches:
                counts = [len(ids) // 4 for ids in encoder.encode(batch.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    # One row stands for all copies of a text: copies within a task fall together before the shuffle.
    chosen = keyed.groupBy("content").agg(F.min("doc_id").alias("doc_id")).join(stored, "content", "left_anti")
    wanted = chosen.select(F.col("doc_id").alias("wanted_id"), F.col("content").alias("wanted")).hint("shuffle_hash")
    texts = docs.select("doc_id", F.sha2(text, 256).alias("content"), text.alias("text"))
    misses = texts.join(wanted, (F.col("content") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi").select("content", "text")
    counted = misses.mapInArrow(encode, "content string, n_tokens long")
    counted.select("content", F.lit(tokenizer.digest).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)

    known = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == tokenizer.digest)
    counts = known.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.join(counts, "content").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
