"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. ``root`` holds
the side tables. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salvage.llm import jobs, mixing, packing, passages, simhash, toxicity
from salvage.session import ensure_checkpoint_dir, scratch_path
from salvage.sources.tables import read_table

#: Documents that follow each other in the mix and are packed together.
NEIGHBOURS = 8192


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity grammar rejects go."""
    return toxicity.drop_toxic(docs, read_table(spark, root, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of near-duplicate documents, the one with the smallest id stays."""
    return simhash.keep_first(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Passages that an earlier document holds too are cut out."""
    return passages.cut_repeated(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents are put in the order of the mix, which the written files keep."""
    return mixing.in_mixed_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Neighbours in the mix are packed into sequences of 2048 tokens; sequence ids follow the mix.

    The place in the mix is that of a row in its file, files in the order of
    their numbers.
    """
    file = F.coalesce(F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long"), F.lit(0))
    neighbours = file * 4096 + F.floor(F.col("_metadata.row_index") / NEIGHBOURS)
    placed = docs.select("doc_id", "text", neighbours.alias("neighbours"))
    return packing.pack_documents(placed, jobs.tokenizer(spark, "word_bpe_49k.json"), jobs.SEQUENCE, end_id=0, group="neighbours")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``root``."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES[:-1], 1):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, root)
