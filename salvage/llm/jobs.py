"""Ready-to-run jobs over a folder of corpus tables, with production parameters.

Each takes ``(spark, root)``; ``root`` holds one Parquet file or folder per
table. The tokenizer files lie in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salvage.llm import mixing, neighbours, packing, passages, quality, records, resampling, simhash, token_counts, toxicity, url_filter
from salvage.llm.encoding import SharedTokenizer
from salvage.llm.url_filter import ListedRule
from salvage.session import ensure_checkpoint_dir, scratch_path
from salvage.sources.tables import read_table

#: Longest text, in tokens, that a model reads at once.
CONTEXT = 512
SEQUENCE = 2048
WORD_VOCABULARY = 49_408
#: Verdicts that were settled by hand; rules for other pages are learned from what these say.
SITE_RULES = (
    ListedRule("org", "/", "allow"),
    ListedRule("example.org", "/es/", "block"),
    ListedRule("example.org", "/en/1", "block"),
    ListedRule("com", "/fr/", "allow"),
    ListedRule("com", "/de/", "block"),
)


def tokenizer(spark: SparkSession, name: str) -> SharedTokenizer:
    return SharedTokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))


def write_token_records(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to record files and read them back."""
    ensure_checkpoint_dir(spark)
    folder = scratch_path(spark, "token-records")
    docs = read_table(spark, root, "documents")
    records.write_records(docs, tokenizer(spark, "word_bpe_49k.json"), folder, end_id=2, vocabulary=WORD_VOCABULARY)
    return records.summarize_records(spark, folder)


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and group those that differ in up to three bits."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer(spark, "word_bpe_49k.json"), SEQUENCE, end_id=0)


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Count every document's tokens, and mark those longer than a model's context."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, root, "documents")
    return token_counts.count_tokens(docs, tokenizer(spark, "byte_bpe_50k.json"), scratch_path(spark, "token-cache"), CONTEXT)


def score_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality, learned from the labelled ones."""
    return quality.score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def score_document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's toxicity, learned from the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Find the five nearest vectors of every fiftieth one."""
    ensure_checkpoint_dir(spark)
    return neighbours.nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Give every document its place in a mix where large sources count for less than their size."""
    placed = mixing.mix(read_table(spark, root, "documents").select("doc_id", "source"))
    return placed.select("doc_id", "source", "mix_position", "mix_slot", "mix_phase")


def find_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Find every passage of 50 words or more that an earlier document holds too."""
    return passages.repeated_passages(read_table(spark, root, "documents"))


def filter_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_filter.judge_urls(read_table(spark, root, "pages"), SITE_RULES)


def resample_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw the twentieth of all documents that resembles the benchmark's texts."""
    return resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), percent=5)
