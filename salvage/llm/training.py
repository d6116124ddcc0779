"""Labelled documents to learn from, and the fold that is held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str) -> Column:
    """True for the fifth of all documents whose labels are never learned from; null ids are held out too."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """``text``, the columns of ``docs`` and ``label`` of about ``size`` labelled documents at most, chosen by a hash of their id.

    ``labels(doc_id, <label>)`` holds 0 or 1; null labels, ids without a
    document and the held-out fold are left out.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out("doc_id")).select("doc_id", F.col(label).alias("label_value"))
    share = min(1.0, size / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    # The sample's size is bounded, and so is what this join sends to every executor.
    return docs.join(F.broadcast(chosen.withColumnRenamed("doc_id", "label_id")), F.col("doc_id") == F.col("label_id")).drop("label_id")
