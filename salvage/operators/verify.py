"""Checking that replayed dead letters arrived in their destinations."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What parts the merge key of a row from the number of each row that was split off it.
SPLIT_MARK = "__fanout_"


def own_and_parent_keys(key: Column) -> Column:
    """A stored key and the keys of all rows that it may have been split off, at any depth."""
    marks = F.filter(F.sequence(F.lit(1), F.length(key)), lambda i: key.substr(i, F.lit(len(SPLIT_MARK))) == SPLIT_MARK)
    parents = F.transform(marks, lambda i: key.substr(F.lit(1), i - 1))
    return F.when(F.contains(key, F.lit(SPLIT_MARK)), F.array_distinct(F.array_append(parents, key))).otherwise(F.array(key))


def verify_replayed(rows: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``status`` to ``rows(target_table, merge_key_value, ...)``: found, missing or unverifiable.

    ``stored`` holds, for each destination, a DataFrame whose only column is
    the merge key. A row counts as found if its own key is there or that of a
    row split off it; the stored keys are joined by the keys they stem from.
    """
    keys = reduce(DataFrame.unionByName, (df.select(F.lit(table).alias("in_table"), F.col(df.columns[0]).alias("stored")) for table, df in stored.items()))
    known = keys.where("stored is not null").select("in_table", F.explode(own_and_parent_keys(F.col("stored"))).alias("known")).distinct()
    found = rows.join(known, (F.col("target_table") == F.col("in_table")) & (F.col("merge_key_value") == F.col("known")), "left")
    status = F.when(F.col("merge_key_value").isNull(), "unverifiable").when(F.col("known").isNotNull(), "found").otherwise("missing")
    return found.select(*rows.columns, status.alias("status"))
