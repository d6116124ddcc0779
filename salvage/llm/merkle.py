"""A Merkle manifest of a dataset: one digest that vouches for every row, and proofs for single rows.

Rows are leaves. In each part of the dataset (a language, say), every eight
leaves in a row form a node, whose digest is taken of its children's digests;
nodes form nodes in turn until one is left. The parts' last nodes form the
dataset's root in the same way. Nodes are stored as records from a digest to
the digests below it.

A proof of a leaf holds the digests that are combined with it on the way to
the root. To find proofs, leaf requests descend from the root: the digits of a
leaf's place, in base eight, say which child to follow, and the children left
aside are collected. Requests that pass the same node descend together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salvage.session import ensure_checkpoint_dir, materialize, scratch_path

FANOUT = 8
PATH = "array<struct<before: string, after: string>>"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values: each as its length in bytes, a colon and its text, or a dash for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def place_leaves(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves(part, ...)`` with ``place`` (from 0, in ``order`` within the part) and ``size``, the part's number of leaves.

    Sorted runs are numbered by themselves and moved up by the sizes of the
    runs before, so a part with most of the rows is spread over many tasks.
    """
    runs = materialize(leaves.orderBy("part", *order).withColumn("row", F.monotonically_increasing_id()))
    run = F.shiftright("row", 33)
    counts = runs.groupBy(F.col("part").alias("of_part"), run.alias("of_run")).agg(F.count("*").alias("n"), F.min("row").alias("first"))
    part = Window.partitionBy("of_part")
    before = F.coalesce(F.sum("n").over(part.orderBy("of_run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    moved = counts.select("of_part", "of_run", (before - F.col("first")).alias("moved"), F.sum("n").over(part).alias("size"))
    joined = runs.join(moved, (F.col("part") == F.col("of_part")) & (run == F.col("of_run")))
    return joined.select(*leaves.columns, (F.col("row") + F.col("moved")).alias("place"), "size")


def build(leaves: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Write the trees over ``leaves(part, place, size, digest)`` to ``folder``, level by level.

    Returns the levels' records, lowest first, and the last node of each part
    with its height.
    """
    spark = leaves.sparkSession
    nodes = leaves.select("part", "place", "size", "digest")
    roots = [nodes.where("size = 1").select("part", "digest", F.lit(0).alias("height"))]
    levels: list[DataFrame] = []
    left = leaves.agg(F.max("size")).first()[0] or 0
    while left > 1:
        children = F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda c: c["digest"])
        groups = nodes.where("size > 1").groupBy("part", F.shiftright("place", 3).alias("place")).agg(F.ceil(F.first("size") / FANOUT).alias("size"), children.alias("children"))
        path = f"{folder}/level={len(levels) + 1}"
        groups.withColumn("digest", F.sha2(F.array_join("children", ""), 256)).write.parquet(path)
        nodes = spark.read.parquet(path)
        levels.append(nodes.select("digest", "children"))
        roots.append(nodes.where("size = 1").select("part", "digest", F.lit(len(levels)).alias("height")))
        left = -(-left // FANOUT)
    return levels, reduce(DataFrame.unionByName, roots)


def _step(children: Column, digit: Column) -> Column:
    """The digests before and after the child that is followed."""
    before, after = F.slice(children, F.lit(1), digit), F.slice(children, digit + 2, F.lit(FANOUT))
    return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))


def descend(levels: Sequence[DataFrame], roots: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests(part, place, ...)`` with ``root_digest`` of their part and ``path``, the digests passed by from the top.

    ``roots(part, digest, height, path)`` is where requests start; ``path``
    holds what lies above.
    """
    start = roots.select("part", F.lit(0).cast("long").alias("node"), "digest", F.col("digest").alias("root_digest"), "height", "path")
    asked = requests.select(F.col("part").alias("asked_part"), "place", F.struct("*").alias("request"))
    columns = ["request.*", "root_digest", "path"]
    lone = asked.join(start.where("height = 0"), F.col("asked_part") == F.col("part")).select(*columns)
    frontier = start.where(F.lit(False))
    for level in range(len(levels), 0, -1):
        frontier = frontier.unionByName(start.where(F.col("height") == level))
        records = levels[level - 1].dropDuplicates(["digest"])
        if level > 1:
            passed = asked.select("asked_part", F.shiftright("place", 3 * level).alias("asked_node")).distinct()
            frontier = frontier.join(passed, (F.col("part") == F.col("asked_part")) & (F.col("node") == F.col("asked_node")), "left_semi")
        below = frontier.join(records, "digest")
        if level > 1:
            each = below.select("*", F.posexplode("children").alias("digit", "child"))
            frontier = each.select(
                "part", (F.col("node") * FANOUT + F.col("digit")).alias("node"), F.col("child").alias("digest"), "root_digest", "height",
                F.array_append("path", _step(F.col("children"), F.col("digit"))).alias("path"))
    if not levels:
        return lone
    # Leaves meet their paths only here, where eight of them share one.
    met = asked.join(below, (F.col("asked_part") == F.col("part")) & (F.shiftright("place", 3) == F.col("node")))
    step = _step(F.col("children"), (F.col("place") % FANOUT).cast("int"))
    return met.withColumn("path", F.array_append("path", step)).select(*columns).unionByName(lone)


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the digests passed by, from the leaf up."""
    return F.aggregate(F.reverse(path), digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of a proof: its digests from the leaf up, from left to right."""
    return F.sha2(F.array_join(F.transform(F.reverse(path), lambda step: F.concat(step["before"], step["after"])), ""), 256)


def verify_received(rows: DataFrame, columns: Sequence[str], received: Mapping[str, str], part: str = "lang", order: str = "doc_id") -> DataFrame:
    """Check rows as received against the manifest of the rows as published.

    ``columns`` make up a row; ``received`` names, for some of them, the
    column that holds the value as it arrived. Returns ``order``, ``leaf``,
    ``subroot`` (the part's), ``root``, ``proof_sha256``, ``folded_root`` (from
    the received row and its proof) and ``verified``.

    Parts ascend by name, null first, and so do rows by ``order``. Null values
    differ from empty ones. Repeated rows are leaves of their own, in a row.
    An empty table has no root and gives an empty result.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    arrived = [F.col(received.get(c, c)) for c in columns]
    # The empty name stands for null; others begin with a sign.
    name = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    digests = rows.select(name.alias("part"), F.col(order).alias("key"), row_digest([F.col(c) for c in columns]).alias("digest"), row_digest(arrived).alias("received"))
    leaves = materialize(place_leaves(materialize(digests), ["key", "digest"]))
    folder = scratch_path(spark, "merkle-manifest")
    levels, subroots = build(leaves, f"{folder}/rows")

    parts = materialize(place_leaves(subroots.select(F.lit("").alias("part"), F.col("part").alias("name"), "digest", "height"), ["name"]))
    part_levels, top = build(parts, f"{folder}/parts")
    top = top.withColumn("path", F.array().cast(PATH))
    starts = descend(part_levels, top, parts).select(F.col("name").alias("part"), "digest", "height", "path", F.col("root_digest").alias("root"))

    requests = leaves.select("part", "place", "key", "digest", "received")
    root = top.select("digest").first()
    proven = descend(levels, materialize(starts), requests)
    folded = fold(F.col("received"), F.col("path"))
    return proven.select(
        F.col("key").alias(order), F.col("digest").alias("leaf"), F.col("root_digest").alias("subroot"), F.lit(root and root[0]).cast("string").alias("root"),
        proof_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
