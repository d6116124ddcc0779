"""Mixing sources to target weights, in blocks, by proportionate fair (Pfair) scheduling.

The mix is a row of slots, each holding one block of documents. A source of
weight w must have had its block number k by slot (k+1)/w, and may not have it
before slot k/w. Serving the earliest of these deadlines first keeps every
source less than one block from its target share at every point of the mix.

Shares are whole numbers of blocks in a cycle, so the schedule of one cycle
repeats and any block's slot follows from it by arithmetic. When a source has
no documents left, the others go on in their proportions: every document is in
the mix once.

Sources too small for a stream of blocks share one with others of about their
size, which weighs as much as all of them together. In it, document k of a
source of weight w comes between k/w and (k+1)/w in the stream's own time.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salvage.functions.bind import let

#: Slots after which the schedule repeats; weights are rounded to whole slots of it.
CYCLE = 1000
#: Documents in a block.
BLOCK = 16
#: Sources that hold less than this share of the documents, and have no weight of their own, share a stream.
OWN_SHARE = 1 / 200
#: Rows that are numbered together.
NUMBERED = 50_000
#: Exponent that turns sizes into default weights: large sources count for less than their size.
DAMPING = 0.5


def shares_of(weights: Mapping[int, float], cycle: int = CYCLE) -> dict[int, int]:
    """Whole slots per cycle in proportion to ``weights``, at least one each."""
    total = sum(weights.values())
    exact = {s: w / total * (cycle - len(weights)) for s, w in weights.items()}
    shares = {s: 1 + math.floor(x) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (math.floor(exact[s]) - exact[s], s))[:cycle - sum(shares.values())]:
        shares[s] += 1
    return shares


def cycle_slots(shares: Mapping[int, int]) -> dict[int, np.ndarray]:
    """The slots of each source's blocks in one cycle, by earliest deadline among the blocks already released."""
    cycle = sum(shares.values())
    waiting = [(0, -(-cycle // n), s, 0) for s, n in shares.items()]  # release, deadline, source, block
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    slots: dict[int, list[int]] = {s: [] for s in shares}
    for slot in range(cycle):
        while waiting and waiting[0][0] <= slot:
            _, deadline, s, k = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, s, k))
        _, s, k = heapq.heappop(ready)
        slots[s].append(slot)
        k, n = k + 1, shares[s]
        if k < n:
            heapq.heappush(waiting, (k * cycle // n, -(-(k + 1) * cycle // n), s, k))
    return {s: np.array(x) for s, x in slots.items()}


@dataclass
class Phase:
    """Part of the mix with the same sources: its first slot, and each source's first block and slots in a cycle."""

    start: int
    first: dict[int, int]
    slots: dict[int, np.ndarray]
    cycle: int

    def slot(self, source: int, block: np.ndarray) -> np.ndarray:
        places = self.slots[source]
        cycles, place = np.divmod(block - self.first[source], len(places))
        return self.start + cycles * self.cycle + places[place]


def plan(blocks: Mapping[int, int], weights: Mapping[int, float], cycle: int = CYCLE) -> list[Phase]:
    """The phases of a mix of sources with so many ``blocks``; each phase ends with a source's last block."""
    phases, start, used = [], 0, dict.fromkeys(blocks, 0)
    while left := {s: n - used[s] for s, n in blocks.items() if n > used[s]}:
        slots = cycle_slots(shares_of({s: weights[s] for s in left}, max(cycle, len(left))))
        phase = Phase(start, {s: used[s] for s in left}, slots, sum(map(len, slots.values())))
        end = min(int(phase.slot(s, np.array([blocks[s] - 1]))[0]) for s in left) + 1
        cycles, rest = divmod(end - start, phase.cycle)
        for s in left:
            used[s] += cycles * len(slots[s]) + int(np.searchsorted(slots[s], rest))
        phases.append(phase)
        start = end
    return phases


def mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None, key: str = "source", order: str = "doc_id") -> DataFrame:
    """All rows and columns of ``docs`` with their place in the mix.

    ``mix_position`` gives the order; ``mix_slot`` and ``mix_phase`` tell the
    block's slot, and after how many exhausted sources it comes. ``weights``
    names target weights by source; null is a source of its own. Other
    sources, or all if there are no weights, count by the root of their size.
    Rows of a source come in the order of a hash of ``order``; repeated rows
    are mixed one by one.
    """
    sizes = docs.groupBy(F.col(key).alias("source")).count()
    total = docs.count()
    named = [s for s in weights or {} if s is not None]
    own = F.col("source").isin(named) | (F.col("count") >= total * OWN_SHARE) | F.col("source").isNull()
    own = F.coalesce(own, F.lit(True))
    large = sizes.where(own).orderBy(F.desc("count"), "source").collect()  # at most as many as have weights or such a share
    # Small sources fall into classes by the binary digits of their size: those of a class run out at about the same time.
    small = sizes.where(~own).select(F.col("source").alias("small_source"), F.col("count").alias("small_count"), F.length(F.bin("count")).alias("digits"))
    classes = small.groupBy("digits").agg(F.sum("small_count").alias("count"), F.sum(F.col("small_count") ** DAMPING).alias("weight")).collect()
    counts = {i: r["count"] for i, r in enumerate(large, 1)} | {-r.digits: r["count"] for r in classes}
    targets = {i: r["count"]**DAMPING / total**DAMPING for i, r in enumerate(large, 1)} | {-r.digits: r.weight / total**DAMPING for r in classes}
    targets |= {i: weights[r.source] for i, r in enumerate(large, 1) if weights and r.source in weights}
    phases = plan({i: -(-n // BLOCK) for i, n in counts.items()}, targets)

    spark, columns = docs.sparkSession, docs.columns
    docs = docs.select(F.struct("*").alias("mix_document"), F.col(key).alias("mix_key"), F.xxhash64(order).alias("mix_hash"), F.col(order).alias("mix_order"))
    streams = spark.createDataFrame([(r.source, i, -(-r["count"] // NUMBERED)) for i, r in enumerate(large, 1)], "mix_source string, mix_stream int, mix_parts int")
    # Numbering a source's rows in parts keeps a large source from landing in one task.
    known = docs.join(F.broadcast(streams), F.col("mix_key").eqNullSafe(F.col("mix_source")))
    numbering = ["mix_document", "mix_hash", "mix_order", "mix_stream", "mix_part", "mix_time"]
    known = known.withColumns({"mix_part": F.pmod("mix_hash", "mix_parts"), "mix_time": F.lit(0.0)}).select(numbering)
    if classes:
        nth = F.row_number().over(Window.partitionBy("mix_key").orderBy("mix_hash", "mix_order")) - 1
        begun = F.pmod(F.xxhash64("mix_key"), F.lit(1 << 20)) / (1 << 20)  # sources of one size take turns
        class_parts = F.create_map(*(F.lit(x) for r in classes for x in (r.digits, -(-r["count"] // NUMBERED))))
        timed = docs.join(small, F.col("mix_key") == F.col("small_source")).withColumn("mix_time", (nth + begun) / F.col("small_count") ** DAMPING)
        part = F.floor(F.col("mix_time") / F.pow(F.lit(2.0), F.col("digits") * DAMPING) * class_parts[F.col("digits")])
        known = known.unionByName(timed.withColumns({"mix_stream": -F.col("digits"), "mix_part": part}).select(numbering))
    parts = known.select(F.col("mix_stream").alias("in_stream"), F.col("mix_part").alias("in_part"))
    before = Window.partitionBy("in_stream").orderBy("in_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy("in_stream", "in_part").count().withColumn("mix_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = Window.partitionBy("mix_stream", "mix_part").orderBy("mix_time", "mix_hash", "mix_order")
    numbered = known.withColumn("mix_row", F.row_number().over(within) - 1).join(
        offsets, (F.col("mix_stream") == F.col("in_stream")) & (F.col("mix_part") == F.col("in_part")))

    # One row per source: its phases, each with the slots of its blocks in a cycle.
    schedule = spark.createDataFrame(
        [(s, [(p.first[s], p.start, i, p.cycle, p.slots[s].tolist()) for i, p in enumerate(phases) if s in p.first]) for s in counts],
        "of_stream int, phases array<struct<first: long, start: long, phase: int, cycle: long, slots: array<int>>>")
    row = F.col("mix_before") + F.col("mix_row")

    def place(block: Column) -> Column:
        def slot(p: Column) -> Column:
            k = block - p["first"]
            cycles, rest = F.floor(k / F.size(p["slots"])), k % F.size(p["slots"])
            return F.struct((p["start"] + cycles * p["cycle"] + F.get(p["slots"], rest.cast("int"))).alias("slot"), p["phase"].alias("phase"))

        return let(F.element_at(F.filter("phases", lambda p: p["first"] <= block), -1), slot)

    timed = numbered.withColumn("mix_row", row).join(F.broadcast(schedule), F.col("mix_stream") == F.col("of_stream"))
    placed = timed.withColumn("mix_place", place(F.floor(F.col("mix_row") / BLOCK))).drop("phases")
    return placed.select(
        *(F.col("mix_document")[c].alias(c) for c in columns), F.col("mix_place.slot").alias("mix_slot"), F.col("mix_place.phase").alias("mix_phase"),
        (F.col("mix_place.slot") * BLOCK + F.col("mix_row") % BLOCK).alias("mix_position"))


def in_mixed_order(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """The rows of ``docs`` in the order of their mix: files written from this hold it from first to last."""
    return mix(docs, weights).repartitionByRange("mix_position").sortWithinPartitions("mix_position").select(*docs.columns)
