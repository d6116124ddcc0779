"""Packing tokenized documents into as few fixed-length training sequences as possible.

Bin completion: sequences are filled one at a time around the longest piece
left. The search tries the undominated fillings of the remaining room, best
filled first, drops branches whose waste already exceeds what the best known
packing allows, and starts from a best-fit packing as that best known one.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salvage.llm.encoding import SharedTokenizer

#: Documents packed together. Each group leaves at most about one sequence part empty.
GROUP = 8192
#: Fillings tried per group before the best packing so far is taken, and those added for each sequence:
#: one packing takes a filling for every sequence, so this allows several whole ones however long the texts are.
SEARCH_STEPS, STEPS_PER_SEQUENCE = 20_000, 4
CUT = "doc_id long, pack_group long, n_ids long, crcs array<long>"
PLACED = "doc_id long, n_ids long, crcs array<long>, first_full long, tail_sequence long, tail_offset long"


def best_fit(lengths: list[int], room: int) -> list[list[int]]:
    """Best-fit decreasing: the positions of ``lengths`` in each bin of size ``room``."""
    bins: list[list[int]] = []
    free: list[tuple[int, int]] = []  # (room left, bin), sorted
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(free, (lengths[i], -1))
        left, b = free.pop(at) if at < len(free) else (room, len(bins))
        if b == len(bins):
            bins.append([])
        bins[b].append(i)
        if left > lengths[i]:
            insort(free, (left - lengths[i], b))
    return bins


def fillings(counts: np.ndarray, room: int) -> Iterator[tuple[int, ...]]:
    """Undominated fillings of ``room`` by at most two of the pieces left, fullest first.

    ``counts`` says how many pieces of each size are left. A single piece
    dominates every smaller one, and a pair is only worth trying if it fills
    more than the largest single piece does.
    """
    have = counts[:room + 1].nonzero()[0]
    if not len(have):
        yield ()
        return
    at, beside = np.arange(len(have)), have.searchsorted(room - have, "right") - 1  # the largest piece that fits beside each
    pairs = have + have[beside]
    pairs[at >= beside + (counts[have] > 1)] = 0
    for _ in range(3):
        i = int(pairs.argmax())  # of equal pairs the most uneven one
        total = pairs[i]
        if total <= have[-1]:
            break
        yield int(have[beside[i]]), int(have[i])
        pairs[pairs == total] = 0
    yield (int(have[-1]),)


def complete_bins(lengths: list[int], room: int, steps: int = SEARCH_STEPS) -> list[list[int]]:
    """The packing of fewest bins found; provably best only when it meets the lower bound, as not every filling is tried."""
    best = best_fit(lengths, room)
    total = sum(lengths)
    least = max(-(-total // room), sum(2 * n > room for n in lengths))
    if len(best) <= least:
        return best
    steps += STEPS_PER_SEQUENCE * len(best)
    by_size: dict[int, list[int]] = {}
    for i, n in enumerate(lengths):
        by_size.setdefault(n, []).append(i)
    counts = np.bincount(lengths)
    bins: list[tuple[int, ...]] = []
    # Each level holds the choices for one bin: how to fill the room around its longest piece.
    levels, waste, wastes = [_choices(counts, room)], 0, []
    while levels and steps:
        steps -= 1
        if len(bins) == len(levels):  # back from the level above: undo this level's choice
            for n in bins.pop():
                counts[n] += 1
            waste -= wastes.pop()
        chosen = next(levels[-1], None)
        if chosen is None:
            levels.pop()
            continue
        empty = room - sum(chosen)
        # With this much room wasted, the rest cannot fit in fewer bins than the best packing has.
        if waste + empty > (len(best) - 1) * room - total:
            levels.pop()  # later choices waste more
            continue
        for n in chosen:
            counts[n] -= 1
        bins.append(chosen)
        wastes.append(empty)
        waste += empty
        if not counts.any():
            if len(bins) < len(best):
                left = {n: list(v) for n, v in by_size.items()}
                best = [[left[n].pop() for n in b] for b in bins]
            if len(best) <= least:
                break
            continue
        levels.append(_choices(counts, room))
    return best


def _choices(counts: np.ndarray, room: int) -> Iterator[tuple[int, ...]]:
    """Whole bins around the longest piece left, fullest first; each is filled up until nothing more fits."""
    longest = int(counts.nonzero()[0][-1])
    found = []
    counts[longest] -= 1
    for first in fillings(counts, room - longest):
        chosen = [longest, *first]
        for n in first:
            counts[n] -= 1
        while first:
            first = next(fillings(counts, room - sum(chosen)))
            for n in first:
                counts[n] -= 1
            chosen += first
        for n in chosen[1:]:
            counts[n] += 1
        found.append(tuple(chosen))
    counts[longest] += 1
    return iter(sorted(set(found), key=lambda c: -sum(c)))


def pack_documents(docs: DataFrame, tokenizer: SharedTokenizer, room: int, end_id: int, group: str | None = None) -> DataFrame:
    """Pack every text, tokenized and closed by ``end_id``, into sequences of at most ``room`` tokens.

    Only documents longer than ``room`` are cut, into pieces of that length
    and a last one. One row per piece: ``doc_id``, ``piece``, ``start`` (ids
    of its document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers), ``sequence_id`` and ``offset``, its place
    there.

    ``group`` names a column of numbers below 2**31 that says which documents
    are packed together, such as neighbours in a mix; groups should hold a few
    thousand documents. Without it documents are dealt out evenly. Null texts
    count as empty and still get their end token; repeated rows are packed
    each on its own.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        with tokenizer.encoder() as encoder:
            for batch in batches:
                sizes, crcs = [], []
                for ids in encoder.encode(batch.column(2).to_pylist()):
                    ids += end
                    sizes.append(len(ids) // 4)
                    crcs.append([zlib.crc32(ids[at:at + 4 * room]) for at in range(0, len(ids), 4 * room)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(crcs, pa.list_(pa.int64()))],
                    ["doc_id", "pack_group", "n_ids", "crcs"])

    def place(rows: pa.Table) -> pa.Table:
        n_ids = rows.column("n_ids").to_numpy()
        full, tail = n_ids // room, n_ids % room
        base = rows.column("pack_group")[0].as_py() << 32
        # Pieces of full length are sequences by themselves; the group's other sequences follow them.
        first, sequence, offset = base + full.cumsum() - full, np.full(len(full), -1), np.zeros(len(full), "int64")
        open_ends = np.flatnonzero(tail)
        for b, members in enumerate(complete_bins(tail[open_ends].tolist(), room), base + int(full.sum())):
            at = 0
            for i in open_ends[members]:
                sequence[i], offset[i] = b, at
                at += tail[i]
        kept = rows.select(["doc_id", "n_ids", "crcs"])
        for name, values in (("first_full", first), ("tail_sequence", sequence), ("tail_offset", offset)):
            kept = kept.append_column(name, pa.array(values, pa.int64()))
        return kept

    text = F.coalesce("text", F.lit("")).alias("text")
    if group:
        grouped = docs.select("doc_id", F.col(group).cast("long").alias("pack_group"), text)
    else:
        groups = max(1, -(-docs.count() // GROUP))
        grouped = docs.select("doc_id", F.pmod(F.xxhash64("doc_id", F.length(text)), F.lit(groups)).alias("pack_group"), text)
    placed = grouped.mapInArrow(cut, CUT).groupBy("pack_group").applyInArrow(place, PLACED)
    pieces = placed.select("*", F.posexplode("crcs").alias("piece", "ids_crc32"))
    start = F.col("piece") * F.lit(room).cast("long")
    full = start + room <= F.col("n_ids")
    return pieces.select(
        "doc_id", "piece", start.alias("start"), F.least(F.lit(room).cast("long"), F.col("n_ids") - start).alias("length"), "ids_crc32",
        F.when(full, F.col("first_full") + F.col("piece")).otherwise(F.col("tail_sequence")).alias("sequence_id"),
        F.when(full, F.lit(0).cast("long")).otherwise(F.col("tail_offset")).alias("offset"))
