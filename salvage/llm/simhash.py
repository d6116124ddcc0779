"""Near-duplicate documents by SimHash fingerprints, found through Golay codewords.

A 64-bit fingerprint is cut into three segments, each read as a 23-bit word of
the perfect Golay code. A word lies within three bits of exactly one codeword,
so two words that differ in one bit share a codeword within four bits of both,
and each word has only one or six such codewords. Codeword numbers therefore
serve as keys that survive a changed bit.

If two fingerprints differ in three bits at most, either some segment is equal
and another differs in one bit at most, or each segment differs in exactly one
bit. Both cases give keys of 33 bits and more, so unrelated fingerprints seldom
meet, also among billions. Those that do are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salvage.llm.components import connected_components
from salvage.session import ensure_checkpoint_dir

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
MAX_BITS = 3
GENERATOR = 0b101011100011  # of the binary Golay code of length 23
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str, words: int = 3) -> int:
    """64 bits, each set if it is set in more than half of the hashes of the text's word shingles, repeats included."""
    found = text.encode("utf-8", "surrogatepass").lower().split()  # of bytes: A-Z and ASCII white space only
    if not found:
        return 0
    if len(found) < words:
        return xxhash.xxh64_intdigest(b" ".join(found), 42)
    total, n = np.zeros(64, "int64"), len(found) - words + 1
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = found[at:at + SHINGLES_AT_ONCE + words - 1]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*(part[i:] for i in range(words))))]
        total += np.unpackbits(np.array(hashes, "<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="int64")
    return int(np.packbits(2 * total > n, bitorder="little").view("<u8")[0])


@cache
def nearby_patterns() -> tuple[np.ndarray, np.ndarray]:
    """For each of the code's 2048 syndromes: the patterns of at most four bits that have it, nearest first, and how many."""
    bits = [syndrome(np.array([1 << i]))[0] for i in range(23)]
    patterns, counts = np.zeros((2048, 6), "int64"), np.zeros(2048, "int64")
    for size in range(5):
        for chosen in combinations(range(23), size):
            s = 0
            for i in chosen:
                s ^= bits[i]
            patterns[s, counts[s]] = sum(1 << i for i in chosen)
            counts[s] += 1
    return patterns, counts


def syndrome(words: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word when divided by the generator polynomial."""
    rest = words.astype("int64")
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ GENERATOR << bit - 11, rest)
    return rest


def codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the codewords within four bits of each word, nearest first, in six columns; and which are filled."""
    patterns, counts = nearby_patterns()
    s = syndrome(words)
    return (words[:, None] ^ patterns[s]) >> 11, np.arange(6) < counts[s][:, None]


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint (unsigned 64-bit): positions in ``prints``, and keys.

    Of two fingerprints that differ in up to three bits, at least one key is the same.
    """
    parts = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype("int64") for at, width in SEGMENTS]
    near = [codewords(p) for p in parts]
    every, rows, keys = np.arange(len(prints)), [], []

    def add(kind: int, key: np.ndarray, filled: np.ndarray) -> None:
        at, column = np.nonzero(filled)
        rows.append(every[at])
        keys.append(key[at, column] | kind << 40)

    for i in range(3):  # one segment equal, another within a bit
        for j in range(3):
            if i != j:
                add(3 * i + j, parts[i][:, None] << 12 | near[j][0], near[j][1])
    # Each segment within a bit. For such a pair, the nearest codeword of the one is among those of the other:
    # one fingerprint gives its nearest for the first two segments and all for the third, the other the reverse.
    (a, in_a), (b, in_b), (c, in_c) = near
    add(9, (a[:, :1] << 24 | b[:, :1] << 12) | c, in_c)
    both = (a[:, :, None] << 12 | b[:, None, :]).reshape(len(prints), -1)
    filled = (in_a[:, :, None] & in_b[:, None, :]).reshape(len(prints), -1)
    filled[:, 0] &= False  # given by the line above
    add(9, both << 12 | c[:, :1], filled)
    return np.concatenate(rows), np.concatenate(keys)


def close_prints(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints that share a key and differ in at most ``max_bits``.

    Links join each fingerprint to the first one of its group within the key,
    so there are fewer links than fingerprints, however many pairs are close.
    """
    order = np.lexsort((prints, keys))
    keys, prints = keys[order], prints[order]
    begin = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    size = np.diff(np.r_[begin, len(keys)])
    found_a, found_b = [], []
    pairs = begin[size == 2]
    near = np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits
    found_a.append(prints[pairs[near] + 1])
    found_b.append(prints[pairs[near]])
    for at, n in zip(begin[size > 2], size[size > 2]):
        left = np.unique(prints[at:at + n])
        while len(left) > 1:
            root, left = left[0], left[1:]
            edge = [root]
            while edge and len(left):  # what is reached once is not compared again
                near = np.bitwise_count(left ^ edge.pop()) <= max_bits
                new, left = left[near], left[~near]
                found_a.append(new)
                found_b.append(np.full(len(new), root))
                edge.extend(new)
    return np.concatenate(found_a), np.concatenate(found_b)


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` of its group.

    Two documents are linked if their fingerprints differ in at most
    ``max_bits`` (up to three); groups are the connected components. Null and
    empty texts have fingerprint zero. Rows with a null ``doc_id`` take part;
    their group's id is the smallest other one, or null. Repeated rows stay.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find pairs of up to {MAX_BITS} differing bits, not {max_bits}")
    ensure_checkpoint_dir(docs.sparkSession)

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t or "", words) for t in batch.column(1).to_pylist()], "<u8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view("<i8"))], ["doc_id", "print"])

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().view("<u8")
            for at in range(0, len(prints), 2000):
                rows, keys = bucket_keys(prints[at:at + 2000])
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[at:at + 2000][rows].view("<i8"))], ["key", "print"])

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy().view("<u8")) for b in batches]
        if parts:
            a, b = close_prints(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view("<i8")), pa.array(b.view("<i8"))], ["a", "b"])

    prints = docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, print long").checkpoint()
    # Equal fingerprints are one node: groups of copies, however large, meet here after a partial aggregation.
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    keys = nodes.select("print").mapInArrow(keyed, "key long, print long")
    links = keys.repartition("key").mapInArrow(linked, "a long, b long")
    parts = connected_components(links).withColumnRenamed("node", "print")
    grouped = nodes.join(parts, "print", "left").withColumn("component", F.coalesce("component", "print")).checkpoint()
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(smallest, "component").select("print", "component_id")
    return prints.join(found, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest ``doc_id``; all columns stay."""
    found = near_duplicates(docs, words, max_bits)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    chosen = docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
    return chosen.dropDuplicates(["doc_id"])
