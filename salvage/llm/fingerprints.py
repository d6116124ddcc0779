"""Document fingerprints: every word-shingle hash below a fixed fraction of the hash range.

The fraction is the same for all documents, so a long text keeps more hashes
than a short one, fingerprints of parts merge into that of the whole by union,
and two of them estimate how much of a short text lies in a very long one. All
of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salvage.functions.bind import let

SHINGLE_WORDS = 5
#: One in so many hashes is kept.
SCALE = 8


def sketch(text: Column, words: int = SHINGLE_WORDS, scale: int = SCALE) -> Column:
    """The kept hashes of a text in ascending order, as ``array<bigint>``.

    Words are parted by white space, and case does not count. A text of fewer
    words is one shingle. If no hash is small enough the smallest is kept, so
    every text with a word has a fingerprint; others, and null, have an empty one.
    """
    bound = -(1 << 63) + (1 << 64) // scale

    def of(found: Column) -> Column:
        last = F.greatest(F.size(found) - (words - 1), F.lit(1))
        hashes = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(found, i, words)))
        return let(hashes, lambda h: let(F.filter(h, lambda x: x < bound), lambda kept: F.when(F.size(kept) > 0, F.array_sort(F.array_distinct(kept))).otherwise(F.array(F.array_min(h)))))

    found = F.split(F.trim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\x0b\f\r")), r"\s+")
    return let(found, lambda w: F.when(w[0] == "", F.array().cast("array<bigint>")).otherwise(of(w)))


def printed(kept: Column) -> Column:
    """A fingerprint as text: 16 hex digits for each hash."""
    return F.lower(F.array_join(F.transform(kept, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of all shingles of two texts that both have, from 0 to 1; 1 for two without any."""
    def of(both: Column) -> Column:
        every = F.size(a) + F.size(b) - both
        return F.when(every == 0, 1.0).otherwise(both / every)

    return let(F.size(F.array_intersect(a, b)), of)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has too, from 0 to 1; 1 if it has none."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))
