"""Token records, token counts and packing against the tokenizer library itself."""

import os
import uuid
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from salvage.llm import packing, records, token_counts
from salvage.llm.encoding import SharedTokenizer, WordEncoder

# Made-up texts with odd content: special tokens, combining marks, unusual white space, number letters.
TEXTS = ["", None, "Plain words, it's fine.", "  two  blanks\n\nlines \n end ", "a<|endoftext|> b", "été café ²5 x²,7",
         "tab\tand\x1cseparator\x85 here", "漢字 ΣΑΣ mixed A1b2_c", "same text", "same text", "long " * 5000]
SCHEMA = "doc_id long, text string, n_tokens string"


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, t, "an extra column") for i, t in enumerate(TEXTS)] + [(3, "repeated id", None), (None, "no id", None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_encoder_equals_library(name):
    with open(path(name), "rb") as file:
        encoder = WordEncoder(file.read())
    library = Tokenizer.from_file(path(name))
    texts = [t or "" for t in TEXTS]
    assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_source_code_and_markup_equal_library(name):
    with open(path(name), "rb") as file:
        encoder = WordEncoder(file.read())
    library, rng = Tokenizer.from_file(path(name)), np.random.default_rng(8)
    texts = ["self._foo(_x)", "a_.b", "__init__.py", "x_1 = _'s'", "**_bold_** <a_b href='_'>", "1_000 _2_ _ __"]
    texts += ["".join(rng.choice(list("ab_.('1 \ns<A"), 30)) for _ in range(2000)]
    assert all(encoder._is_plain(t) for t in texts)
    assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_records_round_trip(spark, docs, tmp_path):
    folder = f"file://{tmp_path}/{uuid.uuid4().hex}"
    index = records.write_records(docs, SharedTokenizer(spark, path("word_bpe_49k.json")), folder, 2, 49408).collect()
    found = sorted((r for r in records.summarize_records(spark, folder).collect()), key=lambda r: r.start)
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    expected = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids + [2] for r in docs.collect() if r.doc_id != 3}
    assert [r.doc_id is None for r in found] == [True] + [False] * (len(found) - 1)
    assert [r.doc_id for r in found[1:]] == sorted(r.doc_id for r in found[1:])
    at = 0
    for r in found:
        assert r.start == at
        at += r.n_tokens
        if r.doc_id != 3:
            assert (r.n_tokens, r.ids_crc32) == (len(expected[r.doc_id]), crc(expected[r.doc_id]))
    for r in index:
        if r.doc_id != 3:
            assert records.read_ids(folder, r.shard, r.position, r.width, r.n_ids).tolist() == expected[r.doc_id]


def test_damaged_record_is_reported():
    record = records.frame(b"payload")
    assert records.unframe(memoryview(record), 0) == b"payload"
    with pytest.raises(ValueError):
        records.unframe(memoryview(record[:14] + b"x" + record[15:]), 0)


def test_counts_use_the_cache(spark, docs, tmp_path):
    tokenizer, cache = SharedTokenizer(spark, path("byte_bpe_50k.json")), f"file://{tmp_path}/cache"
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    expected = sorted((str(r.doc_id), len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
    for _ in range(2):
        found = token_counts.count_tokens(docs, tokenizer, cache, 512).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in found) == expected
        assert all(r.over_limit == (r.n_tokens > 512) for r in found)
        assert spark.read.parquet(cache).count() == len({r.text or "" for r in docs.collect()})  # nothing is counted twice


def check_packing(rows, expected, room):
    """Every document's pieces are whole and in order, and no sequence overflows or has gaps."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= room
    for doc_id, ids in expected.items():
        pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc_id)
        assert pieces == [(i, at, len(ids[at:at + room]), crc(ids[at:at + room])) for i, at in enumerate(range(0, len(ids), room))]
    return len(sequences)


def test_packing(spark, docs):
    room = 64
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    expected = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.collect() if r.doc_id != 3}
    rows = packing.pack_documents(docs, SharedTokenizer(spark, path("word_bpe_49k.json")), room, 0).collect()
    assert check_packing(rows, expected, room) <= -(-sum(r.length for r in rows) // room) + 1
    assert packing.pack_documents(docs.limit(0), SharedTokenizer(spark, path("word_bpe_49k.json")), room, 0).count() == 0


def fewest_bins(lengths, room):
    """By trying every way."""
    best = len(lengths)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for b in range(len(bins)):
            if bins[b] + lengths[i] <= room:
                place(i + 1, bins[:b] + [bins[b] + lengths[i]] + bins[b + 1:])
        place(i + 1, [*bins, lengths[i]])

    place(0, [])
    return best


def test_bin_completion_beats_best_fit():
    rng, better = np.random.default_rng(5), 0
    for _ in range(150):
        lengths = rng.integers(1, 14, 9).tolist()
        found = packing.complete_bins(lengths, 20)
        assert sorted(i for b in found for i in b) == list(range(9)) and all(sum(lengths[i] for i in b) <= 20 for b in found)
        first = len(packing.best_fit(lengths, 20))
        assert fewest_bins(lengths, 20) <= len(found) <= first
        better += len(found) < first
    assert len(packing.complete_bins([9, 8, 6, 6, 6, 5], 20)) == 2 and better > 0


def test_groups_of_long_texts_are_searched_to_the_end():
    lengths = [19] * 6000 + [9, 8, 6, 6, 6, 5]
    assert len(packing.best_fit(lengths, 20)) == 6003 and len(packing.complete_bins(lengths, 20)) == 6002
