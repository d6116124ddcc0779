"""Token ids of texts, as the tokenizers or sentencepiece library gives them, for use inside Spark tasks."""

from __future__ import annotations

import gc
import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import SparkSession

# Texts of these characters only can be cut wherever a letter is followed by something else or a space
# follows a non-space: no combining marks, no number letters, no white space but blanks and line ends.
# An underscore is a sign like others: tokenizers keep a row of signs together.
PLAIN = re.compile(r"[ \n!-~À-įı-ɏ]*")
# Ranges are matched twice as fast as classes like \w. Some letters lie outside PLAIN once they are lower-cased.
SIGN, LETTER = r"[!-/:-@\[-`{-~×÷]", r"[^\n -@\[-`{-~×÷]"
WORD = rf"(?:{LETTER}+|{SIGN}+{LETTER}*|[0-9]+{LETTER}*)"
PIECE, PIECE_WITH_BLANKS = re.compile(WORD), re.compile(rf"[ \n]*{WORD}|[ \n]+")
#: Words after which those not used again are forgotten; a running task keeps twice as many at most, at about 150 bytes each.
KEPT_WORDS = 150_000
#: Words that are encoded in one text.
JOINED_WORDS = 1000
#: Texts that are cut into words at a time.
SLICE = 200


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file, each distinct word once while it is kept.

    Byte-level tokenizers split a text into words before they look up any
    token, so the ids of a text are those of its words in a row. Texts for
    which that does not hold (special tokens, characters outside ``PLAIN``),
    and tokenizers of other kinds, are encoded whole.
    """

    def __init__(self, content: bytes):
        import tokenizers

        text = content.decode("utf-8")
        self.tokenizer = tokenizers.Tokenizer.from_str(text)
        config = json.loads(text)
        self.special = [t["content"] for t in config.get("added_tokens") or []]
        steps = config.get("pre_tokenizer") or {}
        steps = steps.get("pretokenizers", [steps])
        self.by_word = any(s.get("type") == "ByteLevel" for s in steps) and not any(s.get("add_prefix_space") for s in steps)
        spaced, joined, upper, lower = self._ids([" a\n b ", "a", "A", "b"])
        # Tokenizers that ignore case and blanks have fewer distinct words to look up.
        self.folds_case, self.ignores_blanks = upper == joined, spaced == joined + lower
        self.pieces = PIECE if self.ignores_blanks else PIECE_WITH_BLANKS
        suffix = (config.get("model") or {}).get("end_of_word_suffix")
        ending = [i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]
        #: True for ids that end a word, if the vocabulary marks them.
        self.ends_word = np.isin(np.arange(max(ending) + 1), ending) if ending and self.ignores_blanks else None
        self.words: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for at in range(0, len(texts), SLICE):
            cut = [self.pieces.findall(t.lower() if self.folds_case else t) if self._is_plain(t) else None for t in texts[at:at + SLICE]]
            self._learn(set().union(*(c for c in cut if c is not None)))
            for text, pieces in zip(texts[at:at + SLICE], cut):
                yield self._ids([text])[0] if pieces is None else b"".join(map(self.words.__getitem__, pieces))

    def _is_plain(self, text: str) -> bool:
        return self.by_word and PLAIN.fullmatch(text) is not None and not any(s in text for s in self.special)

    def forget(self) -> None:
        """Free the memory of all words."""
        self.words, self.earlier = {}, {}

    def _learn(self, pieces: set[str]) -> None:
        if len(self.words) > KEPT_WORDS:
            self.words, self.earlier = {}, self.words
        missing = pieces - self.words.keys()
        known = missing & self.earlier.keys()
        self.words.update((p, self.earlier[p]) for p in known)
        new = missing - known
        if self.ends_word is not None:
            letters = [p for p in new if p.isalpha()]
            self.words.update(zip(letters, self._joined_ids(letters)))
            new.difference_update(letters)
        single = list(new)
        self.words.update(zip(single, self._ids(single)))

    def _joined_ids(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word, many encoded as one text with blanks between them: less than half the work of encoding each."""
        for at in range(0, len(words), JOINED_WORDS):
            part = words[at:at + JOINED_WORDS]
            ids = self._ids([" ".join(part)])[0]
            last = np.frombuffer(ids, "<u4")
            ends = 4 * np.flatnonzero(self.ends_word[np.minimum(last, len(self.ends_word) - 1)] & (last < len(self.ends_word))) + 4
            if len(ends) == len(part):
                yield from (ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist()))
            else:  # the tokenizer cuts some of these words
                yield from self._ids(part)

    def _ids(self, texts: list[str]) -> list[bytes]:
        collecting = gc.isenabled()
        gc.disable()  # thousands of short-lived results would set off full collections over the kept words
        try:
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [array("I", e.ids).tobytes() for e in found]
        finally:
            if collecting:
                gc.enable()


class PieceEncoder:
    """Encodes texts with a ``sentencepiece`` model."""

    def __init__(self, content: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            yield array("I", self.model.encode(text)).tobytes()

    def forget(self) -> None:
        """Nothing is kept between texts."""


_LOADED: dict[str, WordEncoder | PieceEncoder] = {}


class SharedTokenizer:
    """A tokenizer file read once by the driver and sent to the executors, which need no copy of their own."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            content = file.read()
        self.digest = hashlib.sha256(content).hexdigest()
        self.kind = PieceEncoder if path.endswith(".model") else WordEncoder
        self.content = spark.sparkContext.broadcast(content)

    @contextmanager
    def encoder(self) -> Iterator[WordEncoder | PieceEncoder]:
        """The encoder of this Python worker, loaded at its first use; its words go when the task ends."""
        if self.digest not in _LOADED:
            _LOADED[self.digest] = self.kind(self.content.value)
        try:
            yield _LOADED[self.digest]
        finally:
            _LOADED[self.digest].forget()
