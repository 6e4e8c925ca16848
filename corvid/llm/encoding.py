"""Encodes text columns with a public tokenizer, one distinct word at a time.

The vocabularies used here split a text at white space before they merge
pieces, so the ids of a text are those of its words in order.  Each block's
distinct words (with the white space before them) are encoded once and the ids
are gathered by index, which is several times faster than encoding running
text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa

from corvid.llm.words import SliceHasher, spans, text_blocks

#: Distinct words a task remembers before it starts its memory afresh.
REMEMBERED_WORDS = 400_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_SIGN = np.array([32 < b < 127 and not chr(b).isalnum() and chr(b) != "'" for b in range(256)])

#: Byte-level vocabularies write each byte as one printable character: itself
#: if it prints, else the next free one from U+0100 on.
_PRINTS = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
_HIDDEN = [b for b in range(256) if b not in _PRINTS]
BYTE_CHARACTERS = {b: b for b in _PRINTS} | {b: 256 + i for i, b in enumerate(_HIDDEN)}


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places where a text can be cut without changing its ids.

    These are the starts of texts, of runs of white space, and of signs after
    a letter.  After a character beyond ASCII, which may itself be white space,
    only a single blank before an ASCII letter, digit or sign is a safe place.
    Signs stay with their words where the text may hold a special token.
    """
    space = _SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        before, here, after = data[:-2], space[1:-1], data[2:]
        ascii_before = (before < 128) & ~space[:-2]
        single = (before >= 128) & (data[1:-1] == 32) & (after < 128) & ~space[2:]
        cut[1:-2] = here & (ascii_before | single)
        if b"<|" not in data.tobytes():
            cut[1:-1] |= _LETTER[data[:-1]] & _SIGN[data[1:]]
    cut[bounds] = True
    cut[-1] = False
    return np.flatnonzero(cut)


class WordEncoder:
    """Token ids of whole text columns by a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.folds = self.tokenizer.normalizer is not None
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.first, self.n = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.used = 0

    def _plain(self, word: str) -> str | None:
        """What the merge model takes for a word of Latin letters; null for
        all others, which need the tokenizer's own splitting."""
        letters = word.lstrip(" \n") if self.folds else word.removeprefix(" ")
        if not letters.isalpha() or max(letters) > "\u024f":
            return None
        if self.folds:
            word = "".join(map(str.lower, normalize("NFC", letters)))
            if not word.isalpha():
                return None
        return word.encode().decode("latin-1").translate(BYTE_CHARACTERS)

    def _encode(self, words: list[str]) -> list[list[int]]:
        merge = self.tokenizer.model.tokenize
        plain = [self._plain(w) for w in words]
        rest = iter(self.tokenizer.encode_batch_fast(
            [w for w, p in zip(words, plain) if p is None], add_special_tokens=False))
        return [next(rest).ids if p is None else [t.id for t in merge(p)] for p in plain]

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        encoded = self._encode(words)
        count = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(count.sum()))
        at, size = len(self.known), len(encoded)
        while at + size > len(self.first):
            self.first, self.n = np.resize(self.first, 2 * len(self.first)), np.resize(self.n, 2 * len(self.n))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        self.first[at:at + size] = self.used + np.cumsum(count) - count
        self.n[at:at + size] = count
        self.ids[self.used:self.used + len(flat)] = flat
        self.used += len(flat)
        self.known.update(zip(hashes, range(at, at + size)))

    def blocks(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yields ``(first row, ids, counts)`` for runs of rows of a text
        column: the ids of all their texts in order and the number per text."""
        for row, data, bounds in text_blocks(column):
            start = word_starts(data, bounds)
            if not len(start):
                yield row, np.zeros(0, np.uint32), np.zeros(len(bounds) - 1, np.int64)
                continue
            end = np.append(start[1:], len(data))
            distinct, example, which = np.unique(SliceHasher(data)(start, end),
                                                 return_index=True, return_inverse=True)
            if len(self.known) > REMEMBERED_WORDS:
                self._forget()
            keys = distinct.tolist()
            new = [i for i, k in enumerate(keys) if k not in self.known]
            if new:
                raw = data.tobytes()
                self._learn([keys[i] for i in new],
                            [raw[start[j]:end[j]].decode() for j in example[new]])
            word = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[which]
            n = self.n[word]
            total = np.concatenate([[0], np.cumsum(n)])
            yield (row, self.ids[spans(self.first[word], n)],
                   np.diff(total[np.searchsorted(start, bounds)]))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a Python worker, kept from task to task: the vocabulary
    is loaded once and words stay known."""
    return WordEncoder(path)


def release_encoder() -> None:
    """Gives a worker's encoder and its memory back, for steps that encode
    nothing but may run in a worker that has encoded before."""
    if word_encoder.cache_info().currsize:
        word_encoder.cache_clear()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # freed memory stays with the process otherwise
        if trim:
            trim(0)
