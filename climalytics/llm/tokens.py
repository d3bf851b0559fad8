"""Encoding texts with a public vocabulary, one distinct word at a time.

The vocabulary's splitting rules never join characters across white space, nor a letter
with the marks that end a word.  A text's ids are therefore the ids of its words and
closing marks in a row.  Each distinct one is encoded once by the ``tokenizers`` library
and kept in a hash table of arrays; whole texts then are array lookups.
"""

from __future__ import annotations

import sys
import types
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa

from climalytics.llm.text import Hasher, text_pieces, word_ranges

# The table of distinct words starts anew beyond this size (about 100 MB).
WORDS_KEPT = 3_000_000
SLOTS = 1 << 23

_CLOSING = b".,;:!?#$%&*"


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: printable
    ones stand for themselves, the rest take the next free ones from 256 on."""
    table, free = {}, 256
    for b in range(256):
        if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174:
            table[b] = chr(b)
        else:
            table[b] = chr(free)
            free += 1
    return table


def _split_closing(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of words with their closing marks as ranges of their own, where a-z or A-Z precedes them."""
    closing, letter = np.zeros(256, bool), np.zeros(256, bool)
    closing[list(_CLOSING)] = True
    letter[65:91] = letter[97:123] = True
    marks = closing[data]
    at = np.flatnonzero(marks[end - 1])  # words that end in a mark
    if not len(at):
        return start, end
    last = np.arange(len(data))
    last[marks] = -1
    last = np.maximum.accumulate(last)[end[at] - 1]
    fits = (last >= start[at]) & letter[data[last]]
    at, cut = at[fits], last[fits] + 1
    starts = np.insert(start, at + 1, cut)
    ends = np.insert(end, at, cut)
    return starts, ends


class WordEncoder:
    """Ids of whole texts; equal to the library's own result without special tokens."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.characters = byte_characters()
        self.hasher = Hasher()
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.codes = np.zeros(SLOTS, np.int32)
        self.starts = np.zeros(1 << 16, np.int64)  # of each code's ids; grows by doubling
        self.flat = np.zeros(1 << 18, np.uint32)
        self.known = 0

    def _find(self, words: np.ndarray) -> np.ndarray:
        """Code of each hash, -1 if new."""
        out, left = np.full(len(words), -1, np.int64), np.arange(len(words))
        slot = (words & np.uint64(SLOTS - 1)).astype(np.int64)
        while len(left):
            key = self.keys[slot]
            hit = key == words[left]
            out[left[hit]] = self.codes[slot[hit]]
            on = ~hit & (key != 0)
            left, slot = left[on], (slot[on] + 1) & (SLOTS - 1)
        return out

    def _add(self, words: np.ndarray, ids: list[list[int]]) -> None:
        lengths = np.array([len(x) for x in ids], np.int64)
        flat = np.fromiter((i for x in ids for i in x), np.uint32, int(lengths.sum()))
        begin, n = int(self.starts[self.known]), len(words)
        while self.known + n + 1 > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        while begin + len(flat) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        self.flat[begin:begin + len(flat)] = flat
        self.starts[self.known + 1:self.known + n + 1] = begin + np.cumsum(lengths)
        left, slot = np.arange(n), (words & np.uint64(SLOTS - 1)).astype(np.int64)
        while len(left):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = words[left[free]]
            placed = self.keys[slot] == words[left]
            self.codes[slot[placed]] = self.known + left[placed]
            left, slot = left[~placed], (slot[~placed] + 1) & (SLOTS - 1)
        self.known += n

    def _word(self, word: str) -> list[int]:
        small = word.lower()  # may add marks; a final sigma has a lower case of its own
        if small.isalpha() and "Σ" not in word and is_normalized("NFC", word):
            seen = small if small.isascii() else small.encode().decode("latin-1").translate(self.characters)
            return [t.id for t in self.tokenizer.model.tokenize(seen)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, texts: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, offsets per text); ``end`` is appended to every text, a null one too."""
        parts, lengths = [np.empty(0, np.uint32)], [np.zeros(1, np.int64)]
        for _, data, offsets in text_pieces(texts):
            if self.known > WORDS_KEPT:
                self._clear()
            start, stop = _split_closing(data, *word_ranges(data, offsets))
            words = self.hasher.ranges(self.hasher.running(data, lower=False), start, stop) | np.uint64(1)
            codes = self._find(words)
            fresh = np.flatnonzero(codes < 0)
            if len(fresh):
                new, at = np.unique(words[fresh], return_index=True)
                raw, at = data.tobytes(), fresh[at]
                self._add(new, [self._word(raw[a:b].decode())
                                for a, b in zip(start[at].tolist(), stop[at].tolist())])
                codes[fresh] = self._find(words[fresh])
            begin = self.starts[codes]
            length = self.starts[codes + 1] - begin
            total = np.concatenate([[0], np.cumsum(length)])
            ids = self.flat[np.repeat(begin - total[:-1], length) + np.arange(total[-1])]
            ends = total[np.searchsorted(start, offsets)]
            if end is not None:
                ids = np.insert(ids, ends[1:], np.uint32(end))
            parts.append(ids)
            lengths.append(np.diff(ends) + (end is not None))
        return np.concatenate(parts), np.cumsum(np.concatenate(lengths))


def shared_encoder(path: str) -> WordEncoder:
    """The worker process's encoder for ``path``, which keeps its words from task to task.

    Functions shipped by value get fresh globals in every task, so it lives in a module
    of its own that only exists in the process.
    """
    kept = sys.modules.setdefault("_word_encoders", types.ModuleType("_word_encoders")).__dict__
    if path not in kept:
        kept[path] = WordEncoder(path)
    return kept[path]
