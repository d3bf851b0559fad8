"""Vectorised text work on Arrow columns: bytes, words, lines and shingles.

A word is a run of bytes other than space and the control characters 9 to 13.
All functions take whole texts; a null text counts as empty.  Texts are handled
in pieces of about a quarter of a megabyte, always cut between documents, so the work
stays in a core's cache and memory follows the longest text and not the size of an
Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
SHINGLE_WORDS = 5

_PRIME = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def text_pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for consecutive rows of a string column.

    ``offsets`` has one entry more than the piece has rows and starts at 0.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(column))
        own = offsets[row:end + 1]
        yield row, data[own[0]:own[-1]], own - own[0]
        row = end


def is_space() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[32, 9, 10, 11, 12, 13]] = True
    return table


def lower_ascii() -> np.ndarray:
    """Byte table that lower-cases A-Z and leaves every other byte as it is."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Hasher:
    """Hashes of byte ranges from one running sum of byte value times power of a prime."""

    def __init__(self) -> None:
        self.values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_PRIME)) | np.uint64(1)
        self.lower = self.values[lower_ascii()]
        self._grow(1 << 16)

    def _grow(self, n: int) -> None:
        self.powers = self._series(_PRIME, n)
        self.inverse = self._series(pow(_PRIME, -1, 1 << 64), n)

    @staticmethod
    def _series(base: int, n: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    def running(self, data: np.ndarray, lower: bool) -> np.ndarray:
        if len(data) + 1 > len(self.powers):
            self._grow(2 * len(data) + 1)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((self.lower if lower else self.values)[data] * self.powers[:len(data)], out=out[1:])
        return out

    def ranges(self, running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each range [start, end): equal bytes give equal hashes wherever they stand."""
        return mix((running[end] - running[start]) * self.inverse[start])


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word never crosses a document's end."""
    solid = ~is_space()[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = solid
    before[offsets] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = solid
    after[offsets] = False
    return np.flatnonzero(solid & ~before[:-1]), np.flatnonzero(solid & ~after[1:]) + 1


def shingle_sets(column: pa.Array, hasher: Hasher) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its five-word shingles, A-Z lower-cased.

    A text with one to four words has its whole word sequence as its only shingle;
    a text without words has none.
    """
    k = SHINGLE_WORDS
    for _, data, offsets in text_pieces(column):
        start, end = word_ranges(data, offsets)
        words = hasher.ranges(hasher.running(data, lower=True), start, end)
        first = np.searchsorted(start, offsets)
        n = max(len(words) - k + 1, 0)
        joined = np.zeros(n, np.uint64)
        for i in range(k):
            joined += words[i:i + n] * hasher.values[i]
        joined = mix(joined)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= k:
                own = np.sort(joined[a:b - k + 1])
                yield own[np.append(True, own[1:] != own[:-1])]
            elif b > a:
                own = words[a:b] * hasher.values[b - a + k:b - a + k + b - a]
                yield mix(np.add.reduce(own, keepdims=True))
            else:
                yield np.empty(0, np.uint64)
