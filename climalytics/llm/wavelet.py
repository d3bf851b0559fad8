"""A wavelet matrix: counts of any symbol before any position, in a few bits per symbol."""

from __future__ import annotations

import numpy as np


class BitCounts:
    """Bits packed in 64-bit words with the number of ones before each word."""

    def __init__(self, bits: np.ndarray) -> None:
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        packed = np.packbits(bits, bitorder="little")
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.zeros(len(self.words), np.int64)
        np.cumsum(np.bitwise_count(self.words[:-1]), dtype=np.int64, out=self.before[1:])

    def ones(self, end: np.ndarray) -> np.ndarray:
        """Number of ones among the first ``end`` bits."""
        word = end >> 6
        mask = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletMatrix:
    """One level per bit of a symbol, highest first; each level sorts its zeros before its ones."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels = []
        for shift in reversed(range(bits)):
            bit = (symbols >> shift & 1).astype(bool)
            zeros = symbols[~bit]
            self.levels.append((shift, BitCounts(bit), len(zeros)))
            symbols = np.concatenate([zeros, symbols[bit]])

    def rank(self, symbol: int, end: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs among the first ``end`` symbols, for an array of ends."""
        start, end = np.zeros(1, np.int64), np.asarray(end, np.int64)
        for shift, counts, zeros in self.levels:
            if symbol >> shift & 1:
                start, end = zeros + counts.ones(start), zeros + counts.ones(end)
            else:
                start, end = start - counts.ones(start), end - counts.ones(end)
        return end - start
