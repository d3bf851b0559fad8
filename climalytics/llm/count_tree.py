"""An R-tree over count vectors.

Each set of hashes becomes a point: the number of its members in each of a fixed
number of hash groups.  Two sets can share at most the sum of the smaller counts of
each group, so the corner of largest counts of a tree node bounds the overlap of a
query with everything below it.  Points also carry a block (only points of one block
are compared) and a component (points already known to be connected are not reported).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GROUPS = 128
FANOUT = 16
CAP = 65_535  # a larger count is stored as this and then bounds nothing


def group_counts(hashes: np.ndarray) -> np.ndarray:
    return np.bincount((hashes % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).clip(max=CAP).astype(np.uint16)


def needed_overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Nine times the overlap of sets of sizes a and b at a Jaccard similarity of 0.8."""
    return 4 * (a.astype(np.int64) + b)


def most_shared(a: np.ndarray, i: np.ndarray, b: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Upper bounds of the members that set i of ``a`` and set j of ``b`` share, pair by pair."""
    out = np.empty(len(i), np.int64)
    for k in range(0, len(i), 16384):
        own = slice(k, k + 16384)
        least = np.minimum(a[i[own]], b[j[own]])
        out[own] = least.sum(axis=1, dtype=np.int64)
        if least.max() == CAP:
            out[own][(least == CAP).any(axis=1)] = 1 << 50
    return out


def fine_counts(hashes: np.ndarray) -> bytes:
    """Counts over a power of two of groups, about two members to a group; capped at 255."""
    groups = 1 << max(7, (len(hashes) // 2).bit_length())
    return np.bincount((hashes & np.uint64(groups - 1)).astype(np.int64), minlength=groups).clip(max=255).astype(
        np.uint8).tobytes()


def most_shared_fine(a: bytes, b: bytes) -> int:
    """``most_shared`` of two sets by their fine counts; the finer one is folded to the other."""
    a, b = (np.frombuffer(x, np.uint8).astype(np.int64) for x in (a, b))
    if len(a) < len(b):
        a, b = b, a
    least = np.minimum(a.reshape(-1, len(b)).sum(axis=0), b)
    return 1 << 50 if least.max() >= 255 else int(least.sum())


def read_counts(values: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.uint16).reshape(-1, GROUPS)


class CountTree:
    """Bulk-loaded bottom-up over points sorted by block, set size and first counts."""

    def __init__(self, block, size, component, counts):
        self.order = np.lexsort((counts[:, 0], size, block))
        block, size, component, counts = (x[self.order] for x in (block, size, component, counts))
        level = {"block": (block, block), "size": (size, size),
                 "component": (component, component), "most": counts}
        self.levels = [level]
        while len(level["most"]) > FANOUT:
            cut = np.arange(0, len(level["most"]), FANOUT)
            level = {k: (np.minimum.reduceat(v[0], cut), np.maximum.reduceat(v[1], cut))
                     for k, v in level.items() if k != "most"} | {
                         "most": np.maximum.reduceat(level["most"], cut, axis=0)}
            self.levels.append(level)

    def search(self, block, size, component, counts, at_once: int = 128) -> Iterator[tuple]:
        """(query, point) of the same block and another component whose bound allows a link.

        Only points at least as large as the query are reported, so each pair of a
        block is found from its smaller side (twice when both are the same size).
        """
        for start in range(0, len(block), at_once):
            q = np.arange(start, min(start + at_once, len(block)))
            top = len(self.levels[-1]["most"])
            q, p = np.repeat(q, top), np.tile(np.arange(top), len(q))
            for depth in range(len(self.levels) - 1, -1, -1):
                q, p = self._kept(self.levels[depth], q, p, block, size, component, counts)
                if depth:
                    below = len(self.levels[depth - 1]["most"])
                    q, p = np.repeat(q, FANOUT), (p[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    q, p = q[p < below], p[p < below]
            yield q, self.order[p]

    @staticmethod
    def _kept(level, q, p, block, size, component, counts):
        low, high = level["block"]
        keep = (low[p] <= block[q]) & (block[q] <= high[p])
        q, p = q[keep], p[keep]
        low, high = level["size"]
        keep = (high[p] >= size[q]) & (4 * low[p] <= 5 * size[q])
        low_c, high_c = level["component"]
        keep &= ~((low_c[p] == high_c[p]) & (low_c[p] == component[q]))
        q, p = q[keep], p[keep]
        if not len(q):
            return q, p
        shared = most_shared(counts, q, level["most"], p)
        keep = 9 * shared >= needed_overlap(size[q], np.maximum(level["size"][0][p], size[q]))
        return q[keep], p[keep]
