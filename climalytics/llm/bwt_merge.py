"""Merging Burrows-Wheeler transforms of text shards to find repeated strings.

Each shard of short texts is sorted alone.  The merged order of all suffixes is then found
without comparing any: starting from the shards laid end to end, every pass deals the
positions out by the character in front of them, which settles one more leading character
of every suffix.  The passes also carry which neighbours still agree, so after ``depth``
passes the intervals of suffixes with a common prefix of that length are known.  Suffixes that
agree with no other leave the passes.
"""

from __future__ import annotations

import numpy as np

MAX_TEXT = 128  # bytes; callers cut longer texts, so that each joins few passes of the sort


def shard_transform(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(suffix array, transform) of texts, each followed by an end mark.

    Positions count the marks: text i starts at offsets[i] + i.  Symbols are byte + 1, marks 0.
    Suffixes are sorted by their first seven symbols at once; then only those that still tie are
    sorted again, each time by twice as many symbols.
    """
    ends = offsets[1:] + np.arange(len(offsets) - 1)
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
    n, length = len(symbols), 7
    last = np.repeat(ends, np.diff(np.concatenate([[-1], ends])))
    key, at = symbols.astype(np.int64), np.arange(n)
    for i in range(1, length):
        key = key << 9 | symbols[np.minimum(at + i, last)]
    key[ends] = np.arange(-len(ends), 0)  # end marks keep the order of the texts
    order, rank, tied = np.empty(n, np.int64), np.empty(n, np.int64), np.arange(n)
    while len(tied):
        by = np.argsort(key)
        at, key = at[by], key[by]
        fresh = np.append(True, key[1:] != key[:-1])
        order[tied] = at
        rank[at] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
        tied = tied[~(fresh & np.append(fresh[1:], True))]
        at = order[tied]
        key = rank[at] * n + rank[np.minimum(at + length, last[at])]
        length *= 2
    return order, np.where(np.append(0, symbols[:-1])[order] == 0, 0, symbols[order - 1]).astype(np.uint16)


def common_prefix_groups(transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(group, place) in merged order of the suffixes that share their first ``depth`` bytes.

    ``place`` is the suffix's position in the shards laid end to end.  Suffixes that no other
    one agrees with are absent.  They leave as soon as they stand alone, since whatever is
    longer by characters in front stands alone too; later passes only deal out the repeats.
    """
    symbols, longer, base = np.concatenate(transforms), [], 0
    used = np.unique(symbols)
    if len(used) <= 256:  # one-byte symbols sort in one counting pass
        symbols = np.searchsorted(used, symbols).astype(np.uint8)
    for size in map(len, transforms):  # where the suffix with one more character stands in its shard
        own = np.empty(size, np.int32)
        own[np.argsort(symbols[base:base + size], kind="stable")] = np.arange(base, base + size, dtype=np.int32)
        longer.append(own)
        base += size
    longer = np.concatenate(longer)
    place, group = np.arange(len(symbols), dtype=np.int32), np.zeros(len(symbols), np.int32)
    for _ in range(depth):
        front = symbols[place]
        order = np.argsort(front, kind="stable")[np.count_nonzero(front == 0):]  # no text goes on before its start
        front, before = front[order], group[order]
        fresh = np.ones(len(order) + 1, bool)
        fresh[1:-1] = (front[1:] != front[:-1]) | (before[1:] != before[:-1])
        repeats = ~(fresh[:-1] & fresh[1:])
        place, group = longer[place[order[repeats]]], np.cumsum(fresh[:-1], dtype=np.int32)[repeats]
    return group, place


def smallest_owner(texts: list[bytes], owner: np.ndarray, depth: int, shard_bytes: int = 1 << 20) -> list[np.ndarray]:
    """Per text and start of a ``depth``-byte string in it, the smallest owner of that string."""
    arrays, transforms, spans, base = [], [], [], 0
    sizes = np.array([len(t) for t in texts], np.int64)
    cuts = np.unique(np.append(np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum(), shard_bytes)), len(texts)))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        offsets = np.concatenate([[0], np.cumsum(sizes[a:b])])
        suffixes, transform = shard_transform(np.frombuffer(b"".join(texts[a:b]), np.uint8), offsets)
        arrays.append(suffixes + base)
        transforms.append(transform)
        spans.append(base + offsets[:-1] + np.arange(b - a))
        base += len(transform)
    if not arrays:
        return []
    group, place = common_prefix_groups(transforms, depth)
    by_position = np.repeat(owner, sizes + 1)
    position = np.concatenate(arrays)[place]
    text_start = np.concatenate(spans)
    if len(group):
        cut = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        least = np.minimum.reduceat(by_position[position], cut)
        by_position[position] = np.repeat(least, np.diff(np.append(cut, len(group))))
    return [by_position[s:s + max(n - depth + 1, 0)] for s, n in zip(text_start.tolist(), sizes.tolist())]
