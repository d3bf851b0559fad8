"""Packing token sequences into windows of fixed length by minimum bin slack.

A document longer than the window is cut into whole windows and a rest.  Rests fill
further windows: the longest rest opens one, and a subset-sum search over the lengths
still unused (one big integer as a bitset of reachable sums) finds the multiset that
comes closest to the room left; its counts are read off by walking the search back.
Windows that no multiset fills are joined and cut again, and the tail of a pool is cut
at powers of two, so no window needs padding.

Packing runs in pools of neighbouring documents inside each input partition: there is
no shuffle, and a task holds one pool.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalytics.llm.corpus import documents, tokenizer_path
from climalytics.llm.tokens import shared_encoder

WINDOW = 4096
END_ID = 2
POOL_TOKENS = 1 << 22

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def fill(counts: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """Counts per length of a multiset with the largest sum not above ``room``.

    ``lengths`` lists the keys of ``counts`` from short to long.  Lengths near a third of
    the room are tried first: their sums cover the range soonest.
    """
    reach, steps, full = 1, [], 1 << room
    mask = (full << 1) - 1
    third, fits = bisect_right(lengths, room // 3), bisect_right(lengths, room)
    for length in chain(reversed(lengths[:third]), lengths[third:fits]):
        left, take = min(counts[length], room // length), 1
        while left > 0:  # 1, 2, 4, ... copies reach every count
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= (reach << length * take) & mask
            left, take = left - take, 2 * take
        if reach & full:
            break
    at, chosen = reach.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] += take
            at -= length * take
    return dict(chosen)


def pack(lengths: list[int], window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, start, length); every token lies in one piece.

    Each sequence is full or has a power of two of tokens.  Documents of length 0 get no piece.
    """
    sequences, rests, loose = [], defaultdict(list), []
    for i, n in enumerate(lengths):
        whole = n - n % window
        sequences += [[(i, s, window)] for s in range(0, whole, window)]
        if n > whole:
            rests[n - whole].append((i, whole, n - whole))
    counts = {k: len(v) for k, v in rests.items()}
    order = sorted(counts)
    while order:
        longest = order[-1]
        counts[longest] -= 1
        chosen = fill(counts, order, window - longest)
        for k, n in chosen.items():
            counts[k] -= n
        pieces = [rests[k].pop() for k, n in [(longest, 1), *chosen.items()] for _ in range(n)]
        if sum(p[2] for p in pieces) == window:
            sequences.append(pieces)
        else:
            loose += pieces
        for k in {longest, *chosen}:
            if not counts[k]:
                del order[bisect_left(order, k)]
    return sequences + _cut(loose, window)


def _cut(pieces: list[tuple[int, int, int]], window: int) -> list[list[tuple[int, int, int]]]:
    """Lay pieces end to end and cut at whole windows, then at ever smaller powers of two."""
    left = sum(p[2] for p in pieces)
    sequences, pieces = [], pieces[::-1]
    while left:
        room = window if left >= window else 1 << left.bit_length() - 1
        left -= room
        sequence = []
        while room:
            doc, start, n = pieces.pop()
            if n > room:
                pieces.append((doc, start + room, n - room))
            sequence.append((doc, start, min(n, room)))
            room -= min(n, room)
        sequences.append(sequence)
    return sequences


def packed_sequences(docs: DataFrame, vocabulary: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: its ids (unsigned 32-bit, little-endian) and its place.

    Null and empty texts have ``end_id`` alone.  Repeated rows and null doc_ids are packed
    like any others.  Only ``doc_id`` and ``text`` are read.  ``sequence_id`` is unique but
    has gaps between input partitions.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = shared_encoder(vocabulary), TaskContext.get().partitionId() << 36
        names, parts, held = [], [], 0
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                some = batch.slice(i, 512)
                ids, offsets = encoder.encode(some.column(1), end_id)
                names += some.column(0).to_pylist()
                parts.append((ids, offsets))
                held += len(ids)
                if held >= POOL_TOKENS:
                    out, number = _pool(names, parts, window, number)
                    yield from out
                    names, parts, held = [], [], 0
        if parts:
            yield from _pool(names, parts, window, number)[0]

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)


def _pool(names: list, parts: list, window: int, number: int) -> tuple[list[pa.RecordBatch], int]:
    ids = np.concatenate([p[0] for p in parts]).astype("<u4")
    lengths = np.concatenate([np.diff(p[1]) for p in parts])
    first = np.concatenate([[0], np.cumsum(lengths)])
    rows = []
    for k, sequence in enumerate(pack(lengths.tolist(), window)):
        at = 0
        for doc, start, n in sequence:
            rows.append((doc, start, n, number + k, at))
            at += n
    doc, start, n, sequence, at = (np.array(x, np.int64) for x in zip(*rows))
    begin = first[doc] + start
    out = []
    for i in range(0, len(doc), 4096):
        own = slice(i, i + 4096)
        data = [ids[a:a + b].tobytes() for a, b in zip(begin[own].tolist(), n[own].tolist())]
        out.append(pa.record_batch([
            pa.array([names[d] for d in doc[own].tolist()], pa.int64()), pa.array(start[own]), pa.array(n[own]),
            pa.array(data, pa.binary()), pa.array(lengths[doc[own]]), pa.array(sequence[own]), pa.array(at[own])],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]))
    return out, int(sequence.max()) + 1


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum in place of its ids."""
    packed = packed_sequences(documents(spark, data_dir), tokenizer_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
