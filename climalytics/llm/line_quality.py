"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its evidence is what it and its neighbouring lines look like:
shares of capitals, symbols, digits and punctuation, repeated words, repeated lines and
lengths.  A chain ties neighbours together; forward-backward sums give each line's
probability of being good, and their mean, weighted by line length, is the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climalytics.llm.corpus import documents, read_corpus_table, remainder
from climalytics.llm.text import Hasher, is_space, text_pieces, word_ranges

ACCEPTED = 0.7
# The model is fitted on at most this many labelled documents of each class, drawn by a
# hash of their ids, and on their lines in chains of at most CHAIN_LINES.
FIT_DOCUMENTS = 1500
CHAIN_LINES = 64
FIT_STEPS = 120

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#*$%&|<>", b"0123456789", b"!?", b".,;:'\"()-"]


def line_features(data: np.ndarray, offsets: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features per line, bytes per line, first line of each document and the end).

    A document of n line breaks has n + 1 lines, an empty one a single empty line.
    """
    breaks = np.flatnonzero(data == 10)
    doc_of = np.searchsorted(offsets, breaks, "right") - 1
    start = np.concatenate([offsets[:-1], breaks + 1])
    doc = np.concatenate([np.arange(len(offsets) - 1), doc_of])
    order = np.lexsort((start, doc))
    start, doc = start[order], doc[order]
    end = np.append(start[1:] - 1, offsets[-1]) if len(start) else start
    last = np.append(doc[1:] != doc[:-1], True) if len(doc) else np.empty(0, bool)
    end[last] = offsets[1:]
    first = np.searchsorted(doc, np.arange(len(offsets)))

    length = end - start
    share = lambda mask: (lambda c: c[end] - c[start])(
        np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])) / np.maximum(length, 1)
    columns = []
    for members in _CLASSES:
        table = np.zeros(256, bool)
        table[list(members)] = True
        columns.append(share(table[data]))
    running = hasher.running(data, lower=True)
    a, b = word_ranges(data, offsets)
    words = hasher.ranges(running, a, b)
    line = np.searchsorted(start, a, "right") - 1
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
    n_words = np.bincount(line, minlength=len(start))
    columns.append(np.bincount(line, same, minlength=len(start)) / np.maximum(n_words, 1))
    print_ = hasher.ranges(running, start, end) ^ (doc.astype(np.uint64) << np.uint64(32))
    seen = np.ones(len(start), bool)
    seen[np.unique(print_, return_index=True)[1]] = False
    columns.append((seen & (n_words > 0)).astype(float))
    columns.append(np.log1p(length) / 5)
    columns.append(np.minimum(length / np.maximum(n_words, 1), 40) / 10)
    columns.append((n_words == 0).astype(float))
    own = np.stack(columns, axis=1).astype(np.float32)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.hstack([own, before, after]), length, first


def forward_backward(good: np.ndarray, first: np.ndarray, chain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(probability that each line is good, summed probabilities of the four transitions).

    ``good`` is each line's log-odds, ``first`` the start of each chain and the end,
    ``chain`` the 2 x 2 transition scores.  All chains advance together, longest first.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    unary = np.stack([np.zeros_like(good), good], axis=1)
    unary = np.exp(unary - unary.max(axis=1, keepdims=True))
    move = np.exp(chain)
    forward, backward = np.zeros((len(good), 2)), np.ones((len(good), 2))
    active = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), "right")
    for t, n in enumerate(active):
        at = begin[:n] + t
        now = unary[at] * (forward[at - 1] @ move if t else 1.0)
        forward[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = begin[:active[t]] + t
        now = (unary[at] * backward[at]) @ move.T
        backward[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    marginal = both / both.sum(axis=1, keepdims=True)
    inner = np.ones(len(good), bool)
    inner[begin[lengths > 0]] = False
    at = np.flatnonzero(inner)
    pair = forward[at - 1][:, :, None] * move * (unary[at] * backward[at])[:, None, :]
    return marginal[:, 1], (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def fit(samples: list[tuple[np.ndarray, int]]) -> dict:
    """Weights by gradient ascent on the likelihood; each class weighs the same in total."""
    pieces = [(x[i:i + CHAIN_LINES], y) for x, y in samples for i in range(0, len(x), CHAIN_LINES)]
    x = np.concatenate([p[0] for p in pieces]).astype(float)
    first = np.concatenate([[0], np.cumsum([len(p[0]) for p in pieces])])
    y = np.repeat([p[1] for p in pieces], np.diff(first)).astype(float)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = np.hstack([(x - mean) / scale, np.ones((len(x), 1))])
    per_line = np.concatenate([np.full(len(s[0]), 1 / len(s[0])) for s in samples])  # documents weigh the same
    per_line *= np.where(y == 1, 0.5 / max(per_line[y == 1].sum(), 1), 0.5 / max(per_line[y == 0].sum(), 1))
    weights, chain = np.zeros(x.shape[1]), np.zeros((2, 2))
    stay = np.eye(2) * [[(y == 0).mean()], [(y == 1).mean()]]
    speed, square = np.zeros(x.shape[1] + 4), np.zeros(x.shape[1] + 4)
    for step in range(1, FIT_STEPS + 1):
        p, moves = forward_backward(x @ weights, first, chain)
        slope = np.concatenate([x.T @ ((y - p) * per_line) - 1e-4 * weights,
                                (stay - moves / max(moves.sum(), 1) - 1e-2 * chain).ravel()])
        speed, square = 0.9 * speed + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = 0.1 * (speed / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights, chain = weights + move[:-4], chain + move[-4:].reshape(2, 2)
    return {"mean": mean, "scale": scale, "weights": weights, "chain": chain}


def fit_line_quality(docs: DataFrame, labels: DataFrame) -> dict | None:
    """Fit on labelled documents: ``labels`` has doc_id and quality (1 good, 0 bad).

    Lines take their document's label.  Returns None if a class has no example.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = known.where("false")
    for value in (0, 1):
        chosen = chosen.unionAll(known.where(F.col("quality") == value).orderBy(
            F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for row, data, offsets in text_pieces(batch.column(1)):
                x, _, first = line_features(data, offsets, hasher)
                yield pa.record_batch([
                    batch.column(0).slice(row, len(offsets) - 1),
                    pa.array([x[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())],
                    ["quality", "lines"])

    rows = (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id")
            .select("quality", "text").mapInArrow(features, "quality int, lines binary").collect())
    if len({r[0] for r in rows}) < 2:
        return None
    width = 3 * (len(_CLASSES) + 5)
    return fit([(np.frombuffer(r[1], np.float32).reshape(-1, width), r[0]) for r in rows])


def line_quality(text: Column, model: dict | None) -> Column:
    """The length-weighted share of good lines of a text, 0 to 1.

    A null text counts as empty and is scored as one empty line.  Without a model every score is 0.5.
    """
    if not model:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        hasher, out = Hasher(), np.empty(len(texts))
        for row, data, offsets in text_pieces(texts):
            x, length, first = line_features(data, offsets, hasher)
            odds = (x - model["mean"]) / model["scale"] @ model["weights"][:-1] + model["weights"][-1]
            good, _ = forward_backward(odds.clip(-30, 30), first, model["chain"])
            weight = length + 1.0
            out[row:row + len(offsets) - 1] = np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(
                weight, first[:-1])
        return pa.array(out.clip(0, 1))

    return score(text.cast("string"))


def with_line_quality(docs: DataFrame, model: dict | None, name: str = "line_quality") -> DataFrame:
    """``docs`` with one more column, the :func:`line_quality` of ``text``; a column called ``name`` is replaced."""
    return docs.withColumn(name, line_quality(F.col("text"), model))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a quarter of the ids is held out of fitting."""
    docs, labels = documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    model = fit_line_quality(docs, labels.where(remainder("doc_id", 4) != 2))
    return with_line_quality(docs.select("doc_id", "text"), model, "score").select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
