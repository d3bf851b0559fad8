"""Language identification by error-correcting output codes.

Each language has a codeword of bits.  One binary classifier per bit, linear in the
frequencies of hashed three-byte n-grams, predicts that bit for a text; the language whose
codeword has the smallest loss, each bit weighted by its classifier's accuracy, wins.  A
wrong bit is outvoted by the others.  Texts whose two best codewords are close are flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climalytics.llm.corpus import documents, remainder
from climalytics.llm.text import lower_ascii, text_pieces

BUCKETS = 1 << 13
# The classifiers are fitted on at most this many documents, the same number per language,
# drawn by a hash of their ids.
FIT_DOCUMENTS = 1600
RIDGE = 1e-2
AMBIGUOUS = 0.6
CODE_BITS = 31


def codewords(n: int) -> np.ndarray:
    """One row of -1 and 1 per language.

    Up to five languages use every way to part them in two; more use the widest-spaced
    of many seeded random codes.
    """
    if n <= 5:
        parts = [bits for bits in product([-1, 1], repeat=n) if bits[0] == 1 and -1 in bits]
        return np.array(parts, float).reshape(-1, n).T
    random, best, widest = np.random.default_rng(5), None, -1
    for _ in range(200):
        code = random.choice([-1.0, 1.0], (n, CODE_BITS))
        apart = (CODE_BITS - code @ code.T) / 2 + np.eye(n) * CODE_BITS
        if apart.min() > widest and (abs(code.sum(axis=0)) < n).all():
            best, widest = code, apart.min()
    return best


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of the n-gram that starts at each byte, whether it lies within one document)."""
    low = lower_ascii()[data].astype(np.uint32)
    n = max(len(low) - 2, 0)
    packed = low[:n] | low[1:n + 1] << 8 | low[2:n + 2] << 16
    whole = np.ones(n, bool)
    for end in (offsets[1:-1] - 1, offsets[1:-1] - 2):
        whole[end[(end >= 0) & (end < n)]] = False
    return (packed * np.uint32(2654435761)) >> np.uint32(32 - 13), whole


def fit_language_codes(docs: DataFrame) -> dict | None:
    """Fit on the rows of ``docs`` (doc_id, text, lang) with a text and a language.

    Rows that repeat a doc_id within a language count once, by their smallest text.
    """
    known = docs.where("lang is not null and text is not null").select(
        F.col("lang").cast("string").alias("lang"), "doc_id", F.col("text").cast("string").alias("text"))
    names = sorted(r[0] for r in known.select("lang").distinct().collect())
    if not names:
        return None
    # A threshold on the hash leaves a few times the wanted documents, so ranking them is cheap.
    wanted, place = max(FIT_DOCUMENTS // len(names), 1), F.xxhash64("doc_id")
    shares = known.groupBy("lang").agg((4.0 * wanted / F.greatest(F.approx_count_distinct("doc_id"), F.lit(1))).alias("share"))
    drawn = (known.join(F.broadcast(shares), "lang").where(place / 2.0 ** 64 + 0.5 < F.col("share"))
             .groupBy("lang", "doc_id").agg(F.min("text").alias("text"))
             .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(place, "doc_id")))
             .where(F.col("place") <= wanted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_pieces(batch.column(1), 1):  # one document at a time
                bucket, whole = ngram_buckets(data, offsets)
                counts = np.bincount(bucket[whole], minlength=BUCKETS)
                share = (counts / max(counts.sum(), 1)).astype(np.float32)
                yield pa.record_batch([batch.column(0).slice(row, 1), pa.array([share.tobytes()], pa.binary())],
                                      ["lang", "shares"])

    rows = drawn.select("lang", "text").mapInArrow(
        count, "lang string, shares binary").collect()
    x = np.stack([np.frombuffer(r[1], np.float32) for r in rows])
    scale = 1 / np.sqrt(x.mean(axis=0) + 1e-6)
    x = x * scale
    code = codewords(len(names))
    target = code[[names.index(r[0]) for r in rows]]
    kernel = x @ x.T + 1
    weight = np.linalg.solve(kernel + RIDGE * np.trace(kernel) / len(x) * np.eye(len(x)), target)
    right = (np.sign(kernel @ weight) == target).mean(axis=0) if code.size else np.ones(0)
    return {"names": names, "code": code, "bits": ((x.T @ weight) * scale[:, None]).astype(np.float32),
            "bias": weight.sum(axis=0), "trust": right / max(right.sum(), 1e-9)}


def identify_languages(docs: DataFrame, model: dict | None) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) of every row of ``docs`` (doc_id, text).

    Texts that are null or have no letter are ``und`` with score 0, as is everything
    without a model.  The score is the best language's share of all languages' odds.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for _, data, offsets in text_pieces(batch.column(1)):
                bucket, whole = ngram_buckets(data, offsets)
                bucket, ends = bucket[whole], np.concatenate([[0], np.cumsum(whole)])[np.minimum(offsets, len(whole))]
                total = np.diff(ends)
                votes = np.zeros((len(total), model["code"].shape[1]))
                for b in range(votes.shape[1]):
                    run = np.concatenate([[0], np.cumsum(model["bits"][:, b][bucket], dtype=np.float64)])
                    votes[:, b] = (run[ends[1:]] - run[ends[:-1]]) / np.maximum(total, 1) + model["bias"][b]
                loss = (np.exp(-votes[:, None, :] * model["code"]) * model["trust"]).sum(axis=2)
                odds = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
                scores.append((odds / odds.sum(axis=1, keepdims=True)).max(axis=1))
                names += [model["names"][i] for i in loss.argmin(axis=1)]
            yield pa.record_batch([
                batch.column(0), batch.column(2), pa.array(names, pa.string()),
                pa.array(np.concatenate(scores) if scores else np.empty(0))], ["doc_id", "letters", "lang", "odds"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"),
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    rows = (rows.mapInArrow(predict, "doc_id long, letters boolean, lang string, odds double") if model else
            rows.selectExpr("doc_id", "false as letters", "'und' as lang", "0D as odds"))
    return rows.select("doc_id", F.when(F.col("letters"), F.col("lang")).otherwise("und").alias("lang_pred"),
                       F.when(F.col("letters"), F.col("odds")).otherwise(0.0).alias("score"),
                       (~F.col("letters") | (F.col("odds") < AMBIGUOUS)).alias("ambiguous"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the ids is held out of fitting."""
    docs = documents(spark, data_dir)
    model = fit_language_codes(docs.where(remainder("doc_id", 4) != 2))
    return identify_languages(docs, model).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")
