"""What each quality filter removes alone, after others, and in every order of the filters.

Filters overlap: a text that one removes would often have been removed by the next.  The
audit writes the filters that a document fails as a bit mask and counts documents per mask.
These few counts add up to the result of any order, so the texts are read once for all orders.

One filter removes copies of earlier texts.  A counting Bloom filter of text hashes clears
the texts that occur once; only the others travel in full to find their smallest doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climalytics.llm.corpus import documents, read_corpus_table, stored
from climalytics.llm.text import Hasher, mix, text_pieces, word_ranges

# A document fails a filter where its condition holds; COPIES is the filter of repeated texts.
FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct_words < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_chars",
    "D": "n_symbols > 0",
}
COPIES = "E"
SYMBOLS = b"#$%&*|"

COUNTERS_PER_TEXT = 8
HASHES = 3
MAX_COUNTERS = 1 << 30  # one bit each is sent to the tasks: 128 MB at most

_MEASURES = ["n_words", "n_distinct_words", "n_capitals", "n_symbols", "n_chars"]


def _measures(column: pa.Array, hasher: Hasher) -> Iterator[list[np.ndarray]]:
    symbol = np.isin(np.arange(256), list(SYMBOLS))
    for _, data, offsets in text_pieces(column):
        def per_text(hit: np.ndarray) -> np.ndarray:
            before = np.zeros(len(data) + 1, np.int64)
            np.cumsum(hit, out=before[1:])
            return np.diff(before[offsets])

        start, end = word_ranges(data, offsets)
        owner = np.searchsorted(offsets, start, "right") - 1
        words = hasher.ranges(hasher.running(data, lower=False), start, end)
        _, first = np.unique(mix(words + mix(owner.astype(np.uint64) + np.uint64(1))), return_index=True)
        n = len(offsets) - 1
        yield [np.bincount(owner, minlength=n), np.bincount(owner[first], minlength=n),
               per_text((data >= 65) & (data <= 90)), per_text(symbol[data]), per_text((data & 0xC0) != 0x80)]


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, part, text_hash`` and the measures that the filters use, one row per row of ``docs``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            pieces = list(_measures(batch.column(3), hasher))
            if pieces:
                yield pa.record_batch(
                    batch.columns[:3] + [pa.array(np.concatenate(c), pa.int64()) for c in zip(*pieces)],
                    ["doc_id", "part", "text_hash", *_MEASURES])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit(""))
                       .alias("part"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    return rows.mapInArrow(measure, "doc_id long, part string, text_hash long, "
                           + ", ".join(f"{m} long" for m in _MEASURES))


def _counter(hash_: Column, i: int, counters: int) -> Column:
    return F.pmod(F.xxhash64(hash_, F.lit(i)), F.lit(counters))


def may_repeat(hashes: DataFrame) -> Column:
    """A condition on ``text_hash`` that is false only for hashes that ``hashes`` holds once.

    Every hash raises HASHES counters; each task adds up its own and the exchange merges them.
    A hash with a counter at one is unique.  The counters grow with the rows up to
    MAX_COUNTERS; beyond about a hundred million rows fewer unique texts are cleared, which
    costs shuffle but changes no result.
    """
    wanted = COUNTERS_PER_TEXT * max(hashes.count(), 1)
    counters = min(max(1 << (wanted - 1).bit_length(), 64), MAX_COUNTERS)
    own = F.array_distinct(F.array(*(_counter(F.col("text_hash"), i, counters) for i in range(HASHES))))
    raised = (hashes.select(F.explode(own).alias("counter")).groupBy("counter").count().where("count > 1")
              .groupBy(F.expr("counter div 64").alias("word"))
              .agg(F.expr("bit_or(shiftleft(1L, int(counter % 64)))").alias("bits"))).toArrow()
    table = np.zeros(counters // 64, np.int64)
    table[raised["word"].to_numpy()] = raised["bits"].to_numpy()
    table = hashes.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    @F.arrow_udf("boolean")
    def all_raised(*positions: pa.Array) -> pa.Array:
        hit = np.ones(len(positions[0]), bool)
        for position in positions:
            p = position.to_numpy().astype(np.int64)
            hit &= (table.value[p >> 6] >> (p & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
        return pa.array(hit)

    return all_raised(*(_counter(F.col("text_hash"), i, counters) for i in range(HASHES)))


def failed_filters(docs: DataFrame, filters: dict[str, str] = FILTERS) -> DataFrame:
    """``doc_id, part, mask`` of every row of ``docs``: bit i is set where the document fails filter i.

    The last bit stands for texts that a row with a smaller doc_id holds as well.  Null texts
    count as empty and null sources as an empty part; a row without doc_id is neither a copy
    nor the original of one; rows that repeat a doc_id with the same text are all originals.
    """
    rows = stored(measured(docs), "measures")
    repeats = may_repeat(rows.select("text_hash"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    first = (docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
             .where(F.col("doc_id").isNotNull() & repeats)
             .groupBy("text").agg(F.min("doc_id").alias("doc_id"))
             .select(F.xxhash64("text").alias("text_hash"), "doc_id", F.lit(True).alias("original")).distinct())
    mask = sum((F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0))
                for i, condition in enumerate(filters.values())), F.lit(0))
    copy = F.col("repeats") & F.col("doc_id").isNotNull() & F.col("original").isNull()
    return (rows.withColumn("repeats", repeats).join(first, ["text_hash", "doc_id"], "left")
            .select("doc_id", "part", (mask + F.when(copy, F.lit(1 << len(filters))).otherwise(0)).alias("mask")))


def _effects(spark: SparkSession, names: str) -> DataFrame:
    """What each step of each order does to a document with a given mask."""
    rows = []
    for mask in range(1 << len(names)):
        failed = [n for i, n in enumerate(names) if mask >> i & 1]
        share = factorial(len(names)) // max(len(failed), 1)  # orders in which a failed filter comes first
        for order in permutations(names):
            remover = next((i for i, n in enumerate(order) if n in failed), len(order))
            rows += [(mask, "".join(order), step + 1, int(remover > step), int(remover == step),
                      int(name in failed and remover < step), int(failed == [name]), share * (name in failed))
                     for step, name in enumerate(order)]
    columns = ["mask", "filter_order", "step", "keeps", "removes", "late", "only", "share"]
    return spark.createDataFrame(pa.table([list(c) for c in zip(*rows)], columns)).withColumn(
        "step", F.col("step").cast("int"))


def audited(docs: DataFrame, labels: DataFrame, filters: dict[str, str] = FILTERS) -> DataFrame:
    """Counts per part, order of the filters and step; see :func:`failed_filters` for odd rows.

    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter, but removed
    before), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed
    by it although, or because, ``labels`` marks them), and ``shapley``: what its filter removes,
    summed over all orders.  Filter names are single letters.  An empty table gives no rows.
    """
    marks = (labels.where("doc_id is not null").groupBy("doc_id")
             .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                  F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    masks = (failed_filters(docs, filters).join(marks, "doc_id", "left").groupBy("part", "mask")
             .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("n_good"),
                  F.coalesce(F.sum("toxic"), F.lit(0)).alias("n_toxic")))
    effects = _effects(docs.sparkSession, "".join(filters) + COPIES)
    total = lambda n, effect, name: F.sum(F.col(n) * F.col(effect)).alias(name)
    return (masks.join(F.broadcast(effects), "mask").groupBy("part", "filter_order", "step").agg(
        total("n", "keeps", "kept"), total("n", "removes", "removed"), total("n", "late", "redundant"),
        total("n", "only", "unique_fails"), total("n_good", "removes", "good_lost"),
        total("n_toxic", "removes", "toxic_lost"), total("n", "share", "shapley")))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the document table, per source."""
    return audited(documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels"))
