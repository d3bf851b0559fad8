"""Finding benchmark passages in documents, also when their numbers and names were changed.

Words become templates: numbers, units and names turn into typed placeholders, all others
into their lower-case letters.  Windows of eight template words are joined by hash between
benchmark and documents.  A window that holds the item's own values counts as it is.  Windows
with other values must rename consistently: a name that the item repeats stands for one and
the same name.  Equal numbers may play different roles, so each may change on its own.

Copies are also found by windows of the lower-cased words themselves, so passages made mostly
of numbers and names, or written in capitals, match too.  An item of fewer than eight words
matches wherever all its words stand in a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalytics.llm.corpus import bit_table, documents, hits, read_corpus_table
from climalytics.llm.text import Hasher, mix, text_pieces, word_ranges

WINDOW = 8
# A template window needs this many words that are no placeholders.
PLAIN_WORDS = 4
# An item is found where this many of its windows match in a row of one alignment, or half
# of them if it has fewer than twice as many.
MATCHES = 5
# Units of measure that count as one placeholder.
UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal s sec min h hr hours minutes seconds days weeks "
         "months years % $ € £ usd eur dollars euros cents percent degrees kmh mph metres meters miles litres").split()

_NUMBER, _UNIT, _NAME = 3, 5, 7  # hashes of the placeholders


def template(data: np.ndarray, offsets: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, ...]:
    """(hash per template word, per word, whether it is plain, start, end, first word of each document).

    A name is a capitalised word that does not open a sentence or line.
    """
    start, end = word_ranges(data, offsets)
    first = np.searchsorted(start, offsets)
    mark = np.zeros(256, bool)
    mark[list(b"!\"#&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True
    solid = np.flatnonzero(~mark[data]) if len(data) else np.empty(0, np.int64)
    solid = np.append(solid, len(data))
    a = np.minimum(solid[np.searchsorted(solid, start)], end)  # the word without marks around it
    b = np.clip(solid[np.searchsorted(solid, end) - 1] + 1, a, end)
    running = hasher.running(data, lower=True)
    words = hasher.ranges(running, a, b)
    own = np.where(b > a, words, hasher.ranges(running, start, end))  # signs such as + stay apart
    lead = data[np.minimum(a, max(len(data) - 1, 0))] if len(data) else np.empty(0, np.uint8)
    digits = np.zeros(256, bool)
    digits[list(b"0123456789.,:/%-")] = True
    other = np.concatenate([[0], np.cumsum(~digits[data])])
    number = (lead >= 48) & (lead <= 57) & (other[b] == other[a]) & (b > a)
    units = " ".join(UNITS).encode()
    unit_data = np.frombuffer(units, np.uint8)
    unit = np.isin(words, hasher.ranges(hasher.running(unit_data, True), *word_ranges(
        unit_data, np.array([0, len(units)]))))
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    opens = np.ones(len(start), bool)
    opens[1:] = np.isin(data[end[:-1] - 1], list(b".!?:")) | (breaks[start[1:]] > breaks[end[:-1]])
    opens[first[:-1][first[:-1] < len(start)]] = True
    name = (lead >= 65) & (lead <= 90) & ~opens & ~number & ~unit
    for kind, where in ((_UNIT, unit), (_NUMBER, number), (_NAME, name)):
        words[where] = kind
    return words, own, ~(unit | number | name), a, b, first


def windows(words: np.ndarray, first: np.ndarray, hasher: Hasher, size: int = WINDOW,
            plain: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(position, hash) of every window of ``size`` words inside one document.

    With ``plain``, words are templates and a window needs enough plain ones.
    """
    n = max(len(words) - size + 1, 0)
    joined = np.full(n, 0 if plain is not None else size, np.uint64)
    for i in range(size):
        joined += words[i:i + n] * hasher.values[i]
    fits = np.ones(n, bool)
    if plain is not None:
        enough = np.concatenate([[0], np.cumsum(plain)])
        fits = enough[size:size + n] - enough[:n] >= PLAIN_WORDS
    for k in range(1, size):
        crossing = first[1:-1] - k
        fits[crossing[(crossing >= 0) & (crossing < n)]] = False
    at = np.flatnonzero(fits)
    return at, mix(joined[at])


def template_windows(texts: DataFrame, table: np.ndarray | None = None, short: list[int] | None = None) -> DataFrame:
    """(id, place, hash, size, slots) of the windows of ``texts`` (id, text) that hit ``table``.

    ``size`` is 0 for template windows; their ``slots`` hold the words behind the placeholders,
    plain ones as null.  Windows of the words themselves have their number of words and no
    slots.  Sizes below WINDOW are those in ``short``, each hash once per text; without
    ``short``, only whole texts have them.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for row, data, offsets in text_pieces(batch.column(1)):
                words, own, plain, a, b, first = template(data, offsets, hasher)
                read = lambda i: None if plain[i] else data[a[i]:b[i]].tobytes().decode(errors="replace").lower()
                for size in [0, WINDOW, *(range(1, WINDOW) if short is None else short)]:
                    at, hashes = windows(own, first, hasher, size) if size else windows(words, first, hasher, plain=plain)
                    if table is not None:
                        hit = hits(table, hashes)
                        at, hashes = at[hit], hashes[hit]
                    doc = np.searchsorted(first, at, "right") - 1
                    if 0 < size < WINDOW:
                        if short is None:
                            kept = np.flatnonzero(np.diff(first)[doc] == size)
                        else:
                            kept = np.unique(np.stack([doc, hashes.view(np.int64)]), axis=1, return_index=True)[1]
                        at, hashes, doc = at[kept], hashes[kept], doc[kept]
                    if not len(at):
                        continue
                    slots = [None if size else [read(i) for i in range(p, p + WINDOW)] for p in at.tolist()]
                    yield pa.record_batch([
                        batch.column(0).take(pa.array(row + doc)), pa.array(at - first[doc]),
                        pa.array(hashes.view(np.int64)), pa.array(np.full(len(at), size, np.int32)),
                        pa.array(slots, pa.list_(pa.string()))], ["id", "place", "hash", "size", "slots"])

    return texts.mapInArrow(find, "id long, place long, hash long, size int, slots array<string>")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, n_windows, reworded): one row per document and benchmark item in it.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  ``reworded`` tells that a
    placeholder's value differs.  Clean documents have no row.  Null texts match nothing.
    Repeated rows are reported once.
    """
    named = lambda t, name: t.where(F.col(name).isNotNull()).select(
        F.col(name).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    items = template_windows(named(benchmark, "item_id").distinct()).selectExpr(
        "id as item_id", "place as item_place", "hash", "size", "slots as item_slots")
    need = lambda kind: F.least(F.lit(MATCHES), F.greatest(F.lit(1), F.ceil(F.count_if(F.expr(kind)) / 2)))
    sizes = items.groupBy("item_id").agg(need("size = 0").alias("need_template"), need("size > 0").alias("need_own"))
    short = [r.size for r in items.where(f"size between 1 and {WINDOW - 1}").select("size").distinct().collect()]
    table = bit_table(items, "hash")  # documents only send windows that hit it

    found = (template_windows(named(docs, "doc_id"), table, short).drop("size").withColumnRenamed("id", "doc_id").join(items, "hash")
             .withColumn("shift", F.col("place") - F.col("item_place")))
    alignment = ["doc_id", "item_id", "shift"]
    found = found.withColumn("same", F.expr("item_slots <=> slots"))
    # Names of the item that stand for several names; windows with another one do not count.
    clash = (found.where("not same").select(*alignment, F.explode(F.arrays_zip("item_slots", "slots")).alias("s"))
             .where(F.col("s.item_slots").isNotNull() & ~F.col("s.item_slots").rlike("^[0-9]")
                    & ~F.col("s.item_slots").isin(UNITS))
             .groupBy(*alignment, F.col("s.item_slots").alias("name"))
             .agg(F.min("s.slots").alias("low"), F.max("s.slots").alias("high")).where("low != high")
             .groupBy(*alignment).agg(F.collect_set("name").alias("clash")))
    counts = F.expr("same or not coalesce(arrays_overlap(item_slots, clash), false)")
    counted = (found.join(clash, alignment, "left").groupBy(*alignment, "item_place")
               .agg(F.max(counts).alias("counts"), F.max(counts & (F.col("size") == 0)).alias("template"),
                    F.max(F.col("size") > 0).alias("own"), F.max(~F.col("same")).alias("reworded"))
               .groupBy(*alignment).agg(F.count_if("counts").alias("n_windows"), F.count_if("template").alias("n_template"),
                                        F.count_if("own").alias("n_own"), F.max("reworded").alias("reworded")))
    return (counted.join(sizes, "item_id")
            .where(f"n_template >= need_template or n_own >= need_own or n_windows >= {MATCHES}")
            .groupBy("doc_id", "item_id").agg(F.max("n_windows").alias("n_windows"), F.min("reworded").alias("reworded")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item it holds."""
    return benchmark_matches(documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark"))
