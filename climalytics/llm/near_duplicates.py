"""Near-duplicate documents: a Jaccard join over five-word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at least 0.8;
linked documents form components.  The search is exact.

1. Every text becomes the set of its shingle hashes.  Documents with equal sets are
   one node, named by the smallest doc_id.
2. Sets that reach 0.8 share a member among the first fifth of each in any common order
   of hashes, so nodes meet at those members.  The order puts common shingles last: a
   passage that millions of documents share brings none of them together.  Near copies
   meet at many members; all members with the same smallest node form one block.
3. In each block every node is compared with the block's first one, and the links found
   join nodes into components.  A group of thousands of near copies closes here, with a
   number of comparisons that grows with its size and not with its square.
4. What is left are blocks whose nodes lie in several components.  They go into an
   R-tree of count vectors (``count_tree``) which returns the pairs across components
   whose bound allows a link.
5. All pairs, those of step 3 too, pass the count-vector bound and are then verified on
   the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalytics.llm.components import components
from climalytics.llm.corpus import bit_table, documents, hits, stored_row_by_row
from climalytics.llm.count_tree import (
    CountTree, fine_counts, group_counts, most_shared, most_shared_fine, read_counts)
from climalytics.llm.text import Hasher, mix, shingle_sets

# A shingle counts as common if at least COMMON_DOCUMENTS documents hold it in the first third of
# their hashes; that third is what the search can come to order by.
COMMON_DOCUMENTS = 4

# Blocks of more nodes than this are searched in pages of about this size.
PAGE_NODES = 4096


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def shingle_profiles(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, fingerprint, counts) of every row of (doc_id, text)."""

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            size, print_, counts = [], [], []
            for own in shingle_sets(batch.column(1), hasher):
                size.append(len(own))
                print_.append(np.add.reduce(mix(own + np.uint64(len(own)))))
                counts.append(group_counts(own).tobytes())
            yield pa.record_batch([
                batch.column(0), pa.array(size, pa.int64()),
                pa.array(np.array(print_, np.uint64).view(np.int64)),
                pa.array(counts, pa.binary())], ["doc_id", "n_shingles", "fingerprint", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        profiles, "doc_id long, n_shingles long, fingerprint long, counts binary")


def _block_keys(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """(doc_id, keys): the first fifth of each set, common shingles ordered last."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            found = []
            for own in shingle_sets(batch.column(1), hasher):
                length = len(own) - -(-4 * len(own) // 5) + 1 if len(own) else 0
                last = hits(common, mix(own))
                found.append(np.concatenate([own[~last], own[last]])[:length])
            yield pa.record_batch([batch.column(0), _lists(found)], ["doc_id", "keys"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        keys, "doc_id long, keys array<long>")


def _shingle_table(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, fine, shingles) of the ``wanted`` documents; no text leaves its task."""
    table = bit_table(wanted.select(F.xxhash64("doc_id").alias("hash")), "hash")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            batch = batch.filter(pa.array(hits(table, batch.column(2).to_numpy())))
            own = list(shingle_sets(batch.column(1), hasher))
            yield pa.record_batch([batch.column(0), pa.array([fine_counts(x) for x in own], pa.binary()), _lists(own)],
                                  ["doc_id", "fine", "shingles"])

    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return named.withColumn("hash", F.xxhash64("doc_id")).mapInArrow(
        sets, "doc_id long, fine binary, shingles array<long>").join(wanted, "doc_id", "left_semi")


def _common_shingles(docs: DataFrame) -> np.ndarray:
    """Table of bits that marks the common shingles.

    Some others share a bit with a common one and are ordered as common too.  That is harmless,
    as the order is still the same for all documents.
    """

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            own = [x[:len(x) // 3 + 1] for x in shingle_sets(batch.column(0), hasher)]
            keys = mix(np.concatenate(own)) if own else np.empty(0, np.uint64)
            yield pa.record_batch([pa.array(keys.view(np.int64))], ["hash"])

    keys = docs.select(F.col("text").cast("string")).mapInArrow(leading, "hash long")
    common = keys.groupBy("hash").count().where(F.col("count") >= COMMON_DOCUMENTS).select("hash")
    return bit_table(stored_row_by_row(common, "common"), "hash")


def _within_bound(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) whose count vectors allow an overlap that reaches the similarity."""
    side = lambda s: nodes.select(F.col("doc_id").alias(s), F.col("n_shingles").alias(f"n_{s}"),
                                  F.col("counts").alias(f"counts_{s}"))

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.arange(batch.num_rows)
            a, b = (read_counts(batch.column(c).to_pylist()) for c in ("counts_a", "counts_b"))
            most = most_shared(a, rows, b, rows)
            sizes = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            kept = batch.filter(pa.array(9 * most >= 4 * sizes))
            yield kept.select(["a", "b", "n_a", "n_b"])

    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where("4 * n_a <= 5 * n_b and 4 * n_b <= 5 * n_a")
            .mapInArrow(bounded, "a long, b long, n_a long, n_b long"))


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) among the pairs: coarse and fine bounds first, then the overlap of the full sets.

    The fine counts take a tenth of a set's bytes and leave few pairs that do not link, so
    only about as many full sets travel as there are links.
    """
    pairs = stored_row_by_row(_within_bound(pairs, nodes), "candidates")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored_row_by_row(_shingle_table(docs, involved).dropDuplicates(["doc_id"]), "shingles")
    side = lambda s, what: sets.select(F.col("doc_id").alias(s), F.col(what).alias(f"{what}_{s}"))

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            need = 4 * (batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy())
            most = [most_shared_fine(x.as_py(), y.as_py()) for x, y in zip(batch.column("fine_a"), batch.column("fine_b"))]
            yield batch.filter(pa.array(9 * np.array(most, np.int64) >= need)).select(["a", "b", "n_a", "n_b"])

    likely = stored_row_by_row(pairs.join(side("a", "fine"), "a").join(side("b", "fine"), "b").mapInArrow(
        bounded, "a long, b long, n_a long, n_b long"), "likely")
    return (likely.join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
            .where(F.size(F.array_intersect("shingles_a", "shingles_b")) * 9 >= 4 * (F.col("n_a") + F.col("n_b")))
            .select("a", "b"))


def _across_components(shared: DataFrame, nodes: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs of one block and two components that the count-vector tree lets through."""
    member = shared.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "hub", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    # Blocks with the same members are searched once.
    blocks = (member.groupBy("hub").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("doc_id")).alias("who"),
                                        F.min("component").alias("low"), F.max("component").alias("high"))
              .where("low < high").groupBy("members", "who").agg(F.min("hub").alias("hub"))
              .select("hub", F.ceil(F.col("members") / PAGE_NODES).alias("pages")))
    rows = member.join(blocks, "hub").join(nodes.select("doc_id", "n_shingles", "counts"), "doc_id")
    # Similar sizes lie in the same or the next band, as each band spans a factor of 1.26.
    rows = rows.withColumn("band", F.floor(F.log("n_shingles") / F.log(F.lit(1.26))))
    points = rows.withColumn("page", F.pmod(F.xxhash64("doc_id"), "pages")).withColumn("query", F.lit(False))
    queries = (rows.withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
               .withColumn("page", F.explode(F.sequence(F.lit(0), F.col("pages") - 1)))
               .withColumn("query", F.lit(True)))
    columns = [F.xxhash64("hub", "band", "page").alias("block"), "doc_id", "n_shingles", "component", "counts", "query"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        if not table.num_rows:
            return
        col = lambda t, name: t[name].to_numpy()
        arrays = lambda t: (col(t, "block"), col(t, "n_shingles"), col(t, "component"),
                            read_counts(t["counts"].to_pylist()))
        asks = table["query"].to_numpy(zero_copy_only=False)
        points, queries = table.filter(pa.array(~asks)), table.filter(pa.array(asks))
        if not points.num_rows:
            return
        for q, p in CountTree(*arrays(points)).search(*arrays(queries)):
            yield pa.record_batch([pa.array(col(queries, "doc_id")[q]), pa.array(col(points, "doc_id")[p])], ["a", "b"])

    pairs = points.select(*columns).unionAll(queries.select(*columns)).repartition("block").mapInArrow(
        search, "a long, b long")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable by links, the row's own included.
    Null, empty and blank texts have no shingles and link with nothing; texts of one to
    four words link with texts of the same words.  Rows that repeat a doc_id each get
    their own row.  A null doc_id is returned with a null component.  Only ``doc_id`` and
    ``text`` are read, so other columns may have any names.
    """
    profiles = stored_row_by_row(shingle_profiles(docs), "profiles")
    named = profiles.where("n_shingles > 0 and doc_id is not null")
    classes = stored_row_by_row(named.groupBy("fingerprint", "n_shingles").agg(F.min("doc_id").alias("first_id")), "classes")
    nodes = (named.join(classes.select(F.col("first_id").alias("doc_id"), "fingerprint", "n_shingles"),
                        ["doc_id", "fingerprint", "n_shingles"], "left_semi").dropDuplicates(["doc_id"]))
    nodes = stored_row_by_row(nodes.select("doc_id", "n_shingles", "counts"), "nodes")

    keyed = (_block_keys(docs, _common_shingles(docs)).join(nodes.select("doc_id"), "doc_id", "left_semi")
             .select("doc_id", F.explode("keys").alias("key")))
    shared = stored_row_by_row(keyed.selectExpr(
        "doc_id", "min(doc_id) over (partition by key) as hub",
        "max(doc_id) over (partition by key) as other").where("hub < other").drop("other").distinct(), "blocks")

    starts = shared.where("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b"))
    links = stored_row_by_row(_verified(starts, nodes, docs), "links")
    across = _verified(_across_components(shared, nodes, components(links)), nodes, docs)
    reached = components(links.unionAll(across))

    classes = classes.join(reached.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "fingerprint", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    return profiles.join(classes, ["fingerprint", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the whole document table."""
    return near_duplicates(documents(spark, data_dir))
