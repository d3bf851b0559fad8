"""Shards of nearly equal size that keep equal texts together.

Copies of one text form a group that is not divided, so each shard can be deduplicated or
sampled alone.  Groups are packed best-fit decreasing: from the largest to the smallest, each
enters the shard with the least room that still holds it, found in a balanced tree.

Groups are counted in Spark.  The driver packs a bounded number of items: each large group,
and parcels of small groups that share a part of their hash.
"""

from __future__ import annotations

import random
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climalytics.llm.corpus import documents, stored

SHARDS = 8
PARCELS = 1 << 14       # parcels of small groups, and the most groups that are packed alone
PIECES = 64             # pieces per shard of a group that is larger than a shard
ROWS_PER_BUCKET = 100_000


class RoomTree:
    """An ordered set of (room, shard) pairs, balanced by random priorities."""

    def __init__(self) -> None:
        self.root, self.random = None, random.Random(0)

    def add(self, key: tuple[int, int]) -> None:
        low, high = self._split(self.root, key)
        self.root = self._merge(self._merge(low, [self.random.random(), key, None, None]), high)

    def take(self, room: int) -> tuple[int, int] | None:
        """Remove and return the pair with the least room that is at least ``room``."""
        low, high = self._split(self.root, (room, -1))
        if high is None:
            return None
        path = [high]
        while path[-1][2] is not None:
            path.append(path[-1][2])
        found = path.pop()
        if path:
            path[-1][2] = found[3]
        else:
            high = found[3]
        self.root = self._merge(low, high)
        return found[1]

    def _split(self, node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
        if node is None:
            return None, None
        if node[1] < key:
            node[3], high = self._split(node[3], key)
            return node, high
        low, node[2] = self._split(node[2], key)
        return low, node

    def _merge(self, low: list | None, high: list | None) -> list | None:
        if low is None or high is None:
            return low or high
        if low[0] > high[0]:
            low[3] = self._merge(low[3], high)
            return low
        high[2] = self._merge(low, high[2])
        return high


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The shard of each item, in shards of ``capacity``; a new one opens where no other has room."""
    tree, shards, opened = RoomTree(), np.zeros(len(sizes), np.int32), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        found = tree.take(size)
        if found is None:
            found, opened = (max(capacity, size), opened), opened + 1
        tree.add((found[0] - size, found[1]))
        shards[i] = found[1]
    return shards


def pack_evenly(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Pack items into at most ``shards`` shards of the least capacity that a bisection finds.

    An item larger than an even share has a shard of its own; the others share the rest evenly.
    """
    total, largest = int(sizes.sum()), int(sizes.max(initial=0))
    fair = ceil(total / shards)
    if largest > fair:
        packed = np.zeros(len(sizes), np.int32)
        others = np.arange(len(sizes)) != sizes.argmax()
        packed[others] = 1 + pack_evenly(sizes[others], shards - 1)
        return packed
    best, step = None, max(total >> 20, 1)
    while best is None:
        low, high = fair + step // 2, fair + step
        best = _within(sizes, high, shards)
        step *= 2
    while high - low > max(total >> 20, 1):
        middle = (low + high) // 2
        found = _within(sizes, middle, shards)
        best, low, high = (best, middle, high) if found is None else (found, low, middle)
    return best


def _within(sizes: np.ndarray, capacity: int, shards: int) -> np.ndarray | None:
    packed = best_fit_decreasing(sizes, capacity)
    return packed if packed.max(initial=0) < shards else None


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32, text_hash``: a text's size is its bytes and one for its end."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))


def with_shards(rows: DataFrame, shards: int = SHARDS, capacity: int | None = None) -> DataFrame:
    """Add ``shard`` to rows with ``doc_id``, ``size`` and ``text_hash``.

    With ``capacity``, as few shards of that many bytes as the packing finds; otherwise
    ``shards`` shards of nearly equal size.  Rows of one hash stay in one shard, unless they
    fill more than a whole shard: such a group is cut by doc_id into pieces that fill shards evenly.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    room = capacity or ceil(total / shards) or 1
    parcels = max(PARCELS, 4 * PIECES * ceil(total / room))
    # Fewer than ``parcels`` groups can be larger than this, so the table below is small.
    large = (rows.groupBy("text_hash").agg(F.sum("size").alias("group_size"))
             .where(F.col("group_size") * parcels > total)
             .select("text_hash", F.when(F.col("group_size") > room, F.ceil(F.col("group_size") * PIECES / room))
                     .otherwise(1).alias("pieces")))
    keyed = rows.join(F.broadcast(large), "text_hash", "left").withColumn("item", F.expr(f"""
        named_struct('id', if(pieces is null, pmod(text_hash, {parcels}L), text_hash),
                     'piece', coalesce(pmod(xxhash64(doc_id), pieces), -1L))""")).drop("pieces")
    items = keyed.groupBy("item").agg(F.sum("size").alias("item_size")).orderBy("item").toArrow()
    sizes = items["item_size"].to_numpy().astype(np.int64)
    packed = best_fit_decreasing(sizes, capacity) if capacity else pack_evenly(sizes, shards)
    plan = rows.sparkSession.createDataFrame(
        pa.table([items["item"], pa.array(packed, pa.int32())], ["item", "shard"]),
        "item struct<id:bigint,piece:bigint>, shard int")
    return keyed.join(F.broadcast(plan), "item").drop("item")


def with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Rows are numbered inside buckets of bounded size; prefix sums of the buckets' counts give
    the first number of each, so no task sees a whole shard.
    """
    buckets = rows.count() // ROWS_PER_BUCKET + 1
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = rows.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_hash")
    return (rows.withColumn("place", F.row_number().over(inside)).join(bases, ["shard", "bucket"])
            .withColumn("slot", F.col("base") + F.col("place") - 1).drop("bucket", "base", "place"))


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, capacity: int | None = None) -> None:
    """Write ``doc_id, text`` of every row to ``folder``, one subfolder per shard.

    The whole texts are written by the tasks that read them; only sizes and hashes are shuffled.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.col("text").cast("string"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.xxhash64(text).alias("text_hash"))
    with_shards(rows, shards, capacity).select("doc_id", "text", "shard").write.partitionBy("shard").parquet(folder)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, in eight shards of nearly equal bytes.

    Null texts count as empty; rows without doc_id and repeated rows are placed like others.
    """
    rows = with_slots(with_shards(stored(sized(documents(spark, data_dir)), "sizes")))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))
