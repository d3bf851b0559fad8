"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climalytics.session import scratch_path


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, first``: the smallest node that each node of the links ``a, b`` can reach.

    Nodes may be of any type that Spark can order.  Each round hangs the larger neighbours of
    every node on its smallest one, then does the same with the smaller neighbours; the rounds
    grow with the logarithm of the longest chain.  Every round is written to the shared
    checkpoint folder, so a lost executor costs a re-read and plans stay short.
    """

    def written(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        path = scratch_path(links.sparkSession, "groups")
        pairs.distinct().write.parquet(path)
        pairs = links.sparkSession.read.schema(pairs.schema).parquet(path)
        return pairs, tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "first"))).first())

    pairs, state = written(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("first")))
    before = None
    while state != before:
        ways = pairs.union(pairs.select("first", "node")).toDF("at", "other")
        smallest = ways.groupBy("at").agg(F.least("at", F.min("other")).alias("first"))
        hung = ways.where("other > at").join(smallest, "at").select(F.col("other").alias("node"), "first").distinct()
        lowest = hung.groupBy("node").agg(F.min("first").alias("lowest"))
        rest = hung.join(lowest, "node").where("first != lowest").select(F.col("first").alias("node"), F.col("lowest").alias("first"))
        before = state
        pairs, state = written(rest.union(lowest))
    return pairs
