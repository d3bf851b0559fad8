"""Connected components of a link table, as repeated Spark joins.

Every round points each node at the smallest neighbour it knows ("large star",
then "small star"), so path lengths shrink geometrically and the rounds grow with
the logarithm of the longest chain.  Minima are partial aggregates and the joins
can be split by adaptive execution, so a node with millions of links is no hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climalytics.llm.corpus import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the smallest node that each linked node can reach.

    Nodes without a link to another node are absent; null ends are ignored.
    """
    links = stored(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low")))
        .distinct(), "links")
    state = _state(links)
    while True:
        both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).unionAll(
            links.select(F.col("low").alias("u"), F.col("high").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(nearest, "u").where("v > u")
                 .select(F.col("v").alias("high"), F.col("m").alias("low")).distinct())
        lowest = large.groupBy("high").agg(F.min("low").alias("m"))
        small = (large.join(lowest, "high").where("low != m")
                 .select(F.col("low").alias("high"), F.col("m").alias("low"))
                 .unionAll(lowest.select("high", F.col("m").alias("low"))).distinct())
        links = stored(small, "links")
        reached = _state(links)
        if reached == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = reached
