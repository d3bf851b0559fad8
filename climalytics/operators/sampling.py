"""Repeatable sampling that does not depend on partitioning or row order.

Spark's ``sample``/``rand`` draw per partition, so the same seed gives a
different sample when the input is split differently.  Here a row's fate is
a hash of its key and the seed, so any split of the same rows agrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 30


def key_hash(keys: list[str], seed: int) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys])


def hash_sample(df: DataFrame, keys: list[str], fraction: float, seed: int = 0) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (by key hash)."""
    bucket = F.pmod(key_hash(keys, seed), F.lit(_BUCKETS))
    return df.where(bucket < F.lit(int(round(fraction * _BUCKETS))))


def sample_rows(df: DataFrame, k: int, key: str, seed: int = 0) -> DataFrame:
    """Exactly ``min(k, rows)`` rows without replacement, chosen by seeded hash order.

    Spark plans ``orderBy(...).limit(k)`` as a top-k: each partition keeps its
    own k best rows and only those reach the final merge, so the draw costs
    one scan.  The key breaks hash ties, so the choice is total and repeatable.
    """
    return df.orderBy(key_hash([key], seed), F.col(key)).limit(k)
