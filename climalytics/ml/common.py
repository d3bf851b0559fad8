"""Training-frame preparation and small-model persistence shared by the models.

Models are small (a few vectors); fitting loops run on the driver while every
pass over the data is a Spark aggregate over a persisted training frame, so
only model-sized numbers ever reach the driver.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalytics.functions.vectors import coords, is_complete, with_components

DIM = 5


def training_points(points: DataFrame, dim: int = DIM, labelled: bool = False) -> DataFrame:
    """Rows whose ``features`` hold exactly ``dim`` non-null values (and, when
    ``labelled``, a non-null label), with coordinates as ``x0 .. x{dim-1}``."""
    ok = is_complete("features", dim)
    if labelled:
        ok = ok & F.col("label").isNotNull()
    cols = ["point_id"] + (["label"] if "label" in points.columns else []) + ["features"]
    return with_components(points.where(ok).select(*cols), "features", dim)


def persisted(df: DataFrame) -> DataFrame:
    """Keep a training frame for the iterations; spills to disk when memory is short,
    and lost blocks are recomputed from the (short) scan lineage."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def first_rows(df: DataFrame, n: int, order: str = "point_id") -> list:
    """The ``n`` first rows by ``order`` (a top-n, not a sort of the whole frame)."""
    return df.orderBy(order).limit(n).collect()


def first_distinct_features(df: DataFrame, n: int, dim: int = DIM, fewer: bool = False) -> np.ndarray:
    """Features of the ``n`` lowest-id rows whose features differ pairwise, in id order.

    If there are not as many, this fails, or returns those there are if ``fewer`` will do.
    Equal features are reduced to their lowest id in Spark, so each task sends n rows at most.
    """
    xs = coords(dim)
    rows = df.groupBy(*xs).agg(F.min("point_id").alias("point_id")).orderBy("point_id").limit(n).collect()
    if len(rows) < n and not fewer:
        raise ValueError(f"fewer than {n} distinct points")
    return np.array([[float(r[f"x{i}"]) for i in range(dim)] for r in rows])


def save_json(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a small model as one JSON text file under ``path``."""
    spark.createDataFrame([(json.dumps(payload),)], "model string").coalesce(1).write.mode(
        "overwrite").text(path)


def load_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])
