"""Exact nearest-neighbour and fixed-radius classifiers.

Training rows lie in the cells of a spatial index (:mod:`climalytics.ml.cells`) and probes
are joined only to the cells that can matter to them, so both tables may grow:

* k nearest: the cells around a probe give a first answer, and its k-th distance bounds
  the cells that are searched for the final one.
* radius: cells wholly inside the window add their counts, without a join; only cells that
  the window's edge crosses are compared row by row.

``probe_id`` identifies a probe.  Labels are 0 or 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climalytics.functions.vectors import array_distance, is_complete
from climalytics.ml.cells import PointCells
from climalytics.ml.common import DIM
from climalytics.sources.tables import read_table


def labelled_points(points: DataFrame, dim: int = DIM) -> DataFrame:
    return points.where(F.col("label").isNotNull() & is_complete("features", dim)).select(
        "point_id", "label", "features")


def _pairs(train: DataFrame, probes: DataFrame, cells: PointCells, dim: int) -> DataFrame:
    """Every probe beside the training rows of its ``cells``, with their ``distance``."""
    points = train.select("point_id", "label", F.col("features").alias("point"),
                          cells.cell_of(F.col("features")).alias("cell"))
    return (probes.withColumn("cell", F.explode("cells")).drop("cells").join(points, "cell")
            .withColumn("distance", array_distance("features", "point", dim)))


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("probe_id").orderBy("distance", "point_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_neighbours(train: DataFrame, probes: DataFrame, k: int = 10, dim: int = DIM,
                       cells: PointCells | None = None) -> DataFrame:
    """The k nearest training rows of every probe: ``probe_id, rank, point_id,
    distance, label``; ties in distance go to the smaller point_id."""
    cells = cells or PointCells.fit(train, dim)
    k = min(k, int(cells.rows[0]))
    probes = probes.select("probe_id", "features")
    near = probes.withColumn("cells", cells.cells_around(F.col("features"), k))
    reach = (_ranked(_pairs(train, near, cells, dim), k).where(F.col("rank") == k)
             .select("probe_id", "features", F.col("distance").alias("reach")))
    searched = reach.withColumn("cells", cells.cells_within(F.col("features"), F.col("reach")))
    pairs = _pairs(train, searched, cells, dim).where("distance <= reach")
    return _ranked(pairs, k).select("probe_id", "rank", "point_id", "distance", F.col("label").cast("int").alias("label"))


def knn_classify(train: DataFrame, probes: DataFrame, k: int = 10, dim: int = DIM,
                 cells: PointCells | None = None) -> DataFrame:
    """Mean label of the k nearest; label 1 when the mean is at least 0.5."""
    means = nearest_neighbours(train, probes, k, dim, cells).groupBy("probe_id").agg(
        F.avg("label").alias("mean_label"))
    return (probes.select("probe_id").join(means, "probe_id", "left")
            .select("probe_id", "mean_label",
                    F.when(F.col("mean_label") >= 0.5, F.lit(1))
                    .when(F.col("mean_label").isNotNull(), F.lit(0)).alias("label")))


def points_within_radius(train: DataFrame, probes: DataFrame, radius: float = 2.0,
                         dim: int = DIM) -> DataFrame:
    """Every (probe, training row) pair at Euclidean distance <= radius."""
    cells = PointCells.fit(train, dim)
    near = probes.select("probe_id", "features", cells.cells_within(F.col("features"), F.lit(float(radius))).alias("cells"))
    return _pairs(train, near, cells, dim).where(F.col("distance") <= radius).select(
        "probe_id", "point_id", "distance", F.col("label").cast("int").alias("label"))


def radius_classify(train: DataFrame, probes: DataFrame, radius: float = 20.0,
                    dim: int = DIM, cells: PointCells | None = None) -> DataFrame:
    """Mean label of all training rows within ``radius`` (inclusive); label 1
    only when the mean exceeds 0.5; null mean and label for an empty window."""
    cells = cells or PointCells.fit(train, dim)
    windows = probes.select("probe_id", "features", cells.window(F.col("features"), radius).alias("window"))
    edge = _pairs(train, windows.select("probe_id", "features", F.col("window.cells").alias("cells")), cells, dim)
    sums = (windows.select("probe_id", "window.n", "window.ones")
            .unionByName(edge.where(F.col("distance") <= radius).select(
                "probe_id", F.lit(1).cast("long").alias("n"), F.col("label").cast("long").alias("ones")))
            .groupBy("probe_id").agg(F.sum("n").alias("n_neighbours"), F.sum("ones").alias("ones")))
    mean = F.try_divide("ones", "n_neighbours")
    return sums.select("probe_id", "n_neighbours", mean.alias("mean_label"),
                       F.when(mean > 0.5, F.lit(1)).when(mean.isNotNull(), F.lit(0)).alias("label"))


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_points(read_table(spark, data_dir, "feature_points"))


def _probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_points")


def nearest_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_neighbours(_train(spark, data_dir), _probes(spark, data_dir))


def knn_classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return knn_classify(_train(spark, data_dir), _probes(spark, data_dir))


def points_within_radius_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return points_within_radius(_train(spark, data_dir), _probes(spark, data_dir))


def moving_window_classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return radius_classify(_train(spark, data_dir), _probes(spark, data_dir))


_TRAIN_SQL = """
train AS (SELECT point_id, label, features FROM feature_points
          WHERE label IS NOT NULL AND features IS NOT NULL AND len(features) = 5
            AND list_count(features) = 5),
pairs AS (
  SELECT q.probe_id, t.point_id, t.label,
         sqrt(pow(t.features[1] - q.features[1], 2) + pow(t.features[2] - q.features[2], 2)
              + pow(t.features[3] - q.features[3], 2) + pow(t.features[4] - q.features[4], 2)
              + pow(t.features[5] - q.features[5], 2)) AS distance
  FROM train t CROSS JOIN query_points q)
"""

NEAREST_NEIGHBOURS_SQL = f"""
WITH {_TRAIN_SQL}
SELECT probe_id, CAST(rank AS INTEGER) AS rank, point_id, distance, label FROM (
  SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY distance, point_id) AS rank FROM pairs)
WHERE rank <= 10
"""

KNN_CLASSIFY_SQL = f"""
WITH {_TRAIN_SQL},
nn AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY distance, point_id) AS rk FROM pairs)
  WHERE rk <= 10)
SELECT q.probe_id, avg(label) AS mean_label,
       CASE WHEN avg(label) >= 0.5 THEN 1 WHEN avg(label) IS NOT NULL THEN 0 END AS label
FROM query_points q LEFT JOIN nn ON q.probe_id = nn.probe_id GROUP BY q.probe_id
"""

POINTS_WITHIN_RADIUS_SQL = f"""
WITH {_TRAIN_SQL}
SELECT probe_id, point_id, distance, label FROM pairs WHERE distance <= 2.0
"""

MOVING_WINDOW_CLASSIFY_SQL = f"""
WITH {_TRAIN_SQL},
w AS (SELECT probe_id, count(*) AS n, avg(label) AS m FROM pairs WHERE distance <= 20 GROUP BY probe_id)
SELECT q.probe_id, coalesce(w.n, 0) AS n_neighbours, w.m AS mean_label,
       CASE WHEN w.m > 0.5 THEN 1 WHEN w.m IS NOT NULL THEN 0 END AS label
FROM query_points q LEFT JOIN w ON q.probe_id = w.probe_id
"""
