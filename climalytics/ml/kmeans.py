"""k-means by Lloyd's iteration, one Spark aggregate per step."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalytics.functions.vectors import coords, squared_distance
from climalytics.ml.common import (DIM, first_rows, load_json, persisted, save_json,
                                   training_points)
from climalytics.ml.sqltext import TempView
from climalytics.ml.sqltext import coords as coords_sql
from climalytics.ml.sqltext import squared_distance as squared_distance_sql
from climalytics.operators.sampling import sample_rows
from climalytics.sources.tables import read_table


@dataclass
class KMeansModel:
    centres: np.ndarray
    iterations: int
    dim: int = DIM

    def assign(self, points: DataFrame) -> DataFrame:
        """``point_id, cluster, distance_sq`` for rows with x0..x{dim-1} columns."""
        d = [F.col(f"_d{j}") for j in range(len(self.centres))]
        xs = coords(self.dim)
        staged = points.select("point_id", *[squared_distance(xs, c).alias(f"_d{j}")
                                             for j, c in enumerate(self.centres)])
        if len(d) == 1:
            return staged.select("point_id", F.lit(0).alias("cluster"), d[0].alias("distance_sq"))
        best = F.least(*d)
        index = F.coalesce(*[F.when(dj == best, F.lit(j)) for j, dj in enumerate(d)])
        return staged.select("point_id", index.cast("int").alias("cluster"), best.alias("distance_sq"))

    def sizes(self, points: DataFrame) -> list[int]:
        counts = {r.cluster: r.n for r in self.assign(points).groupBy("cluster")
                  .agg(F.count(F.lit(1)).alias("n")).collect()}
        return [int(counts.get(j, 0)) for j in range(len(self.centres))]

    def cost(self, points: DataFrame) -> tuple[float, int]:
        r = self.assign(points).agg(F.sum("distance_sq").alias("c"), F.count(F.lit(1)).alias("n")).first()
        return float(r.c or 0.0), int(r.n)

    def to_frame(self, spark: SparkSession, points: DataFrame) -> DataFrame:
        sizes = self.sizes(points)
        rows = [(j, [float(v) for v in c], sizes[j], self.iterations) for j, c in enumerate(self.centres)]
        return spark.createDataFrame(rows, "cluster int, centre array<double>, size long, iterations int")

    def save(self, spark: SparkSession, path: str) -> None:
        save_json(spark, path, {"centres": self.centres.tolist(), "iterations": self.iterations,
                                "dim": self.dim})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KMeansModel":
        p = load_json(spark, path)
        return cls(np.array(p["centres"], dtype=float), int(p["iterations"]), int(p["dim"]))


def _step_sql(view: str, names: list[str], centres: np.ndarray) -> str:
    """Assign rows to their nearest centre (ties to the lower index) and sum them per centre."""
    dists = ", ".join(f"{squared_distance_sql(names, c)} AS _d{j}" for j, c in enumerate(centres))
    if len(centres) == 1:
        nearest_sql = "0"
    else:
        best = f"least({', '.join(f'_d{j}' for j in range(len(centres)))})"
        nearest_sql = "CASE " + " ".join(f"WHEN _d{j} = {best} THEN {j}" for j in range(len(centres))) + " END"
    sums = ", ".join(f"sum({n}) AS s{i}" for i, n in enumerate(names))
    return (f"SELECT c, count(1) AS n, {sums} FROM "
            f"(SELECT {', '.join(names)}, {nearest_sql} AS c FROM "
            f"(SELECT {', '.join(names)}, {dists} FROM {view})) GROUP BY c")


def fit_kmeans(points: DataFrame, k: int = 2, tol: float = 1e-3, max_iter: int = 100,
               init: np.ndarray | None = None, dim: int = DIM) -> KMeansModel:
    """Lloyd's algorithm over rows with x0..x{dim-1} columns.

    Start: ``init``, else the k lowest-``point_id`` rows.  Each step assigns
    rows to their nearest centre and moves every centre to its rows' mean (an
    empty centre stays).  Stops after the first step whose squared centre
    shifts sum to at most ``tol``, or after ``max_iter`` steps.
    """
    data = persisted(points.select("point_id", *coords(dim)))
    try:
        if init is None:
            init = np.array([[float(r[f"x{i}"]) for i in range(dim)]
                             for r in first_rows(data, k)])
        centres = np.array(init, dtype=float)
        names = coords_sql(dim)
        steps = 0
        with TempView(data, "kmeans") as view:
            for steps in range(1, max_iter + 1):
                stats = data.sparkSession.sql(_step_sql(view, names, centres)).collect()
                moved = centres.copy()
                for r in stats:
                    moved[r.c] = np.array([r[f"s{i}"] for i in range(dim)]) / r.n
                shift = float(((moved - centres) ** 2).sum())
                centres = moved
                if shift <= tol:
                    break
        return KMeansModel(centres, steps, dim)
    finally:
        data.unpersist()


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_points(read_table(spark, data_dir, "feature_points"))


def kmeans_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _training(spark, data_dir)
    return fit_kmeans(points).to_frame(spark, points)


def kmeans_assign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _training(spark, data_dir)
    return fit_kmeans(points).assign(points)


def kmeans_cost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _training(spark, data_dir)
    model = fit_kmeans(points)
    return model.assign(points).agg(F.sum("distance_sq").alias("cost"),
                                    F.count(F.lit(1)).alias("n_points"))


def kmeans_fit_sampled_start_job(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """k-means whose two starting centres are a seeded random draw of points."""
    points = _training(spark, data_dir)
    start = sample_rows(points, 2, "point_id", seed).collect()
    init = np.array([[float(r[f"x{i}"]) for i in range(DIM)] for r in start])
    return fit_kmeans(points, init=init).to_frame(spark, points)
