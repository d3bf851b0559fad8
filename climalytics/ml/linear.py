"""Linear models without intercept: logistic regression and a squared-hinge SVM.

Both fit by full-batch gradient descent; every step is one Spark aggregate of
d sums over the persisted training frame, and the weights stay on the
driver.  Labels are 0/1 in the tables and +1/-1 in the losses.
"""

from __future__ import annotations

from dataclasses import dataclass

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalytics.functions.vectors import coords, dot, stable_sigmoid
from climalytics.ml.common import DIM, load_json, persisted, save_json, training_points
from climalytics.ml.sqltext import TempView
from climalytics.ml.sqltext import coords as coords_sql
from climalytics.ml.sqltext import dot as dot_sql
from climalytics.sources.tables import read_table


# The per-batch NumPy functions of this module run inside Python workers;
# shipping them by value means executors need only NumPy and pandas, not
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def signed_label(label: str = "label"):
    return F.when(F.col(label) == 1, F.lit(1.0)).otherwise(F.lit(-1.0))


def logistic_gradient(data: DataFrame, w: np.ndarray, dim: int = DIM) -> tuple[np.ndarray, int]:
    """sum over rows of (s(y w.x) - 1) y x, and the number of rows."""
    xs = coords(dim)
    y = signed_label()
    coef = (stable_sigmoid(y * dot(xs, w)) - F.lit(1.0)) * y
    staged = data.select(coef.alias("_c"), *xs)
    r = staged.agg(F.count(F.lit(1)).alias("n"),
                   *[F.sum(F.col("_c") * x).alias(f"g{i}") for i, x in enumerate(xs)]).first()
    return np.array([r[f"g{i}"] or 0.0 for i in range(dim)]), int(r.n)


def svm_gradient(data: DataFrame, w: np.ndarray, c: float = 1.0, average: bool = False,
                 dim: int = DIM) -> tuple[np.ndarray, int, int]:
    """w + 2C sum over rows with t w.x < 1 of (w.x - t) x (divided by n when
    ``average``); returns the gradient, the number of violating rows and n."""
    xs = coords(dim)
    t = signed_label()
    score = dot(xs, w)
    staged = data.select(t.alias("_t"), score.alias("_s"), *xs)
    viol = F.col("_t") * F.col("_s") < F.lit(1.0)
    coef = F.when(viol, F.col("_s") - F.col("_t")).otherwise(F.lit(0.0))
    r = staged.agg(F.count(F.lit(1)).alias("n"), F.sum(viol.cast("long")).alias("v"),
                   *[F.sum(coef * x).alias(f"g{i}") for i, x in enumerate(xs)]).first()
    n = int(r.n)
    total = np.array([r[f"g{i}"] or 0.0 for i in range(dim)])
    if average and n:
        total = total / n
    return w + 2.0 * c * total, int(r.v or 0), n


@dataclass
class LinearModel:
    weights: np.ndarray
    iterations: int
    dim: int = DIM
    passes: int | None = None  # passes over the data that the fit took, where it counts them

    def score(self, points: DataFrame, probability: bool = False) -> DataFrame:
        """``probe_id``/``point_id``, score = w.x, optional sigmoid, label = score > 0."""
        key = "probe_id" if "probe_id" in points.columns else "point_id"
        xs = [F.col("features").getItem(i) for i in range(self.dim)]
        staged = points.select(key, dot(xs, self.weights).alias("score"))
        cols = [key, "score"]
        if probability:
            cols.append(stable_sigmoid("score").alias("probability"))
        cols.append(F.when(F.col("score") > 0, F.lit(1)).otherwise(F.lit(0)).alias("label"))
        return staged.select(*cols)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([([float(v) for v in self.weights], self.iterations)],
                                     "weights array<double>, iterations int")

    def save(self, spark: SparkSession, path: str) -> None:
        save_json(spark, path, {"weights": self.weights.tolist(), "iterations": self.iterations,
                                "dim": self.dim})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        p = load_json(spark, path)
        return cls(np.array(p["weights"]), int(p["iterations"]), int(p["dim"]))


def _logistic_gradient_sql(spark: SparkSession, view: str, names: list[str], w: np.ndarray) -> np.ndarray:
    """Summed logistic gradient at ``w`` as one SQL aggregate over the training view."""
    z = f"_y * ({dot_sql(names, w)})"
    sig = f"CASE WHEN {z} >= 0 THEN 1.0D / (1.0D + exp(-({z}))) ELSE exp({z}) / (1.0D + exp({z})) END"
    sums = ", ".join(f"sum(_c * {n}) AS g{i}" for i, n in enumerate(names))
    r = spark.sql(f"SELECT {sums} FROM (SELECT *, ({sig} - 1.0D) * _y AS _c FROM "
                  f"(SELECT *, CASE WHEN label = 1 THEN 1.0D ELSE -1.0D END AS _y FROM {view}))").first()
    return np.array([r[f"g{i}"] or 0.0 for i in range(len(names))])


def fit_logistic(points: DataFrame, iterations: int = 10, lr: float = 1.0,
                 init: np.ndarray | None = None, dim: int = DIM) -> LinearModel:
    """w <- w - lr * (summed logistic gradient), from ``init`` (default zero)."""
    data = persisted(points.select("label", *coords(dim)))
    try:
        w = np.zeros(dim) if init is None else np.array(init, dtype=float)
        names = coords_sql(dim)
        with TempView(data, "logistic") as view:
            for _ in range(iterations):
                w = w - lr * _logistic_gradient_sql(data.sparkSession, view, names, w)
        return LinearModel(w, iterations, dim)
    finally:
        data.unpersist()


def _pairs(dim: int) -> list[tuple[int, int]]:
    return [(a, b) for a in range(dim) for b in range(a, dim)]


def _margin_moments(data: DataFrame, path: np.ndarray, dim: int) -> np.ndarray:
    """Moments of the rows that violate the margin, for each of the weights in ``path``.

    A row of the result holds the number of violating rows, two sums that tell sets of rows
    apart, and the sums that make up the hinge gradient.  A task adds a data row where it
    starts or stops violating along the path; the running totals give the moments of each step.
    """
    pairs, names = _pairs(dim), [f"x{i}" for i in range(dim)]
    width = 3 + dim + len(pairs)

    def fold(batches):
        changes = np.zeros((len(path), width))
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=float)
            t = np.where(pdf["label"].to_numpy() == 1, 1.0, -1.0)
            mark = pdf["mark"].to_numpy()
            moments = np.column_stack([np.ones(len(x)), mark & 0xFFFFF, mark >> 20 & 0xFFFFF, t[:, None] * x,
                                       *(x[:, a] * x[:, b] for a, b in pairs)])
            violates = t[:, None] * (x @ path.T) < 1.0
            changes[0] += moments[violates[:, 0]].sum(axis=0)
            row, step = np.nonzero(violates[:, 1:] != violates[:, :-1])
            sign = np.where(violates[row, step + 1], 1.0, -1.0)
            np.add.at(changes, step + 1, sign[:, None] * moments[row])
        steps = np.flatnonzero(changes.any(axis=1))
        yield pd.DataFrame(changes[steps], columns=[f"c{i}" for i in range(width)]).assign(step=steps)

    schema = ", ".join(f"c{i} double" for i in range(width)) + ", step long"
    rows = data.select("label", F.xxhash64(*names).alias("mark"), *names).mapInPandas(fold, schema)
    totals = np.zeros((len(path), width))
    for r in rows.groupBy("step").agg(*(F.sum(f"c{i}") for i in range(width))).collect():
        totals[r.step] = r[1:]
    return totals.cumsum(axis=0)


def fit_svm(points: DataFrame, c: float = 1.0, lr: float = 0.01, iterations: int = 1000,
            average: bool = True, init: np.ndarray | None = None, dim: int = DIM,
            lookahead: int = 256) -> LinearModel:
    """w <- w - lr * (w + 2C (1/n) sum_{t w.x < 1} (w.x - t) x), from zero.

    The hinge sum is averaged by default; the plain sum makes these steps
    diverge once the data has more than a few hundred rows.

    Exact full-batch descent with few passes over the data.  The hinge sum equals A w - b, where
    A and b are moments of the violating rows, so a guess of these moments gives a path of
    steps without data.  One pass finds the true moments at every step of the path.  Steps up
    to the first whose violating rows differ from the guess are exact and are taken; the
    moments found are the guess for those that follow, which soon agree however many rows
    change side.  ``lookahead`` is the longest path; it shortens where few steps agree.
    """
    data = persisted(points.select("label", *coords(dim)))
    try:
        n, pairs = data.count(), _pairs(dim)
        scale = 2.0 * c / n if (average and n) else 2.0 * c

        def step(w: np.ndarray, moments: np.ndarray) -> np.ndarray:
            a = np.zeros((dim, dim))
            for value, (i, j) in zip(moments[3 + dim:], pairs):
                a[i, j] = a[j, i] = value
            return w - lr * (w + scale * (a @ w - moments[3:3 + dim]))

        w = np.zeros(dim) if init is None else np.array(init, dtype=float)
        guess, done, passes, ahead = None, 0, 0, 1
        while done < iterations:
            ahead = min(ahead, iterations - done)
            path = [w]
            for i in range(1, ahead):
                path.append(step(path[-1], guess[min(i - 1, len(guess) - 1)]))
            found, passes = _margin_moments(data, np.array(path), dim), passes + 1
            # The moments at the first step are true; each later step is exact while the guess before it was.
            exact = 1
            while exact < ahead and (found[exact - 1, :3] == guess[min(exact - 1, len(guess) - 1), :3]).all():
                exact += 1
            w = step(path[exact - 1], found[exact - 1])
            done += exact
            guess = found[exact:] if exact < ahead else found[-1:]
            ahead = min(max(4 * exact, 8), lookahead)
        return LinearModel(w, iterations, dim, passes)
    finally:
        data.unpersist()


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_points(read_table(spark, data_dir, "feature_points"), labelled=True)


def _probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_points")


def logistic_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_logistic(_training(spark, data_dir)).to_frame(spark)


def logistic_gradient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed logistic gradient at w = 0 as a one-row Spark aggregate."""
    data = _training(spark, data_dir)
    xs = coords(DIM)
    y = signed_label()
    coef = (stable_sigmoid(y * dot(xs, np.zeros(DIM))) - F.lit(1.0)) * y
    staged = data.select(coef.alias("_c"), *xs)
    return staged.agg(F.array(*[F.sum(F.col("_c") * x) for x in xs]).alias("gradient"),
                      F.count(F.lit(1)).alias("n_rows"))


def logistic_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit_logistic(_training(spark, data_dir))
    return model.score(_probes(spark, data_dir), probability=True)


def svm_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_svm(_training(spark, data_dir)).to_frame(spark)


def svm_gradient_job(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Squared-hinge gradient (plain sum) at w = 0 as a one-row Spark aggregate."""
    data = _training(spark, data_dir)
    xs = coords(DIM)
    t = signed_label()
    w = np.zeros(DIM)
    staged = data.select(t.alias("_t"), dot(xs, w).alias("_s"), *xs)
    viol = F.col("_t") * F.col("_s") < F.lit(1.0)
    coef = F.when(viol, F.col("_s") - F.col("_t")).otherwise(F.lit(0.0))
    grad = [F.lit(float(w[i])) + F.lit(2.0 * c) * F.coalesce(F.sum(coef * x), F.lit(0.0))
            for i, x in enumerate(xs)]
    return staged.agg(F.array(*grad).alias("gradient"),
                      F.sum(viol.cast("long")).alias("n_violations"))


def linear_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit_svm(_training(spark, data_dir))
    return model.score(_probes(spark, data_dir))
