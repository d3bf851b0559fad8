"""Full-covariance Gaussian mixture fitted by expectation-maximisation.

Each EM step is one Spark aggregate, written as one SQL statement:
responsibilities are computed per row in log space (with the precision
matrices and log determinants computed once per step on the driver), and the
same pass sums the weighted counts, first and second moments of every
component.  The driver turns those k (1 + d + d(d+1)/2) sums into the next
parameters.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalytics.functions.vectors import coords
from climalytics.ml.common import (DIM, first_distinct_features, load_json, persisted, save_json,
                                   training_points)
from climalytics.ml.sqltext import TempView, num
from climalytics.ml.sqltext import coords as coords_sql
from climalytics.sources.tables import read_table


def log_term_sql(names: list[str], weight: float, mean: np.ndarray, cov: np.ndarray) -> str:
    """log(weight) + log N(x; mean, cov) as SQL over the coordinate columns.

    The precision matrix and log determinant come from a Cholesky factor
    computed once on the driver; the quadratic form is unrolled over the
    upper triangle.
    """
    d = len(names)
    chol = np.linalg.cholesky(cov)
    logdet = 2.0 * float(np.log(np.diag(chol)).sum())
    prec = np.linalg.inv(cov)
    u = [f"({n} - {num(m)})" for n, m in zip(names, mean)]
    terms = []
    for a in range(d):
        for b in range(a, d):
            coef = float(prec[a, b]) * (1.0 if a == b else 2.0)
            terms.append(f"{u[a]} * {u[b]} * {num(coef)}")
    const = math.log(weight) - 0.5 * (d * math.log(2 * math.pi) + logdet)
    return f"{num(const)} - 0.5D * ({' + '.join(terms)})"


@dataclass
class GaussianMixture:
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    iterations: int = 0
    dim: int = DIM

    @property
    def k(self) -> int:
        return len(self.weights)

    def _log_sql(self) -> list[str]:
        names = coords_sql(self.dim)
        return [log_term_sql(names, self.weights[j], self.means[j], self.covariances[j])
                for j in range(self.k)]

    def _staged_sql(self, source: str, keep: list[str]) -> str:
        """SQL with the log terms _l{j}, their maximum _m and exp(_l{j} - _m) as _e{j}."""
        logs = ", ".join(f"{t} AS _l{j}" for j, t in enumerate(self._log_sql()))
        ls = [f"_l{j}" for j in range(self.k)]
        top = f"greatest({', '.join(ls)})" if self.k > 1 else ls[0]
        kept = ", ".join(keep)
        exps = ", ".join(f"exp(_l{j} - _m) AS _e{j}" for j in range(self.k))
        return (f"SELECT *, {exps} FROM (SELECT *, {top} AS _m FROM "
                f"(SELECT {kept}, {logs} FROM {source}))")

    def responsibilities(self, points: DataFrame) -> DataFrame:
        """``point_id, responsibilities, component`` (argmax, ties to the lower index).

        Ratios are formed after subtracting the row's largest log term, so
        rows far in every component's tail still get exact, non-zero sums.
        """
        total = " + ".join(f"_e{j}" for j in range(self.k))
        resp = ", ".join(f"_e{j} / ({total})" for j in range(self.k))
        comp = "CASE " + " ".join(f"WHEN _l{j} = _m THEN {j}" for j in range(self.k)) + " END"
        with TempView(points, "gmm") as view:
            staged = self._staged_sql(view, ["point_id"] + coords_sql(self.dim))
            return points.sparkSession.sql(
                f"SELECT point_id, array({resp}) AS responsibilities, CAST({comp} AS INT) AS component "
                f"FROM ({staged})")

    def log_likelihood_frame(self, points: DataFrame) -> DataFrame:
        """One row: ``log_likelihood`` (sum of log mixture densities), ``n_points``, ``iterations``."""
        total = " + ".join(f"_e{j}" for j in range(self.k))
        with TempView(points, "gmm") as view:
            staged = self._staged_sql(view, coords_sql(self.dim))
            return points.sparkSession.sql(
                f"SELECT sum(_m + ln({total})) AS log_likelihood, count(1) AS n_points, "
                f"CAST({int(self.iterations)} AS INT) AS iterations FROM ({staged})")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(j, float(self.weights[j]), [float(v) for v in self.means[j]],
                 [[float(v) for v in row] for row in self.covariances[j]], self.iterations)
                for j in range(self.k)]
        return spark.createDataFrame(
            rows, "component int, weight double, mean array<double>, "
                  "covariance array<array<double>>, iterations int")

    def save(self, spark: SparkSession, path: str) -> None:
        save_json(spark, path, {"weights": self.weights.tolist(), "means": self.means.tolist(),
                                "covariances": self.covariances.tolist(),
                                "iterations": self.iterations, "dim": self.dim})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GaussianMixture":
        p = load_json(spark, path)
        return cls(np.array(p["weights"]), np.array(p["means"]), np.array(p["covariances"]),
                   int(p["iterations"]), int(p["dim"]))


def em_step(view: str, spark: SparkSession, model: GaussianMixture, shift: np.ndarray,
            reg: float) -> GaussianMixture:
    """One EM step over the training view: responsibilities from ``model``, then
    new weights, means and covariances (around the new means, plus ``reg`` on
    the diagonal).  Moments are taken around ``shift`` for numerical range."""
    d, k = model.dim, model.k
    names = coords_sql(d)
    staged = model._staged_sql(view, names)
    total = " + ".join(f"_e{j}" for j in range(k))
    ys = ", ".join(f"{n} - {num(shift[i])} AS y{i}" for i, n in enumerate(names))
    rs = ", ".join(f"_e{j} / ({total}) AS r{j}" for j in range(k))
    aggs = ["count(1) AS n"]
    for j in range(k):
        aggs.append(f"sum(r{j}) AS s0_{j}")
        for a in range(d):
            aggs.append(f"sum(r{j} * y{a}) AS s1_{j}_{a}")
            for b in range(a, d):
                aggs.append(f"sum(r{j} * y{a} * y{b}) AS s2_{j}_{a}_{b}")
    s = spark.sql(f"SELECT {', '.join(aggs)} FROM (SELECT {ys}, {rs} FROM ({staged}))").first()
    n = s["n"]
    weights = np.zeros(k)
    means = np.zeros((k, d))
    covs = np.zeros((k, d, d))
    for j in range(k):
        s0 = s[f"s0_{j}"]
        weights[j] = s0 / n
        mu = np.array([s[f"s1_{j}_{a}"] for a in range(d)]) / s0
        second = np.zeros((d, d))
        for a in range(d):
            for b in range(a, d):
                second[a, b] = second[b, a] = s[f"s2_{j}_{a}_{b}"] / s0
        means[j] = mu + shift
        covs[j] = second - np.outer(mu, mu) + reg * np.eye(d)
    return GaussianMixture(weights, means, covs, model.iterations + 1, d)


def fit_gmm(points: DataFrame, k: int = 3, tol: float = 1e-3, max_iter: int = 100,
            reg: float = 1e-6, init: np.ndarray | None = None, dim: int = DIM) -> GaussianMixture:
    """EM from ``init`` means (else the k lowest-id distinct points), identity
    covariances and equal weights.  Stops after the first step whose absolute
    parameter changes sum to at most ``tol``, or after ``max_iter`` steps."""
    data = persisted(points.select("point_id", *coords(dim)))
    try:
        means = np.array(init, dtype=float) if init is not None else first_distinct_features(data, k, dim)
        model = GaussianMixture(np.full(k, 1.0 / k), means, np.array([np.eye(dim)] * k), 0, dim)
        shift = means[0].copy()
        with TempView(data, "gmm") as view:
            while model.iterations < max_iter:
                new = em_step(view, data.sparkSession, model, shift, reg)
                change = (np.abs(new.weights - model.weights).sum()
                          + np.abs(new.means - model.means).sum()
                          + np.abs(new.covariances - model.covariances).sum())
                model = new
                if change <= tol:
                    break
        return model
    finally:
        data.unpersist()


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_points(read_table(spark, data_dir, "feature_points"))


def gmm_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_gmm(_training(spark, data_dir)).to_frame(spark)


def gmm_responsibilities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _training(spark, data_dir)
    return fit_gmm(points).responsibilities(points)


def gmm_log_likelihood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _training(spark, data_dir)
    return fit_gmm(points).log_likelihood_frame(points)


def _moments(data: DataFrame, models: list[GaussianMixture], shift: np.ndarray) -> list[tuple]:
    """Per model, from one pass: log-likelihood, and the responsibilities' sums of 1, y and y y^T.

    y is a point minus ``shift``.  Each task folds its batches with NumPy into one number per sum.
    """
    dim = len(shift)
    names = [f"x{i}" for i in range(dim)]
    sizes = [1 + m.k * (1 + dim + dim * dim) for m in models]
    terms = [(np.log(m.weights) - 0.5 * (dim * np.log(2 * np.pi) + np.linalg.slogdet(m.covariances)[1]),
              m.means, np.linalg.inv(np.linalg.cholesky(m.covariances))) for m in models]

    def fold(batches):
        total = np.zeros(sum(sizes))
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=float)
            y, parts = x - shift, []
            for constant, means, roots in terms:
                logs = constant - 0.5 * np.stack(
                    [(((x - mean) @ root.T) ** 2).sum(axis=1) for mean, root in zip(means, roots)], axis=1)
                top = logs.max(axis=1, keepdims=True)
                r = np.exp(logs - top)
                whole = r.sum(axis=1, keepdims=True)
                r /= whole
                parts += [(top + np.log(whole)).sum(keepdims=True).ravel(), r.sum(axis=0), (r.T @ y).ravel(),
                          *(((r[:, j, None] * y).T @ y).ravel() for j in range(len(means)))]
            total += np.concatenate(parts)
        yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

    sums = np.zeros(sum(sizes))
    for r in data.mapInPandas(fold, "place long, value double").groupBy("place").agg(F.sum("value")).collect():
        sums[r[0]] = r[1]
    out = []
    for model, own in zip(models, np.split(sums, np.cumsum(sizes)[:-1])):
        s0, s1, s2 = np.split(own[1:], [model.k, model.k * (1 + dim)])
        out.append((own[0], s0, s1.reshape(-1, dim), s2.reshape(-1, dim, dim)))
    return out


def mixture_sizes(points: DataFrame, largest: int = 6, dim: int = DIM, tol: float = 1e-3, max_iter: int = 100,
                  reg: float = 1e-6) -> DataFrame:
    """Mixtures of 1 to ``largest`` components compared by the Bayesian information criterion.

    All sizes are fitted side by side as :func:`fit_gmm` fits one, a pass over the data for each step.
    Sizes for which there are too few distinct points are absent; the least criterion is ``selected``.
    """
    data, models = persisted(points.select("point_id", *coords(dim))), []
    try:
        n = data.count()
        starts = first_distinct_features(data, largest, dim, fewer=True)
        for k in range(1, len(starts) + 1):
            models.append(GaussianMixture(np.full(k, 1.0 / k), starts[:k], np.array([np.eye(dim)] * k), 0, dim))
        x, active = data.select(*coords(dim)), list(range(len(models)))
        while active:
            left = []
            for i, (_, s0, s1, s2) in zip(active, _moments(x, [models[i] for i in active], starts[0])):
                old, mean = models[i], s1 / s0[:, None]
                new = GaussianMixture(
                    s0 / n, mean + starts[0],
                    s2 / s0[:, None, None] - mean[:, :, None] * mean[:, None, :] + reg * np.eye(dim), old.iterations + 1, dim)
                models[i] = new
                change = sum(np.abs(getattr(new, f) - getattr(old, f)).sum() for f in ("weights", "means", "covariances"))
                if change > tol and new.iterations < max_iter:
                    left.append(i)
            active = left
        fits = [m[0] for m in _moments(x, models, starts[0])] if models else []
    finally:
        data.unpersist()
    rows = []
    for model, likelihood in zip(models, fits):
        n_parameters = model.k * (1 + dim + dim * (dim + 1) // 2) - 1
        rows.append((model.k, model.iterations, float(likelihood), n_parameters,
                     n_parameters * float(np.log(n)) - 2 * float(likelihood)))
    best = min(rows, key=lambda r: r[-1], default=None)
    return points.sparkSession.createDataFrame(
        [(*r, r is best) for r in rows],
        "n_components int, iterations int, log_likelihood double, n_parameters int, bic double, selected boolean")


def mixture_size_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mixture_sizes(_training(spark, data_dir))
