"""Held-out accuracy of the classifiers.

Rows are split into training and test sets by a seeded hash of their id (the
same split however the table is partitioned); each model is fitted on the
training rows with its usual parameters and scored on the test rows.  All
work is Spark aggregates over the two sets; only model-sized numbers reach
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalytics.ml.cells import PointCells
from climalytics.ml.common import DIM, training_points
from climalytics.ml.linear import fit_logistic, fit_svm
from climalytics.ml.naive_bayes import classify_naive_bayes, fit_naive_bayes
from climalytics.ml.neighbours import knn_classify, labelled_points, radius_classify
from climalytics.operators.sampling import key_hash
from climalytics.sources.tables import read_table

_BUCKETS = 1 << 30


def split(df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """(train, test) by a seeded hash of ``key``."""
    bucket = F.pmod(key_hash([key], seed), F.lit(_BUCKETS))
    cut = F.lit(int(round(test_fraction * _BUCKETS)))
    return df.where(bucket >= cut), df.where(bucket < cut)


def _accuracy(model: str, n_train: int, predictions: DataFrame) -> DataFrame:
    """One row: model, n_train, n_test (rows with a prediction), accuracy."""
    scored = predictions.where(F.col("predicted").isNotNull())
    return scored.agg(F.lit(model).alias("model"), F.lit(n_train).cast("long").alias("n_train"),
                      F.count(F.lit(1)).alias("n_test"),
                      F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"))


def linear_accuracy(points: DataFrame, kind: str = "logistic", test_fraction: float = 0.2,
                    seed: int = 11) -> DataFrame:
    labelled = training_points(points, labelled=True)
    train, test = split(labelled, "point_id", test_fraction, seed)
    model = fit_logistic(train) if kind == "logistic" else fit_svm(train)
    scores = model.score(test.select("point_id", "features"))
    joined = scores.withColumnRenamed("label", "predicted").join(
        test.select("point_id", "label"), "point_id")
    return _accuracy(kind, train.count(), joined)


def naive_bayes_accuracy(records: DataFrame, test_fraction: float = 0.2, seed: int = 11) -> DataFrame:
    complete = records.where(F.col("cloud_cover").isNotNull() & F.col("wind").isNotNull()
                             & F.col("label").isNotNull())
    train, test = split(complete, "record_id", test_fraction, seed)
    probes = test.select(F.col("record_id").alias("probe_id"), "cloud_cover", "wind")
    scored = classify_naive_bayes(fit_naive_bayes(train), probes)
    joined = (scored.select("probe_id", F.col("label").alias("predicted"))
              .join(test.select(F.col("record_id").alias("probe_id"), "label"), "probe_id"))
    return _accuracy("naive_bayes", train.count(), joined)


def model_holdout_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    points = read_table(spark, data_dir, "feature_points")
    records = read_table(spark, data_dir, "categorical_observations")
    return (linear_accuracy(points, "logistic").unionByName(linear_accuracy(points, "svm"))
            .unionByName(naive_bayes_accuracy(records)))


def neighbour_accuracy(points: DataFrame, k: int = 10, radius: float = 20.0, dim: int = DIM) -> DataFrame:
    """Held-out accuracy of the k-nearest and the moving-window classifier, one row each.

    About a fifth of the labelled points are test rows, by the MD5 digest of their id.  Test rows
    that no training row is near enough to decide have no label and count as wrong.
    """
    labelled = labelled_points(points, dim)
    digest = F.conv(F.substring(F.md5(F.col("point_id").cast("string")), 1, 8), 16, 10).cast("long")
    train, test = labelled.where(digest % 5 != 0), labelled.where(digest % 5 == 0)
    cells, n_train = PointCells.fit(train, dim), train.count()
    probes = test.select(F.col("point_id").alias("probe_id"), "features")
    known = test.select(F.col("point_id").alias("probe_id"), F.col("label").alias("own"))
    answers = {"knn": knn_classify(train, probes, k, dim, cells),
               "moving_window": radius_classify(train, probes, radius, dim, cells)}
    rows = [answer.select("probe_id", "label").join(known, "probe_id").agg(
        F.lit(model).alias("model"), F.lit(n_train).cast("long").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("label").isNull()).alias("n_undecided"),
        F.count_if(F.col("label") == F.col("own")).alias("n_correct")) for model, answer in answers.items()]
    return rows[0].unionByName(rows[1]).withColumn("accuracy", F.try_divide("n_correct", "n_test"))


def knn_holdout_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbour_accuracy(read_table(spark, data_dir, "feature_points"))


KNN_HOLDOUT_ACCURACY_SQL = """
WITH p AS (SELECT point_id, label, features, CAST('0x' || md5(CAST(point_id AS VARCHAR))[:8] AS BIGINT) % 5 = 0 AS test
           FROM feature_points WHERE label IS NOT NULL AND len(features) = 5 AND list_count(features) = 5),
pairs AS (SELECT q.point_id AS probe, q.label AS own, t.label, t.point_id, list_distance(q.features, t.features) AS d
          FROM p q LEFT JOIN p t ON NOT t.test WHERE q.test),
votes AS (
  SELECT 'knn' AS model, probe, any_value(own) AS own, CAST(avg(label) >= 0.5 AS INTEGER) AS vote FROM (
    SELECT *, row_number() OVER (PARTITION BY probe ORDER BY d, point_id) AS rk FROM pairs) WHERE rk <= 10 GROUP BY probe
  UNION ALL
  SELECT 'moving_window', probe, any_value(own), CAST(avg(label) FILTER (d <= 20) > 0.5 AS INTEGER) FROM pairs GROUP BY probe)
SELECT model, (SELECT count(*) FROM p WHERE NOT test) AS n_train, count(*) AS n_test,
       count(*) FILTER (vote IS NULL) AS n_undecided, count(*) FILTER (vote = own) AS n_correct,
       count(*) FILTER (vote = own) / count(*) AS accuracy
FROM votes GROUP BY model
"""
