"""Categorical naive Bayes, unsmoothed, as grouped counts.

The model is one count table built in a single pass: records are unpivoted
to (attribute, value, label) and counted, and class priors come from the same
records.  Values are compared exactly as stored, so 'Overcast' and 'overcast'
are different values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalytics.session import scratch_path
from climalytics.sources.tables import read_table

ATTRIBUTES = ["cloud_cover", "wind"]


def fit_naive_bayes(records: DataFrame, attributes: list[str] = ATTRIBUTES,
                    label: str = "label") -> DataFrame:
    """Count table ``attribute, value, label, n, probability``.

    Prior rows have attribute 'label' and a null value, probability n / N.
    Conditional rows give, per attribute value seen with class c,
    n / (records of class c).  Unseen combinations are absent.
    """
    complete = records.where(F.col(label).isNotNull())
    for a in attributes:
        complete = complete.where(F.col(a).isNotNull())
    complete = complete.select(*attributes, F.col(label).cast("int").alias("label"))
    stacked = complete.select("label", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes]))
        .alias("_av")).select("_av.attribute", "_av.value", "label")
    counts = stacked.groupBy("attribute", "value", "label").agg(F.count(F.lit(1)).alias("n"))
    # Class sizes: the counts of any one attribute summed per label.
    classes = (counts.where(F.col("attribute") == F.lit(attributes[0]))
               .groupBy("label").agg(F.sum("n").alias("class_n")))
    # One row per class label: small enough to sum on the driver.
    total = sum(r.class_n for r in classes.collect())
    priors = classes.select(
        F.lit("label").alias("attribute"), F.lit(None).cast("string").alias("value"), "label",
        F.col("class_n").alias("n"), (F.col("class_n") / F.lit(float(total))).alias("probability"))
    conditionals = counts.join(F.broadcast(classes), "label").select(
        "attribute", "value", "label", "n", (F.col("n") / F.col("class_n")).alias("probability"))
    return priors.unionByName(conditionals)


def classify_naive_bayes(model: DataFrame, probes: DataFrame, attributes: list[str] = ATTRIBUTES,
                         classes: tuple[int, int] = (0, 1)) -> DataFrame:
    """``probe_id, score_0, score_1, label`` with score_c = P(c) prod P(a | c).

    Each attribute's conditionals are pivoted to one row per value and joined
    to the probes on that value; an unseen value gives probability 0.  The
    label is the class with the larger score (ties to the first class), null
    when both scores are zero.
    """
    c0, c1 = classes

    def by_class(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key).agg(
            F.max(F.when(F.col("label") == c0, F.col("probability"))).alias("p0"),
            F.max(F.when(F.col("label") == c1, F.col("probability"))).alias("p1"))

    # Class priors: one row per class label.
    prior = {r.label: r.probability for r in model.where(F.col("attribute") == "label").collect()}
    out = probes.select(*probes.columns, F.lit(float(prior.get(c0, 0.0))).alias("score_0"),
                        F.lit(float(prior.get(c1, 0.0))).alias("score_1"))
    for a in attributes:
        cond = by_class(model.where(F.col("attribute") == F.lit(a)), "value").withColumnRenamed(
            "value", f"_v_{a}")
        out = (out.join(cond, out[a] == cond[f"_v_{a}"], "left")
               .select(*probes.columns,
                       (F.col("score_0") * F.coalesce(F.col("p0"), F.lit(0.0))).alias("score_0"),
                       (F.col("score_1") * F.coalesce(F.col("p1"), F.lit(0.0))).alias("score_1")))
    label = (F.when((F.col("score_0") == 0) & (F.col("score_1") == 0), F.lit(None).cast("int"))
             .when(F.col("score_1") > F.col("score_0"), F.lit(c1)).otherwise(F.lit(c0)))
    return out.select("probe_id", "score_0", "score_1", label.alias("label"))


def save_naive_bayes(model: DataFrame, path: str) -> None:
    """Store the count table at a new path."""
    model.coalesce(1).write.parquet(path)


def load_naive_bayes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("attribute string, value string, label int, n long, probability double").parquet(path)


def naive_bayes_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the count table, saves it below the checkpoint folder and returns it as saved."""
    path = scratch_path(spark, "naive-bayes")
    save_naive_bayes(fit_naive_bayes(read_table(spark, data_dir, "categorical_observations")), path)
    return load_naive_bayes(spark, path)


def naive_bayes_classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit_naive_bayes(read_table(spark, data_dir, "categorical_observations"))
    return classify_naive_bayes(model, read_table(spark, data_dir, "category_probes"))


_RECORDS_SQL = """
rec AS (SELECT cloud_cover, wind, label FROM categorical_observations
        WHERE cloud_cover IS NOT NULL AND wind IS NOT NULL AND label IS NOT NULL),
cls AS (SELECT label, count(*) AS cn FROM rec GROUP BY label),
model AS (
  SELECT 'label' AS attribute, CAST(NULL AS VARCHAR) AS value, label, cn AS n,
         cn / (SELECT count(*) FROM rec) AS probability FROM cls
  UNION ALL
  SELECT 'cloud_cover', cloud_cover, r.label, count(*), count(*) / any_value(cls.cn)
  FROM rec r JOIN cls ON r.label = cls.label GROUP BY cloud_cover, r.label
  UNION ALL
  SELECT 'wind', wind, r.label, count(*), count(*) / any_value(cls.cn)
  FROM rec r JOIN cls ON r.label = cls.label GROUP BY wind, r.label)
"""

NAIVE_BAYES_FIT_SQL = f"WITH {_RECORDS_SQL} SELECT * FROM model"

NAIVE_BAYES_CLASSIFY_SQL = f"""
WITH {_RECORDS_SQL},
s AS (
  SELECT p.probe_id,
    coalesce((SELECT probability FROM model WHERE attribute = 'label' AND label = 0), 0)
    * coalesce((SELECT probability FROM model m WHERE attribute = 'cloud_cover'
                AND m.value = p.cloud_cover AND label = 0), 0)
    * coalesce((SELECT probability FROM model m WHERE attribute = 'wind'
                AND m.value = p.wind AND label = 0), 0) AS score_0,
    coalesce((SELECT probability FROM model WHERE attribute = 'label' AND label = 1), 0)
    * coalesce((SELECT probability FROM model m WHERE attribute = 'cloud_cover'
                AND m.value = p.cloud_cover AND label = 1), 0)
    * coalesce((SELECT probability FROM model m WHERE attribute = 'wind'
                AND m.value = p.wind AND label = 1), 0) AS score_1
  FROM category_probes p)
SELECT probe_id, score_0, score_1,
       CASE WHEN score_0 = 0 AND score_1 = 0 THEN NULL WHEN score_1 > score_0 THEN 1 ELSE 0 END AS label
FROM s
"""
