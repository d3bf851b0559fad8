"""Grouped building blocks: daily extremes, exact period totals, weighted means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reading values carry one decimal.  Totals are summed as whole tenths in a
# 64-bit integer, which is exact, order-independent and keeps a total of
# exactly 100.0 at 100.0 (a double sum can drift to 99.99999999999999).
VALUE_SCALE = 10


def exact_sum(col: str | Column, scale: int = VALUE_SCALE) -> Column:
    """Exact sum of one-decimal values, returned as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(F.round(c * F.lit(float(scale))).cast("long")) / F.lit(float(scale))


def with_year_month(df: DataFrame, date_col: str = "reading_date") -> DataFrame:
    return df.withColumn("year", F.year(date_col)).withColumn("month", F.month(date_col))


def daily_extremes(current: DataFrame, value: str = "air_temperature") -> DataFrame:
    """Per station and day: max, min, midrange and number of readings."""
    return (current.groupBy("station", "reading_date")
            .agg(F.max(value).alias("max_temperature"),
                 F.min(value).alias("min_temperature"),
                 F.count(F.lit(1)).alias("n_readings"))
            .withColumn("midrange", (F.col("max_temperature") + F.col("min_temperature")) / F.lit(2.0))
            .select("station", "reading_date", "max_temperature", "min_temperature", "midrange",
                    "n_readings"))


def daily_totals(current: DataFrame, value: str = "precipitation") -> DataFrame:
    """Per station and day: exact total of the current values and reading count."""
    return (current.groupBy("station", "reading_date")
            .agg(exact_sum(value).alias("daily_total"),
                 F.count(F.lit(1)).alias("n_readings")))


def monthly_totals(current: DataFrame, value: str = "precipitation") -> DataFrame:
    """Per station and calendar month: exact total and number of reporting days.

    Rolls daily totals up (the daily step already shrinks the data by the
    readings per day) instead of grouping raw readings by month, so no task
    ever holds a busy station's whole month of readings.
    """
    daily = (current.groupBy("station", "reading_date")
             .agg(F.sum(F.round(F.col(value) * F.lit(float(VALUE_SCALE))).cast("long")).alias("_tenths")))
    return (with_year_month(daily)
            .groupBy("station", "year", "month")
            .agg((F.sum("_tenths") / F.lit(float(VALUE_SCALE))).alias("monthly_total"),
                 F.count(F.lit(1)).alias("n_days"))
            .select("station", "year", "month", "monthly_total", "n_days"))


def weighted_mean(value: str | Column, weight: str | Column) -> Column:
    """sum(w * v) / sum(w) as an aggregate; null when the weights total zero."""
    v = F.col(value) if isinstance(value, str) else value
    w = F.col(weight) if isinstance(weight, str) else weight
    num = F.sum(w * v)
    den = F.sum(w)
    return F.when(den != F.lit(0.0), num / den)


def vector_sum(df: DataFrame, keys: list[str], features: str, dim: int,
               weight: str | None = None) -> DataFrame:
    """Per group, the element-wise (optionally weighted) sum of an array column,
    with the row count and total weight: ``keys..., n, weight, vector``."""
    w = F.col(weight) if weight else F.lit(1.0)
    f = F.col(features)
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.sum(w).alias("weight"),
                 F.array(*[F.sum(w * f.getItem(i)) for i in range(dim)]).alias("vector")))


def vector_mean(df: DataFrame, keys: list[str], features: str, dim: int,
                weight: str | None = None) -> DataFrame:
    """Per group, the element-wise (optionally weighted) mean of an array column."""
    sums = vector_sum(df, keys, features, dim, weight)
    return sums.select(*keys, "n", F.transform("vector", lambda v: v / F.col("weight")).alias("mean"))


def weighted_covariance(df: DataFrame, keys: list[str], features: str, dim: int,
                        weight: str | None = None) -> DataFrame:
    """Per group, sum(w (x - m)(x - m)^T) / sum(w) around the weighted mean m.

    Two aggregates: the group means (one row per group) are joined back on
    the keys and the centred products summed, which avoids the cancellation
    of the one-pass raw-moment formula.
    """
    if not keys:
        df = df.withColumn("_all", F.lit(0))
        keys = ["_all"]
        out = weighted_covariance(df, keys, features, dim, weight)
        return out.drop("_all")
    means = vector_mean(df, keys, features, dim, weight).select(*keys, F.col("mean").alias("_m"))
    w = F.col(weight) if weight else F.lit(1.0)
    joined = df.join(means, keys)
    u = [F.col(features).getItem(i) - F.col("_m").getItem(i) for i in range(dim)]
    sums = joined.groupBy(*keys).agg(
        F.sum(w).alias("_w"),
        *[F.sum(w * u[a] * u[b]).alias(f"_c{a}_{b}") for a in range(dim) for b in range(a, dim)])
    rows = []
    for a in range(dim):
        row = []
        for b in range(dim):
            lo, hi = min(a, b), max(a, b)
            row.append(F.col(f"_c{lo}_{hi}") / F.col("_w"))
        rows.append(F.array(*row))
    return sums.select(*keys, F.array(*rows).alias("covariance"))
