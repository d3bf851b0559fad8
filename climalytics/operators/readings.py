"""Reading-level cleaning: one current value per observation.

The reading tables are delivered dirty: rows are re-delivered unchanged,
corrections arrive later as a second row for the same station, date and time,
and some values are null.  Every climate job therefore starts from the
*current* readings: one row per (station, reading_date, reading_time), valued
by its latest-received non-null row, ties going to the greater value.

The selection stacks two aggregates, the greatest value per arrival and then the
value of the latest arrival: both keep plain numbers, so Spark hashes instead of
sorting.  Rows are hash-partitioned on (station, reading_date) first: that exchange
satisfies both groupings, and a following per-station-day aggregate (daily
extremes, daily totals) reuses the same partitioning instead of shuffling
again.  A busy station spreads over its days, so no partition is hot.  The number of
partitions follows the number of rows, so the hash tables of a task stay the same size
however large the table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READING_KEY = ["station", "reading_date", "reading_time"]
DAY_KEY = ["station", "reading_date"]

# Readings that one task selects from, on average.
TASK_ROWS = 1 << 18


def day_partitions(readings: DataFrame) -> int:
    """Number of partitions that gives each at most about TASK_ROWS of ``readings``, and every core one.

    The rows are counted for it, which Parquet mostly answers from its footers.
    """
    return max(readings.count() // TASK_ROWS + 1, readings.sparkSession.sparkContext.defaultParallelism)


def _quality_good(quality: str = "quality") -> Column:
    return F.coalesce(F.col(quality) == F.lit("G"), F.lit(False))


def current_values(readings: DataFrame, value: str, cluster: list[str] | None = DAY_KEY) -> DataFrame:
    """Current value of every reading that has a non-null value.

    Returns ``station, reading_date, reading_time, <value>``.  ``cluster`` is
    the prefix of the reading key the rows are hash-partitioned on first
    (``None`` leaves the exchange to the aggregate).
    """
    rows = readings.where(F.col(value).isNotNull()).select(*READING_KEY, value, "received_at")
    if cluster:
        rows = rows.repartition(day_partitions(readings), *cluster)
    arrivals = rows.groupBy(*READING_KEY, "received_at").agg(F.max(value).alias(value))
    # max_by passes over null orderings; a row without arrival time counts as the earliest.
    arrived = F.coalesce("received_at", F.lit("0001-01-01").cast("timestamp"))
    return arrivals.groupBy(*READING_KEY).agg(F.max_by(value, arrived).alias(value))


def winner_order(value: str) -> Column:
    """Ordering struct of the merge rule: non-null value first, then latest
    received, then greater value, then quality 'G', then the quality text."""
    return F.struct(
        F.col(value).isNotNull().alias("has_value"),
        F.col("received_at").alias("received_at"),
        F.col(value).alias("value"),
        _quality_good().alias("good"),
        F.col("quality").alias("quality"),
    )


def current_rows(readings: DataFrame, value: str, counts: str | None = "n_rows") -> DataFrame:
    """Full current row per reading key, including readings whose rows are all null.

    The winning row is the latest-received row with a non-null value (ties:
    greater value, then quality 'G'); when every row is null the latest row
    wins.  ``counts`` names a column counting all rows of the reading; when the
    input already carries that column (a previous merge result) its values are
    summed, which makes the operation associative: merging loads one at a time
    or all together gives the same table.
    """
    has_counts = counts is not None and counts in readings.columns
    weight = F.col(counts) if has_counts else F.lit(1).cast("long")
    rows = readings.select(*READING_KEY, value, "quality", "received_at", weight.alias("_n"))
    rows = rows.repartition(*DAY_KEY)
    picked = rows.groupBy(*READING_KEY).agg(
        F.max(winner_order(value)).alias("_w"),
        F.sum("_n").alias("_n"))
    out = [*READING_KEY,
           F.col("_w.value").alias(value),
           F.col("_w.quality").alias("quality"),
           F.col("_w.received_at").alias("received_at")]
    if counts is not None:
        out.append(F.col("_n").alias(counts))
    return picked.select(*out)


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Exactly repeated rows removed (all columns compared, nulls equal)."""
    return readings.dropDuplicates()
