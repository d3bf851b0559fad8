"""Readings that are probably wrong: outliers, spikes and sensors stuck on one value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climalytics.functions.calendar import observation_instant
from climalytics.operators.aggregates import VALUE_SCALE
from climalytics.operators.readings import READING_KEY, current_values, day_partitions
from climalytics.session import scratch_path
from climalytics.sources.tables import read_table

OUTLIER_RANGES = 3
SPIKE_DEGREES = 10
SPIKE_HOURS = 6
STUCK_READINGS = 5


def with_context(rows: DataFrame, n: int) -> DataFrame:
    """Rows in chunks of a station and year, each with the ``n`` readings before and after it.

    A busy station's series is too long for one task, so ``year`` splits it.  The added rows have
    ``context`` set; they come from the few first and last readings of the other chunks.
    """
    chunk = Window.partitionBy("station", "year")
    edges = (rows.withColumn("from_start", F.row_number().over(chunk.orderBy("at")))
             .withColumn("from_end", F.row_number().over(chunk.orderBy(F.desc("at"))))
             .where((F.col("from_start") <= n) | (F.col("from_end") <= n)))
    series = Window.partitionBy("station").orderBy("at")
    reading = F.struct("at", "tenths")
    around = (edges.withColumn("before", F.collect_list(reading).over(series.rowsBetween(-n, -1)))
              .withColumn("after", F.collect_list(reading).over(series.rowsBetween(1, n)))
              .select("station", "year", F.explode(F.concat(
                  F.when(F.col("from_start") == 1, F.col("before")).otherwise(F.array()),
                  F.when(F.col("from_end") == 1, F.col("after")).otherwise(F.array()))).alias("r"))
              .select("station", "year", "r.*", F.lit(True).alias("context")))
    return rows.withColumn("context", F.lit(False)).unionByName(around, allowMissingColumns=True)


def screened_readings(temps: DataFrame) -> DataFrame:
    """All current readings with the tests ``outlier``, ``spike`` and ``stuck``, true if failed.

    outlier: more than three interquartile ranges from the median of the station's readings of
    that month name.  spike: over ten degrees above, or below, both the previous and the next
    reading, each at most six hours away.  stuck: one of five or more successive equal readings.
    Values are compared as whole tenths, so one just on a limit passes.
    """
    tenths = F.round(F.col("air_temperature") * VALUE_SCALE).cast("long")
    rows = current_values(temps, "air_temperature").select(
        *READING_KEY, "air_temperature", tenths.alias("tenths"), F.year("reading_date").alias("year"),
        F.unix_timestamp(observation_instant("reading_date", "reading_time")).alias("at"))
    name = F.month("reading_date").alias("month")
    # The values of a month name are few, so the exact percentiles keep counts of values, not readings.
    usual = (rows.groupBy("station", name).agg(F.percentile("tenths", [0.25, 0.5, 0.75]).alias("q"))
             .select("station", "month", F.col("q")[1].alias("median"), (F.col("q")[2] - F.col("q")[0]).alias("spread")))

    chunk = Window.partitionBy("station", "year").orderBy("at")
    value = F.col("tenths")
    rises = [value - f("tenths").over(chunk) for f in (F.lag, F.lead)]
    near = F.greatest(F.col("at") - F.lag("at").over(chunk), F.lead("at").over(chunk) - F.col("at")) <= SPIKE_HOURS * 3600
    limit = SPIKE_DEGREES * VALUE_SCALE
    alone = F.lag("at").over(chunk).isNull() | F.lead("at").over(chunk).isNull()
    # As many tasks as the readings need, so that the rows that one task sorts stay as few on larger tables.
    tested = (with_context(rows, STUCK_READINGS - 1).repartition(day_partitions(temps), "station", "year")
              .withColumn("spike", ~alone & near & ((F.least(*rises) > limit) | (F.greatest(*rises) < -limit)))
              .withColumn("changed", F.coalesce(value != F.lag("tenths").over(chunk), F.lit(True)).cast("int"))
              .withColumn("run", F.sum("changed").over(chunk))
              .withColumn("stuck", F.count(F.lit(1)).over(Window.partitionBy("station", "year", "run")) >= STUCK_READINGS)
              .where("not context"))
    return tested.withColumn("month", F.month("reading_date")).join(usual, ["station", "month"]).select(
        *READING_KEY, "air_temperature", (F.abs(value - F.col("median")) > OUTLIER_RANGES * F.col("spread")).alias("outlier"),
        "spike", "stuck")


def suspect_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the readings that pass all tests below the checkpoint folder and returns the others."""
    tested = screened_readings(read_table(spark, data_dir, "temperature_readings"))
    path, failed = scratch_path(spark, "screened"), F.expr("outlier or spike or stuck")
    tested.withColumn("suspect", failed).write.partitionBy("suspect").parquet(path)
    return spark.read.schema(tested.schema.add("suspect", "boolean")).parquet(path).where("suspect").drop("suspect")


SUSPECT_READINGS_SQL = """
WITH cur AS (
  SELECT station, reading_date, reading_time, air_temperature, CAST(air_temperature AS DECIMAL(9, 1)) AS v,
         reading_date + CAST(reading_time AS INTERVAL) AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY station, reading_date, reading_time
                                     ORDER BY received_at DESC, air_temperature DESC) AS rn
        FROM temperature_readings WHERE air_temperature IS NOT NULL) WHERE rn = 1),
q AS (SELECT station, month(reading_date) AS m, quantile_cont(CAST(v * 10 AS DOUBLE), [0.25, 0.5, 0.75]) AS q
      FROM cur GROUP BY ALL),
l AS (SELECT cur.*, lag(v) OVER s AS a, lead(v) OVER s AS b, t - lag(t) OVER s AS ta, lead(t) OVER s - t AS tb,
             [lag(v, 4) OVER s, lag(v, 3) OVER s, lag(v, 2) OVER s, lag(v, 1) OVER s, v,
              lead(v, 1) OVER s, lead(v, 2) OVER s, lead(v, 3) OVER s, lead(v, 4) OVER s] AS w
      FROM cur WINDOW s AS (PARTITION BY station ORDER BY t)),
f AS (SELECT l.station, reading_date, reading_time, air_temperature,
        abs(CAST(v * 10 AS DOUBLE) - q[2]) > 3 * (q[3] - q[1]) AS outlier,
        coalesce(ta <= INTERVAL 6 HOUR AND tb <= INTERVAL 6 HOUR AND (least(v - a, v - b) > 10 OR greatest(v - a, v - b) < -10),
                 false) AS spike,
        list_contains([list_count(w[i:i+4]) = 5 AND list_min(w[i:i+4]) = list_max(w[i:i+4]) FOR i IN range(1, 6)], true) AS stuck
      FROM l JOIN q ON q.station = l.station AND q.m = month(reading_date))
SELECT * FROM f WHERE outlier OR spike OR stuck
"""
