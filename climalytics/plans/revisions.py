"""Monthly means as they were published, and as they are after breaks in a series are removed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climalytics.operators.aggregates import VALUE_SCALE, with_year_month
from climalytics.operators.readings import DAY_KEY, READING_KEY, day_partitions
from climalytics.plans.climate import daily_midrange
from climalytics.plans.network import neighbour_bias
from climalytics.session import stored
from climalytics.sources.tables import read_table

SAME_MEAN = 1e-6
BREAK_STATISTIC = 8.45


def monthly_temperature_revisions(temps: DataFrame) -> DataFrame:
    """Every published version of each monthly station mean of daily midranges.

    An edition appears on the first of every month, from the rows received before it, with all
    months that have ended.  A mean has a new version where it differs from the edition before.

    Only days that a late row or a correction touches are computed again.  Each edition adds its
    changes to the month's sum of midranges, kept in whole twentieths of a degree, so a running
    sum gives every mean exactly.
    """
    first_seen = F.add_months(F.greatest(F.trunc("received_at", "month"), F.trunc("reading_date", "month")), 1)
    arrived = F.struct("received_at", F.round(F.col("air_temperature") * VALUE_SCALE).cast("long").alias("tenths"))
    reading = Window.partitionBy(*READING_KEY).orderBy("since")
    values = (temps.where("air_temperature is not null").repartition(day_partitions(temps), *DAY_KEY)
              .groupBy(*READING_KEY, first_seen.alias("since")).agg(F.max(arrived).alias("last"))
              .select(*READING_KEY, "since", F.lead("since").over(reading).alias("until"), "last.tenths"))
    editions = values.select(*DAY_KEY, F.col("since").alias("edition")).distinct()
    day = Window.partitionBy(*DAY_KEY).orderBy("edition")
    states = (values.join(editions, DAY_KEY).where("since <= edition and (until is null or until > edition)")
              .groupBy(*DAY_KEY, "edition")
              .agg((F.max("tenths") + F.min("tenths")).alias("twentieths"), F.count(F.lit(1)).alias("n_readings"),
                   F.lit(1).alias("n_days")))
    parts = ("twentieths", "n_readings", "n_days")
    changes = states.select("station", "reading_date", "edition",
                            *((F.col(c) - F.lag(c, 1, 0).over(day)).alias(c) for c in parts))
    month = Window.partitionBy("station", "year", "month").orderBy("edition")
    means = (with_year_month(changes).groupBy("station", "year", "month", "edition")
             .agg(*(F.sum(c).alias(c) for c in parts))
             .select("station", "year", "month", "edition", *(F.sum(c).over(month).alias(c) for c in parts))
             .withColumn("temperature", F.col("twentieths") / (2 * VALUE_SCALE * F.col("n_days")))
             .withColumn("before", F.lag("temperature").over(month)))
    return (means.where(F.col("before").isNull() | (F.abs(F.col("temperature") - F.col("before")) > SAME_MEAN))
            .select("station", "year", "month", "edition", F.row_number().over(month).cast("long").alias("version"),
                    "temperature", "n_readings"))


def monthly_temperature_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_temperature_revisions(read_table(spark, data_dir, "temperature_readings"))


# Every edition of a month is computed anew from all rows received before it.
MONTHLY_TEMPERATURE_REVISIONS_SQL = """
WITH r AS (SELECT station, reading_date AS d, reading_time AS t, air_temperature AS v, CAST(received_at AS TIMESTAMP) AS received,
                  CAST(date_trunc('month', reading_date) AS TIMESTAMP) AS m
           FROM temperature_readings WHERE air_temperature IS NOT NULL),
e AS (SELECT DISTINCT station, m, greatest(date_trunc('month', received), m) + INTERVAL 1 MONTH AS edition FROM r),
cur AS (SELECT r.*, edition FROM r JOIN e ON e.station = r.station AND e.m = r.m AND received < edition
        QUALIFY row_number() OVER (PARTITION BY r.station, d, t, edition ORDER BY received DESC, v DESC) = 1),
days AS (SELECT station, m, edition, d, (max(v) + min(v)) / 2 AS mid, count(*) AS n FROM cur GROUP BY ALL),
means AS (SELECT station, m, edition, avg(mid) AS temperature, sum(n) AS n FROM days GROUP BY ALL),
new AS (SELECT *, lag(temperature) OVER (PARTITION BY station, m ORDER BY edition) AS before FROM means
        QUALIFY before IS NULL OR abs(temperature - before) > 1e-6)
SELECT station, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, CAST(edition AS DATE) AS edition,
       row_number() OVER (PARTITION BY station, m ORDER BY edition) AS version, temperature, CAST(n AS BIGINT) AS n_readings
FROM new
"""


def break_positions(values: np.ndarray) -> list[int]:
    """Where the mean of a series changes: the first position after every break, ascending."""
    n = len(values)
    if n < 2 or np.ptp(values) <= SAME_MEAN:
        return []
    # With sums of deviations from the mean, both parts' terms come from one running sum.
    size = np.arange(1, n)
    running = np.cumsum(values - values.mean())[:-1]
    statistic = running ** 2 * (1 / size + 1 / (n - size)) / values.var(ddof=1)
    cut = int(np.argmax(statistic >= statistic.max() - 1e-9)) + 1
    if statistic[cut - 1] <= BREAK_STATISTIC:
        return []
    return break_positions(values[:cut]) + [cut] + [cut + i for i in break_positions(values[cut:])]


def station_series_parts(bias: DataFrame) -> DataFrame:
    """``station, first_year, until, step, adjustment``: parts of each series between breaks.

    ``bias`` holds the yearly differences to the neighbours.  ``step`` is how far the differences
    rise at the break before the part, null for the first; ``adjustment`` brings the part to the
    level of the last one.  A series has one value a year, so one task can hold it.
    """

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("year")
        values, years = rows["mean_difference"].to_numpy(), rows["year"].to_numpy()
        starts = [0, *break_positions(values)]
        means = np.array([part.mean() for part in np.split(values, starts[1:])])
        return pd.DataFrame({
            "station": rows["station"].iloc[0], "first_year": years[starts],
            "until": pd.array([*years[starts[1:]], None], "Int32"), "step": np.diff(means, prepend=np.nan),
            "adjustment": means[-1] - means})

    parts = bias.select("station", "year", "mean_difference").groupBy("station").applyInPandas(
        split, "station long, first_year int, until int, step double, adjustment double")
    return parts.withColumn("step", F.nanvl("step", F.lit(None).cast("double")))


def homogenised_monthly_temperature(temps: DataFrame, parts: DataFrame) -> DataFrame:
    """Monthly means of all years, each part of a station's series brought to its last level.

    Years before the first difference belong to the first part; stations that cannot be compared
    with neighbours are left as they are.
    """
    return adjusted_monthly_means(daily_midrange(temps), parts)


def adjusted_monthly_means(days: DataFrame, parts: DataFrame) -> DataFrame:
    """The same from the midranges themselves, as ``daily_midrange`` returns them."""
    monthly = (with_year_month(days).groupBy("station", "year", "month")
               .agg(F.avg("midrange").alias("mean")))
    # One row per station, so that no month meets parts that are not its own.
    steps = parts.groupBy("station").agg(F.sort_array(F.collect_list(F.struct("first_year", "until", "adjustment"))).alias("parts"))
    own = F.filter("parts", lambda p: p["until"].isNull() | (p["until"] > F.col("year")))[0]["adjustment"]
    return (monthly.join(steps, "station", "left").withColumn("adjustment", F.coalesce(own, F.lit(0.0)))
            .select("station", "year", "month", "adjustment", (F.col("mean") + F.col("adjustment")).alias("temperature")))


def _days_and_parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Daily midranges and the parts of each series, both stored.

    Readings are shuffled once, and their shuffle files are gone before the neighbours meet.
    """
    days = stored(daily_midrange(read_table(spark, data_dir, "temperature_readings"))
                  .select("station", "reading_date", "midrange"), "midranges")
    return days, stored(station_series_parts(neighbour_bias(days, read_table(spark, data_dir, "weather_stations"))),
                        "series_parts")


def homogenised_monthly_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The breaks found are stored below the checkpoint folder; ``station_breaks`` returns them."""
    return adjusted_monthly_means(*_days_and_parts(spark, data_dir))


def station_breaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every break in a station's differences to its neighbours: first year after it, and size."""
    _, parts = _days_and_parts(spark, data_dir)
    return parts.where("step is not null").select("station", "first_year", "step")
