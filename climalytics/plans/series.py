"""Long series of single stations: warming trends, yearly climate indices and design rainfall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climalytics.functions.calendar import observation_instant
from climalytics.operators.aggregates import VALUE_SCALE, daily_totals, with_year_month
from climalytics.operators.readings import current_values
from climalytics.plans.climate import (
    CURRENT_PRECIPITATION_CTE, CURRENT_TEMPERATURE_CTE, P_VALUE, daily_midrange)
from climalytics.sources.tables import read_table


def station_temperature_trend(temps: DataFrame) -> DataFrame:
    """Warming per decade of every station, freed of the seasons, with its standard error.

    Fits monthly mean = level of its month name + slope * decades by least squares.  The levels
    drop out when each month name is centred on its own means, so a station's slope needs only
    the sums of squares within its twelve month names, which merge like any aggregate.

    The slope is null if no month name occurs in two years, the error also if no degree of
    freedom is left.
    """
    monthly = (with_year_month(daily_midrange(temps)).groupBy("station", "year", "month")
               .agg(F.avg("midrange").alias("mean")))
    decades = F.col("year") / F.lit(10.0)
    names = monthly.groupBy("station", "month").agg(
        F.count(F.lit(1)).alias("n"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.regr_sxx("mean", decades).alias("sxx"), F.regr_sxy("mean", decades).alias("sxy"),
        F.regr_syy("mean", decades).alias("syy"))
    fits = names.groupBy("station").agg(
        F.sum("n").alias("n_months"), F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"),
        (F.sum("n") - F.count(F.lit(1)) - 1).alias("freedom"),
        *(F.sum(c).alias(c) for c in ("sxx", "sxy", "syy")))
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    unexplained = F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0))
    error = F.when((F.col("freedom") >= 1) & (F.col("sxx") > 0), F.sqrt(unexplained / F.col("freedom") / F.col("sxx")))
    return fits.select("station", "n_months", "first_year", "last_year", slope.alias("trend_per_decade"),
                       error.alias("standard_error"))


def station_temperature_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_temperature_trend(read_table(spark, data_dir, "temperature_readings"))


def _temperature_days(temps: DataFrame) -> DataFrame:
    low, high = F.col("min_temperature"), F.col("max_temperature")
    return (daily_midrange(temps).groupBy("station", F.year("reading_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("temperature_days"), F.count_if(low < 0).alias("frost_days"),
                 F.count_if(high < 0).alias("ice_days"), F.count_if(high > 25).alias("summer_days"),
                 F.count_if(low > 20).alias("tropical_nights")))


def _precipitation_days(rain: DataFrame) -> DataFrame:
    """Totals, heavy days and longest spells per station and year.

    Days are numbered within their year, once over all days for the five-day totals and once
    over wet or dry days alone: along a spell, the day's number minus its rank stays the same.
    """
    tenths = F.round(F.col("daily_total") * VALUE_SCALE).cast("long")
    year = Window.partitionBy("station", "year")
    days = (daily_totals(current_values(rain, P_VALUE), P_VALUE)
            .select("station", F.year("reading_date").alias("year"), F.dayofyear("reading_date").alias("day"),
                    tenths.alias("tenths"), (tenths >= VALUE_SCALE).alias("wet"))
            .withColumn("five_days", F.sum("tenths").over(year.orderBy("day").rangeBetween(-4, 0)))
            .withColumn("spell", F.col("day") - F.row_number().over(
                Window.partitionBy("station", "year", "wet").orderBy("day"))))
    spells = days.groupBy("station", "year", "wet", "spell").agg(
        F.count(F.lit(1)).alias("length"), F.sum("tenths").alias("tenths"), F.max("five_days").alias("five_days"),
        F.count_if(F.col("tenths") >= 10 * VALUE_SCALE).alias("heavy_days"))
    wet, zero = F.col("wet"), F.lit(0).cast("long")
    return spells.groupBy("station", "year").agg(
        F.sum("length").alias("precipitation_days"),
        (F.coalesce(F.sum(F.when(wet, F.col("tenths"))), zero) / VALUE_SCALE).alias("wet_day_total"),
        F.sum("heavy_days").alias("heavy_days"), (F.max("five_days") / VALUE_SCALE).alias("max_5day_total"),
        F.coalesce(F.max(F.when(~wet, F.col("length"))), zero).alias("longest_dry_spell"),
        F.coalesce(F.max(F.when(wet, F.col("length"))), zero).alias("longest_wet_spell"))


def station_climate_indices(temps: DataFrame, rain: DataFrame) -> DataFrame:
    """Yearly climate extremes indices per station, from daily extremes and daily totals.

    A wet day has at least 1 mm, a heavy one 10 mm.  Spells and five-day totals stay within a
    calendar year; a day without readings ends a spell and adds nothing to a total.  Where a
    station has no readings of one kind in a year, that day count is 0 and its indices are null.
    """
    both = _temperature_days(temps).join(_precipitation_days(rain), ["station", "year"], "full")
    return both.select(
        "station", "year", F.coalesce("temperature_days", F.lit(0)).alias("temperature_days"), "frost_days",
        "ice_days", "summer_days", "tropical_nights",
        F.coalesce("precipitation_days", F.lit(0)).alias("precipitation_days"), "wet_day_total", "heavy_days",
        "max_5day_total", "longest_dry_spell", "longest_wet_spell")


def station_climate_indices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_climate_indices(read_table(spark, data_dir, "temperature_readings"),
                                   read_table(spark, data_dir, "precipitation_readings"))


# Every day of a year is laid out, so that spells and five-day totals need no ranks.
STATION_CLIMATE_INDICES_SQL = f"""
WITH {CURRENT_TEMPERATURE_CTE}, {CURRENT_PRECIPITATION_CTE},
t AS (SELECT station, CAST(year(d) AS INTEGER) AS year, count(*) AS temperature_days,
        count(*) FILTER (tn < 0) AS frost_days, count(*) FILTER (tx < 0) AS ice_days,
        count(*) FILTER (tx > 25) AS summer_days, count(*) FILTER (tn > 20) AS tropical_nights
      FROM (SELECT station, reading_date AS d, max(value) AS tx, min(value) AS tn FROM cur GROUP BY ALL)
      GROUP BY ALL),
r AS (SELECT station, reading_date AS d, CAST(sum(CAST(value AS DECIMAL(18, 1))) AS DECIMAL(18, 1)) AS rr
      FROM pcur GROUP BY ALL),
y AS (SELECT DISTINCT station, year(d) AS yr FROM r),
c AS (SELECT y.station, yr, CAST(u.d AS DATE) AS d FROM y,
        unnest(generate_series(make_date(yr, 1, 1)::TIMESTAMP, make_date(yr, 12, 31)::TIMESTAMP, INTERVAL 1 DAY)) u(d)),
l AS (SELECT c.station, yr, c.d, rr, sum(coalesce(rr, 0)) OVER w AS five,
        count(*) FILTER (rr IS NULL OR rr >= 1) OVER s AS dry_breaks,
        count(*) FILTER (rr IS NULL OR rr < 1) OVER s AS wet_breaks
      FROM c LEFT JOIN r ON r.station = c.station AND r.d = c.d
      WINDOW s AS (PARTITION BY c.station, yr ORDER BY c.d),
             w AS (PARTITION BY c.station, yr ORDER BY c.d ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)),
dry AS (SELECT station, yr, max(n) AS longest FROM (SELECT station, yr, dry_breaks, count(*) AS n FROM l
        WHERE rr < 1 GROUP BY ALL) GROUP BY ALL),
wet AS (SELECT station, yr, max(n) AS longest FROM (SELECT station, yr, wet_breaks, count(*) AS n FROM l
        WHERE rr >= 1 GROUP BY ALL) GROUP BY ALL),
p AS (SELECT l.station, CAST(l.yr AS INTEGER) AS year, count(rr) AS precipitation_days,
        CAST(coalesce(sum(rr) FILTER (rr >= 1), 0) AS DOUBLE) AS wet_day_total,
        count(*) FILTER (rr >= 10) AS heavy_days, CAST(max(five) AS DOUBLE) AS max_5day_total,
        coalesce(any_value(dry.longest), 0) AS longest_dry_spell, coalesce(any_value(wet.longest), 0) AS longest_wet_spell
      FROM l LEFT JOIN dry USING (station, yr) LEFT JOIN wet USING (station, yr) GROUP BY l.station, l.yr)
SELECT coalesce(t.station, p.station) AS station, coalesce(t.year, p.year) AS year,
  coalesce(temperature_days, 0) AS temperature_days, frost_days, ice_days, summer_days, tropical_nights,
  coalesce(precipitation_days, 0) AS precipitation_days, wet_day_total, heavy_days, max_5day_total,
  longest_dry_spell, longest_wet_spell
FROM t FULL JOIN p ON t.station = p.station AND t.year = p.year
"""


DURATIONS_HOURS = (1, 3, 6, 12, 24)
RETURN_YEARS = (10, 50, 100)
EULER_GAMMA = 0.5772156649


def design_rainfall(rain: DataFrame, durations: tuple[int, ...] = DURATIONS_HOURS,
                    returns: tuple[int, ...] = RETURN_YEARS) -> DataFrame:
    """Rain of a duration to expect once in so many years, from a Gumbel distribution per station.

    The wettest span of each year is found by sums over a moving range of time; the
    distribution is fitted to the yearly maxima by their L-moments.  Null with a single year.
    """
    rows = current_values(rain, P_VALUE).select(
        "station", F.year("reading_date").alias("year"), F.round(F.col(P_VALUE) * VALUE_SCALE).cast("long").alias("tenths"),
        F.unix_timestamp(observation_instant("reading_date", "reading_time")).alias("at"))
    time = Window.partitionBy("station", "year").orderBy("at")
    spans = rows.select("station", "year", *(
        F.sum("tenths").over(time.rangeBetween(0, 3600 * d - 1)).alias(str(d)) for d in durations))
    maxima = spans.groupBy("station", "year").agg(*(F.max(str(d)).alias(str(d)) for d in durations)).select(
        "station", F.explode(F.array(*(F.struct(F.lit(d).alias("duration_hours"), (F.col(str(d)) / VALUE_SCALE).alias("x"))
                                       for d in durations))).alias("m")).select("station", "m.*")
    rank = F.row_number().over(Window.partitionBy("station", "duration_hours").orderBy("x"))
    fits = maxima.withColumn("above", (rank - 1) * F.col("x")).groupBy("station", "duration_hours").agg(
        F.count(F.lit(1)).alias("n_years"), F.avg("x").alias("mean"), F.sum("above").alias("above"))
    n = F.col("n_years")
    scale = (F.try_divide(2 * F.col("above"), n * (n - 1)) - F.col("mean")) / F.log(F.lit(2.0))
    reached = -F.log(-F.log(1 - 1 / F.col("return_years")))
    return fits.withColumn("return_years", F.explode(F.array(*(F.lit(r) for r in returns)))).select(
        "station", "duration_hours", "return_years", "n_years",
        (F.col("mean") - EULER_GAMMA * scale + scale * reached).alias("rainfall"))


def design_rainfall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return design_rainfall(read_table(spark, data_dir, "precipitation_readings"))


DESIGN_RAINFALL_SQL = f"""
WITH {CURRENT_PRECIPITATION_CTE},
r AS (SELECT station, year(reading_date) AS y, reading_date + CAST(reading_time AS INTERVAL) AS t,
             CAST(value AS DECIMAL(18, 1)) AS v FROM pcur),
h AS (SELECT unnest([1, 3, 6, 12, 24]) AS d),
s AS (SELECT a.station, a.y, d, a.t, sum(b.v) AS total FROM r a, h, r b
      WHERE b.station = a.station AND b.y = a.y AND b.t >= a.t AND b.t < a.t + to_hours(d) GROUP BY ALL),
m AS (SELECT station, y, d, CAST(max(total) AS DOUBLE) AS x FROM s GROUP BY ALL),
i AS (SELECT *, row_number() OVER (PARTITION BY station, d ORDER BY x) AS i FROM m),
l AS (SELECT station, d, count(*) AS n, avg(x) AS mean,
             (2 * sum((i - 1) * x) / nullif(count(*) * (count(*) - 1), 0) - avg(x)) / ln(2) AS scale FROM i GROUP BY ALL)
SELECT station, CAST(d AS INTEGER) AS duration_hours, CAST(k AS INTEGER) AS return_years, n AS n_years,
       mean - 0.5772156649 * scale - scale * ln(-ln(1 - 1 / k)) AS rainfall
FROM l, (SELECT unnest([10, 50, 100]) AS k)
"""
