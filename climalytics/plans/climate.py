"""Climate queries over the current temperature and precipitation readings.

Each query is a function of DataFrames returning a DataFrame; the ``*_job``
functions read the tables from a data folder and call it.  Every query starts
from the current readings (see ``operators.readings``): a re-delivered row
counts once and a correction replaces the value it corrects.

Where a query is also stated as DuckDB SQL over the raw tables, the SQL is a
constant beside the function; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climalytics.operators.aggregates import (
    VALUE_SCALE, daily_extremes, daily_totals, monthly_totals, with_year_month)
from climalytics.operators.readings import current_values
from climalytics.operators.relational import above, in_years, restrict_to, rows_at_extreme, within
from climalytics.sources.tables import read_table

T_VALUE = "air_temperature"
P_VALUE = "precipitation"
DAY = ["station", "reading_date"]

# Current readings as SQL: the latest-received non-null row of each
# (station, reading_date, reading_time), ties to the greater value.
CURRENT_TEMPERATURE_CTE = """
cur AS (
  SELECT station, reading_date, reading_time, air_temperature AS value
  FROM (SELECT *, row_number() OVER (PARTITION BY station, reading_date, reading_time
                                     ORDER BY received_at DESC, air_temperature DESC) AS rn
        FROM temperature_readings WHERE air_temperature IS NOT NULL)
  WHERE rn = 1)
"""

CURRENT_PRECIPITATION_CTE = """
pcur AS (
  SELECT station, reading_date, reading_time, precipitation AS value
  FROM (SELECT *, row_number() OVER (PARTITION BY station, reading_date, reading_time
                                     ORDER BY received_at DESC, precipitation DESC) AS rn
        FROM precipitation_readings WHERE precipitation IS NOT NULL)
  WHERE rn = 1)
"""


def _temps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "temperature_readings")


def _rain(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "precipitation_readings")


# --------------------------------------------------------------------------
# Yearly extremes


def yearly_extremes(temps: DataFrame, years: tuple[int, int] | None = (1950, 2014)) -> DataFrame:
    """Highest and lowest reading of each year, by max then min, descending."""
    cur = current_values(in_years(temps, years), T_VALUE)
    return (cur.groupBy(F.year("reading_date").alias("year"))
            .agg(F.max(T_VALUE).alias("max_temperature"), F.min(T_VALUE).alias("min_temperature"))
            .orderBy(F.desc("max_temperature"), F.desc("min_temperature"), F.desc("year")))


def yearly_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_extremes(_temps(spark, data_dir))


YEARLY_EXTREMES_SQL = f"""
WITH {CURRENT_TEMPERATURE_CTE}
SELECT CAST(year(reading_date) AS INTEGER) AS year, max(value) AS max_temperature,
       min(value) AS min_temperature
FROM cur WHERE reading_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
GROUP BY 1 ORDER BY 2 DESC, 3 DESC
"""


def extreme_stations(temps: DataFrame, kind: str = "max", years: tuple[int, int] | None = (1950, 2014),
                     distinct: bool = False) -> DataFrame:
    """Every reading at its year's max (or min): ``year, station, maxValue``.

    One row per tied reading, so a station with two readings at the year's
    extreme appears twice; ``distinct=True`` lists each station once per year.
    Rows are ordered by the value, descending (also for the minimum).
    """
    value_name = "maxValue" if kind == "max" else "minValue"
    cur = current_values(in_years(temps, years), T_VALUE).withColumn("year", F.year("reading_date"))
    # Readings per (year, station, value): far fewer rows than readings, and
    # the only input of both the yearly extreme and the join back, so the
    # current-reading selection runs once.
    counts = cur.groupBy("year", "station", T_VALUE).agg(F.count(F.lit(1)).alias("_n"))
    # One extreme per year of a bounded range: the joined-back side is tiny.
    hits = rows_at_extreme(counts, ["year"], T_VALUE, kind=kind, small_groups=years is not None)
    if distinct:
        out = hits.select("year", "station", F.col(T_VALUE).alias(value_name))
    else:
        # One output row per tied reading.
        out = hits.select("year", "station", F.col(T_VALUE).alias(value_name),
                          F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))).alias("_r")
                          ).drop("_r")
    return out.orderBy(F.desc(value_name), F.asc("year"), F.asc("station"))


def yearly_max_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extreme_stations(_temps(spark, data_dir), "max")


def yearly_min_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extreme_stations(_temps(spark, data_dir), "min")


def yearly_max_stations_distinct_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extreme_stations(_temps(spark, data_dir), "max", distinct=True)


_EXTREME_STATIONS_SQL = """
WITH {cte}, y AS (SELECT *, CAST(year(reading_date) AS INTEGER) AS year FROM cur
                  WHERE reading_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'),
e AS (SELECT year, {fn}(value) AS ext FROM y GROUP BY year)
SELECT {distinct} y.year, y.station, y.value AS {name}
FROM y JOIN e ON y.year = e.year AND y.value = e.ext
ORDER BY 3 DESC
"""

YEARLY_MAX_STATIONS_SQL = _EXTREME_STATIONS_SQL.format(
    cte=CURRENT_TEMPERATURE_CTE, fn="max", name="maxValue", distinct="")
YEARLY_MIN_STATIONS_SQL = _EXTREME_STATIONS_SQL.format(
    cte=CURRENT_TEMPERATURE_CTE, fn="min", name="minValue", distinct="")
YEARLY_MAX_STATIONS_DISTINCT_SQL = _EXTREME_STATIONS_SQL.format(
    cte=CURRENT_TEMPERATURE_CTE, fn="max", name="maxValue", distinct="DISTINCT")


# --------------------------------------------------------------------------
# Monthly counts of warm readings and stations


def _month_order(df: DataFrame, order: str) -> DataFrame:
    if order == "key":
        return df.orderBy(F.desc("month"), F.desc("year"))
    return df.orderBy(F.desc("value"), F.desc("year"), F.desc("month"))


def monthly_exceedances(temps: DataFrame, threshold: float = 10.0, inclusive: bool = True,
                        years: tuple[int, int] | None = (1950, 2014), order: str = "key") -> DataFrame:
    """Number of readings above the threshold per month: ``year, month, value``.

    ``order='key'`` sorts by month then year, descending; ``order='value'`` by
    count, descending.  Months without a warm reading are absent.
    """
    warm = above(current_values(in_years(temps, years), T_VALUE), T_VALUE, threshold, inclusive)
    counts = (with_year_month(warm).groupBy("year", "month")
              .agg(F.count(F.lit(1)).alias("value")))
    return _month_order(counts, order)


def monthly_exceeding_stations(temps: DataFrame, threshold: float = 10.0, inclusive: bool = True,
                               years: tuple[int, int] | None = (1950, 2014),
                               order: str = "key") -> DataFrame:
    """Number of distinct stations with a reading above the threshold per month."""
    warm = above(current_values(in_years(temps, years), T_VALUE), T_VALUE, threshold, inclusive)
    # Station-months first (partial aggregation absorbs a busy station), then count.
    station_months = with_year_month(warm).select("year", "month", "station").distinct()
    counts = station_months.groupBy("year", "month").agg(F.count(F.lit(1)).alias("value"))
    return _month_order(counts, order)


def approx_monthly_exceeding_stations(temps: DataFrame, threshold: float = 10.0,
                                      inclusive: bool = True,
                                      years: tuple[int, int] | None = (1950, 2014),
                                      rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct warm stations per month.

    One aggregation pass with fixed-size sketches per month instead of a
    distinct station-month set; exact for small counts.
    """
    warm = above(current_values(in_years(temps, years), T_VALUE), T_VALUE, threshold, inclusive)
    return (with_year_month(warm).groupBy("year", "month")
            .agg(F.approx_count_distinct("station", rsd).cast("double").alias("approx_stations")))


def monthly_warm_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_exceedances(_temps(spark, data_dir))


def monthly_warm_readings_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_exceedances(_temps(spark, data_dir), inclusive=False, years=None, order="value")


def monthly_warm_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_exceeding_stations(_temps(spark, data_dir))


def monthly_warm_stations_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_exceeding_stations(_temps(spark, data_dir), inclusive=False, years=None,
                                      order="value")


def approx_monthly_warm_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_monthly_exceeding_stations(_temps(spark, data_dir))


_MONTHLY_WARM_SQL = """
WITH {cte}
SELECT CAST(year(reading_date) AS INTEGER) AS year, CAST(month(reading_date) AS INTEGER) AS month,
       {agg} AS value
FROM cur WHERE value {op} 10.0 {years}
GROUP BY 1, 2
"""
_YEARS_1950_2014 = "AND reading_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'"

MONTHLY_WARM_READINGS_SQL = _MONTHLY_WARM_SQL.format(
    cte=CURRENT_TEMPERATURE_CTE, agg="count(*)", op=">=", years=_YEARS_1950_2014)
MONTHLY_WARM_READINGS_STRICT_SQL = _MONTHLY_WARM_SQL.format(
    cte=CURRENT_TEMPERATURE_CTE, agg="count(*)", op=">", years="")
MONTHLY_WARM_STATIONS_SQL = _MONTHLY_WARM_SQL.format(
    cte=CURRENT_TEMPERATURE_CTE, agg="count(DISTINCT station)", op=">=", years=_YEARS_1950_2014)
MONTHLY_WARM_STATIONS_STRICT_SQL = _MONTHLY_WARM_SQL.format(
    cte=CURRENT_TEMPERATURE_CTE, agg="count(DISTINCT station)", op=">", years="")


# --------------------------------------------------------------------------
# Daily and monthly temperature


def daily_midrange(temps: DataFrame, years: tuple[int, int] | None = None) -> DataFrame:
    """Per station and day: highest, lowest and midrange temperature, reading count."""
    cur = current_values(in_years(temps, years), T_VALUE, cluster=DAY)
    return daily_extremes(cur, T_VALUE)


def daily_midrange_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_midrange(_temps(spark, data_dir))


DAILY_MIDRANGE_SQL = f"""
WITH {CURRENT_TEMPERATURE_CTE}
SELECT station, reading_date, max(value) AS max_temperature, min(value) AS min_temperature,
       (max(value) + min(value)) / 2 AS midrange, count(*) AS n_readings
FROM cur GROUP BY station, reading_date
"""


def monthly_mean_temperature(temps: DataFrame, years: tuple[int, int] | None = (1960, 2014),
                             order: str = "key") -> DataFrame:
    """Per station and month, the mean of the daily midranges (each day weighs the same).

    ``order='key'`` sorts by year, month and station, descending; ``'value'``
    by the mean, descending.
    """
    days = daily_midrange(temps, years)
    out = (with_year_month(days).groupBy("year", "month", "station")
           .agg(F.avg("midrange").alias("avgMonthlyTemperature")))
    if order == "key":
        return out.orderBy(F.desc("year"), F.desc("month"), F.desc("station"))
    return out.orderBy(F.desc("avgMonthlyTemperature"), F.desc("year"), F.desc("month"),
                       F.desc("station"))


def monthly_mean_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_mean_temperature(_temps(spark, data_dir))


def monthly_mean_temperature_from_1950_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_mean_temperature(_temps(spark, data_dir), years=(1950, 2014), order="value")


_MONTHLY_MEAN_SQL = """
WITH {cte}, d AS (
  SELECT station, reading_date, (max(value) + min(value)) / 2 AS mid FROM cur
  WHERE reading_date BETWEEN DATE '{first}-01-01' AND DATE '2014-12-31'
  GROUP BY station, reading_date)
SELECT CAST(year(reading_date) AS INTEGER) AS year, CAST(month(reading_date) AS INTEGER) AS month,
       station, avg(mid) AS avgMonthlyTemperature
FROM d GROUP BY 1, 2, 3
"""
MONTHLY_MEAN_TEMPERATURE_SQL = _MONTHLY_MEAN_SQL.format(cte=CURRENT_TEMPERATURE_CTE, first=1960)
MONTHLY_MEAN_TEMPERATURE_FROM_1950_SQL = _MONTHLY_MEAN_SQL.format(
    cte=CURRENT_TEMPERATURE_CTE, first=1950)


def monthly_reading_counts(temps: DataFrame) -> DataFrame:
    """Per calendar month: number of readings and of stations reporting."""
    cur = with_year_month(current_values(temps, T_VALUE))
    per_station = cur.groupBy("year", "month", "station").agg(F.count(F.lit(1)).alias("n"))
    return (per_station.groupBy("year", "month")
            .agg(F.sum("n").alias("n_readings"), F.count(F.lit(1)).alias("n_stations")))


def monthly_reading_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_reading_counts(_temps(spark, data_dir))


MONTHLY_READING_COUNTS_SQL = f"""
WITH {CURRENT_TEMPERATURE_CTE}
SELECT CAST(year(reading_date) AS INTEGER) AS year, CAST(month(reading_date) AS INTEGER) AS month,
       count(*) AS n_readings, count(DISTINCT station) AS n_stations
FROM cur GROUP BY 1, 2
"""


def monthly_climate_summary(temps: DataFrame, threshold: float = 10.0) -> DataFrame:
    """One pass per month: readings, stations, extremes, warm readings and warm stations.

    Two stacked aggregates (station-month, then month) replace several
    distinct counts, so the work is one shuffle of current readings plus a
    small one of station-months.
    """
    cur = with_year_month(current_values(temps, T_VALUE))
    warm = (F.col(T_VALUE) >= F.lit(float(threshold))).cast("long")
    per_station = (cur.groupBy("year", "month", "station")
                   .agg(F.count(F.lit(1)).alias("n"), F.max(T_VALUE).alias("mx"),
                        F.min(T_VALUE).alias("mn"), F.sum(warm).alias("w")))
    return (per_station.groupBy("year", "month")
            .agg(F.sum("n").alias("n_readings"), F.count(F.lit(1)).alias("n_stations"),
                 F.max("mx").alias("max_temperature"), F.min("mn").alias("min_temperature"),
                 F.sum("w").alias("warm_readings"),
                 F.sum((F.col("w") > 0).cast("long")).alias("warm_stations")))


def monthly_climate_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_climate_summary(_temps(spark, data_dir))


MONTHLY_CLIMATE_SUMMARY_SQL = f"""
WITH {CURRENT_TEMPERATURE_CTE}
SELECT CAST(year(reading_date) AS INTEGER) AS year, CAST(month(reading_date) AS INTEGER) AS month,
       count(*) AS n_readings, count(DISTINCT station) AS n_stations,
       max(value) AS max_temperature, min(value) AS min_temperature,
       count(*) FILTER (WHERE value >= 10.0) AS warm_readings,
       count(DISTINCT station) FILTER (WHERE value >= 10.0) AS warm_stations
FROM cur GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
# Precipitation


def daily_precipitation_totals(rain: DataFrame) -> DataFrame:
    """Exact total precipitation per station and day, with the reading count."""
    return daily_totals(current_values(rain, P_VALUE, cluster=DAY), P_VALUE)


def daily_precipitation_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_precipitation_totals(_rain(spark, data_dir))


DAILY_PRECIPITATION_TOTALS_SQL = f"""
WITH {CURRENT_PRECIPITATION_CTE}
SELECT station, reading_date, CAST(sum(CAST(value AS DECIMAL(18, 1))) AS DOUBLE) AS daily_total,
       count(*) AS n_readings
FROM pcur GROUP BY station, reading_date
"""


def monthly_precipitation_totals(rain: DataFrame) -> DataFrame:
    """Exact total precipitation per station and month, with the reporting days."""
    return monthly_totals(current_values(rain, P_VALUE, cluster=DAY), P_VALUE)


def monthly_precipitation_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_precipitation_totals(_rain(spark, data_dir))


MONTHLY_PRECIPITATION_TOTALS_SQL = f"""
WITH {CURRENT_PRECIPITATION_CTE}
SELECT station, CAST(year(reading_date) AS INTEGER) AS year,
       CAST(month(reading_date) AS INTEGER) AS month,
       CAST(sum(CAST(value AS DECIMAL(18, 1))) AS DOUBLE) AS monthly_total,
       count(DISTINCT reading_date) AS n_days
FROM pcur GROUP BY 1, 2, 3
"""


def station_peaks(temps: DataFrame, rain: DataFrame) -> DataFrame:
    """Per station in both tables: highest temperature and wettest day's total."""
    max_temp = (current_values(temps, T_VALUE).groupBy("station")
                .agg(F.max(T_VALUE).alias("maxTemp")))
    wettest = (daily_totals(current_values(rain, P_VALUE, cluster=DAY), P_VALUE)
               .groupBy("station").agg(F.max("daily_total").alias("maxDailyPrecipitation")))
    return max_temp.join(wettest, "station", "inner").select(
        "station", "maxTemp", "maxDailyPrecipitation")


def stations_in_bands(temps: DataFrame, rain: DataFrame, temp: tuple[float, float] = (25, 30),
                      rain_band: tuple[float, float] = (100, 200)) -> DataFrame:
    """Stations whose peak temperature and wettest day both lie in inclusive bands,
    by station descending.  An empty result is valid."""
    peaks = station_peaks(temps, rain)
    return (peaks.where(within("maxTemp", *temp) & within("maxDailyPrecipitation", *rain_band))
            .orderBy(F.desc("station")))


def station_peak_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_peaks(_temps(spark, data_dir), _rain(spark, data_dir))


def stations_in_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations_in_bands(_temps(spark, data_dir), _rain(spark, data_dir))


_STATION_PEAKS_SQL = f"""
WITH {CURRENT_TEMPERATURE_CTE}, {CURRENT_PRECIPITATION_CTE},
t AS (SELECT station, max(value) AS maxTemp FROM cur GROUP BY station),
d AS (SELECT station, reading_date, CAST(sum(CAST(value AS DECIMAL(18, 1))) AS DOUBLE) AS total
      FROM pcur GROUP BY station, reading_date),
p AS (SELECT station, max(total) AS maxDailyPrecipitation FROM d GROUP BY station)
SELECT t.station, maxTemp, maxDailyPrecipitation FROM t JOIN p ON t.station = p.station
"""
STATION_PEAK_VALUES_SQL = _STATION_PEAKS_SQL
STATIONS_IN_BANDS_SQL = f"""
SELECT * FROM ({_STATION_PEAKS_SQL}) s
WHERE maxTemp BETWEEN 25 AND 30 AND maxDailyPrecipitation BETWEEN 100 AND 200
ORDER BY station DESC
"""


def regional_monthly_precipitation(rain: DataFrame, region_stations: DataFrame,
                                   region: str = "Östmark",
                                   years: tuple[int, int] | None = (1993, 2016),
                                   per_listing: bool = False) -> DataFrame:
    """Per month, the mean of the region's per-station monthly totals.

    The mean is over the listed stations that reported that month.  By default
    a station listed twice counts once (a semi-join applied to the raw rows,
    before any shuffle); ``per_listing=True`` counts every listing, so a
    station listed k times contributes its total k times.
    """
    listings = region_stations.where(F.col("region") == F.lit(region)).select("station")
    rows = restrict_to(in_years(rain, years), listings, "station")
    totals = monthly_totals(current_values(rows, P_VALUE, cluster=DAY), P_VALUE)
    tenths = F.round(F.col("monthly_total") * F.lit(float(VALUE_SCALE))).cast("long")
    if per_listing:
        weights = listings.groupBy("station").agg(F.count(F.lit(1)).alias("_k"))
        totals = totals.join(weights, "station", "inner")
        agg = (F.sum(tenths * F.col("_k")) / (F.sum("_k") * F.lit(float(VALUE_SCALE))))
    else:
        agg = F.sum(tenths) / (F.count(F.lit(1)) * F.lit(float(VALUE_SCALE)))
    return (totals.groupBy("year", "month").agg(agg.alias("avgMonthlyPrecipitation"))
            .orderBy(F.desc("year"), F.desc("month")))


def regional_monthly_precipitation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional_monthly_precipitation(_rain(spark, data_dir),
                                          read_table(spark, data_dir, "region_stations"))


def regional_monthly_precipitation_joined_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional_monthly_precipitation(_rain(spark, data_dir),
                                          read_table(spark, data_dir, "region_stations"),
                                          per_listing=True)


_REGIONAL_SQL = """
WITH {cte},
m AS (SELECT station, CAST(year(reading_date) AS INTEGER) AS year,
             CAST(month(reading_date) AS INTEGER) AS month,
             CAST(sum(CAST(value AS DECIMAL(18, 1))) AS DOUBLE) AS total
      FROM pcur WHERE reading_date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31'
      GROUP BY 1, 2, 3),
l AS (SELECT {distinct} station FROM region_stations WHERE region = 'Östmark')
SELECT year, month, avg(total) AS avgMonthlyPrecipitation
FROM m JOIN l ON m.station = l.station
GROUP BY year, month ORDER BY year DESC, month DESC
"""
REGIONAL_MONTHLY_PRECIPITATION_SQL = _REGIONAL_SQL.format(
    cte=CURRENT_PRECIPITATION_CTE, distinct="DISTINCT")
REGIONAL_MONTHLY_PRECIPITATION_JOINED_SQL = _REGIONAL_SQL.format(
    cte=CURRENT_PRECIPITATION_CTE, distinct="")


# --------------------------------------------------------------------------
# Anomalies against a base period


def monthly_temperature_anomaly(temps: DataFrame, base: tuple[int, int] = (1961, 1990)) -> DataFrame:
    """Per station and month: the monthly mean of daily midranges, the station's
    normal for that calendar month (mean of its monthly means over the base
    years) and their difference.  Months of stations without a normal are absent.

    The normals are window means over the few years of each station and month
    name, so the readings are selected once.
    """
    days = daily_midrange(temps)
    monthly = (with_year_month(days).groupBy("station", "year", "month")
               .agg(F.avg("midrange").alias("mean_temperature")))
    in_base = F.when(F.col("year").between(base[0], base[1]), F.col("mean_temperature"))
    return (monthly.withColumn("normal_temperature", F.avg(in_base).over(Window.partitionBy("station", "month")))
            .where("normal_temperature is not null")
            .select("station", "year", "month", "mean_temperature", "normal_temperature",
                    (F.col("mean_temperature") - F.col("normal_temperature")).alias("anomaly")))


def monthly_temperature_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_temperature_anomaly(_temps(spark, data_dir))


MONTHLY_TEMPERATURE_ANOMALY_SQL = f"""
WITH {CURRENT_TEMPERATURE_CTE},
d AS (SELECT station, reading_date, (max(value) + min(value)) / 2 AS mid FROM cur
      GROUP BY station, reading_date),
m AS (SELECT station, CAST(year(reading_date) AS INTEGER) AS year,
             CAST(month(reading_date) AS INTEGER) AS month, avg(mid) AS mean_temperature
      FROM d GROUP BY 1, 2, 3),
n AS (SELECT station, month, avg(mean_temperature) AS normal_temperature FROM m
      WHERE year BETWEEN 1961 AND 1990 GROUP BY station, month)
SELECT m.station, year, m.month, mean_temperature, normal_temperature,
       mean_temperature - normal_temperature AS anomaly
FROM m JOIN n ON m.station = n.station AND m.month = n.month
"""


def regional_monthly_temperature(temps: DataFrame, region_stations: DataFrame,
                                 region: str = "Östmark") -> DataFrame:
    """Per month, the mean over a region's listed stations (each once) of their
    monthly mean of daily midranges, with the number of stations reporting.

    The listing is applied to the raw rows as a semi-join, so only the
    region's readings are shuffled.
    """
    listings = region_stations.where(F.col("region") == F.lit(region)).select("station")
    days = daily_midrange(restrict_to(temps, listings, "station"))
    per_station = (with_year_month(days).groupBy("year", "month", "station")
                   .agg(F.avg("midrange").alias("_m")))
    return (per_station.groupBy("year", "month")
            .agg(F.avg("_m").alias("avgMonthlyTemperature"), F.count(F.lit(1)).alias("n_stations"))
            .orderBy(F.desc("year"), F.desc("month")))


def regional_monthly_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional_monthly_temperature(_temps(spark, data_dir),
                                        read_table(spark, data_dir, "region_stations"))


REGIONAL_MONTHLY_TEMPERATURE_SQL = f"""
WITH {CURRENT_TEMPERATURE_CTE},
l AS (SELECT DISTINCT station FROM region_stations WHERE region = 'Östmark'),
d AS (SELECT station, reading_date, (max(value) + min(value)) / 2 AS mid FROM cur
      WHERE station IN (SELECT station FROM l) GROUP BY station, reading_date),
m AS (SELECT CAST(year(reading_date) AS INTEGER) AS year, CAST(month(reading_date) AS INTEGER) AS month,
             station, avg(mid) AS m FROM d GROUP BY 1, 2, 3)
SELECT year, month, avg(m) AS avgMonthlyTemperature, count(*) AS n_stations
FROM m GROUP BY year, month ORDER BY year DESC, month DESC
"""
