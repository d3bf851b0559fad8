"""Station register and data-quality jobs over the raw reading tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalytics.functions.calendar import observation_instant
from climalytics.operators.loads import Loads
from climalytics.operators.readings import (
    READING_KEY, current_rows, current_values, day_partitions, distinct_readings)
from climalytics.session import scratch_path
from climalytics.sources.tables import VALUE_COLUMN, read_table

LATE_AFTER_DAYS = 7


def station_register(stations: DataFrame) -> DataFrame:
    """One current location per station id.

    A station that moved is listed once per location.  The location row is,
    among rows with both coordinates, the one with the latest
    ``readings_from`` (null earliest; ties: greater latitude, then longitude).
    Output: station, trimmed name of that row, its coordinates (null when no
    row has coordinates), n_listings (all rows) and n_locations (distinct
    coordinate pairs).
    """
    has_coords = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    location = F.when(has_coords, F.struct(
        F.col("readings_from").isNotNull().alias("dated"),
        F.col("readings_from").alias("readings_from"),
        F.col("latitude").alias("latitude"),
        F.col("longitude").alias("longitude"),
        F.trim(F.col("name")).alias("name")))
    pair = F.when(has_coords, F.struct("latitude", "longitude"))
    grouped = stations.groupBy("station").agg(
        F.max(location).alias("_loc"),
        F.count(F.lit(1)).alias("n_listings"),
        F.count_distinct(pair).alias("n_locations"))
    return grouped.select("station", F.col("_loc.name").alias("name"),
                          F.col("_loc.latitude").alias("latitude"),
                          F.col("_loc.longitude").alias("longitude"),
                          "n_listings", "n_locations")


def moved_stations(register: DataFrame) -> DataFrame:
    """Register rows of stations listed at more than one location."""
    return register.where(F.col("n_locations") > 1)


def station_register_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_register(read_table(spark, data_dir, "weather_stations"))


def moved_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows of stations listed at more than one location."""
    return moved_stations(station_register(read_table(spark, data_dir, "weather_stations")))


STATION_REGISTER_SQL = """
WITH loc AS (
  SELECT station, trim(name) AS name, latitude, longitude,
         row_number() OVER (PARTITION BY station ORDER BY readings_from DESC NULLS LAST,
                            latitude DESC, longitude DESC, trim(name) DESC NULLS LAST) AS rn
  FROM weather_stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
agg AS (
  SELECT station, count(*) AS n_listings,
         count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
                             THEN (latitude, longitude) END) AS n_locations
  FROM weather_stations GROUP BY station)
SELECT agg.station, loc.name, loc.latitude, loc.longitude, n_listings, n_locations
FROM agg LEFT JOIN loc ON agg.station = loc.station AND loc.rn = 1
"""

MOVED_STATIONS_SQL = f"SELECT * FROM ({STATION_REGISTER_SQL}) r WHERE n_locations > 1"


def readings_with_coordinates(temps: DataFrame, stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current temperature readings with their station's register coordinates.

    Returns ``(located, unlocated)``: the second holds the readings whose
    station is unregistered or has no coordinates.  The register has one row
    per station and is joined on the station key; adaptive execution
    broadcasts it when it is small and shuffles otherwise.
    """
    cur = current_values(temps, "air_temperature")
    coords = (station_register(stations)
              .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .select("station", "latitude", "longitude"))
    located = cur.join(coords, "station", "inner").select(
        *READING_KEY, "air_temperature", "latitude", "longitude")
    unlocated = cur.join(coords.select("station"), "station", "left_anti")
    return located, unlocated


def with_coordinates(readings: DataFrame, stations: DataFrame, on_missing: str = "error") -> DataFrame:
    """Adds ``latitude, longitude`` from the register to any rows with a station column.

    ``on_missing``: 'error' fails the job on the first row whose station has
    no coordinates, 'drop' leaves such rows out, 'keep' keeps them with null
    coordinates.  The register has one row per station id, so each row
    matches at most once.
    """
    coords = (station_register(stations)
              .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .select("station", "latitude", "longitude"))
    if on_missing == "drop":
        return readings.join(coords, "station", "inner")
    joined = readings.join(coords, "station", "left")
    if on_missing == "keep":
        return joined
    # Evaluated only for rows without coordinates, where it fails the job.
    failure = F.raise_error(F.concat(F.lit("station without coordinates: "),
                                     F.coalesce(F.col("station").cast("string"), F.lit("null"))))
    return joined.where(F.col("latitude").isNotNull() | failure.isNull())


def readings_with_coordinates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    located, _ = readings_with_coordinates(read_table(spark, data_dir, "temperature_readings"),
                                           read_table(spark, data_dir, "weather_stations"))
    return located


READINGS_WITH_COORDINATES_SQL = """
WITH cur AS (
  SELECT station, reading_date, reading_time, air_temperature FROM (
    SELECT *, row_number() OVER (PARTITION BY station, reading_date, reading_time
                                 ORDER BY received_at DESC, air_temperature DESC) AS rn
    FROM temperature_readings WHERE air_temperature IS NOT NULL) WHERE rn = 1),
reg AS (
  SELECT station, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY readings_from DESC NULLS LAST,
                                 latitude DESC, longitude DESC) AS rn
    FROM weather_stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL) WHERE rn = 1)
SELECT cur.station, reading_date, reading_time, air_temperature, latitude, longitude
FROM cur JOIN reg ON cur.station = reg.station
"""


class CurrentReadings:
    """A stored table with the current row of every reading and the number of rows delivered for it.

    Each load is reduced to one row per reading before it is stored; the loads are merged on
    reading.  The merge takes the greatest row and adds the counts, so neither the order of
    loads nor how rows are split into loads changes the result.
    """

    def __init__(self, spark: SparkSession, path: str, value: str):
        self.loads, self.value = Loads(spark, path), value
        self.schema = (f"station long, reading_date date, reading_time string, {value} double, quality string, "
                       "received_at timestamp, n_rows long")

    def add(self, rows: DataFrame, load: str) -> bool:
        """Merge the rows of one delivery; False, and no change, if ``load`` was merged before."""
        return self.loads.add(load, readings=current_rows(rows, self.value))

    def read(self) -> DataFrame:
        return current_rows(self.loads.read("readings", self.schema), self.value)

    def compacted(self, path: str) -> CurrentReadings:
        """A copy with one row per reading, for tables of many loads."""
        self.loads.compacted(path, {"readings": (self.schema, lambda rows: current_rows(rows, self.value))})
        return CurrentReadings(self.loads.spark, path, self.value)


def current_readings_job_for(table: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        target = CurrentReadings(spark, scratch_path(spark, f"current-{table}"), VALUE_COLUMN[table])
        target.add(read_table(spark, data_dir, table), load=table)
        return target.read()
    job.__name__ = f"current_{table}_job"
    job.__doc__ = f"Merges {table} into a new stored table and returns its rows."
    return job


current_temperature_readings_job = current_readings_job_for("temperature_readings")
current_precipitation_readings_job = current_readings_job_for("precipitation_readings")

_CURRENT_ROWS_SQL = """
SELECT station, reading_date, reading_time, {v}, quality, received_at, n_rows FROM (
  SELECT *, count(*) OVER (PARTITION BY station, reading_date, reading_time) AS n_rows,
         row_number() OVER (PARTITION BY station, reading_date, reading_time
                            ORDER BY ({v} IS NOT NULL) DESC, received_at DESC, {v} DESC NULLS LAST,
                                     coalesce(quality = 'G', false) DESC, quality DESC NULLS LAST) AS rn
  FROM {table}) WHERE rn = 1
"""
CURRENT_TEMPERATURE_READINGS_SQL = _CURRENT_ROWS_SQL.format(v="air_temperature",
                                                            table="temperature_readings")
CURRENT_PRECIPITATION_READINGS_SQL = _CURRENT_ROWS_SQL.format(v="precipitation",
                                                              table="precipitation_readings")


def distinct_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_readings(read_table(spark, data_dir, "temperature_readings"))


DISTINCT_READINGS_SQL = "SELECT DISTINCT * FROM temperature_readings"


def _source_rows(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame, str]]:
    return [("temperature", read_table(spark, data_dir, "temperature_readings"), "air_temperature"),
            ("precipitation", read_table(spark, data_dir, "precipitation_readings"), "precipitation")]


def quality_report(readings: DataFrame, value: str, source: str, stations: DataFrame) -> DataFrame:
    """Per station of one reading table: rows, nulls, repeats, corrections, late rows.

    Three stacked aggregates: identical rows (their count gives the repeats),
    then readings (a reading is corrected when its non-null values differ),
    then stations.
    Each level shrinks the data and combines map-side, so a busy station only
    reaches one task as a handful of partial sums.
    """
    late = (F.col("received_at") >
            observation_instant("reading_date", "reading_time") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS"))
    # One exchange on (station, reading_date) serves both the identical-row and
    # the per-reading aggregates, whose keys both start with it.
    identical = (readings.repartition(day_partitions(readings), "station", "reading_date")
                 .groupBy(*READING_KEY, value, "quality", "received_at")
                 .agg(F.count(F.lit(1)).alias("c")))
    per_reading = (identical.groupBy(*READING_KEY)
                   .agg(F.sum("c").alias("rows"),
                        F.count(F.lit(1)).alias("distinct_rows"),
                        F.sum(F.when(F.col(value).isNull(), F.col("c")).otherwise(0)).alias("nulls"),
                        F.sum(F.when(late, F.col("c")).otherwise(0)).alias("late"),
                        # Two or more distinct non-null values: the extremes differ.
                        (F.max(value) > F.min(value)).alias("corrected")))
    per_station = (per_reading.groupBy("station")
                   .agg(F.sum("rows").alias("rows"),
                        F.sum("nulls").alias("null_values"),
                        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
                        F.sum(F.coalesce(F.col("corrected"), F.lit(False)).cast("long"))
                        .alias("corrected_readings"),
                        F.sum("late").alias("late_rows")))
    known = stations.select("station").distinct().withColumn("registered", F.lit(True))
    return (per_station.join(known, "station", "left")
            .select(F.lit(source).alias("source"), "station", "rows", "null_values", "repeated_rows",
                    "corrected_readings", "late_rows",
                    F.coalesce(F.col("registered"), F.lit(False)).alias("registered")))


def reading_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stations = read_table(spark, data_dir, "weather_stations")
    parts = [quality_report(df, v, name, stations) for name, df, v in _source_rows(spark, data_dir)]
    return parts[0].unionByName(parts[1])


_QUALITY_SQL = """
SELECT '{source}' AS source, r.station, r.rows, r.null_values, r.rows - d.distinct_rows AS repeated_rows,
       coalesce(c.corrected, 0) AS corrected_readings, r.late_rows,
       r.station IN (SELECT station FROM weather_stations WHERE station IS NOT NULL) AS registered
FROM (SELECT station, count(*) AS rows, count(*) FILTER (WHERE {v} IS NULL) AS null_values,
             count(*) FILTER (WHERE received_at > CAST(reading_date AS TIMESTAMP)
                              + CAST(reading_time AS INTERVAL) + INTERVAL 7 DAY) AS late_rows
      FROM {table} GROUP BY station) r
JOIN (SELECT station, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {table})
      GROUP BY station) d ON r.station = d.station
LEFT JOIN (SELECT station, count(*) AS corrected FROM (
             SELECT station, reading_date, reading_time FROM {table} WHERE {v} IS NOT NULL
             GROUP BY 1, 2, 3 HAVING count(DISTINCT {v}) >= 2) GROUP BY station) c
  ON r.station = c.station
"""
READING_QUALITY_REPORT_SQL = (
    _QUALITY_SQL.format(source="temperature", v="air_temperature", table="temperature_readings")
    + " UNION ALL " +
    _QUALITY_SQL.format(source="precipitation", v="precipitation", table="precipitation_readings"))


def unknown_stations(readings: DataFrame, source: str, stations: DataFrame) -> DataFrame:
    """Stations of one reading table missing from the station table.

    Aggregates per station first (a few values per station), then anti-joins
    the small result with the station ids, so raw rows are never joined.
    """
    per_station = (readings.groupBy("station")
                   .agg(F.count(F.lit(1)).alias("n_rows"),
                        F.min("reading_date").alias("first_date"),
                        F.max("reading_date").alias("last_date")))
    return (per_station.join(stations.select("station").distinct(), "station", "left_anti")
            .select(F.lit(source).alias("source"), "station", "n_rows", "first_date", "last_date"))


def unknown_station_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stations = read_table(spark, data_dir, "weather_stations")
    parts = [unknown_stations(df, name, stations) for name, df, _ in _source_rows(spark, data_dir)]
    return parts[0].unionByName(parts[1])


_UNKNOWN_SQL = """
SELECT '{source}' AS source, station, count(*) AS n_rows, min(reading_date) AS first_date,
       max(reading_date) AS last_date
FROM {table} WHERE station NOT IN (SELECT station FROM weather_stations WHERE station IS NOT NULL)
GROUP BY station
"""
UNKNOWN_STATION_READINGS_SQL = (
    _UNKNOWN_SQL.format(source="temperature", table="temperature_readings") + " UNION ALL " +
    _UNKNOWN_SQL.format(source="precipitation", table="precipitation_readings"))
