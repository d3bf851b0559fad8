"""Stations seen together: differences to neighbours and monthly maps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalytics.functions.geo import EARTH_RADIUS_KM, haversine_km, haversine_km_array
from climalytics.functions.kernels import gaussian_kernel
from climalytics.plans.climate import CURRENT_TEMPERATURE_CTE, daily_midrange, monthly_mean_temperature
from climalytics.plans.forecast import H_DISTANCE_KM
from climalytics.plans.stations import STATION_REGISTER_SQL, station_register
from climalytics.sources.tables import read_table

NEIGHBOUR_KM = 100.0
# Regions in which stations meet their neighbours are this many times as wide as the radius.
REGION_WIDTHS = 4
# Stations whose distances to all others of their region are held at a time.
STATIONS_AT_ONCE = 256


def located_stations(stations: DataFrame) -> DataFrame:
    return station_register(stations).where("latitude is not null and longitude is not null").select(
        "station", "latitude", "longitude")


def neighbour_pairs(stations: DataFrame, within_km: float = NEIGHBOUR_KM) -> DataFrame:
    """``station, neighbour, km`` for all ordered pairs of located stations at most ``within_km`` apart.

    Places are put in cubes as wide as the radius.  A straight line is never longer than the
    way along the surface, so neighbours lie in the same or an adjoining cube, also across
    the date line and the poles.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    placed = located_stations(stations).select(
        "*", *(F.floor(a * EARTH_RADIUS_KM / within_km).alias(c) for a, c in zip(axes, "xyz")))
    around = placed.selectExpr("station as neighbour", "latitude as n_lat", "longitude as n_lon", "x", "y", "z")
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    return (placed.join(around, ["x", "y", "z"]).where("station != neighbour")
            .select("station", "neighbour", haversine_km("latitude", "longitude", "n_lat", "n_lon").alias("km"))
            .where(F.col("km") <= within_km))


def _regions(stations: DataFrame, within_km: float) -> DataFrame:
    """``station, latitude, longitude, region, home``: a station's own region and those it is a neighbour to.

    Regions are cubes, as in ``neighbour_pairs``, and only those that hold stations.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = dict(zip("xyz", (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))))
    cube = lambda a, km: F.floor((a * EARTH_RADIUS_KM + km) / (REGION_WIDTHS * within_km))
    placed = located_stations(stations).withColumn("own", F.concat_ws(" ", *(cube(a, 0) for a in axes.values())))
    reached = placed
    for name, a in axes.items():
        reached = reached.withColumn(name, F.explode(F.sequence(cube(a, -within_km), cube(a, within_km))))
    return (reached.withColumn("region", F.concat_ws(" ", *axes))
            .join(placed.select(F.col("own").alias("region")).distinct(), "region", "left_semi")
            .select("station", "latitude", "longitude", "region", (F.col("own") == F.col("region")).alias("home")))


def _day_lists(days: DataFrame) -> DataFrame:
    """``station, year, day, value``: the days of each station and year in two plain arrays.

    ``days`` is partitioned by station, and so is the result.
    """
    day = F.struct(F.unix_date("reading_date").alias("day"), F.col("value").cast("double").alias("value"))
    return (days.groupBy("station", F.year("reading_date").alias("year")).agg(F.collect_list(day).alias("days"))
            .select("station", "year", "days.day", "days.value"))


def _placed(rows: DataFrame, stations: DataFrame, within_km: float) -> DataFrame:
    """``rows`` with ``region, latitude, longitude, home``, once per region that its station reaches."""
    # Stations without a place have no neighbours and meet nobody.
    nowhere = F.lit(float("nan"))
    place = {"region": F.col("station").cast("string"), "latitude": nowhere, "longitude": nowhere, "home": F.lit(True)}
    return rows.join(_regions(stations, within_km), "station", "left").select(
        *rows.columns, *(F.coalesce(c, other).alias(c) for c, other in place.items()))


def _neighbour_means(rows: pa.Table, row: np.ndarray, at: np.ndarray, value: np.ndarray, width: int,
                     within_km: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(home stations, number of neighbours per day, their mean) for runs of the home stations among ``rows``.

    ``value`` holds the values of stations ``row`` on days ``at``, counted from 0 to ``width``.
    """
    lat, lon = (rows[c].to_numpy() for c in ("latitude", "longitude"))
    there, total, broken = (np.zeros((len(rows), width)) for _ in range(3))
    finite = np.isfinite(value)
    there[row, at], total[row, at], broken[row, at] = 1, np.where(finite, value, 0), ~finite
    home = np.flatnonzero(rows["home"].to_numpy())
    for i in range(0, len(home), STATIONS_AT_ONCE):
        mine = home[i:i + STATIONS_AT_ONCE]
        near = haversine_km_array(lat[mine, None], lon[mine, None], lat, lon) <= within_km
        near[np.arange(len(mine)), mine] = False
        near = near.astype(float)
        n, added = near @ there, near @ total
        if not finite.all():
            added[near @ broken > 0] = np.nan
        yield mine, n, added / np.maximum(n, 1)


def _dates(days: np.ndarray) -> pa.Array:
    return pa.array(days.astype(np.int32)).cast(pa.date32())


def with_neighbour_means(days: DataFrame, stations: DataFrame, within_km: float = NEIGHBOUR_KM) -> DataFrame:
    """``days`` (station, reading_date, value) with ``around``, the mean value of the neighbours that day.

    A value may be null, a station has one row a day, and ``around`` is null where no neighbour
    has a value.  The days of a region and year meet in one task, which adds up the neighbours of
    all its stations as a matrix product.  So what is shuffled follows the number of days, not
    that of neighbours, which rises with the square of the stations.
    """

    def means(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        station, days, values = rows["station"].to_numpy(), rows["day"].chunk(0), rows["value"].chunk(0).flatten()
        row, day = np.repeat(np.arange(len(rows)), days.value_lengths().to_numpy()), days.flatten().to_numpy()
        known, first = values.is_valid().to_numpy(zero_copy_only=False), day.min()
        width, values = day.max() - first + 1, values.to_numpy(zero_copy_only=False)
        listed, there, own = (np.zeros((len(rows), width), t) for t in (bool, bool, float))
        listed[row, day - first], there[row, day - first], own[row, day - first] = True, known, values
        parts = [pa.table({"station": pa.array([], pa.int64()), "reading_date": pa.array([], pa.date32()),
                           "value": pa.array([], pa.float64()), "around": pa.array([], pa.float64())})]
        for mine, n, mean in _neighbour_means(rows, row[known], day[known] - first, values[known], width, within_km):
            s, d = np.nonzero(listed[mine])
            at = mine[s]
            parts.append(pa.table({
                "station": station[at], "reading_date": _dates(d + first), "value": pa.array(own[at, d], mask=~there[at, d]),
                "around": pa.array(mean[s, d], mask=n[s, d] == 0)}))
        return pa.concat_tables(parts)

    return (_placed(_day_lists(days.repartition("station")), stations, within_km).groupBy("region", "year")
            .applyInArrow(means, "station long, reading_date date, value double, around double"))


def station_neighbour_bias(temps: DataFrame, stations: DataFrame, within_km: float = NEIGHBOUR_KM) -> DataFrame:
    """Per station and year, how far its daily midranges lie from the mean of its neighbours'.

    A faulty sensor or an unrecorded move shows as a lasting difference.
    """
    return neighbour_bias(daily_midrange(temps), stations, within_km)


def neighbour_bias(days: DataFrame, stations: DataFrame, within_km: float = NEIGHBOUR_KM) -> DataFrame:
    """The same from the midranges themselves, as ``daily_midrange`` returns them."""
    days = days.select("station", "reading_date", F.col("midrange").alias("value"))
    differences = with_neighbour_means(days, stations, within_km).select(
        "station", "reading_date", (F.col("value") - F.col("around")).alias("d")).where("d is not null")
    return differences.groupBy("station", F.year("reading_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("d").alias("mean_difference"),
        F.sqrt(F.avg(F.col("d") * F.col("d"))).alias("rms_difference"))


def station_neighbour_bias_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_neighbour_bias(read_table(spark, data_dir, "temperature_readings"),
                                  read_table(spark, data_dir, "weather_stations"))


def gridded_monthly_temperature(temps: DataFrame, stations: DataFrame,
                                latitudes: tuple[int, int] = (55, 69), longitudes: tuple[int, int] = (11, 24),
                                h_km: float = H_DISTANCE_KM) -> DataFrame:
    """Monthly temperature on a one-degree grid: station means weighted by distance.

    Each station's weight at each grid point is computed once.  Station months are
    partitioned by month before they meet the weights, so the grid times its stations is summed
    where it arises and never shuffled.  ``nearest_km`` and ``n_stations`` tell how far to trust a point.
    """
    weights = (located_stations(stations)
               .withColumn("grid_lat", F.explode(F.sequence(*(F.lit(x) for x in latitudes))))
               .withColumn("grid_lon", F.explode(F.sequence(*(F.lit(x) for x in longitudes))))
               .withColumn("km", haversine_km("grid_lat", "grid_lon", "latitude", "longitude"))
               .select("station", "grid_lat", "grid_lon", "km", gaussian_kernel("km", h_km).alias("weight")))
    monthly = monthly_mean_temperature(temps).select("year", "month", "station", F.col("avgMonthlyTemperature").alias("t"))
    return (monthly.repartition("year", "month").join(weights, "station")
            .groupBy("year", "month", F.col("grid_lat").alias("latitude"), F.col("grid_lon").alias("longitude"))
            .agg(F.try_divide(F.sum(F.col("weight") * F.col("t")), F.sum("weight")).alias("temperature"),
                 F.min("km").alias("nearest_km"), F.count(F.lit(1)).alias("n_stations")))


def gridded_monthly_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gridded_monthly_temperature(read_table(spark, data_dir, "temperature_readings"),
                                       read_table(spark, data_dir, "weather_stations"))


# The same in SQL, with every pair of stations and every day's neighbours compared.
_PLACES_CTE = f"""
{CURRENT_TEMPERATURE_CTE},
reg AS (SELECT station, latitude, longitude FROM ({STATION_REGISTER_SQL}) WHERE latitude IS NOT NULL),
d AS (SELECT station, reading_date, (max(value) + min(value)) / 2 AS mid FROM cur GROUP BY ALL)
"""
_KM = """2 * 6367 * asin(sqrt(least(1.0, pow(sin(radians(a.latitude - b.latitude) / 2), 2)
  + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2))))"""

STATION_NEIGHBOUR_BIAS_SQL = f"""
WITH {_PLACES_CTE},
pairs AS (SELECT a.station, b.station AS other FROM reg a, reg b WHERE a.station <> b.station AND {_KM} <= 100),
diff AS (SELECT d.station, d.reading_date, d.mid - avg(o.mid) AS x
         FROM d JOIN pairs ON pairs.station = d.station
         JOIN d o ON o.station = pairs.other AND o.reading_date = d.reading_date
         GROUP BY d.station, d.reading_date, d.mid)
SELECT station, CAST(year(reading_date) AS INTEGER) AS year, count(*) AS n_days, avg(x) AS mean_difference,
       sqrt(avg(x * x)) AS rms_difference
FROM diff GROUP BY ALL
"""

GRIDDED_MONTHLY_TEMPERATURE_SQL = f"""
WITH {_PLACES_CTE},
m AS (SELECT station, CAST(year(reading_date) AS INTEGER) AS year, CAST(month(reading_date) AS INTEGER) AS month,
             avg(mid) AS t FROM d WHERE year(reading_date) BETWEEN 1960 AND 2014 GROUP BY ALL),
a AS (SELECT CAST(la AS INTEGER) AS latitude, CAST(lo AS INTEGER) AS longitude FROM range(55, 70) x(la), range(11, 25) y(lo)),
k AS (SELECT a.latitude, a.longitude, b.station, {_KM} AS km FROM a, reg b)
SELECT year, month, latitude, longitude,
       CASE WHEN sum(exp(-pow(km / 100, 2))) > 0
            THEN sum(exp(-pow(km / 100, 2)) * t) / sum(exp(-pow(km / 100, 2))) END AS temperature,
       min(km) AS nearest_km, count(*) AS n_stations
FROM m JOIN k ON m.station = k.station GROUP BY ALL
"""


def _missing_days(days: DataFrame, stations: DataFrame, within_km: float) -> DataFrame:
    """``station, reading_date, temperature, source`` of the days without a row between a station's first and last.

    Missing days arise in the task that estimates them, so only days with a value are shuffled.
    """

    def estimates(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        year = np.datetime64(str(rows["year"][0].as_py()), "Y")
        dates = np.arange(year.astype("M8[D]"), (year + 1).astype("M8[D]"))
        month, start, lists = dates.astype("M8[M]").astype(int) % 12, dates[0].astype(int), rows["day"].chunk(0)
        row, at = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy() - start
        normals = rows["normals"].chunk(0).flatten()
        usual = normals.is_valid().to_numpy(zero_copy_only=False).reshape(-1, 12)
        normals = normals.to_numpy(zero_copy_only=False).reshape(-1, 12)
        day = np.arange(len(dates)) + start
        missing = (rows["first"].to_numpy()[:, None] < day) & (day < rows["last"].to_numpy()[:, None])
        missing[row, at] = False
        station = rows["station"].to_numpy()
        parts = [pa.table({"station": pa.array([], pa.int64()), "reading_date": pa.array([], pa.date32()),
                           "temperature": pa.array([], pa.float64()), "source": pa.array([], pa.string())})]
        values = rows["value"].chunk(0).flatten().to_numpy() - normals[row, month[at]]
        for mine, n, mean in _neighbour_means(rows, row, at, values, len(dates), within_km):
            s, d = np.nonzero(missing[mine])
            of, near = (mine[s], month[d]), n[s, d] > 0
            parts.append(pa.table({
                "station": station[mine[s]], "reading_date": _dates(d + start),
                "temperature": pa.array(normals[of] + np.where(near, mean[s, d], 0), mask=~usual[of]),
                "source": pa.array(np.where(usual[of], np.where(near, "neighbours", "normal"), "none").astype(object), pa.string())}))
        return pa.concat_tables(parts)

    days = days.where("reading_date is not null").repartition("station")
    date = F.unix_date("reading_date")
    months = days.groupBy("station", F.month("reading_date").alias("month")).agg(
        F.avg("value").alias("normal"), F.min(date).alias("first"), F.max(date).alias("last"),
        F.collect_set(F.year("reading_date")).alias("years"))
    normals = F.map_from_entries(F.collect_list(F.struct("month", "normal")))
    series = months.groupBy("station").agg(
        F.transform(F.sequence(F.lit(1), F.lit(12)), lambda m: F.try_element_at(normals, m)).alias("normals"),
        F.min("first").alias("first"), F.max("last").alias("last"), F.flatten(F.collect_list("years")).alias("years"))
    year = lambda c: F.year(F.date_from_unix_date(c))
    gaps = F.explode(F.array_except(F.sequence(year("first"), year("last")), "years")).alias("year")
    about = ["normals", "first", "last"]
    rows = _day_lists(days).join(series.drop("years"), "station").unionByName(series.select(
        "station", gaps, F.expr("cast(array() as array<int>)").alias("day"),
        F.expr("cast(array() as array<double>)").alias("value"), *about))
    return _placed(rows, stations, within_km).groupBy("region", "year").applyInArrow(
        estimates, "station long, reading_date date, temperature double, source string")


def complete_daily_temperature(temps: DataFrame, stations: DataFrame, within_km: float = NEIGHBOUR_KM) -> DataFrame:
    """A temperature and its ``source`` for every day from a station's first to its last midrange.

    Days without a midrange take the station's normal of the month name plus the mean anomaly of
    the neighbours that day (``neighbours``), or the normal alone (``normal``); without a normal
    the temperature is null (``none``).
    """
    days = daily_midrange(temps).select("station", "reading_date", F.col("midrange").alias("value"))
    return days.select("station", "reading_date", F.col("value").alias("temperature"), F.lit("observed").alias("source")).unionByName(
        _missing_days(days, stations, within_km))


def complete_daily_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_daily_temperature(read_table(spark, data_dir, "temperature_readings"),
                                      read_table(spark, data_dir, "weather_stations"))


COMPLETE_DAILY_TEMPERATURE_SQL = f"""
WITH {_PLACES_CTE},
pairs AS (SELECT a.station, b.station AS other FROM reg a, reg b WHERE a.station <> b.station AND {_KM} <= 100),
n AS (SELECT station, month(reading_date) AS m, avg(mid) AS normal FROM d GROUP BY ALL),
c AS (SELECT station, CAST(unnest(generate_series(min(reading_date)::TIMESTAMP, max(reading_date)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day
      FROM d GROUP BY station),
x AS (SELECT pairs.station, o.reading_date, avg(o.mid - n.normal) AS anomaly
      FROM pairs JOIN d o ON o.station = pairs.other JOIN n ON n.station = o.station AND n.m = month(o.reading_date) GROUP BY ALL)
SELECT c.station, c.day AS reading_date, coalesce(d.mid, n.normal + coalesce(x.anomaly, 0)) AS temperature,
       CASE WHEN d.mid IS NOT NULL THEN 'observed' WHEN n.normal IS NULL THEN 'none'
            WHEN x.anomaly IS NOT NULL THEN 'neighbours' ELSE 'normal' END AS source
FROM c LEFT JOIN d ON d.station = c.station AND d.reading_date = c.day
LEFT JOIN n ON n.station = c.station AND n.m = month(c.day)
LEFT JOIN x ON x.station = c.station AND x.reading_date = c.day
"""
