"""Heat waves across the station network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climalytics.operators.groups import linked_groups
from climalytics.plans.climate import daily_midrange
from climalytics.plans.network import NEIGHBOUR_KM, neighbour_pairs
from climalytics.session import scratch_path
from climalytics.sources.tables import read_table

HOT_DEGREES = 25.0


def hot_spells(temps: DataFrame, above: float = HOT_DEGREES) -> DataFrame:
    """Days with a maximum above the limit, each with its ``spell``: first day and station.

    Along successive days, the date minus the day's rank stays the same.
    """
    rank = F.row_number().over(Window.partitionBy("station").orderBy("reading_date"))
    return (daily_midrange(temps).where(F.col("max_temperature") > above)
            .select("station", "reading_date", "max_temperature", F.date_sub("reading_date", rank).alias("run"))
            .withColumn("first_day", F.min("reading_date").over(Window.partitionBy("station", "run")))
            .select("station", "reading_date", "max_temperature", F.struct("first_day", "station").alias("spell")))


def regional_heat_waves(hot: DataFrame, stations: DataFrame, within_km: float = NEIGHBOUR_KM) -> DataFrame:
    """One row per heat wave: hot days joined over successive days and neighbouring stations.

    ``hot`` is what ``hot_spells`` returns; it is read twice and so best stored.  Two spells that
    overlap share the first day of one of them, so only first days look for hot neighbours.  Spells
    sort by first day and station, which makes the smallest spell of a wave its name.
    """
    starts = hot.where("reading_date = spell.first_day").select("station", "reading_date", F.col("spell").alias("a"))
    around = hot.select(F.col("station").alias("neighbour"), "reading_date", F.col("spell").alias("b"))
    links = (starts.join(neighbour_pairs(stations, within_km).select("station", "neighbour"), "station")
             .join(around, ["neighbour", "reading_date"]).select("a", "b"))
    spells = hot.groupBy("spell").agg(F.max("reading_date").alias("last_day"), F.count(F.lit(1)).alias("n_days"),
                                      F.max("max_temperature").alias("peak"))
    waves = spells.join(linked_groups(links).withColumnRenamed("node", "spell"), "spell", "left")
    return waves.groupBy(F.coalesce("first", "spell").alias("wave")).agg(
        F.max("last_day").alias("last_day"), F.count_distinct("spell.station").alias("n_stations"),
        F.sum("n_days").alias("n_station_days"), F.max("peak").alias("peak_temperature")).select(
        "wave.first_day", F.col("wave.station").alias("first_station"), "last_day", "n_stations", "n_station_days",
        "peak_temperature")


def regional_heat_waves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    hot, path = hot_spells(read_table(spark, data_dir, "temperature_readings")), scratch_path(spark, "hot_spells")
    hot.write.parquet(path)
    return regional_heat_waves(spark.read.schema(hot.schema).parquet(path), read_table(spark, data_dir, "weather_stations"))
