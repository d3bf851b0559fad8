"""Jobs that store or sample current readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalytics.operators.readings import READING_KEY, current_rows, current_values
from climalytics.operators.sampling import hash_sample, sample_rows
from climalytics.session import scratch_path
from climalytics.sources.sinks import write_by_year
from climalytics.sources.tables import read_table

STORED_COLUMNS = ["station", "reading_date", "reading_time", "air_temperature", "quality", "year"]


def readings_for_storage(temps: DataFrame) -> DataFrame:
    """Current temperature readings with a value, plus their calendar year."""
    cur = current_rows(temps.where(F.col("air_temperature").isNotNull()), "air_temperature", counts=None)
    return cur.select(*READING_KEY, "air_temperature", "quality",
                      F.year("reading_date").alias("year"))


def store_readings_by_year(temps: DataFrame, path: str) -> None:
    """Write current readings as Parquet partitioned by year (only years in the input replaced)."""
    write_by_year(readings_for_storage(temps), path)


def write_readings_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the current readings in a fresh folder below the checkpoint root and reads them back."""
    path = scratch_path(spark, "readings-by-year")
    store_readings_by_year(read_table(spark, data_dir, "temperature_readings"), path)
    return spark.read.parquet(path).select(*STORED_COLUMNS)


def sample_points_exact_job(spark: SparkSession, data_dir: str, k: int = 100, seed: int = 7) -> DataFrame:
    points = read_table(spark, data_dir, "feature_points")
    return sample_rows(points, k, "point_id", seed).select("point_id", "label", "features")


def sample_readings_fraction_job(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                                 seed: int = 7) -> DataFrame:
    cur = current_values(read_table(spark, data_dir, "temperature_readings"), "air_temperature")
    return hash_sample(cur, READING_KEY, fraction, seed)


WRITE_READINGS_BY_YEAR_SQL = """
SELECT station, reading_date, reading_time, air_temperature, quality,
       CAST(year(reading_date) AS INTEGER) AS year
FROM (SELECT *, row_number() OVER (PARTITION BY station, reading_date, reading_time
                                   ORDER BY received_at DESC, air_temperature DESC,
                                            coalesce(quality = 'G', false) DESC, quality DESC NULLS LAST) AS rn
      FROM temperature_readings WHERE air_temperature IS NOT NULL)
WHERE rn = 1
"""
