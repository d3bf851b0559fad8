"""Declared schemas and readers for the weather tables.

Every table is read with its schema declared up front (no inference), so a
column that changes type in a new delivery fails at the scan instead of
silently changing query results.  Tables are stored as Parquet named
``<table>.parquet`` (a file or a folder of files) under one data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_READING_KEY = [
    T.StructField("station", T.LongType()),
    T.StructField("reading_date", T.DateType()),
    T.StructField("reading_time", T.StringType()),
]

SCHEMAS: dict[str, T.StructType] = {
    "weather_stations": T.StructType([
        T.StructField("station", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("measurement_height", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("readings_from", T.TimestampType()),
        T.StructField("readings_to", T.TimestampType()),
        T.StructField("elevation", T.DoubleType()),
    ]),
    "temperature_readings": T.StructType(_READING_KEY + [
        T.StructField("air_temperature", T.DoubleType()),
        T.StructField("quality", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "precipitation_readings": T.StructType(_READING_KEY + [
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("quality", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "region_stations": T.StructType([
        T.StructField("station", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("listed_on", T.DateType()),
    ]),
    "forecast_targets": T.StructType([
        T.StructField("target_id", T.LongType()),
        T.StructField("place", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("target_date", T.DateType()),
    ]),
    "feature_points": T.StructType([
        T.StructField("point_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]),
    "query_points": T.StructType([
        T.StructField("probe_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]),
    "categorical_observations": T.StructType([
        T.StructField("record_id", T.LongType()),
        T.StructField("cloud_cover", T.StringType()),
        T.StructField("wind", T.StringType()),
        T.StructField("label", T.IntegerType()),
    ]),
    "category_probes": T.StructType([
        T.StructField("probe_id", T.LongType()),
        T.StructField("cloud_cover", T.StringType()),
        T.StructField("wind", T.StringType()),
    ]),
    "reading_lines": T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
}

# The value column of each reading table.
VALUE_COLUMN = {
    "temperature_readings": "air_temperature",
    "precipitation_readings": "precipitation",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``data_dir`` with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "temperature_readings")


def precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "precipitation_readings")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_stations")
