"""Readers for headerless delimited text files, the format the stations deliver.

Temperature and precipitation files hold ``station;date;time;value;quality``
lines, the station list ``station;name;height;latitude;longitude;from;to;
elevation``, regional lists start each line with a station id, point files
hold numbers separated by ``;`` and categorical files whitespace-separated
fields.  Every reader declares its schema (no inference), turns quoting off
and, by default, fails on the first malformed line (``mode='FAILFAST'``);
``mode='DROPMALFORMED'`` skips such lines instead.  Reading rows come back in
the same shape as the Parquet tables, with a null ``received_at``, so every
job runs on them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climalytics.sources.tables import SCHEMAS

TEXT_READING_SCHEMA = {
    "temperature_readings": T.StructType([
        T.StructField("station", T.LongType()), T.StructField("reading_date", T.DateType()),
        T.StructField("reading_time", T.StringType()), T.StructField("air_temperature", T.DoubleType()),
        T.StructField("quality", T.StringType())]),
    "precipitation_readings": T.StructType([
        T.StructField("station", T.LongType()), T.StructField("reading_date", T.DateType()),
        T.StructField("reading_time", T.StringType()), T.StructField("precipitation", T.DoubleType()),
        T.StructField("quality", T.StringType())]),
}


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";",
                   mode: str = "FAILFAST", timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Headerless ``sep``-separated text with a declared schema and no quoting."""
    return (spark.read.schema(schema).option("sep", sep).option("header", False)
            .option("quote", "").option("mode", mode).option("dateFormat", "yyyy-MM-dd")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampFormat", timestamp_format).csv(path))


def read_readings(spark: SparkSession, path: str, table: str = "temperature_readings",
                  mode: str = "FAILFAST") -> DataFrame:
    """Temperature or precipitation lines in the table layout, ``received_at`` null."""
    df = read_delimited(spark, path, TEXT_READING_SCHEMA[table], mode=mode)
    return df.withColumn("received_at", F.lit(None).cast("timestamp"))


def read_temperatures(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    return read_readings(spark, path, "temperature_readings", mode)


def read_precipitation(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    return read_readings(spark, path, "precipitation_readings", mode)


def read_stations(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """The station list in the ``weather_stations`` layout."""
    return read_delimited(spark, path, SCHEMAS["weather_stations"], mode=mode)


def read_station_ids(spark: SparkSession, path: str, region: str | None = None) -> DataFrame:
    """Station ids from the first field of each line, whatever follows it.

    With ``region`` the rows carry it, in the ``region_stations`` layout.
    """
    ids = spark.read.text(path).select(
        F.trim(F.substring_index("value", ";", 1)).cast("long").alias("station"))
    ids = ids.where(F.col("station").isNotNull())
    if region is None:
        return ids
    return ids.select("station", F.lit(region).alias("region"), F.lit(None).cast("date").alias("listed_on"))


def read_points(spark: SparkSession, path: str, label_index: int | None = None,
                sep: str = ";") -> DataFrame:
    """Numeric vectors, one per line; ``label_index`` (0 or -1) names the label field.

    Returns ``point_id``, optionally ``label``, and ``features`` as ``array<double>``.  The id
    is the line's position from 0, files in order of their paths, however Spark splits them.
    """
    values = F.split(F.trim(F.col("value")), sep).cast("array<double>")
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"))
    # Lines are numbered within a block by their place; one row per block tells how many lines precede it.
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    df = lines.where(F.trim("value") != "").join(blocks, ["file", "block"]).select(
        (F.col("place") + F.col("shift")).alias("point_id"), values.alias("v"))
    if label_index is None:
        return df.select("point_id", F.col("v").alias("features"))
    if label_index == 0:
        label, feats = F.col("v")[0], F.slice("v", 2, F.size("v") - 1)
    else:
        label, feats = F.element_at("v", -1), F.slice("v", 1, F.size("v") - 1)
    return df.select("point_id", label.cast("int").alias("label"), feats.alias("features"))


def read_whitespace(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Fields split on runs of white space; the first ``len(columns)`` are kept."""
    fields = F.split(F.trim(F.col("value")), "\\s+")
    df = spark.read.text(path).where(F.trim("value") != "")
    return df.select(*[F.try_element_at(fields, F.lit(i + 1)).alias(c) for i, c in enumerate(columns)])


def register_views(spark: SparkSession, **frames: DataFrame) -> None:
    """Name frames as temporary views so they can be queried with ``spark.sql``."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def write_delimited(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write rows as headerless ``sep``-separated text (the delivery format)."""
    (df.write.mode("overwrite").option("sep", sep).option("header", False).option("quote", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd").option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(path))
