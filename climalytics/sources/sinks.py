"""File sinks: single CSV or text files for small reports, and year-partitioned Parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",") -> None:
    """One comma-separated file with a header, replacing earlier output.

    For small result tables (monthly reports and the like): the rows are
    gathered into one task, keeping the frame's sort order.
    """
    (df.coalesce(1).write.mode("overwrite").option("header", header).option("sep", sep)
     .csv(path))


def write_lines(df: DataFrame, path: str, line: str = "line",
                partition_by: str | None = None, order_by: list | None = None) -> None:
    """One text file of the ``line`` column, replacing earlier output.

    Without ``partition_by`` the lines keep the frame's order.  With it, one
    file per value (``<path>/<partition_by>=<value>/``), lines sorted by
    ``order_by`` within each file; every value's lines go to one task.
    """
    if partition_by:
        out = df.select(line, partition_by, *(order_by or []))
        out = out.repartition(partition_by).sortWithinPartitions(partition_by, *(order_by or []))
        out.select(line, partition_by).write.mode("overwrite").partitionBy(partition_by).text(path)
    else:
        df.select(line).coalesce(1).write.mode("overwrite").text(path)


def _num(c: str) -> Column:
    return F.col(c).cast("string")


def yearly_extreme_lines(df: DataFrame) -> DataFrame:
    """``(year, (max, min))`` lines."""
    return df.select(F.format_string("(%s, (%s, %s))", _num("year"), _num("max_temperature"),
                                     _num("min_temperature")).alias("line"))


def month_count_lines(df: DataFrame) -> DataFrame:
    """``((month, year), value)`` lines."""
    return df.select(F.format_string("((%s, %s), %s)", _num("month"), _num("year"),
                                     _num("value")).alias("line"))


def monthly_mean_lines(df: DataFrame) -> DataFrame:
    """``((year, month, station), mean)`` lines."""
    return df.select(F.format_string("((%s, %s, %s), %s)", _num("year"), _num("month"),
                                     _num("station"), _num("avgMonthlyTemperature")).alias("line"))


def write_by_year(df: DataFrame, path: str, date_col: str = "reading_date") -> None:
    """Parquet partitioned by calendar year, replacing only the years present in ``df``.

    Rows are clustered by year so each task writes few files; adaptive execution
    splits years that are too large for one task.  Dynamic partition overwrite, set
    on this write alone, leaves other years untouched.
    """
    out = df if "year" in df.columns else df.withColumn("year", F.year(date_col))
    (out.hint("rebalance", F.col("year")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path))
