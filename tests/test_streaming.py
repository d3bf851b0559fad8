"""Streaming jobs: final results equal the batch queries, across restarts and batch splits."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from climalytics.plans import stations as S
from climalytics.sources.tables import read_table
from conftest import assert_same_rows


def _split_copy(spark, data_dir, table, target_dir, pieces=3):
    """Copy a table into a folder of ``pieces`` files, split by arrival time."""
    df = read_table(spark, data_dir, table)
    order = "received_at"
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order)))
    paths = []
    for i in range(1, pieces + 1):
        path = os.path.join(target_dir, f"piece{i}")
        ranked.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, paths, dest_table_dir, upto):
    """Place the first ``upto`` piece files into the stream's source folder."""
    os.makedirs(dest_table_dir, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(dest_table_dir, f"piece{i}-{name}")
                if not os.path.exists(target):
                    with open(os.path.join(path, name), "rb") as src, open(target, "wb") as dst:
                        dst.write(src.read())


def test_merge_laws_of_current_readings(spark, sf_tiny, scratch_dir):
    temps = read_table(spark, sf_tiny, "temperature_readings")
    once = S.current_temperature_readings_job(spark, sf_tiny)
    table = S.CurrentReadings(spark, os.path.join(scratch_dir, "current"), "air_temperature")
    early = F.col("received_at") < F.lit("1990-01-01").cast("timestamp")
    assert table.add(temps.where(~early), "late")
    assert table.add(temps.where(early), "early")
    assert not table.add(temps.where(early), "early")
    assert_same_rows(table.read().toPandas(), once.toPandas())
    copy = table.compacted(os.path.join(scratch_dir, "copy"))
    assert not copy.add(temps.where(early), "early")
    assert_same_rows(copy.read().toPandas(), once.toPandas())
