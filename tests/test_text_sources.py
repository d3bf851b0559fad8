"""Delimited text readers: exact round trips through the delivery format, bad lines fail."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from climalytics.plans import climate as C
from climalytics.sources import tables as TB
from climalytics.sources import text as TX
from conftest import assert_same_rows


def test_readings_round_trip(spark, sf_small, scratch_dir):
    temps = TB.read_table(spark, sf_small, "temperature_readings").where(
        F.col("air_temperature").isNotNull())
    path = os.path.join(scratch_dir, "temperature-readings.csv")
    TX.write_delimited(temps.drop("received_at"), path)
    back = TX.read_temperatures(spark, path)
    assert back.columns == TB.SCHEMAS["temperature_readings"].names
    assert_same_rows(back.drop("received_at").toPandas(), temps.drop("received_at").toPandas())
    # Jobs run on the text delivery unchanged (ties in time go to the greater value).
    got = C.yearly_extremes(back).toPandas()
    expected = C.yearly_extremes(temps.withColumn("received_at", F.lit(None).cast("timestamp"))).toPandas()
    assert_same_rows(got, expected)


def test_stations_and_ids(spark, sf_small, scratch_dir):
    st = TB.read_table(spark, sf_small, "weather_stations")
    path = os.path.join(scratch_dir, "stations.csv")
    TX.write_delimited(st, path)
    assert_same_rows(TX.read_stations(spark, path).toPandas(), st.toPandas())
    ids = TX.read_station_ids(spark, path)
    assert sorted(r.station for r in ids.collect()) == sorted(r.station for r in st.collect())


def test_points_and_whitespace(spark, scratch_dir):
    pts = os.path.join(scratch_dir, "points.txt")
    with open(pts, "w") as f:
        f.write("1;0.5;2\n0;-1;3.25\n\n")
    rows = TX.read_points(spark, pts, label_index=0).orderBy("point_id").collect()
    assert [(r.label, list(r.features)) for r in rows] == [(1, [0.5, 2.0]), (0, [-1.0, 3.25])]
    last = TX.read_points(spark, pts, label_index=-1).orderBy("point_id").collect()
    assert [(r.label, list(r.features)) for r in last] == [(2, [1.0, 0.5]), (3, [0.0, -1.0])]
    cls = os.path.join(scratch_dir, "classes.txt")
    with open(cls, "w") as f:
        f.write("fog   calm 0 extra\nclear\tgale  1\n")
    got = [tuple(r) for r in TX.read_whitespace(spark, cls, ["a", "b", "label"]).collect()]
    assert got == [("fog", "calm", "0"), ("clear", "gale", "1")]


def test_bad_line_fails_fast(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad.csv")
    with open(path, "w") as f:
        f.write("1;2000-01-01;12:00:00;1.5;G\n2;2000-01-01;12:00:00;n/a;G\n")
    with pytest.raises(Exception):
        TX.read_temperatures(spark, path).collect()
    assert len(TX.read_temperatures(spark, path, mode="DROPMALFORMED").collect()) == 1


def test_point_ids_do_not_depend_on_how_files_are_split(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "points")
    os.makedirs(folder)
    for name, first in (("a.txt", 0), ("b.txt", 500)):
        with open(os.path.join(folder, name), "w") as f:
            f.writelines(f"{i};{i}.5\n" if i % 7 else "\n" for i in range(first, first + 500))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("700", "2000", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = TX.read_points(spark, folder).collect()
            assert {r.point_id: r.features[0] for r in rows} == {i: float(i) for i in range(1000) if i % 7}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_registered_views_can_be_queried_together(spark, sf_tiny):
    tables = {n: TB.read_table(spark, sf_tiny, n) for n in ("temperature_readings", "region_stations")}
    TX.register_views(spark, **tables)
    found = spark.sql("""SELECT count(*) AS n FROM temperature_readings t
                         WHERE EXISTS (SELECT 1 FROM region_stations r WHERE r.station = t.station)""").first().n
    assert found == tables["temperature_readings"].join(tables["region_stations"], "station", "left_semi").count() > 0
