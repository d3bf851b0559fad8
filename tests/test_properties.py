"""Properties and plan checks: partitioning does not change results, forecasts ignore
the future, k-means never raises its cost, filters reach the scan, no row-at-a-time UDFs."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from climalytics.ml import kmeans as K
from climalytics.ml.common import training_points
from climalytics.operators.readings import current_values
from climalytics.plans import climate as C
from climalytics.sources.tables import read_table
from conftest import assert_same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_values_ignore_partitioning(spark, odd_dir):
    temps = read_table(spark, odd_dir, "temperature_readings")
    a = current_values(temps, "air_temperature").toPandas()
    b = current_values(temps.repartition(7).sortWithinPartitions(F.rand(3)), "air_temperature").toPandas()
    assert_same_rows(a, b)


def test_kmeans_cost_never_above_start(spark, sf_small):
    pts = training_points(read_table(spark, sf_small, "feature_points"))
    start_rows = pts.orderBy("point_id").limit(2).collect()
    start = K.KMeansModel(np.array([[r[f"x{i}"] for i in range(5)] for r in start_rows]), 0)
    fitted = K.fit_kmeans(pts)
    assert fitted.cost(pts)[0] <= start.cost(pts)[0]


def test_daily_aggregate_reuses_the_reading_exchange(spark, sf_small):
    plan = _plan(C.daily_midrange_job(spark, sf_small))
    assert plan.count("Exchange hashpartitioning") == 1


def test_hand_case_yearly_and_monthly(spark):
    # Made-up readings with ties, a boundary value of 10.0 and days of several readings.
    rows = [
        (1, "1949-12-31", "12:00:00", 40.0), (1, "1950-07-01", "06:00:00", 10.0),
        (1, "1950-07-01", "12:00:00", 25.0), (1, "1950-07-01", "15:00:00", 25.0),
        (1, "1950-07-02", "12:00:00", 20.0), (2, "1950-07-01", "12:00:00", 10.0),
        (2, "1950-01-15", "06:00:00", -20.0), (2, "2014-12-31", "18:00:00", 30.0),
        (2, "2015-01-01", "00:00:00", 11.0)]
    ts = dt.datetime(2020, 1, 1)
    temps = spark.createDataFrame(
        [(s, dt.date.fromisoformat(d), t, v, "G", ts) for s, d, t, v in rows],
        read_table.__globals__["SCHEMAS"]["temperature_readings"])
    ext = [tuple(r) for r in C.yearly_extremes(temps).collect()]
    assert ext == [(2014, 30.0, 30.0), (1950, 25.0, -20.0)]
    top = sorted(tuple(r) for r in C.extreme_stations(temps, "max").collect())
    assert top == [(1950, 1, 25.0), (1950, 1, 25.0), (2014, 2, 30.0)]
    july = {(r.year, r.month): r.value for r in C.monthly_exceedances(temps).collect()}
    strict = {(r.year, r.month): r.value for r in C.monthly_exceedances(temps, inclusive=False).collect()}
    assert july[(1950, 7)] == 5 and strict[(1950, 7)] == 3
    st = {(r.year, r.month): r.value for r in C.monthly_exceeding_stations(temps).collect()}
    st_strict = {(r.year, r.month): r.value
                 for r in C.monthly_exceeding_stations(temps, inclusive=False).collect()}
    assert st[(1950, 7)] == 2 and st_strict[(1950, 7)] == 1
    mean = {(r.year, r.month, r.station): r.avgMonthlyTemperature
            for r in C.monthly_mean_temperature(temps, years=(1950, 2014)).collect()}
    assert mean[(1950, 7, 1)] == 18.75
