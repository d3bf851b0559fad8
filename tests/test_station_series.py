"""Trends, indices, neighbour differences and maps against SQL, NumPy and cases worked by hand.

All small tables here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from climalytics.ml import evaluation as E
from climalytics.plans import climate as C
from climalytics.plans import network as N
from climalytics.plans import screening as Q
from climalytics.plans import series as S
from conftest import assert_same_rows, duck_for

CASES = [
    (S.station_climate_indices_job, S.STATION_CLIMATE_INDICES_SQL),
    (N.station_neighbour_bias_job, N.STATION_NEIGHBOUR_BIAS_SQL),
    (N.gridded_monthly_temperature_job, N.GRIDDED_MONTHLY_TEMPERATURE_SQL),
    (N.complete_daily_temperature_job, N.COMPLETE_DAILY_TEMPERATURE_SQL),
    (S.design_rainfall_job, S.DESIGN_RAINFALL_SQL),
    (Q.suspect_readings_job, Q.SUSPECT_READINGS_SQL),
    (E.knn_holdout_accuracy_job, E.KNN_HOLDOUT_ACCURACY_SQL),
]


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, where, job, sql):
    data_dir = request.getfixturevalue(where)
    assert_same_rows(job(spark, data_dir).toPandas(), duck_for(data_dir).execute(sql).df(), tol=1e-7)


def readings(spark, rows, value="air_temperature"):
    """(station, date, value) rows as current readings at noon."""
    at = dt.datetime(2020, 1, 1)
    return spark.createDataFrame(
        [(s, dt.date.fromisoformat(d), "12:00:00", float(v), "G", at) for s, d, v in rows],
        f"station long, reading_date date, reading_time string, {value} double, quality string, received_at timestamp")


def test_trend_matches_least_squares_with_month_levels(spark, sf_small):
    means = C.monthly_mean_temperature(spark.read.parquet(f"{sf_small}/temperature_readings.parquet"), None).toPandas()
    found = {r.station: r for r in S.station_temperature_trend_job(spark, sf_small).collect()}
    assert found.keys() == set(means.station)
    for station, own in means.groupby("station"):
        r, names = found[station], sorted(own.month.unique())
        x = np.column_stack([own.month == m for m in names] + [own.year / 10]).astype(float)
        assert (r.n_months, r.first_year, r.last_year) == (len(own), own.year.min(), own.year.max())
        if np.linalg.matrix_rank(x) < x.shape[1]:
            assert r.trend_per_decade is None and r.standard_error is None
            continue
        y = own.avgMonthlyTemperature.to_numpy()
        fit = np.linalg.lstsq(x, y, rcond=None)[0]
        assert abs(r.trend_per_decade - fit[-1]) < 1e-6
        freedom = len(y) - x.shape[1]
        if freedom < 1:
            assert r.standard_error is None
        else:
            variance = ((y - x @ fit) ** 2).sum() / freedom * np.linalg.inv(x.T @ x)[-1, -1]
            assert abs(r.standard_error - variance ** 0.5) < 1e-6


def test_trend_needs_a_month_name_in_two_years(spark):
    rows = [(1, "2000-01-01", 1), (1, "2001-02-01", 2), (2, "2000-01-01", 1), (2, "2010-01-01", 3),
            (3, "2000-01-01", 1), (3, "2010-01-01", 3), (3, "2020-01-01", 5)]
    found = {r.station: (r.trend_per_decade, r.standard_error)
             for r in S.station_temperature_trend(readings(spark, rows)).collect()}
    assert found[1] == (None, None)
    assert found[2] == (pytest.approx(2), None)
    assert found[3] == (pytest.approx(2), pytest.approx(0, abs=1e-6))


def test_spells_end_at_missing_days_and_at_the_new_year(spark):
    wet = ["2000-12-29", "2000-12-30", "2000-12-31", "2001-01-01", "2001-01-02", "2001-01-04"]
    dry = ["2001-01-05", "2001-01-06", "2001-01-08"]
    rain = readings(spark, [(1, d, 20) for d in wet] + [(1, d, 0.9) for d in dry], "precipitation")
    found = {r.year: r for r in S.station_climate_indices(readings(spark, [(1, "1999-07-01", 26)]), rain).collect()}
    assert [(found[y].longest_wet_spell, found[y].longest_dry_spell, found[y].heavy_days) for y in (2000, 2001)] == [
        (3, 0, 3), (2, 2, 3)]
    assert found[2000].max_5day_total == 60 and found[2001].max_5day_total == 60.9
    assert found[1999].summer_days == 1 and found[1999].precipitation_days == 0 and found[1999].heavy_days is None
    assert found[2000].temperature_days == 0 and found[2000].frost_days is None


def test_neighbours_are_found_across_the_date_line_and_the_pole(spark):
    places = [(1, 0.0, 179.9), (2, 0.0, -179.9), (3, 89.9, 0.0), (4, 89.9, 180.0), (5, 0.0, 178.0), (6, None, 1.0)]
    stations = spark.createDataFrame([(s, "x", None, a, b) for s, a, b in places],
                                     "station long, name string, readings_from timestamp, latitude double, longitude double")
    assert {(r.station, r.neighbour) for r in N.neighbour_pairs(stations).collect()} == {(1, 2), (2, 1), (3, 4), (4, 3)}


def test_neighbour_means_skip_missing_values_and_stations_without_a_place(spark):
    places = [(1, 60.0, 15.0), (2, 60.1, 15.0), (3, 60.2, 15.0), (4, 65.0, 15.0), (5, None, None)]
    stations = spark.createDataFrame([(s, "x", None, a, b) for s, a, b in places],
                                     "station long, name string, readings_from timestamp, latitude double, longitude double")
    first, last = dt.date(1999, 12, 31), dt.date(2000, 1, 1)
    days = spark.createDataFrame([(1, first, 1.0), (2, first, 3.0), (3, first, None), (4, first, 7.0), (5, first, 9.0),
                                  (6, first, 9.0), (2, last, 5.0), (3, last, float("nan")), (1, last, None)],
                                 "station long, reading_date date, value double")
    found = {(r.station, r.reading_date): r.around for r in N.with_neighbour_means(days, stations).collect()}
    assert len(found) == 9 and np.isnan(found.pop((1, last))) and np.isnan(found.pop((2, last)))
    assert found == {(1, first): 3.0, (2, first): 1.0, (3, first): 2.0, (4, first): None, (5, first): None,
                     (6, first): None, (3, last): 5.0}


def test_a_shift_of_all_stations_leaves_the_bias(spark, sf_small):
    stations = spark.read.parquet(f"{sf_small}/weather_stations.parquet")
    temps = spark.read.parquet(f"{sf_small}/temperature_readings.parquet")
    shifted = temps.selectExpr("* except (air_temperature)", "air_temperature + 8 as air_temperature")
    before, after = (N.station_neighbour_bias(t, stations).toPandas() for t in (temps, shifted))
    assert len(before) and (before.mean_difference.abs() <= before.rms_difference + 1e-9).all()
    assert_same_rows(after, before, tol=1e-7)


def test_stations_and_probes_meet_by_equal_keys_only(spark, sf_small):
    for job in (N.station_neighbour_bias_job, N.gridded_monthly_temperature_job, E.knn_holdout_accuracy_job):
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan
