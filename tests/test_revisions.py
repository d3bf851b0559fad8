"""Published versions of monthly means, and breaks in station series.

All small tables here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from climalytics.plans import climate as C
from climalytics.plans import network as N
from climalytics.plans import revisions as R
from conftest import assert_same_rows, duck_for


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_revisions_match_sql(spark, request, where):
    data_dir = request.getfixturevalue(where)
    assert_same_rows(R.monthly_temperature_revisions_job(spark, data_dir).toPandas(),
                     duck_for(data_dir).execute(R.MONTHLY_TEMPERATURE_REVISIONS_SQL).df(), tol=1e-7)


def test_late_rows_and_corrections_make_versions_and_repeats_do_not(spark):
    rows = [("2000-01-05", 2.0, "2000-01-05 13:00:00"), ("2000-01-05", 2.0, "2000-03-02 00:00:00"),  # repeated later
            ("2000-01-06", 4.0, "2000-02-01 00:00:00"),  # just too late for February's edition
            ("2000-01-05", 6.0, "2000-05-09 00:00:00"), ("2000-01-05", None, "2000-06-09 00:00:00")]
    temps = spark.createDataFrame(
        [(1, dt.date.fromisoformat(d), "12:00:00", v, dt.datetime.fromisoformat(r + "+00:00")) for d, v, r in rows],
        "station long, reading_date date, reading_time string, air_temperature double, received_at timestamp")
    found = R.monthly_temperature_revisions(temps).orderBy("edition").collect()
    assert [(str(r.edition), r.version, r.temperature, r.n_readings) for r in found] == [
        ("2000-02-01", 1, 2.0, 1), ("2000-03-01", 2, 3.0, 2), ("2000-06-01", 3, 5.0, 2)]


def plain_breaks(x: list[float]) -> list[int]:
    """The same search, value by value."""
    n = len(x)
    if n < 2 or max(x) - min(x) <= 1e-6:
        return []
    m, s = np.mean(x), np.std(x, ddof=1)
    t = [(a * (np.mean(x[:a]) - m) ** 2 + (n - a) * (np.mean(x[a:]) - m) ** 2) / s ** 2 for a in range(1, n)]
    a = next(i for i, v in enumerate(t) if v >= max(t) - 1e-9) + 1
    return plain_breaks(x[:a]) + [a] + [a + b for b in plain_breaks(x[a:])] if max(t) > 8.45 else []


def test_breaks_match_a_plain_search():
    rng = np.random.default_rng(5)
    cut = 0
    for _ in range(200):
        x = np.repeat(rng.normal(0, 2, 4), rng.integers(1, 20, 4))
        x = x + rng.normal(0, 0.5, len(x))
        assert R.break_positions(x) == plain_breaks(x.tolist())
        cut += len(R.break_positions(x))
    assert cut > 100
    assert R.break_positions(np.array([1.0])) == R.break_positions(np.full(30, 0.1) + 1e-9 * np.arange(30)) == []


def test_series_are_brought_to_their_last_level(spark):
    bias = spark.createDataFrame([(1, y, 2.0 if y < 1990 else 0.5) for y in range(1970, 2010) if y != 1990]
                                 + [(2, 2000, 1.0)], "station long, year int, mean_difference double")
    parts = R.station_series_parts(bias)
    assert {(r.station, r.first_year, r.until, r.step, r.adjustment) for r in parts.collect()} == {
        (1, 1970, 1991, None, -1.5), (1, 1991, None, -1.5, 0.0), (2, 2000, None, None, 0.0)}
    at = dt.datetime(2020, 1, 1)
    temps = spark.createDataFrame(
        [(s, dt.date(y, 7, 1), "12:00:00", 10.0, at) for s, y in ((1, 1950), (1, 1990), (1, 1991), (2, 1950), (3, 1950))],
        "station long, reading_date date, reading_time string, air_temperature double, received_at timestamp")
    found = R.homogenised_monthly_temperature(temps, parts).collect()
    assert {(r.station, r.year, r.temperature) for r in found} == {
        (1, 1950, 8.5), (1, 1990, 8.5), (1, 1991, 10.0), (2, 1950, 10.0), (3, 1950, 10.0)}


def test_nothing_is_adjusted_after_the_last_break(spark, sf_small):
    temps = spark.read.parquet(f"{sf_small}/temperature_readings.parquet")
    means = C.monthly_mean_temperature(temps, None).toPandas().set_index(["station", "year", "month"]).avgMonthlyTemperature
    found = R.homogenised_monthly_temperature_job(spark, sf_small).toPandas().set_index(["station", "year", "month"])
    assert len(found) == len(means)
    assert np.allclose(found.temperature - found.adjustment, means.loc[found.index])
    bias = N.station_neighbour_bias_job(spark, sf_small).toPandas().sort_values("year")
    series = {s: own for s, own in bias.groupby("station")}
    for station, own in found.reset_index().groupby("station"):
        last = 0
        if station in series:
            cuts = plain_breaks(series[station].mean_difference.tolist())
            last = series[station].year.iloc[cuts[-1]] if cuts else 0
        assert (own.adjustment[own.year >= last] == 0).all()
