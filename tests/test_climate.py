"""Climate queries against their DuckDB statements, on generated and odd data."""

from __future__ import annotations

import pytest

from climalytics.plans import climate as C
from conftest import assert_same_rows, duck_for

CASES = [
    (C.yearly_extremes_job, C.YEARLY_EXTREMES_SQL),
    (C.yearly_max_stations_job, C.YEARLY_MAX_STATIONS_SQL),
    (C.yearly_min_stations_job, C.YEARLY_MIN_STATIONS_SQL),
    (C.yearly_max_stations_distinct_job, C.YEARLY_MAX_STATIONS_DISTINCT_SQL),
    (C.monthly_warm_readings_job, C.MONTHLY_WARM_READINGS_SQL),
    (C.monthly_warm_readings_strict_job, C.MONTHLY_WARM_READINGS_STRICT_SQL),
    (C.monthly_warm_stations_job, C.MONTHLY_WARM_STATIONS_SQL),
    (C.monthly_warm_stations_strict_job, C.MONTHLY_WARM_STATIONS_STRICT_SQL),
    (C.daily_midrange_job, C.DAILY_MIDRANGE_SQL),
    (C.monthly_mean_temperature_job, C.MONTHLY_MEAN_TEMPERATURE_SQL),
    (C.monthly_mean_temperature_from_1950_job, C.MONTHLY_MEAN_TEMPERATURE_FROM_1950_SQL),
    (C.monthly_reading_counts_job, C.MONTHLY_READING_COUNTS_SQL),
    (C.monthly_climate_summary_job, C.MONTHLY_CLIMATE_SUMMARY_SQL),
    (C.monthly_temperature_anomaly_job, C.MONTHLY_TEMPERATURE_ANOMALY_SQL),
    (C.regional_monthly_temperature_job, C.REGIONAL_MONTHLY_TEMPERATURE_SQL),
    (C.daily_precipitation_totals_job, C.DAILY_PRECIPITATION_TOTALS_SQL),
    (C.monthly_precipitation_totals_job, C.MONTHLY_PRECIPITATION_TOTALS_SQL),
    (C.station_peak_values_job, C.STATION_PEAK_VALUES_SQL),
    (C.stations_in_bands_job, C.STATIONS_IN_BANDS_SQL),
    (C.regional_monthly_precipitation_job, C.REGIONAL_MONTHLY_PRECIPITATION_SQL),
    (C.regional_monthly_precipitation_joined_job, C.REGIONAL_MONTHLY_PRECIPITATION_JOINED_SQL),
]


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, where, job, sql):
    data_dir = request.getfixturevalue(where)
    actual = job(spark, data_dir).toPandas()
    expected = duck_for(data_dir).execute(sql).df()
    assert_same_rows(actual, expected)


def test_sorted_outputs(spark, sf_small):
    rows = C.yearly_extremes_job(spark, sf_small).collect()
    keys = [(r.max_temperature, r.min_temperature) for r in rows]
    assert keys == sorted(keys, reverse=True)
    rows = C.monthly_warm_readings_job(spark, sf_small).collect()
    keys = [(r.month, r.year) for r in rows]
    assert keys == sorted(keys, reverse=True)


def test_approx_stations_within_five_percent(spark, sf_small):
    approx = {(r.year, r.month): r.approx_stations
              for r in C.approx_monthly_warm_stations_job(spark, sf_small).collect()}
    exact = {(r.year, r.month): r.value
             for r in C.monthly_warm_stations_job(spark, sf_small).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_current_values_are_selected_without_sorting(spark, sf_small):
    plan = C.monthly_warm_readings_job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
