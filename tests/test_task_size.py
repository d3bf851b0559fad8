"""What one task holds does not grow with the tables."""

from __future__ import annotations

import re

import pytest

from climalytics.operators import readings
from climalytics.plans import climate, heat_waves, network, revisions, screening, series, stations
from climalytics.sources.tables import read_table

JOBS = [
    climate.daily_midrange_job,
    climate.monthly_temperature_anomaly_job,
    series.station_temperature_trend_job,
    network.gridded_monthly_temperature_job,
    climate.monthly_mean_temperature_job,
    series.station_climate_indices_job,
    climate.monthly_mean_temperature_from_1950_job,
    climate.monthly_climate_summary_job,
    climate.monthly_reading_counts_job,
    stations.reading_quality_report_job,
    stations.readings_with_coordinates_job,
    climate.monthly_warm_readings_strict_job,
    climate.station_peak_values_job,
    climate.stations_in_bands_job,
    climate.monthly_warm_stations_strict_job,
    climate.monthly_warm_readings_job,
]


def check_partitions(spark, data_dir, result):
    least = read_table(spark, data_dir, "precipitation_readings").count() // 100
    plan = result._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\(station#\w+, reading_date#\w+, (\d+)\), REPARTITION", plan)
    assert dealt and least > 8 and min(map(int, dealt)) >= least // 2


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_partitions_follow_the_number_of_readings(spark, sf_tiny, monkeypatch, job):
    monkeypatch.setattr(readings, "TASK_ROWS", 100)
    check_partitions(spark, sf_tiny, job(spark, sf_tiny))


STEPS = [
    screening.screened_readings,
    heat_waves.hot_spells,
]


@pytest.mark.parametrize("step", STEPS, ids=[s.__name__ for s in STEPS])
def test_partitions_of_stored_steps_follow_the_number_of_readings(spark, sf_tiny, monkeypatch, step):
    monkeypatch.setattr(readings, "TASK_ROWS", 100)
    check_partitions(spark, sf_tiny, step(read_table(spark, sf_tiny, "temperature_readings")))


def test_tasks_that_compare_successive_readings_follow_their_number(spark, sf_tiny, monkeypatch):
    monkeypatch.setattr(readings, "TASK_ROWS", 100)
    temps = read_table(spark, sf_tiny, "temperature_readings")
    dealt = re.findall(r"hashpartitioning\(station#\w+, year#\w+, (\d+)\), REPARTITION", plan_of(screening.screened_readings(temps)))
    assert dealt and int(dealt[0]) >= temps.count() // 100


NEIGHBOUR_JOBS = [
    network.complete_daily_temperature_job,
    revisions.homogenised_monthly_temperature_job,
    revisions.station_breaks_job,
]


@pytest.mark.parametrize("job", NEIGHBOUR_JOBS, ids=[j.__name__ for j in NEIGHBOUR_JOBS])
def test_days_are_not_copied_to_every_neighbour(spark, sf_tiny, monkeypatch, job):
    monkeypatch.delattr(network, "neighbour_pairs")
    assert job(spark, sf_tiny).schema


def plan_of(result):
    return result._jdf.queryExecution().executedPlan().toString()


def test_missing_days_arise_in_the_tasks_that_estimate_them(spark, sf_tiny):
    assert "explode(sequence(first" not in plan_of(network.complete_daily_temperature_job(spark, sf_tiny))


def test_days_are_not_dealt_again_to_meet_their_stations_place(spark, sf_tiny):
    plan = plan_of(network.station_neighbour_bias_job(spark, sf_tiny))
    assert "FlatMapGroupsInArrow" in plan and not re.search(r"hashpartitioning\(station#\w+, year#\w+, \d+\), REPARTITION", plan)


def test_adjusted_means_do_not_select_current_readings_again(spark, sf_tiny):
    assert "received_at" not in plan_of(revisions.homogenised_monthly_temperature_job(spark, sf_tiny))


def test_readings_are_done_with_before_neighbours_meet(spark, sf_tiny, monkeypatch):
    plans, store = [], revisions.stored
    monkeypatch.setattr(revisions, "stored", lambda df, name: plans.append(plan_of(df)) or store(df, name))
    revisions.station_breaks_job(spark, sf_tiny)
    assert ["received_at" in p for p in plans] == [True, False]
