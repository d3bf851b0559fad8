"""Station register, quality reports and the kernel forecast against SQL and hand cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from climalytics.plans import stations
from climalytics.plans import stations as S
from conftest import assert_same_rows


def test_coordinate_lookup_modes(spark):
    stations = spark.createDataFrame(
        [(1, "a", 2.0, 58.0, 15.0, None, None, 1.0), (2, "b", 2.0, None, None, None, None, 1.0)],
        S.read_table.__globals__["SCHEMAS"]["weather_stations"])
    rows = spark.createDataFrame([(1, 5.0), (2, 6.0), (3, 7.0)], "station long, v double")
    assert S.with_coordinates(rows, stations, "drop").count() == 1
    assert S.with_coordinates(rows, stations, "keep").count() == 3
    with pytest.raises(Exception):
        S.with_coordinates(rows, stations, "error").collect()
    assert S.with_coordinates(rows.where("station = 1"), stations, "error").count() == 1


def test_vector_aggregates_match_numpy(spark):
    import numpy as np

    from climalytics.operators.aggregates import vector_mean, weighted_covariance

    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 3))
    w = rng.uniform(0.1, 1.0, size=40)
    df = spark.createDataFrame([(int(i % 2), [float(v) for v in x[i]], float(w[i])) for i in range(40)],
                               "g int, f array<double>, w double")
    means = {r.g: r.mean for r in vector_mean(df, ["g"], "f", 3, "w").collect()}
    covs = {r.g: np.array(r.covariance) for r in weighted_covariance(df, ["g"], "f", 3, "w").collect()}
    for g in (0, 1):
        xs, ws = x[np.arange(40) % 2 == g], w[np.arange(40) % 2 == g]
        m = (ws[:, None] * xs).sum(axis=0) / ws.sum()
        np.testing.assert_allclose(means[g], m)
        np.testing.assert_allclose(covs[g], ((ws[:, None] * (xs - m)).T @ (xs - m)) / ws.sum())
    whole = weighted_covariance(df, [], "f", 3).first().covariance
    np.testing.assert_allclose(np.array(whole), np.cov(x.T, bias=True))
