"""Shared fixtures: one local Spark session, the test-data folders, a DuckDB
connection with every table registered as a view, and frame comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from climalytics.session import build_session

TABLES = [
    "weather_stations", "temperature_readings", "precipitation_readings", "region_stations",
    "forecast_targets", "feature_points", "query_points", "categorical_observations",
    "category_probes", "reading_lines",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="climalytics-test-")
    session = build_session(master="local[4]", app_name="climalytics-tests", shuffle_partitions=8,
                            conf={"spark.driver.memory": "4g",
                                  "spark.sql.execution.arrow.pyspark.enabled": "true",
                                  "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                  "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="climalytics-run-")


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        out[c] = s.astype(object).map(_plain)
    return out


def _plain(v):
    if v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        text = v.isoformat()
        return text[:-9] if text.endswith("T00:00:00") else text
    if v is pd.NaT:
        return None
    return v


def _close(a, b, tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    a_null = a is None or (isinstance(a, float) and math.isnan(a))
    b_null = b is None or (isinstance(b, float) and math.isnan(b))
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def _sortable(df: pd.DataFrame) -> pd.DataFrame:
    """Sort keys: floats rounded (so values equal within tolerance sort alike), the rest as text."""
    keys = pd.DataFrame(index=df.index)
    for c in df.columns:
        col = df[c]
        if pd.api.types.is_float_dtype(col):
            keys[c] = col.round(6).fillna(float("inf"))
        elif pd.api.types.is_integer_dtype(col) or pd.api.types.is_bool_dtype(col):
            keys[c] = col
        else:
            keys[c] = col.map(lambda v: "\uffff" if v is None else repr(v))
    return keys


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """Both frames hold the same multiset of rows (floats within ``tol``)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    cols = list(expected.columns)
    frames = []
    for df in (actual, expected):
        df = _normalise(df[cols].reset_index(drop=True))
        for c in cols:
            values = [v for v in df[c].tolist() if v is not None]
            if values and all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in values):
                df[c] = df[c].astype(float)
        order = _sortable(df).sort_values(cols, kind="mergesort").index
        frames.append(df.loc[order].reset_index(drop=True))
    a, e = frames
    for c in cols:
        if a[c].dtype == float and e[c].dtype == float:
            x, y = a[c].to_numpy(), e[c].to_numpy()
            ok = np.isclose(x, y, rtol=tol, atol=tol) | (np.isnan(x) & np.isnan(y))
            if not ok.all():
                i = int(np.argmin(ok))
                raise AssertionError(f"column {c}: {x[i]} != {y[i]}")
            continue
        for x, y in zip(a[c].tolist(), e[c].tolist()):
            if not _close(x, y, tol):
                raise AssertionError(f"column {c}: {x} != {y}")


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()
