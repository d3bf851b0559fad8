"""Small dense vectors stored as ``array<double>`` columns.

Arithmetic is unrolled over a known dimension into plain column expressions,
so it stays inside Spark's generated code instead of interpreted lambdas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_complete(features: str | Column, dim: int) -> Column:
    """True when the array holds exactly ``dim`` values, none of them null."""
    f = _c(features)
    return (f.isNotNull() & (F.size(f) == F.lit(dim))
            & ~F.exists(f, lambda x: x.isNull()))


def components(features: str | Column, dim: int, prefix: str = "x") -> list[Column]:
    f = _c(features)
    return [f.getItem(i).alias(f"{prefix}{i}") for i in range(dim)]


def with_components(df: DataFrame, features: str, dim: int, prefix: str = "x") -> DataFrame:
    """Adds the coordinates as columns ``x0 .. x{dim-1}``."""
    return df.select("*", *components(features, dim, prefix))


def coords(dim: int, prefix: str = "x") -> list[Column]:
    return [F.col(f"{prefix}{i}") for i in range(dim)]


def dot(xs: Sequence[Column], w: Sequence[float]) -> Column:
    """w . x with constant weights, summed left to right."""
    out = None
    for x, wi in zip(xs, w):
        term = x * F.lit(float(wi))
        out = term if out is None else out + term
    return out


def squared_distance(xs: Sequence[Column], centre: Sequence[float]) -> Column:
    """Sum of squared coordinate differences to a constant point, left to right."""
    out = None
    for x, c in zip(xs, centre):
        d = x - F.lit(float(c))
        out = d * d if out is None else out + d * d
    return out


def euclidean(xs: Sequence[Column], point: Sequence[float], squared: bool = False) -> Column:
    """Euclidean distance (or its square) from coordinate columns to a constant point."""
    d2 = squared_distance(xs, point)
    return d2 if squared else F.sqrt(d2)


def array_distance(a: str | Column, b: str | Column, dim: int, squared: bool = False) -> Column:
    """Euclidean distance between two ``array<double>`` columns of length ``dim``."""
    ca, cb = _c(a), _c(b)
    out = None
    for i in range(dim):
        d = ca.getItem(i) - cb.getItem(i)
        out = d * d if out is None else out + d * d
    return out if squared else F.sqrt(out)


def stable_sigmoid(z: str | Column) -> Column:
    """1 / (1 + e^-z) without overflow for large |z|."""
    c = _c(z)
    return F.when(c >= 0, F.lit(1.0) / (F.lit(1.0) + F.exp(-c))).otherwise(
        F.exp(c) / (F.lit(1.0) + F.exp(c)))


def to_array(xs: Sequence[Column]) -> Column:
    return F.array(*xs)
