"""Filters, semi-joins and arg-extreme joins."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_years(df: DataFrame, years: tuple[int, int] | None, date_col: str = "reading_date") -> DataFrame:
    """Rows whose date lies in the inclusive year range (``None`` keeps all).

    The bound is a range on the raw date column, so Parquet row groups outside
    it are skipped at the scan.
    """
    if years is None:
        return df
    first, last = years
    return df.where(F.col(date_col).between(F.lit(_dt.date(first, 1, 1)), F.lit(_dt.date(last, 12, 31))))


def above(df: DataFrame, col: str, threshold: float = 10.0, inclusive: bool = True) -> DataFrame:
    """Rows whose ``col`` is ``>= threshold`` (inclusive) or ``> threshold``."""
    c = F.col(col)
    limit = F.lit(float(threshold))
    return df.where(c >= limit if inclusive else c > limit)


def within(col: str | Column, low: float, high: float) -> Column:
    """Inclusive band test on a (usually aggregated) column."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(F.lit(float(low)), F.lit(float(high)))


def restrict_to(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (a semi-join: a key listed
    twice still keeps each row once)."""
    cols = [on] if isinstance(on, str) else list(on)
    return df.join(keys.select(*cols).distinct(), cols, "left_semi")


def rows_at_extreme(df: DataFrame, group: list[str], value: str, kind: str = "max",
                    small_groups: bool = False) -> DataFrame:
    """Every row whose ``value`` equals its group's max (or min), ties and repeats kept.

    The extremes are computed by a grouped aggregate (one row per group, with
    map-side partial aggregation, so a hot group costs nothing extra) and
    joined back on (group, value).  ``small_groups=True`` declares that the
    number of groups is bounded (for example one row per year of a fixed
    range) so the extremes are broadcast; otherwise adaptive execution decides.
    """
    agg = F.max(value) if kind == "max" else F.min(value)
    renamed = [f"_g{i}" for i in range(len(group))]
    extremes = (df.groupBy(*group).agg(agg.alias("_extreme"))
                .select(*[F.col(g).alias(r) for g, r in zip(group, renamed)], "_extreme"))
    if small_groups:
        extremes = F.broadcast(extremes)
    cond = [F.col(g) == F.col(r) for g, r in zip(group, renamed)]
    cond.append(F.col(value) == F.col("_extreme"))
    joined = df.join(extremes, cond, "left_semi")
    return joined
