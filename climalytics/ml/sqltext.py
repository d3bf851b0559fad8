"""SQL text for model expressions.

Model steps change only their constants from one iteration to the next.
Writing a step as one SQL statement over a temporary view builds its plan in
a single call instead of hundreds of column-object calls, which keeps the
per-step cost of the fitting loops low.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame


def num(v: float) -> str:
    """A double literal that round-trips exactly."""
    return f"({float(v)!r}D)"


def dot(names: Sequence[str], w: Sequence[float]) -> str:
    return " + ".join(f"{n} * {num(x)}" for n, x in zip(names, w))


def squared_distance(names: Sequence[str], centre: Sequence[float]) -> str:
    return " + ".join(f"({n} - {num(c)}) * ({n} - {num(c)})" for n, c in zip(names, centre))


def coords(dim: int, prefix: str = "x") -> list[str]:
    return [f"{prefix}{i}" for i in range(dim)]


class TempView:
    """A uniquely named temporary view of a frame, dropped on exit."""

    def __init__(self, df: DataFrame, prefix: str = "fit"):
        self.df = df
        self.name = f"_{prefix}_{uuid.uuid4().hex[:12]}"

    def __enter__(self) -> str:
        self.df.createOrReplaceTempView(self.name)
        return self.name

    def __exit__(self, *exc) -> None:
        self.df.sparkSession.catalog.dropTempView(self.name)
