"""A spatial index of points: cells that Spark can join on.

A balanced tree of splits, fitted on a bounded sample, deals all points to cells of a few
hundred rows.  The box, the rows and the labels of every cell are then counted over all
points, so what the tree says about distances and counts is exact however the sample fell.
The tree has at most MAX_CELLS cells, which bounds what the driver and the tasks hold; a
larger table has more rows per cell.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The functions below run inside tasks; shipped by value, they need no copy of this package there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_ROWS = 256
MAX_CELLS = 1 << 14
SAMPLE_PER_CELL = 16

# Box distances are compared with this margin, as they are rounded in another order than point distances.
_MARGIN = 1e-9


def _matrix(features: pa.Array) -> np.ndarray:
    if not len(features):
        return np.zeros((0, 1))
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def _lists(owner: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """One list of ``values`` per owner 0 to n - 1."""
    order = np.argsort(owner, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values[order].astype(np.int32)))


@dataclass
class PointCells:
    """Nodes in order of depth; ``child`` is the left child (the right one follows), 0 at a cell."""

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None
    rows: np.ndarray | None = None
    ones: np.ndarray | None = None

    @staticmethod
    def split(sample: np.ndarray, n_cells: int) -> PointCells:
        """Halve the widest side of each box until there are ``n_cells`` or nothing is left to halve."""
        axis, cut, child, members = [0], [0.0], [0], [sample]
        node, cells = 0, 1
        while node < len(members) and cells < n_cells:
            x = members[node]
            if len(x) > 1:
                side = int(np.argmax(x.max(axis=0) - x.min(axis=0)))
                middle = np.median(x[:, side])
                left = x[:, side] <= middle
                if left.all():
                    left = x[:, side] < middle
                    middle = x[left, side].max() if left.any() else middle
                if left.any():
                    axis[node], cut[node], child[node] = side, middle, len(members)
                    members += [x[left], x[~left]]
                    axis, cut, child = axis + [0, 0], cut + [0.0, 0.0], child + [0, 0]
                    cells += 1
            members[node] = None
            node += 1
        return PointCells(np.array(axis), np.array(cut), np.array(child))

    @staticmethod
    def fit(points: DataFrame, dim: int) -> PointCells:
        """Index ``points``, whose ``features`` hold ``dim`` values each and whose ``label`` is 0 or 1."""
        n = points.count()
        n_cells = min(max(n // CELL_ROWS, 1), MAX_CELLS)
        share = min(1.0, n_cells * SAMPLE_PER_CELL / max(n, 1))
        drawn = F.pmod(F.xxhash64("point_id", F.lit("cells")), F.lit(1 << 30)) < int(share * (1 << 30))
        sample = points.where(drawn).select("features").toArrow()["features"].combine_chunks()
        cells = PointCells.split(_matrix(sample).reshape(len(sample), dim), n_cells)
        sides = [(F.min(F.col("features")[i]), F.max(F.col("features")[i])) for i in range(dim)]
        found = points.groupBy(cells.cell_of(F.col("features")).alias("cell")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(F.col("label").cast("long")).alias("ones"),
            F.array(*(a for a, _ in sides)).alias("low"), F.array(*(b for _, b in sides)).alias("high")).toArrow()
        at, nodes = found["cell"].to_numpy(), len(cells.child)
        cells.low, cells.high = np.full((nodes, dim), np.inf), np.full((nodes, dim), -np.inf)
        cells.rows, cells.ones = np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
        if len(at):
            cells.low[at], cells.high[at] = (_matrix(found[c].combine_chunks()) for c in ("low", "high"))
            cells.rows[at], cells.ones[at] = found["rows"].to_numpy(), found["ones"].to_numpy()
        for node in np.flatnonzero(cells.child)[::-1]:
            both = slice(cells.child[node], cells.child[node] + 2)
            cells.low[node], cells.high[node] = cells.low[both].min(axis=0), cells.high[both].max(axis=0)
            cells.rows[node], cells.ones[node] = cells.rows[both].sum(), cells.ones[both].sum()
        return cells

    def _descend(self, x: np.ndarray, least_rows: int = 0) -> np.ndarray:
        """The lowest node around each row of ``x`` that has at least ``least_rows`` rows."""
        node, row = np.zeros(len(x), np.int64), np.arange(len(x))
        while len(row):
            at = node[row]
            row, at = row[self.child[at] > 0], at[self.child[at] > 0]
            below = self.child[at] + (x[row, self.axis[at]] > self.cut[at])
            if least_rows:
                enough = self.rows[below] >= least_rows
                row, below = row[enough], below[enough]
            node[row] = below
        return node

    def _gaps(self, x: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest distance from each row of ``x`` to the points of a node."""
        low, high = self.low[node] - x, x - self.high[node]
        return (np.sqrt((np.maximum(np.maximum(low, high), 0) ** 2).sum(axis=1)),
                np.sqrt((np.maximum(-low, -high) ** 2).sum(axis=1)))

    def _search(self, x: np.ndarray, reach: np.ndarray, whole: bool) -> tuple[np.ndarray, ...]:
        """Cells within ``reach`` of each row: (row, cell) pairs, then the rows and ones of the nodes
        that lie wholly within it, which the pairs then leave out."""
        n, ones = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
        row, node, pairs = np.arange(len(x)), np.zeros(len(x), np.int64), []
        while len(row):
            near, far = self._gaps(x[row], node)
            keep = (near <= reach[row] * (1 + _MARGIN)) & (self.rows[node] > 0)
            if whole:
                inside = keep & (far < reach[row] * (1 - _MARGIN))
                np.add.at(n, row[inside], self.rows[node[inside]])
                np.add.at(ones, row[inside], self.ones[node[inside]])
                keep &= ~inside
            row, node = row[keep], node[keep]
            cell = self.child[node] == 0
            pairs.append((row[cell], node[cell]))
            row, node = row[~cell], self.child[node[~cell]]
            row, node = np.concatenate([row, row]), np.concatenate([node, node + 1])
        row, node = (np.concatenate(c) for c in zip(*pairs)) if pairs else (row, node)
        return row, node, n, ones

    def cell_of(self, features: Column) -> Column:
        """The cell that a point belongs to."""
        @F.arrow_udf("int")
        def cell(points: pa.Array) -> pa.Array:
            return pa.array(self._descend(_matrix(points)).astype(np.int32))

        return cell(features)

    def cells_around(self, features: Column, least_rows: int) -> Column:
        """Cells near a probe that hold at least ``least_rows`` rows together."""
        @F.arrow_udf("array<int>")
        def cells(probes: pa.Array) -> pa.Array:
            owner, node, found = np.arange(len(probes)), self._descend(_matrix(probes), least_rows), []
            while len(owner):
                cell = self.child[node] == 0
                found.append((owner[cell], node[cell]))
                owner, node = np.repeat(owner[~cell], 2), np.repeat(self.child[node[~cell]], 2)
                node[1::2] += 1
            owner, node = (np.concatenate(c) for c in zip(*found)) if found else (owner, owner)
            return _lists(owner, node, len(probes))

        return cells(features)

    def cells_within(self, features: Column, reach: Column) -> Column:
        """Cells that may hold points within ``reach`` of a probe."""
        @F.arrow_udf("array<int>")
        def cells(probes: pa.Array, reaches: pa.Array) -> pa.Array:
            row, node, _, _ = self._search(_matrix(probes), reaches.to_numpy(zero_copy_only=False), False)
            return _lists(row, node, len(probes))

        return cells(features, reach)

    def window(self, features: Column, radius: float) -> Column:
        """Struct of the rows ``n`` and ``ones`` of the cells wholly within ``radius``, and the other ``cells`` in reach."""
        @F.arrow_udf("n long, ones long, cells array<int>")
        def cells(probes: pa.Array) -> pa.Array:
            row, node, n, ones = self._search(_matrix(probes), np.full(len(probes), radius), True)
            return pa.StructArray.from_arrays(
                [pa.array(n), pa.array(ones), _lists(row, node, len(probes))], ["n", "ones", "cells"])

        return cells(features)
