"""Spatial partitioning for neighbour and range searches.

A ``BoxTree`` is a k-d tree whose leaves hold a bounded number of points. It is grown
in rounds: leaves that hold too many points are split further, by medians of a
bounded sample of their own points, taken in a task per leaf. Every node knows the
bounding box and the totals of the points that really fell into it, so a search
decides whole boxes at once and looks at points only in leaves that remain open.

The tree goes to all tasks. It has about two nodes per leaf, of some 150 bytes each in six
dimensions; leaves are made larger where there would be more than ``MAX_LEAVES``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

MAX_LEAVES = 1 << 18
#: Most sampled points per split leaf, and the fewest that a new leaf is based on.
SAMPLE_ROWS = 20_000
MIN_SAMPLE = 24
#: Most (query, box) pairs looked at together.
MAX_PAIRS = 1 << 20


def _splits(points: np.ndarray, rows: int, leaf_rows: int) -> list[tuple[int, float, int, int, int]]:
    """Nodes ``(dimension, value, left, right, rows)`` of a tree over a sample of ``rows`` points;
    a leaf has -1 as children. Points up to the value go left. A node's rows are an estimate."""
    share = rows / len(points)
    nodes: list[tuple[int, float, int, int, int]] = [(0, 0.0, -1, -1, rows)]
    open_ = [(0, np.arange(len(points)))]
    while open_:
        node, inside = open_.pop()
        if rows * len(inside) <= 0.7 * leaf_rows * len(points) or len(inside) < 2 * MIN_SAMPLE and node:
            continue
        some = points[inside]
        d = int(np.argmax(some.max(axis=0) - some.min(axis=0)))
        values = some[:, d]
        value = np.partition(values, (len(values) - 1) // 2)[(len(values) - 1) // 2]
        if value == values.max():
            below = values[values < value]
            if not len(below):
                continue
            value = below.max()
        nodes[node] = d, float(value), len(nodes), len(nodes) + 1, nodes[node][4]
        for side in (inside[values <= value], inside[values > value]):
            open_.append((len(nodes), side))
            nodes.append((0, 0.0, -1, -1, math.ceil(share * len(side))))
    return nodes


def box_distances(lo: np.ndarray, hi: np.ndarray, other_lo: np.ndarray, other_hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances between the nearest and between the farthest points of one box and
    of others, which are columns. They are summed in the same order as those between points."""
    near, far = np.zeros(other_lo.shape[1]), np.zeros(other_lo.shape[1])
    for a, b, c, d in zip(lo, hi, other_lo, other_hi):
        gap = np.maximum(np.maximum(c - b, a - d), 0.0)
        near += gap * gap
        gap = np.maximum(d - a, b - c)
        far += gap * gap
    return near, far


class BoxTree:
    """Nodes as parallel arrays; the root is node 0, and a leaf is named by its node."""

    def __init__(self, dims: list[str]):
        self.dims = dims
        self.dim, self.left, self.right = np.zeros(1, np.int32), np.full(1, -1), np.full(1, -1)
        self.value = np.zeros(1)

    @classmethod
    def grow(cls, points: DataFrame, dims: list[str], leaf_rows: int, most: int = 0) -> tuple["BoxTree", DataFrame]:
        """A measured tree whose leaves hold at most ``leaf_rows`` of the points, and ``points`` with
        their ``leaf``. Leaves that turn out to hold more, but no more than ``most``, can stay as
        they are. Only equal points can make a leaf larger.

        The points are read a few times and never written, so pass stored ones. Only sampled points
        are placed until the tree seems fine enough; then all are, and counted."""
        tree, placed, n = cls(dims), points.withColumn("leaf", F.lit(0)), points.count()
        leaf_rows = max(leaf_rows, math.ceil(2 * n / MAX_LEAVES))
        tree.most = max(leaf_rows, most)
        sizes, limit, measured, split = {0: n}, leaf_rows, False, set()
        while True:
            large = {leaf: n for leaf, n in sizes.items() if n > limit and leaf not in split}
            if not large and measured:
                return tree, placed
            if not large:
                tree.measure(placed, dims, {"n": (F.count(F.lit(1)), np.add)})
                leaves = np.flatnonzero(tree.left < 0)
                sizes, limit, measured = dict(zip(leaves.tolist(), tree.total["n"][leaves].tolist())), tree.most, True
                continue
            split |= set(large)
            rows = [(leaf, n, min(1.0, SAMPLE_ROWS / n, 4 * MIN_SAMPLE / leaf_rows)) for leaf, n in large.items()]
            shares = F.broadcast(placed.sparkSession.createDataFrame(rows, "leaf int, n_rows long, share double"))
            drawn = points.select(*dims, F.rand(17).alias("draw")).filter(F.col("draw") < max(r[2] for r in rows))
            sample = drawn.withColumn("leaf", tree.leaf()).join(shares, "leaf").filter(F.col("draw") < F.col("share"))

            def divide(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
                nodes = _splits(rows[dims].to_numpy(np.float64), int(rows["n_rows"].iloc[0]), leaf_rows)
                return pd.DataFrame({"leaf": [key[0]], "nodes": [np.array(nodes, np.float64).ravel()]})

            found = sample.groupBy("leaf").applyInPandas(divide, "leaf int, nodes array<double>").collect()
            sizes, measured = {}, False
            for row in sorted(found):
                sizes |= tree._attach(row["leaf"], np.array(row["nodes"]).reshape(-1, 5))
            placed = points.withColumn("leaf", tree.leaf())

    def _attach(self, leaf: int, nodes: np.ndarray) -> dict[int, int]:
        """Put a subtree in the place of a leaf: its root there, the others at the end.
        Returns the estimated rows of its leaves."""
        at = np.append(leaf, len(self.dim) + np.arange(len(nodes) - 1))
        child = nodes[:, 2:4].astype(np.int64)
        child = np.where(child < 0, -1, child - 1 + len(self.dim))
        for name, new in (("dim", nodes[:, 0]), ("value", nodes[:, 1]), ("left", child[:, 0]), ("right", child[:, 1])):
            old = getattr(self, name)
            old[leaf] = new[0]
            setattr(self, name, np.concatenate([old, new[1:].astype(old.dtype)]))
        ends = child[:, 0] < 0
        return dict(zip(at[ends].tolist(), nodes[ends, 4].astype(int).tolist()))

    def assign(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row of ``x``."""
        node = np.zeros(len(x), np.int64)
        going = np.arange(len(x)) if self.left[0] >= 0 else np.arange(0)
        while len(going):
            at = node[going]
            right = x[going, self.dim[at]] > self.value[at]
            node[going] = np.where(right, self.right[at], self.left[at])
            going = going[self.left[node[going]] >= 0]
        return node.astype(np.int32)

    def leaf(self) -> Column:
        """The leaf of a row with the tree's dimensions, as a column."""
        tree = self

        @pandas_udf("int")
        def leaf_of(coords: pd.DataFrame) -> pd.Series:
            return pd.Series(tree.assign(coords.to_numpy(np.float64)))

        return leaf_of(F.struct(*[F.col(c) for c in self.dims]))

    def measure(self, placed: DataFrame, dims: list[str], totals: dict[str, tuple[Column, np.ufunc]]) -> None:
        """Give every node the box of its points, and ``totals``: per name an aggregate over
        a leaf's points and the NumPy function that joins those of two nodes."""
        found = placed.groupBy("leaf").agg(
            *[F.min(c).alias(f"lo{i}") for i, c in enumerate(dims)],
            *[F.max(c).alias(f"hi{i}") for i, c in enumerate(dims)],
            *[c.alias(name) for name, (c, _) in totals.items()]).toPandas()
        n, d, at = len(self.dim), len(dims), found["leaf"].to_numpy()
        self.lo, self.hi = np.full((n, d), np.inf), np.full((n, d), -np.inf)
        for i in range(d):
            self.lo[at, i], self.hi[at, i] = found[f"lo{i}"], found[f"hi{i}"]
        self.parent = np.full(n, -1)
        inner = np.flatnonzero(self.left >= 0)
        self.parent[self.left[inner]] = self.parent[self.right[inner]] = inner
        levels = self._levels()
        self.total = {}
        for name, (_, join) in totals.items():
            empty = {np.add: 0, np.minimum: np.iinfo(np.int64).max, np.maximum: np.iinfo(np.int64).min}[join]
            self.total[name] = np.full(n, empty)
            self.total[name][at] = found[name].to_numpy(np.int64)
        for level in reversed(levels):
            left, right = self.left[level], self.right[level]
            self.lo[level] = np.minimum(self.lo[left], self.lo[right])
            self.hi[level] = np.maximum(self.hi[left], self.hi[right])
            for name, (_, join) in totals.items():
                self.total[name][level] = join(self.total[name][left], self.total[name][right])

    def _levels(self) -> list[np.ndarray]:
        """The inner nodes of each level, from the root down."""
        levels, level = [], np.zeros(1, np.int64)
        while len(level):
            level = level[self.left[level] >= 0]
            levels.append(level)
            level = np.concatenate([self.left[level], self.right[level]])
        return levels

    def blocks(self, rows: int) -> np.ndarray:
        """For every node the top of its block: the largest subtree around it with at most
        ``rows`` of the points that ``measure`` counted as ``n``, or else the node itself."""
        top, n = np.arange(len(self.dim)), self.total["n"]
        for level in self._levels():
            for child in (self.left[level], self.right[level]):
                top[child] = np.where(n[top[level]] <= rows, top[level], child)
        return top

    def between(self, lo: np.ndarray, hi: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``box_distances`` from one box to those of the given nodes."""
        return box_distances(lo, hi, self.lo[node].T, self.hi[node].T)

    def nearest_d2(self, x: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Squared distance from each row of ``x`` to the nearest point of its node's box."""
        out = np.zeros(len(x))
        for j in range(x.shape[1]):
            gap = np.maximum(np.maximum(self.lo[node, j] - x[:, j], x[:, j] - self.hi[node, j]), 0.0)
            out += gap * gap
        return out

    def farthest_d2(self, x: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Squared distance from each row of ``x`` to the farthest corner of its node's box."""
        out = np.zeros(len(x))
        for j in range(x.shape[1]):
            far = np.maximum(np.abs(x[:, j] - self.lo[node, j]), np.abs(self.hi[node, j] - x[:, j]))
            out += far * far
        return out

    def reach(self, x: np.ndarray, r2: np.ndarray, whole: bool = False, skip=None, top: int = 0
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What lies within squared distance ``r2`` of each row of ``x``.

        Returns ``(row, leaf)`` pairs of leaves whose box comes that close, and ``(row, node)``
        of boxes wholly within it. Without ``whole`` these are not told apart: all are leaves.
        ``skip(rows, nodes)`` may tell pairs that are of no interest. Only what lies below
        the node ``top`` is looked at.
        Rounding can't mislead: distances to boxes are summed in the same order as
        those between points.
        """
        leaves, boxes = [], []
        waiting = [(np.arange(len(x)), np.full(len(x), top))]
        while waiting:
            row, node = waiting.pop()
            if len(row) > MAX_PAIRS:
                half = len(row) // 2
                waiting += [(row[half:], node[half:]), (row[:half], node[:half])]
                continue
            near = self.nearest_d2(x[row], node) <= r2[row]
            if skip is not None:
                near &= ~skip(row, node)
            row, node = row[near], node[near]
            if whole:
                inside = self.farthest_d2(x[row], node) <= r2[row]
                boxes.append((row[inside], node[inside]))
                row, node = row[~inside], node[~inside]
            leaf = self.left[node] < 0
            leaves.append((row[leaf], node[leaf]))
            row, node = row[~leaf], node[~leaf]
            if len(row):
                waiting.append((np.concatenate([row, row]), np.concatenate([self.left[node], self.right[node]])))
        none = np.empty(0, np.int64)
        join = lambda parts, i: np.concatenate([p[i] for p in parts]) if parts else none
        return join(leaves, 0), join(leaves, 1), join(boxes, 0), join(boxes, 1)


def in_chunks(spark, queries: DataFrame, data: DataFrame, max_queries: int, key: str = "id", by: str = "leaf"
              ) -> tuple[DataFrame, DataFrame]:
    """``queries`` and ``data``, both with a ``leaf`` (or another column ``by``), with a ``chunk``
    to group by. A leaf that many queries come to is copied for every ``max_queries`` of them;
    there is one count per leaf, which is broadcast."""
    counts = queries.groupBy(by).count().collect()
    chunks = F.broadcast(spark.createDataFrame(
        [(r[by], math.ceil(r["count"] / max_queries)) for r in counts], f"{by} int, n_chunks int"))
    return (queries.join(chunks, by).withColumn("chunk", F.pmod(F.xxhash64(key), "n_chunks").cast("int")).drop("n_chunks"),
            data.join(chunks, by).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1))).drop("n_chunks"))
