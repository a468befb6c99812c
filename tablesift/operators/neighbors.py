"""Exact k-nearest-neighbour joins and k-distance scores.

Points are DataFrames ``(id BIGINT, x0 .. x{d-1} DOUBLE)``; ``to_points``
builds them from named columns or an array column. Distance is unscaled
Euclidean. Squared differences are summed left to right in double precision,
so ties are decided the same way by every engine that sums in that order.
Neighbours are ordered by distance, then by smaller id; a row has exactly k
neighbours even when the k-th distance is tied.

The join (``knn_join``) is exact and never forms all pairs:

1. Partition the searched side by the leaves of a k-d tree, split until each holds a bounded
   number of rows, with the bounding box of every node. Of a repeated vector only the k+1
   smallest ids can be anyone's neighbour, so a pile of equal points costs at most k+1 rows.
2. Subtrees of bounded size are blocks. A task holds a block and its queries. It searches a
   query's own leaf, whose k-th distance bounds the true one, then the leaves within that
   bound. Only matches that can still count are kept.
3. Most queries have no other block within their k-th distance and are finished. The others
   go there with that distance, and bring back only what is closer.
4. The finds of these are merged per query.

A query's neighbours stay together in one row; ``as_edges`` gives one row per neighbour. Where
many queries come to a block they are hashed into chunks of bounded size, and the block's points
are replicated once per chunk.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesift.operators.spatial import BoxTree, in_chunks
from tablesift.session import stored as materialize

#: Coordinates in a block of points that one task searches.
BLOCK_VALUES = 400_000
#: Points in a block of a small table.
MIN_BLOCK = 1024
#: Queries that one task searches a block for, and how many it looks at together.
MAX_QUERIES = 200_000
BATCH = 8192


def coord_names(d: int) -> list[str]:
    return [f"x{i}" for i in range(d)]


def dims_of(points: DataFrame) -> list[str]:
    return [c for c in points.columns if c.startswith("x") and c[1:].isdigit()]


def to_points(df: DataFrame, id_col: str, features: list[str] | str) -> DataFrame:
    """``(id, x0..)`` from feature columns, or from one numeric array column."""
    if isinstance(features, str):
        d = df.select(F.max(F.size(features))).collect()[0][0] or 0
        cols = [F.col(features)[i].cast("double").alias(f"x{i}") for i in range(d)]
    else:
        cols = [F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)]
    return df.select(F.col(id_col).cast("long").alias("id"), *cols)


def squared_distance(left: list[Column], right: list[Column]) -> Column:
    """Sum of squared differences, added left to right."""
    total = None
    for a, b in zip(left, right):
        term = (a - b) * (a - b)
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def pairwise_distances(points: DataFrame, other: DataFrame | None = None,
                       include_self: bool = True) -> DataFrame:
    """``(id, neighbor_id, distance)`` for every ordered pair of points.

    The output has n*m rows by definition; use it only on small tables. The
    neighbour and range operators below never form all pairs.
    """
    other = points if other is None else other
    dims = dims_of(points)
    a = points.select(F.col("id"), *[F.col(c).alias(f"a_{c}") for c in dims])
    b = other.select(F.col("id").alias("neighbor_id"), *[F.col(c).alias(f"b_{c}") for c in dims])
    pairs = a.crossJoin(b)
    if not include_self:
        pairs = pairs.filter(F.col("id") != F.col("neighbor_id"))
    d2 = squared_distance([F.col(f"a_{c}") for c in dims], [F.col(f"b_{c}") for c in dims])
    return pairs.select("id", "neighbor_id", F.sqrt(d2).alias("distance"))


# ---------------------------------------------------------------------------
# NumPy kernels, run for one block of points in a task.


def _close_pairs(x: np.ndarray, y: np.ndarray, kk: int, r2: np.ndarray | None = None
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row of x, row of y, squared distance)``: the ``kk`` nearest rows of ``y`` for each
    row of ``x``, with all that tie with the last, and none beyond ``r2``.

    A matrix product gives distances that are a little off; pairs that may count within
    that error get their exact one.
    """
    found, step = [], max(1, 1_000_000 // len(y))
    for s in range(0, len(x), step):
        q = x[s:s + step]
        a, b = q - y[0], y - y[0]
        aa, bb = np.einsum("ij,ij->i", a, a), np.einsum("ij,ij->i", b, b)
        d2 = a @ (-2.0 * b.T)
        d2 += aa[:, None]
        d2 += bb
        slack = (aa + bb.max()) * (x.shape[1] + 8) * 1e-15
        most = np.full(len(q), np.inf) if r2 is None else r2[s:s + step] + slack
        # Of rows with few hits nothing needs to be ranked.
        many = np.flatnonzero(np.count_nonzero(d2 <= most[:, None], axis=1) > kk) if r2 is not None else np.arange(len(q))
        if len(y) > kk and len(many):
            last = np.partition(d2 if len(many) == len(q) else d2[many], kk - 1, axis=1)[:, kk - 1]
            most[many] = np.minimum(most[many], last + 2 * slack[many])
        row, other = np.nonzero(d2 <= most[:, None])
        exact = np.zeros(len(row))
        for j in range(x.shape[1]):
            gap = q[row, j] - y[other, j]
            exact += gap * gap
        found.append((row + s, other, exact))
    row, other, exact = (np.concatenate(part) for part in zip(*found))
    if r2 is not None:
        near = exact <= r2[row]
        row, other, exact = row[near], other[near], exact[near]
    return row, other, exact


def _runs(keys: np.ndarray):
    """``(key, positions)`` of each distinct key."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    for part in np.split(order, cuts) if len(keys) else ():
        yield keys[part[0]], part


def _ranked(row: np.ndarray, ids: np.ndarray, d2: np.ndarray, n: int, kk: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``kk`` first pairs of each of ``n`` rows by distance, then id, and how many each row has."""
    order = np.lexsort((ids, d2, row))
    counts = np.bincount(row, minlength=n)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    return order[place < kk], np.minimum(counts, kk)


class _Block:
    """The searched points of one block, by leaf."""

    def __init__(self, index: "KnnIndex", top: int, data: pa.Table, kk: int):
        self.tree, self.top, self.kk = index.tree, top, kk
        rows = data.select(["nid", "leaf", *index.ycols]).to_pandas().sort_values("nid")
        # Nobody has more than kk equal neighbours.
        rows = rows[rows.groupby(index.ycols, sort=False).cumcount().to_numpy() < kk]
        self.ids, self.y = rows["nid"].to_numpy(np.int64), rows[index.ycols].to_numpy(np.float64)
        self.leaves = dict(_runs(rows["leaf"].to_numpy(np.int64)))

    def search(self, x: np.ndarray, r2: np.ndarray | None, own: np.ndarray | None
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``(counts, ids, squared distances, radius)`` of the nearest points of each row of
        ``x`` within ``r2``. Without ``r2``, the rows' ``own`` leaves are searched first and give it.
        """
        tree, kk, parts = self.tree, self.kk, []
        if r2 is None:
            r2 = np.full(len(x), np.inf)
            for leaf, rows in _runs(own):
                inside = self.leaves[leaf]
                row, other, d2 = _close_pairs(x[rows], self.y[inside], kk)
                if len(inside) >= kk:
                    keep, _ = _ranked(row, other, d2, len(rows), kk)
                    row, other, d2 = row[keep], other[keep], d2[keep]
                    r2[rows] = d2[kk - 1::kk]
                parts.append((rows[row], inside[other], d2))
            # A leaf with too few points: the smallest box around it with enough bounds the radius.
            short = np.flatnonzero(np.isinf(r2))
            if len(short):
                node = own[short]
                while ((few := (tree.total["n"][node] < kk) & (tree.parent[node] >= 0))).any():
                    node[few] = tree.parent[node[few]]
                r2[short] = np.where(tree.total["n"][node] >= kk, tree.farthest_d2(x[short], node), np.inf)
        row, leaf, _, _ = tree.reach(x, r2 * (1.0 + 1e-12), top=self.top)
        if own is not None:
            away = leaf != own[row]
            row, leaf = row[away], leaf[away]
        for at, hits in _runs(leaf):
            if at in self.leaves:
                inside, rows = self.leaves[at], row[hits]
                r, other, d2 = _close_pairs(x[rows], self.y[inside], kk, r2[rows] * (1.0 + 1e-12))
                parts.append((rows[r], inside[other], d2))
        if not parts:
            return np.zeros(len(x), np.int64), np.zeros(0, np.int64), np.zeros(0), r2
        row, other, d2 = (np.concatenate(p) for p in zip(*parts))
        keep, counts = _ranked(row, self.ids[other], d2, len(x), kk)
        d2 = d2[keep]
        full = counts == kk
        r2 = np.where(full, np.minimum(r2, d2[np.cumsum(counts) - 1] if len(d2) else r2), r2)
        return counts, self.ids[other[keep]], d2, r2


def _lists(counts: np.ndarray, values: np.ndarray, missing: np.ndarray | None = None) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values), mask=None if missing is None else pa.array(missing))


class KnnIndex:
    """The searched side of a kNN join, partitioned once and reusable.

    Building it grows a ``BoxTree``. ``search`` can then be run for any number of query
    tables, and ``save`` keeps the index for later sessions. The points are read several
    times and not written again, so pass stored ones or such as follow from a table row by row.
    """

    def __init__(self, data: DataFrame, k_max: int, leaf_rows: int = 768):
        self.dims = dims_of(data)
        self.k_max = k_max
        self.tree, self.placed = BoxTree.grow(data.select("id", *self.dims), self.dims, leaf_rows, 2 * leaf_rows)
        sizes = self.tree.total["n"]
        self.size = int(sizes[0])
        # Only piles of equal points make a leaf larger, and k + 1 of them are enough.
        large = np.flatnonzero((self.tree.left < 0) & (sizes > self.tree.most))
        self.trimmed, points = len(large) > 0, self.placed
        if self.trimmed:
            large = F.broadcast(data.sparkSession.createDataFrame([(int(leaf),) for leaf in large], "leaf int"))
            by_vector = Window.partitionBy(*self.dims).orderBy("id")
            piles = (points.join(large, "leaf", "left_semi").withColumn("_rn", F.row_number().over(by_vector))
                     .filter(F.col("_rn") <= k_max + 1).drop("_rn"))
            points = materialize(points.join(large, "leaf", "left_anti").unionByName(piles))
        self._open(points.select(F.col("id").alias("nid"), *[F.col(c).alias(f"y{c[1:]}") for c in self.dims], "leaf"),
                   measured=not self.trimmed)

    def _open(self, data: DataFrame, measured: bool = False) -> None:
        self.data, self.spark = data, data.sparkSession
        self.ycols = [f"y{c[1:]}" for c in self.dims]
        if not measured:
            self.tree.measure(data, self.ycols, {"n": (F.count(F.lit(1)), np.add)})
        if not self.tree.total["n"][0]:
            raise ValueError("the searched table is empty")
        # Small tables are cut into more blocks, so that all cores have some, but not into blocks
        # that are small beside k: most queries would have neighbours elsewhere.
        share = max(MIN_BLOCK, 64 * self.k_max, self.tree.total["n"][0] // (2 * self.spark.sparkContext.defaultParallelism))
        self.block = self.tree.blocks(max(1, min(BLOCK_VALUES // len(self.dims), MAX_QUERIES, share)))
        # Blocks take long for their bytes: a fixed number of partitions keeps them apart.
        self.partitions = min(int(self.spark.conf.get("spark.sql.shuffle.partitions")),
                              2 * len(np.unique(self.block[self.tree.left < 0])))

    def save(self, path: str) -> None:
        """Write the index to the new folder ``path``: its points by leaf, and the tree."""
        (self.data.repartitionByRange("leaf").sortWithinPartitions("leaf").write.parquet(f"{path}/points"))
        t = self.tree
        nodes = [(i, int(t.dim[i]), float(t.value[i]), int(t.left[i]), int(t.right[i])) for i in range(len(t.dim))]
        (self.spark.createDataFrame(nodes, "node int, dim int, value double, left int, right int")
         .withColumn("k_max", F.lit(self.k_max)).write.parquet(f"{path}/tree"))

    @classmethod
    def load(cls, spark, path: str) -> "KnnIndex":
        """The index that ``save`` wrote to ``path``."""
        self, data = cls.__new__(cls), spark.read.parquet(f"{path}/points")
        nodes = spark.read.parquet(f"{path}/tree").toPandas().sort_values("node")
        self.k_max = int(nodes["k_max"].iloc[0])
        self.dims = [f"x{c[1:]}" for c in data.columns if c.startswith("y")]
        self.tree = BoxTree(self.dims)
        self.tree.dim = nodes["dim"].to_numpy(np.int32)
        self.tree.value = nodes["value"].to_numpy()
        self.tree.left, self.tree.right = (nodes[c].to_numpy(np.int64) for c in ("left", "right"))
        self._open(data)
        return self

    def search(self, queries: DataFrame, k: int, exclude_self: bool) -> DataFrame:
        """``(id, neighbor_id, rank, distance, d2)``: each query's k nearest points
        (``d2`` is the squared distance as summed).

        With ``exclude_self`` a query never matches the point with its own id
        (equal points with other ids are neighbours at distance 0).
        """
        return as_edges(self.search_lists(queries, k, exclude_self))

    def search_lists(self, queries: DataFrame | None, k: int, exclude_self: bool, error: float = 0.0,
                     last: bool = False, settle=None, settled: str = "") -> DataFrame:
        """What ``search`` finds with one row per query: ``(id, part, nids, d2s)``, neighbour
        ids and squared distances in order. Queries of one ``part`` are near each other.
        Without ``queries``, the points that the index was built from are searched for; they are then
        sent to their blocks once, not as queries and as points.

        With an ``error`` above 0, distances may exceed the true ones by that share.

        Lists take most of the space. With ``last``, only the last neighbour of each is sure to be
        there. ``settle`` can work on the lists of a block before they are stored: it gets and returns
        a table in which those with a null ``x`` are final, and adds the columns ``settled``. They
        are null for queries whose neighbours lie in several blocks."""
        if k > self.k_max:
            raise ValueError("k is larger than the index was built for")
        kk = k + 1 if exclude_self else k
        dims, tree, block, index = self.dims, self.tree, self.block, _Plain(self)
        tops = F.broadcast(self.spark.createDataFrame(
            pd.DataFrame({"leaf": np.flatnonzero(tree.left < 0), "block": block[tree.left < 0]}), "leaf int, block int"))
        data = self.data.join(tops, "leaf").select(*self.data.columns, F.col("block").alias("block"))
        # New column names keep the points apart from themselves as queries.
        asked = (self.placed.select(*[F.col(c).alias(c) for c in ("id", *dims, "leaf")]) if queries is None else
                 queries.select("id", *dims).withColumn("leaf", tree.leaf())).join(tops, "leaf")
        spread = lambda df: df.repartition(self.partitions, "block", "chunk")

        def answer(ids: np.ndarray, counts, nids, d2s) -> tuple:
            """Lists without the query itself, cut to k."""
            row = np.repeat(np.arange(len(ids)), counts)
            keep = nids != ids[row] if exclude_self else np.ones(len(row), bool)
            row, nids, d2s = row[keep], nids[keep], d2s[keep]
            counts = np.bincount(row, minlength=len(ids))
            keep = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) < k
            return np.minimum(counts, k), nids[keep], d2s[keep]

        def home_search(key: tuple, q: pa.Table, d: pa.Table) -> pa.Table:
            top, chunk = key[0].as_py(), key[1].as_py()
            if not q.num_rows:
                return settle(home_schema.empty_table()) if settle else home_schema.empty_table()
            inside, out = _Block(index, top, d, kk), []
            q = q.sort_by("leaf")
            for s in range(0, q.num_rows, BATCH):
                part = q.slice(s, BATCH)
                ids, own = part["id"].to_numpy(), part["leaf"].to_numpy().astype(np.int64)
                x = np.column_stack([part[c].to_numpy() for c in dims])
                counts, nids, d2s, r2 = inside.search(x, None, own)
                row, leaf, _, _ = tree.reach(x, r2 * ((1.0 + 1e-12) / (1.0 + error) ** 2), skip=lambda r, n: n == top)
                pairs = np.unique(row * len(block) + block[leaf])
                away = np.bincount(pairs // len(block), minlength=len(x))
                # Rows with the same id are answered together.
                again = pd.Series(ids).duplicated(keep=False).to_numpy()
                done = (away == 0) & ~again
                counts, nids, d2s = answer(ids, counts, nids, d2s)
                if last:
                    row, ends = np.repeat(np.arange(len(ids)), counts), np.cumsum(counts) - 1
                    keep = ~done[row] | (np.arange(len(row)) == ends[row])
                    counts, nids, d2s = np.where(done, np.minimum(counts, 1), counts), nids[keep], d2s[keep]
                out.append(pa.Table.from_arrays([
                    pa.array(ids), pa.array(np.full(len(x), top * 2**20 + chunk)), _lists(counts, nids), _lists(counts, d2s),
                    _lists(np.where(done, 0, len(dims) + 1), np.column_stack([x, r2])[~done].ravel(), done),
                    _lists(away, (pairs % len(block)).astype(np.int32), done)], schema=home_schema))
            return settle(pa.concat_tables(out)) if settle else pa.concat_tables(out)

        item = lambda kind: pa.list_(pa.field("element", kind))
        found_schema = pa.schema([("id", pa.int64()), ("part", pa.int64()), ("nids", item(pa.int64())), ("d2s", item(pa.float64()))])
        home_schema = pa.schema([*found_schema, ("x", item(pa.float64())), ("others", item(pa.int32()))])
        found = "id long, part long, nids array<long>, d2s array<double>"
        home_columns = f"{found}, x array<double>, others array<int>{settled and ', '}{settled}"
        if queries is None and not self.trimmed:
            def search_itself(key: tuple, points: pa.Table) -> pa.Table:
                return home_search(key, points, points.select(["id", "leaf", *dims]).rename_columns(["nid", "leaf", *index.ycols]))

            home = spread(asked.withColumn("chunk", F.lit(0))).groupBy("block", "chunk").applyInArrow(search_itself, home_columns)
        else:
            qa, da = map(spread, in_chunks(self.spark, asked, data, MAX_QUERIES, by="block"))
            home = qa.groupBy("block", "chunk").cogroup(da.groupBy("block", "chunk")).applyInArrow(home_search, home_columns)
        home = materialize(home)
        done, rest = home.filter("x IS NULL").drop("x", "others"), home.filter("x IS NOT NULL")

        def far_search(key: tuple, q: pa.Table, d: pa.Table) -> pa.Table:
            if not q.num_rows:
                return pa.Table.from_pylist([], found_schema)
            inside, out = _Block(index, key[0].as_py(), d, kk), []
            for s in range(0, q.num_rows, BATCH):
                part = q.slice(s, BATCH)
                ids = part["id"].to_numpy()
                x = part["x"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
                counts, nids, d2s, _ = inside.search(x[:, :-1], x[:, -1], None)
                counts, nids, d2s = answer(ids, counts, nids, d2s)
                out.append(pa.Table.from_arrays([part["id"], part["part"], _lists(counts, nids), _lists(counts, d2s)],
                                                schema=found_schema).filter(pa.array(counts > 0)))
            return pa.concat_tables(out)

        sent = rest.select("id", "part", "x", F.explode("others").alias("block"))
        qb, db = map(spread, in_chunks(self.spark, sent, data, MAX_QUERIES, by="block"))
        far = qb.groupBy("block", "chunk").cogroup(db.groupBy("block", "chunk")).applyInArrow(far_search, found)
        near = F.slice(F.array_sort(F.flatten(F.collect_list(F.arrays_zip("d2s", "nids")))), 1, k)
        merged = (rest.select("id", "part", "nids", "d2s").unionByName(far).groupBy("id")
                  .agg(F.min("part").alias("part"), near.alias("near"))
                  .select("id", "part", F.col("near.nids").alias("nids"), F.col("near.d2s").alias("d2s")))
        return done.unionByName(materialize(merged), allowMissingColumns=True)


class _Plain:
    """What tasks need of an index."""

    def __init__(self, index: KnnIndex):
        self.tree, self.ycols = index.tree, index.ycols


def as_edges(lists: DataFrame) -> DataFrame:
    """``(id, neighbor_id, rank, distance, d2)`` from one row per query."""
    return lists.select("id", F.posexplode(F.arrays_zip("nids", "d2s")).alias("at", "near")).select(
        "id", F.col("near.nids").alias("neighbor_id"), (F.col("at") + 1).alias("rank"),
        F.sqrt("near.d2s").alias("distance"), F.col("near.d2s").alias("d2"))


def approximate_knn(points: DataFrame, k: int, error: float = 0.1, lists: bool = False, last: bool = False,
                    **index_options) -> DataFrame:
    """``(id, neighbor_id, rank, distance, d2)``: k near other points of every point, nearly
    always the nearest; distances are exact, so a miss only overestimates. With ``lists``,
    one row per point as ``search_lists`` gives it, if ``last`` only with the last neighbour.

    A point is compared with all of its own block, and with another block only where that could
    bring its farthest neighbour closer by more than the share ``error``. So no distance exceeds
    the true one by more than that, and few points are sent to other blocks.
    """
    found = KnnIndex(points, k, **index_options).search_lists(None, k, exclude_self=True, error=error, last=last)
    return found if lists else as_edges(found)


def exact_k_distance(points: DataFrame, few: DataFrame, k: int) -> DataFrame:
    """``(id, exact)``: the distance to the k-th nearest other point, for a ``few`` of the points
    ``(id, k_distance)`` whose distance is known not to exceed ``k_distance``.

    The few go to all tasks, which look for what is closer, so no points are sent."""
    dims = dims_of(points)
    asked = points.join(F.broadcast(few.select("id", "k_distance").distinct()), "id").toPandas()
    ids, x = asked["id"].to_numpy(np.int64), asked[dims].to_numpy(np.float64)
    r2 = asked["k_distance"].to_numpy(np.float64) ** 2 * (1.0 + 1e-12)

    def closer(batches):
        for batch in batches:
            if batch.num_rows and len(ids):
                others = batch["id"].to_numpy()
                row, at, d2 = _close_pairs(x, np.column_stack([batch[c].to_numpy() for c in dims]), k + 1, r2)
                new = others[at] != ids[row]
                yield pa.RecordBatch.from_arrays([pa.array(ids[row[new]]), pa.array(d2[new])], names=["id", "d2"])

    near = F.array_sort(F.collect_list("d2"))
    return (points.select("id", *dims).mapInArrow(closer, "id long, d2 double").groupBy("id")
            .agg(F.sqrt(F.element_at(near, k)).alias("exact")))


def knn_join(queries: DataFrame, data: DataFrame, k: int, exclude_self: bool,
             **index_options) -> DataFrame:
    """``(id, neighbor_id, rank, distance)``: each query's k nearest data points."""
    return KnnIndex(data, k, **index_options).search(queries, k, exclude_self)


def knn(points: DataFrame, k: int, **index_options) -> DataFrame:
    """The k nearest other points of every point. Fails with k or fewer points."""
    return as_edges(knn_lists(points, k, **index_options))


def knn_lists(points: DataFrame, k: int, last: bool = False, settle=None, settled: str = "", **index_options) -> DataFrame:
    """What ``knn`` finds with one row per point, see ``KnnIndex.search_lists``."""
    index = KnnIndex(points, k, **index_options)
    if index.size <= k:
        raise ValueError(f"need more than k={k} points, got {index.size}")
    return index.search_lists(None, k, exclude_self=True, last=last, settle=settle, settled=settled)


def knn_search(queries: DataFrame, fitted: DataFrame, k: int, **index_options) -> DataFrame:
    """The k nearest fitted points of each query; an equal fitted point is at 0."""
    return knn_join(queries, fitted, k, exclude_self=False, **index_options)


def k_distance(found: DataFrame, k: int | None = None) -> DataFrame:
    """``(id, k_distance, neighbors)`` from kNN edges or lists: the distance to the k-th
    neighbour and the neighbour ids in order."""
    if "nids" in found.columns:
        first = [F.col(c) if k is None else F.slice(c, 1, k) for c in ("nids", "d2s")]
        return found.filter(F.size("nids") > 0).select(
            "id", F.sqrt(F.element_at(first[1], -1)).alias("k_distance"), first[0].alias("neighbors"))
    if k is not None:
        found = found.filter(F.col("rank") <= k)
    return (found.groupBy("id")
            .agg(F.max("distance").alias("k_distance"),
                 F.sort_array(F.collect_list(F.struct("rank", "neighbor_id"))).alias("_n"))
            .select("id", "k_distance",
                    F.transform("_n", lambda s: s["neighbor_id"]).alias("neighbors")))


def with_group_separation(points: DataFrame, group_col: str) -> DataFrame:
    """Add a coordinate that puts different groups far apart.

    Points of one group differ by exactly 0 in it, so their distances are
    unchanged; points of different groups differ by more than any distance
    within a group, so a group with more than k points finds its neighbours
    inside itself. The group key must be integral.
    """
    dims = dims_of(points)
    box = points.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(dims)],
                     *[F.max(c).alias(f"hi{i}") for i, c in enumerate(dims)],
                     F.max(F.abs(F.col(group_col))).alias("g")).collect()[0]
    diag = math.sqrt(sum((box[f"hi{i}"] - box[f"lo{i}"]) ** 2 for i in range(len(dims))))
    scale = 2.0 ** math.ceil(math.log2(max(4.0 * diag, 1.0)))
    if (box["g"] or 0) * scale >= 2.0 ** 52:
        raise ValueError("group keys too large to separate exactly")
    name = f"x{len(dims)}"
    return points.withColumn(name, F.col(group_col).cast("double") * F.lit(scale))
