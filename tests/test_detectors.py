"""Neighbour, LOF, DBSCAN and k-means operators against hand-made fixtures
and brute-force NumPy versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tablesift.operators.neighbors import k_distance, knn, with_group_separation


def points(spark, xs, ids=None):
    xs = np.asarray(xs, dtype=float)
    if xs.ndim == 1:
        xs = xs[:, None]
    ids = list(range(len(xs))) if ids is None else ids
    cols = ", ".join(f"x{j} double" for j in range(xs.shape[1]))
    return spark.createDataFrame([(int(i), *map(float, r)) for i, r in zip(ids, xs)],
                                 f"id long, {cols}")


def brute_knn(xs, ids, k, queries=None, qids=None, exclude_self=True):
    xs = np.asarray(xs, float).reshape(len(xs), -1)
    queries = xs if queries is None else np.asarray(queries, float).reshape(len(queries), -1)
    qids = ids if qids is None else qids
    out = {}
    for a, q in enumerate(queries):
        d2 = np.zeros(len(xs))
        for j in range(xs.shape[1]):
            d2 += (q[j] - xs[:, j]) ** 2
        cand = sorted((d2[b], ids[b]) for b in range(len(xs))
                      if not (exclude_self and ids[b] == qids[a]))[:k]
        out[qids[a]] = [(i, float(np.sqrt(v))) for v, i in cand]
    return out


LINE = [0, 1, 2, 4, 10]


def test_third_axis_uses_all_dimensions(spark):
    pts = points(spark, [(0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 100)])
    kd = k_distance(knn(pts, 1)).toPandas().set_index("id").sort_index()
    assert list(kd.k_distance) == [1, 1, 1, 100]


def test_knn_matches_brute_force_with_ties_and_duplicates(spark):
    rng = np.random.default_rng(3)
    xs = np.round(rng.normal(size=(700, 2)) * 2, 0)   # coarse values: many ties
    xs[:40] = [1.0, 1.0]                                # a pile of equal points
    ids = [int(i) for i in rng.permutation(5000)[:700]]
    e = knn(points(spark, xs, ids), 4, leaf_rows=64).toPandas()
    want = brute_knn(xs, ids, 4)
    for i, g in e.groupby("id"):
        g = g.sort_values("rank")
        assert list(g.neighbor_id) == [n for n, _ in want[i]]
        assert np.allclose(g.distance, [d for _, d in want[i]])
    assert len(e) == 700 * 4


def test_group_separation_keeps_groups_apart(spark):
    rng = np.random.default_rng(9)
    xs = rng.normal(size=(200, 2))
    groups = np.repeat([7, 9], 100)
    df = points(spark, xs).withColumn("g", F.when(F.col("id") < 100, 7).otherwise(9))
    e = knn(with_group_separation(df, "g").drop("g"), 3, leaf_rows=32).toPandas()
    for i, g in e.groupby("id"):
        same = groups[list(g.neighbor_id)] == groups[i]
        assert same.all()
    for grp in (7, 9):
        sel = np.where(groups == grp)[0]
        want = brute_knn(xs[sel], [int(i) for i in sel], 3)
        for i in sel:
            got = list(e[e.id == i].sort_values("rank").neighbor_id)
            assert got == [n for n, _ in want[int(i)]]


def brute_dbscan(xs, eps, ms):
    xs = np.asarray(xs, float).reshape(len(xs), -1)
    n = len(xs)
    d2 = np.zeros((n, n))
    for j in range(xs.shape[1]):
        d2 += (xs[:, j][:, None] - xs[None, :, j]) ** 2
    adj = d2 <= eps * eps
    cnt = adj.sum(1)
    core = cnt >= ms
    lab = np.arange(n)
    changed = True
    while changed:
        changed = False
        for i in np.where(core)[0]:
            nb = np.where(adj[i] & core)[0]
            m = lab[nb].min()
            if m < lab[i]:
                lab[i] = m
                changed = True
    cid = np.full(n, -1)
    cid[core] = lab[core]
    for i in np.where(~core)[0]:
        nb = np.where(adj[i] & core)[0]
        if len(nb):
            cid[i] = lab[nb].min()
    return cnt, core, cid
