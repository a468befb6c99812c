"""Well and export detector jobs against NumPy brute force on the smallest tables."""

import os

import duckdb
import numpy as np
import pytest
from tablesift.plans import wells as wel

MEASURES = wel.MEASURES


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def points(folder):
    d = duckdb.sql(f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reading_id
        ORDER BY received_at) rn FROM '{folder}/well_readings.parquet') WHERE rn = 1""").df()
    ok = np.ones(len(d), bool)
    for m in MEASURES:
        ok &= d[m].notna() & ~np.isnan(d[m].astype(float))
    return d[ok].sort_values("reading_id").reset_index(drop=True)


def squared(x, i):
    s = np.zeros(len(x))
    for j in range(x.shape[1]):
        s += (x[i, j] - x[:, j]) ** 2
    return s


def neighbours(x, ids, k):
    nbr = np.zeros((len(x), k), int)
    nd = np.zeros((len(x), k))
    for i in range(len(x)):
        s = squared(x, i)
        s[i] = np.inf
        o = np.lexsort((ids, s))[:k]
        nbr[i], nd[i] = o, np.sqrt(s[o])
    return nbr, nd


def test_kdistance_and_lof_outliers(spark, folder, points):
    x = points[MEASURES].to_numpy(float)
    ids = points.reading_id.to_numpy()
    nbr, nd = neighbours(x, ids, 20)
    kd = nd[:, 4]
    top = np.lexsort((ids, -kd))[:10]
    got = wel.k_distance_outliers_job(spark, folder).toPandas().sort_values("rank")
    assert list(got.reading_id) == list(ids[top])
    assert np.allclose(got.k_distance, kd[top])
    reach = np.maximum(nd, nd[:, 19][nbr])
    lrd = 1 / np.maximum(reach.mean(1), 1e-10)
    lof = lrd[nbr].mean(1) / lrd
    top = np.lexsort((ids, -lof))[:10]
    got = wel.lof_outliers_job(spark, folder).toPandas().sort_values("rank")
    assert list(got.reading_id) == list(ids[top])
    assert np.allclose(got.lof, lof[top])


def test_dbscan_noise(spark, folder, points):
    x = points[MEASURES].to_numpy(float)
    ids = points.reading_id.to_numpy()
    within = [squared(x, i) <= 1000.0 ** 2 for i in range(len(x))]
    core = np.array([w.sum() >= 3 for w in within])
    noise = sorted(ids[i] for i in range(len(x)) if not core[i] and not (within[i] & core).any())
    got = wel.dbscan_noise_job(spark, folder).toPandas()
    assert sorted(got.reading_id) == noise


def test_kmeans_sweep(spark, folder, points):
    x = points[MEASURES].to_numpy(float)
    x = x[(x != 0).any(axis=1)]
    _, first = np.unique(x, axis=0, return_index=True)
    starts = x[np.sort(first)]

    def assign(c):
        d2 = np.zeros((len(x), len(c)))
        for j in range(x.shape[1]):
            d2 += (x[:, j][:, None] - c[None, :, j]) ** 2
        return d2.argmin(1), d2.min(1)

    got = wel.kmeans_sweep_job(spark, folder).toPandas().set_index("k")
    for k in range(1, 11):
        c = starts[:k].copy()
        for _ in range(10):
            a, _ = assign(c)
            new = c.copy()
            for j in range(k):
                if (a == j).any():
                    new[j] = x[a == j].mean(0)
            if np.array_equal(new, c):
                break
            c = new
        _, d2 = assign(c)
        assert got.sum_dist[k] == pytest.approx(np.sqrt(d2).sum(), rel=1e-9)
        assert got.sum_sq_dist[k] == pytest.approx(d2.sum(), rel=1e-9)
