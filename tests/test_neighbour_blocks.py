"""Neighbour searches over many small blocks, and how little they keep for each point."""

import numpy as np
import pytest
from tablesift.operators import neighbors as nb
from tablesift.plans import wells


@pytest.fixture
def crowd(spark, monkeypatch):
    """Points with ties, a pile and far ones, searched in blocks of at most 60."""
    monkeypatch.setattr(nb, "BLOCK_VALUES", 180)
    rng = np.random.default_rng(8)
    xs = np.vstack([rng.normal(size=(700, 3)).round(1), np.full((90, 3), 0.5), rng.uniform(-900, 900, size=(60, 3))])
    rows = [(i, *map(float, x)) for i, x in enumerate(xs)]
    d2 = sum((xs[:, None, j] - xs[None, :, j]) ** 2 for j in range(3))
    np.fill_diagonal(d2, np.inf)
    return xs, spark.createDataFrame(rows, "id long, x0 double, x1 double, x2 double"), d2


def test_neighbours_in_other_blocks_are_found(crowd):
    xs, points, d2 = crowd
    lists = nb.knn_lists(points, 6, leaf_rows=20)
    got = {r.id: r for r in lists.collect()}
    assert len(got) == len(xs) and len({r.part for r in got.values()}) > 5
    for i, row in enumerate(d2):
        want = np.lexsort((np.arange(len(xs)), row))[:6]
        assert got[i].nids == list(want) and got[i].d2s == list(row[want])


def test_approximate_distances_stay_within_the_error(crowd):
    xs, points, d2 = crowd
    got = nb.k_distance(nb.approximate_knn(points, 6, error=0.1, lists=True, leaf_rows=20)).toPandas().sort_values("id")
    true = np.sqrt(np.sort(d2, axis=1)[:, 5])
    assert (got.k_distance >= true).all() and (got.k_distance <= 1.1 * true + 1e-9).all()


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_points_searched_among_themselves_are_sent_once(spark, monkeypatch):
    xs = np.random.default_rng(10).normal(size=(500, 3))
    points = spark.createDataFrame([(i, *map(float, x)) for i, x in enumerate(xs)], "id long, x0 double, x1 double, x2 double")
    plans, store = [], nb.materialize
    monkeypatch.setattr(nb, "materialize", lambda df: (plans.append(_plan(df)), store(df))[1])
    assert nb.knn_lists(points, 4, leaf_rows=50).count() == 500
    assert "CoGroup" not in next(p for p in plans if "InArrow" in p)


def test_wells_are_joined_once_before_their_search(spark, monkeypatch):
    rows = [(i, w, *map(float, x)) for i, (w, x) in enumerate(zip([1] * 30 + [2] * 30 + [3] * 4, np.random.default_rng(11).normal(size=(64, 6))))]
    points = spark.createDataFrame(rows, "id long, well_id long, " + ", ".join(f"x{i} double" for i in range(6)))
    apart = wells._points_by_well(points, 5)
    assert {r.id for r in apart.collect()} == set(range(60))
    assert "Join" not in _plan(apart)


def test_only_repeated_readings_are_compared(spark):
    def delivery(i, received, ph):
        return i, 7, "2024-01-01 00:00:00", received, 1.0, 2.0, 3.0, 4.0, ph, 6.0

    rows = [delivery(i, "2024-01-02 00:00:00", float(i)) for i in range(20)]
    rows += [delivery(3, "2024-01-01 12:00:00", 50.0), delivery(None, "2024-01-04 00:00:00", 60.0), delivery(None, "2024-01-03 00:00:00", 70.0)]
    raw = spark.createDataFrame(rows, "reading_id long, well_id long, read_at string, received_at string, "
                                + ", ".join(f"{m} double" for m in wells.MEASURES))
    one = wells.dedup_few_repeats(raw)
    assert sorted(map(str, one.collect())) == sorted(map(str, wells.dedup_readings(raw).collect()))
    assert "Aggregate" not in _plan(one)


def test_known_distances_are_made_exact_without_sending_points(crowd, spark):
    xs, points, d2 = crowd
    true = np.sqrt(np.sort(d2, axis=1)[:, 5])
    few = spark.createDataFrame([(i, float(true[i] * 1.1)) for i in (0, 5, 710, 800, 849)], "id long, k_distance double")
    got = {r.id: r.exact for r in nb.exact_k_distance(points, few, 6).collect()}
    assert got == {i: true[i] for i in (0, 5, 710, 800, 849)}
