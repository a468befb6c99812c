"""Approximate operators against exact counts on the test tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesift.operators.encoding import approx_column_levels
from tablesift.plans import valuations as val
from tablesift.plans import wells as wel
from tablesift.session import read_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_classification_near_exact(spark, folder):
    exact = {r.column: r for r in val.classify_columns_job(spark, folder).collect()}
    approx = {r.column: r for r in val.approx_classify_columns_job(spark, folder).collect()}
    assert set(exact) == set(approx)
    for c, e in exact.items():
        a = approx[c]
        assert a.missing_ratio == pytest.approx(e.missing_ratio)
        assert abs(a.estimated_levels - e.n_levels) <= 0.05 * max(1, e.n_levels)
        near = any(abs(x - t) <= 0.05 * t for x in (e.n_levels, e.n_non_numeric) for t in (10, 100))
        if not near:
            assert a.action == e.action, c


def test_approx_column_levels(spark, folder):
    df = read_table(spark, folder, "collision_reports")
    got = {r.column: r.estimated_levels for r in approx_column_levels(df).collect()}
    for c in df.columns:
        exact = df.select(F.count_distinct(c)).collect()[0][0]
        if exact <= 100:
            assert got[c] == exact, c
        else:
            assert abs(got[c] - exact) <= 0.05 * exact, c


def test_kdistance_quantiles_ranks(spark, folder):
    kd = np.sort(np.array([r.k_distance for r in wel.k_distance_job(spark, folder).collect()]))
    n = len(kd)
    for r in wel.approx_kdistance_quantiles_job(spark, folder).collect():
        ranks = np.where(kd == r.value)[0] + 1
        target = int(np.ceil(r.p * n))
        assert ranks.size and np.min(np.abs(ranks - target)) <= 0.001 * n + 1
