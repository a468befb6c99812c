"""Start centres drawn from the whole table."""

import os

import numpy as np
import pytest
from tablesift.plans import collisions
from tablesift.session import exists, work_path


def _points(spark, xs):
    return spark.createDataFrame([(i, *map(float, x)) for i, x in enumerate(xs)], "id long, x0 double, x1 double")


def test_outlier_job_writes_its_costs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    top = collisions.kmeans_outlier_job(spark, folder).collect()
    assert sorted(r["rank"] for r in top) == list(range(1, 21))
    pattern = f"{os.path.dirname(work_path(spark, 'x'))}/collision-clusters-*"
    assert exists(spark, f"{pattern}/centers/*.parquet")
    costs = [r.sum_sq_dist for r in spark.read.parquet(f"{pattern}/costs").orderBy("k").collect()]
    assert len(costs) == 10 and costs[9] < costs[3] < costs[0]
