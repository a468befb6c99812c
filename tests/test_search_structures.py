"""Box trees, stored neighbour indexes, approximate neighbours and connected components."""

import tempfile

import numpy as np
from pyspark.sql import functions as F
from tablesift.operators.components import connected_components
from tablesift.operators.neighbors import KnnIndex, approximate_knn, knn
from tablesift.operators.spatial import BoxTree


def _points(spark, xs):
    return spark.createDataFrame([(i, *map(float, x)) for i, x in enumerate(xs)],
                                 "id long, " + ", ".join(f"x{j} double" for j in range(len(xs[0]))))


def test_leaves_stay_small_where_points_crowd(spark):
    rng = np.random.default_rng(2)
    xs = np.vstack([rng.normal(size=(6000, 3)) * 1e-3, rng.uniform(-1e4, 1e4, size=(300, 3))])
    tree, placed = BoxTree.grow(_points(spark, xs), ["x0", "x1", "x2"], 100)
    sizes = [r["count"] for r in placed.groupBy("leaf").count().collect()]
    assert sum(sizes) == len(xs) and max(sizes) <= 100
    tree.measure(placed, ["x0", "x1", "x2"], {"n": (F.count(F.lit(1)), np.add)})
    near = np.sum((xs[:50, None] - xs[None]) ** 2, axis=2) <= 1e-6
    row, leaf, inside, box = tree.reach(xs[:50], np.full(50, 1e-6), whole=True)
    least = np.bincount(inside, tree.total["n"][box], 50)
    most = least + np.bincount(row, tree.total["n"][leaf], 50)
    assert (least <= near.sum(1)).all() and (near.sum(1) <= most).all() and len(row) < 50 * len(sizes) / 2


def test_stored_index_finds_the_same(spark):
    xs = np.random.default_rng(3).normal(size=(800, 2)).round(1)
    points, path = _points(spark, xs), tempfile.mkdtemp(prefix="index-") + "/knn"
    index = KnnIndex(points, 4, leaf_rows=50)
    index.save(path)
    found = [set(map(tuple, i.search(points, 4, True).collect())) for i in (index, KnnIndex.load(spark, path))]
    assert found[0] == found[1] and len(found[0]) == 3200


def test_approximate_neighbours_recall(spark):
    rng = np.random.default_rng(4)
    xs = np.vstack([rng.normal(size=(3000, 5)), rng.normal(size=(1500, 5)) * 20 + 50, np.ones((40, 5))])
    points = _points(spark, xs)
    exact, near = ({(r.id, r.neighbor_id): r.distance for r in e.collect()}
                   for e in (knn(points, 5), approximate_knn(points, 5, leaf_rows=256)))
    assert len(near) == len(exact) == 5 * len(xs)
    assert len(near.keys() & exact.keys()) >= 0.99 * len(exact)
    for (a, b), distance in near.items():
        assert abs(distance - np.linalg.norm(xs[a] - xs[b])) < 1e-9


def test_components_of_a_long_chain_and_a_star(spark):
    chain = spark.range(100_000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    star = spark.range(200_001, 203_000).select(F.col("id").alias("src"), F.lit(200_000).cast("long").alias("dst"))
    nodes = spark.range(100_001).union(spark.range(200_000, 203_001)).withColumnRenamed("id", "node")
    labels = connected_components(chain.union(star), nodes).groupBy("label").count().collect()
    assert {tuple(r) for r in labels} == {(0, 100_001), (200_000, 3000), (203_000, 1)}
