"""Jobs over police-reported traffic collisions, with types as a reader
would infer them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesift.operators import kmeans as km
from tablesift.operators.encoding import (
    approx_column_levels,
    assemble_features,
    binary_encode,
    category_levels,
    drop_high_cardinality,
    fit_encoder,
    one_hot_long,
)
from tablesift.operators.lof import (
    lof,
    lof_with_self,
    local_reachability_density,
    reach_distances,
)
from tablesift.operators.neighbors import k_distance, knn, knn_lists, to_points
from tablesift.operators.profiles import null_profile
from tablesift.operators.results import top_n, with_row_id
from tablesift.session import materialize, read_table, written

TEXT_COLUMNS = ["district", "zip_code", "on_street", "cross_street", "contributing_factor",
                "vehicle_type"]


def collisions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "collision_reports")


def row_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reports numbered 0.. in order of crash time, then collision id."""
    numbered = with_row_id(collisions(spark, folder).select("collision_id", "crash_at"),
                           ["crash_at", "collision_id"], "row_id")
    return numbered.select("collision_id", "row_id")


def null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_profile(collisions(spark, folder))


def drop_high_cardinality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the reports without text columns of more than ten non-numeric values; return
    which columns these are."""
    decisions, trimmed = drop_high_cardinality(collisions(spark, folder), TEXT_COLUMNS, 10)
    return written(spark, "narrow-collisions", decisions=decisions, reports=trimmed)["decisions"]


def category_levels_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_levels(collisions(spark, folder), ["district", "contributing_factor"])


def one_hot_job(spark: SparkSession, folder: str) -> DataFrame:
    return one_hot_long(collisions(spark, folder), "collision_id", "district")


def assemble_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Feature vectors [latitude, longitude, persons_injured, vehicle_count];
    the ids of reports that cannot form one are written beside them."""
    good, rejected = assemble_features(
        collisions(spark, folder), "collision_id",
        ["latitude", "longitude", "persons_injured", "vehicle_count"])
    return written(spark, "collision-features", features=good, rejected=rejected)["features"]


def top_n_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = collisions(spark, folder).filter(F.col("persons_injured").isNotNull())
    return top_n(rows, "persons_injured", 10, "collision_id").select(
        "collision_id", "rank", "persons_injured")


def approx_column_levels_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_column_levels(collisions(spark, folder))


def binary_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Line status of order lines as one 0/1 column."""
    items = read_table(spark, folder, "lineitem").select("l_orderkey", "l_linenumber",
                                                         "l_linestatus")
    return binary_encode(items, "l_linestatus")


# ---------------------------------------------------------------------------
# Location neighbours and LOF


def location_points(spark: SparkSession, folder: str) -> DataFrame:
    rows = collisions(spark, folder).filter(F.col("latitude").isNotNull()
                                            & F.col("longitude").isNotNull())
    return materialize(to_points(rows, "collision_id", ["latitude", "longitude"]))


def knn_job(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return knn(location_points(spark, folder), k).select("id", "neighbor_id", "rank",
                                                         "distance")


def _location_edges(spark: SparkSession, folder: str, k: int) -> DataFrame:
    return knn(location_points(spark, folder), k)


def reach_distances_job(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    edges = _location_edges(spark, folder, k)
    return reach_distances(edges, k).select("id", "neighbor_id", "rank", "reach_distance")


def local_reachability_density_job(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    edges = _location_edges(spark, folder, k)
    return local_reachability_density(reach_distances(edges, k))


def lof_scores_job(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return lof(location_points(spark, folder), k)


# ---------------------------------------------------------------------------
# Encoded detectors over every column


def as_text(df: DataFrame, id_col: str) -> DataFrame:
    """Every column but the id as text: numbers in decimal form, timestamps
    as ``yyyy-MM-dd HH:mm:ss``, NULL kept."""
    cols = []
    for f in df.schema.fields:
        if f.name == id_col:
            continue
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss").alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(F.col(id_col), *cols)


def encoded_collisions(spark: SparkSession, folder: str) -> DataFrame:
    rows = as_text(collisions(spark, folder), "collision_id")
    cols = [c for c in rows.columns if c != "collision_id"]
    plan, _ = fit_encoder(rows, cols)
    return materialize(plan.transform_vector(rows, "collision_id"))


def kdistance_indexed_job(spark: SparkSession, folder: str, k_total: int = 25) -> DataFrame:
    """Ten reports farthest from their (K-1)-th nearest other report, each row
    counting as its own first of K neighbours."""
    pts = encoded_collisions(spark, folder)
    kd = k_distance(knn_lists(pts, k_total - 1))
    top = top_n(kd, "k_distance", 10, "id")
    return top.select(F.col("id").alias("collision_id"), "rank",
                      F.col("k_distance").alias("score"))


def lof_indexed_job(spark: SparkSession, folder: str, k_total: int = 25) -> DataFrame:
    """The hundred reports with the highest LOF when each row counts itself
    among its K neighbours."""
    pts = encoded_collisions(spark, folder)
    top = top_n(lof_with_self(pts, k_total), "score", 100, "id")
    return top.select(F.col("id").alias("collision_id"), "rank", "score")


# ---------------------------------------------------------------------------
# k-means over collisions encoded by column type


def typed_collision_points(spark: SparkSession, folder: str, max_levels: int = 100
                           ) -> DataFrame:
    """Numbers pass (missing as 0); a text column with 2 levels becomes one
    flag, with 3 to ``max_levels`` one indicator per level; text columns with
    more levels, and the crash time, are left out."""
    rows = collisions(spark, folder)
    numbers = [f.name for f in rows.schema.fields
               if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType))
               and f.name != "collision_id"]
    counts = rows.agg(*[F.approx_count_distinct(F.col(c)).alias(c) for c in TEXT_COLUMNS]
                      ).collect()[0]
    feats = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numbers]
    for c in TEXT_COLUMNS:
        if counts[c] > 2 * max_levels:
            continue
        levels = [r[0] for r in rows.select(c).distinct().limit(max_levels + 2).collect()]
        if len(levels) > max_levels or len(levels) < 2:
            continue
        ordered = sorted(v for v in levels if v is not None) + (
            [None] if None in levels else [])
        use = ordered[:1] if len(levels) == 2 else ordered
        feats += [F.col(c).eqNullSafe(F.lit(v)).cast("double") for v in use]
    return materialize(rows.select(F.col("collision_id").alias("id"),
                                   *[f.alias(f"x{i}") for i, f in enumerate(feats)]))


def _fits(spark: SparkSession, folder: str, seed: int, ks=range(1, 11)) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """The encoded reports, and a model for every k, fitted together from random starts far apart."""
    pts = typed_collision_points(spark, folder)
    starts = km.oversampled_starts(pts, max(ks), seed=seed)
    return pts, km.lloyd_many(pts, {k: starts[:k] for k in ks})


def kmeans_outlier_job(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """The 20 reports farthest from their k = 4 centre. Beside them, the cost of every k from 1 to 10 is
    written, for choosing k, and the centres for k = 3 and 4."""
    pts, fits = _fits(spark, folder, seed)
    top = top_n(km.kmeans_assign(pts, fits[4]), "dist", 20, "id")
    return written(spark, "collision-clusters", costs=km.kmeans_costs(pts, fits),
                   centers=km.centers_table(spark, {k: fits[k] for k in (3, 4)}),
                   outliers=top.select(F.col("id").alias("collision_id"), "rank", "cluster_id", "dist"))["outliers"]


def kmeans_cost_curve(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """``(k, sum_dist, sum_sq_dist)`` for k = 1..10 from random starts."""
    pts, fits = _fits(spark, folder, seed)
    return km.kmeans_costs(pts, fits)
