"""Jobs over groundwater well readings and the well registry.

Readings can be delivered more than once; a repeat carries the same values,
possibly with a later receipt time. Jobs that count or score readings first
collapse deliveries to one row per ``reading_id`` (the earliest receipt),
with an aggregation that combines partially before the shuffle, so a
reading delivered many times never gathers all its copies in one task.

Detector jobs use the six measurements as an unscaled feature vector and
leave out readings with a NULL or NaN measurement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesift.functions.missing import is_missing_number
from tablesift.operators import dbscan as dbscan_ops
from tablesift.operators import kmeans as km
from tablesift.operators.encoding import encode_by_dtype
from tablesift.operators.lof import lof, lof_novelty
from tablesift.operators.neighbors import (
    approximate_knn,
    exact_k_distance,
    k_distance,
    knn_lists,
    knn_search,
    pairwise_distances,
    to_points,
    with_group_separation,
)
from tablesift.operators.profiles import drop_zero_rows, fill_missing, missing_profile
from tablesift.operators.results import preview, scored_view, top_n, top_n_per_group
from tablesift.session import materialize, read_table, stored, work_path, written

# The six measurements of a reading, in feature order.
MEASURES = ["depth_ft", "water_level_ft", "temperature_c", "conductivity_us_cm", "ph",
            "turbidity_ntu"]
READING_COLUMNS = ["reading_id", "well_id", "read_at", "received_at", *MEASURES, "status"]
# Readings with read_at before this instant form the fitted (history) set;
# readings in the following calendar year are scored against it.
SPLIT_AT = dt.datetime(2024, 1, 1)
SCORED_UNTIL = dt.datetime(2025, 1, 1)
#: Ids of repeated readings that go to all tasks.
FEW_REPEATS = 3_000_000


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "well_readings")


def dedup_readings(raw: DataFrame, with_counts: bool = False) -> DataFrame:
    """One row per reading_id: the delivery with the earliest received_at.

    With ``with_counts`` also ``n_deliveries`` and ``last_received_at``.
    """
    rest = [c for c in raw.columns if c not in ("reading_id", "received_at")]
    aggs = [F.min(F.struct("received_at", *rest)).alias("_first")]
    if with_counts:
        aggs += [F.count(F.lit(1)).alias("n_deliveries"),
                 F.max("received_at").alias("last_received_at")]
    g = raw.groupBy("reading_id").agg(*aggs)
    cols = [F.col("reading_id")] + [F.col(f"_first.{c}").alias(c)
                                    for c in ["received_at", *rest]]
    if with_counts:
        cols += [F.col("n_deliveries"), F.col("last_received_at")]
    out = g.select(*cols)
    return out.select(*[c for c in raw.columns], *(["n_deliveries", "last_received_at"]
                                                   if with_counts else []))


def dedup_few_repeats(raw: DataFrame) -> DataFrame:
    """What ``dedup_readings`` returns, for tables in which few readings are delivered again:
    only their deliveries are compared, and all others stay where they are."""
    again = stored(raw.groupBy("reading_id").count().filter("count > 1 AND reading_id IS NOT NULL").select("reading_id"))
    if again.count() > FEW_REPEATS:
        return stored(dedup_readings(raw))
    again = F.broadcast(again)
    repeated = raw.join(again, "reading_id", "left_semi").unionByName(raw.filter("reading_id IS NULL"))
    return (raw.filter("reading_id IS NOT NULL").join(again, "reading_id", "left_anti")
            .unionByName(stored(dedup_readings(repeated))))


def reading_points(raw: DataFrame, drop_zero: bool = False, dedup=dedup_readings) -> DataFrame:
    """``(id, x0..x5, well_id, read_at)``: one point per reading (its earliest
    delivery) with all six measurements present and not NaN."""
    # status is not a feature; leaving it out prunes it from the scan
    one = dedup(raw.select(*[c for c in READING_COLUMNS if c != "status"]))
    ok = F.lit(True)
    for m in MEASURES:
        ok = ok & ~is_missing_number(F.col(m))
    pts = one.filter(ok)
    if drop_zero:
        pts = drop_zero_rows(pts, MEASURES)
    return pts.select(F.col("reading_id").alias("id"),
                      *[F.col(m).cast("double").alias(f"x{i}") for i, m in enumerate(MEASURES)],
                      "well_id", "read_at")


def coords(points: DataFrame) -> DataFrame:
    return points.select("id", *[f"x{i}" for i in range(len(MEASURES))])


def _fitted_and_scored(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    fitted = points.filter(F.col("read_at") < F.lit(SPLIT_AT))
    scored = points.filter((F.col("read_at") >= F.lit(SPLIT_AT))
                           & (F.col("read_at") < F.lit(SCORED_UNTIL)))
    return coords(fitted), coords(scored)


# ---------------------------------------------------------------------------
# Clean-up and profiles


def fill_missing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery, with NULL and NaN measurements replaced by 0.0."""
    raw = readings(spark, folder)
    return fill_missing(raw, MEASURES, 0.0).select("reading_id", "received_at", *MEASURES)


def drop_zero_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose six measurements are not all zero."""
    return reading_points(readings(spark, folder), drop_zero=True).select(
        F.col("id").alias("reading_id"))


def preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first five deliveries by reading id, then receipt time."""
    return preview(readings(spark, folder), ["reading_id", "received_at"], 5)


def reading_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per reading with its delivery count and latest receipt."""
    return dedup_readings(readings(spark, folder), with_counts=True)


def _measure_profile(spark: SparkSession, folder: str, key) -> DataFrame:
    one = dedup_readings(readings(spark, folder))
    keyed = one.select(key.alias("_key"), *MEASURES) if not isinstance(key, str) else \
        one.select(F.col(key).alias("_key"), *MEASURES)
    prof = missing_profile(keyed, MEASURES, ["_key"])
    return prof.withColumnRenamed("column", "measure")


def missing_trend_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing share of each measurement per calendar month of measurement."""
    prof = _measure_profile(spark, folder, F.trunc("read_at", "month"))
    return prof.select(F.col("_key").alias("month"), "measure", F.col("n_rows").alias(
        "n_readings"), "n_missing", "missing_ratio")


def null_profile_by_well_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing share of each measurement per well, unregistered wells included."""
    prof = _measure_profile(spark, folder, "well_id")
    return prof.select(F.col("_key").alias("well_id"), "measure",
                       F.col("n_rows").alias("n_readings"), "n_missing", "missing_ratio")


def unregistered_readings(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated readings into registered ones and a quarantine of
    readings whose well is missing from the registry."""
    one = dedup_readings(readings(spark, folder))
    wells = read_table(spark, folder, "wells").select("well_id").distinct()
    good = one.join(wells, "well_id", "left_semi")
    bad = one.join(wells, "well_id", "left_anti")
    return good, bad


def unregistered_well_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the readings of registered wells and, apart, those of wells missing from the
    registry; return the latter counted per unknown well."""
    good, bad = unregistered_readings(spark, folder)
    bad = written(spark, "registered-readings", readings=good, quarantine=bad)["quarantine"]
    return bad.groupBy("well_id").agg(F.count(F.lit(1)).alias("n_readings"),
                                      F.min("read_at").alias("first_read_at"),
                                      F.max("read_at").alias("last_read_at"))


def longest_silences(wells: DataFrame, one: DataFrame) -> DataFrame:
    """``(well_id, silent_from, silent_until, silent_hours, n_readings)``: the longest time, the earliest of
    equal ones, that each well sent no reading between the first and last of all readings.

    Readings are first put in order within a month, so that a well of any size spreads over tasks."""
    start, end = one.agg(F.min("read_at"), F.max("read_at")).first()
    start, end = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    read = one.select("well_id", "read_at", F.trunc("read_at", "month").alias("month"))
    by_month = Window.partitionBy("well_id", "month").orderBy("read_at")
    within = read.select("well_id", F.col("read_at").alias("silent_from"), F.lead("read_at").over(by_month).alias("silent_until"))
    months = read.groupBy("well_id", "month").agg(
        F.min("read_at").alias("first"), F.max("read_at").alias("last"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("well_id").orderBy("month")
    before = months.select("well_id", F.coalesce(F.lag("last").over(in_order), start).alias("silent_from"),
                           F.col("first").alias("silent_until"))
    sums = months.groupBy("well_id").agg(F.max("last").alias("last"), F.sum("n").alias("n_readings"))
    all_wells = wells.select("well_id").distinct().join(sums, "well_id", "left")
    after = all_wells.select("well_id", F.coalesce("last", start).alias("silent_from"), end.alias("silent_until"))
    span = F.timestamp_diff("MICROSECOND", F.col("silent_from"), F.col("silent_until"))
    longest = (within.filter("silent_until IS NOT NULL").unionByName(before).unionByName(after).groupBy("well_id")
               .agg(F.max(F.struct(span.alias("span"), F.timestamp_diff("MICROSECOND", F.col("silent_from"), start).alias("early"),
                                   "silent_from", "silent_until")).alias("s")))
    return all_wells.join(longest, "well_id").select(
        "well_id", "s.silent_from", "s.silent_until", (F.col("s.span") / 3.6e9).alias("silent_hours"),
        F.coalesce("n_readings", F.lit(0)).alias("n_readings"))


def silent_wells_job(spark: SparkSession, folder: str) -> DataFrame:
    """The longest silence of every registered well."""
    return longest_silences(read_table(spark, folder, "wells"), materialize(dedup_readings(readings(spark, folder))))


def pairwise_well_distances_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distance between every ordered pair of registered wells by latitude,
    longitude and elevation."""
    wells = read_table(spark, folder, "wells").dropna(
        subset=["latitude", "longitude", "elevation_ft"])
    pts = to_points(wells, "well_id", ["latitude", "longitude", "elevation_ft"])
    return pairwise_distances(pts)


def encode_wells_by_dtype_job(spark: SparkSession, folder: str) -> DataFrame:
    """Well registry features by column type, in long form."""
    wells = read_table(spark, folder, "wells")
    return encode_by_dtype(wells, "well_id", ["county", "aquifer"],
                           ["well_depth_ft", "elevation_ft"])


# ---------------------------------------------------------------------------
# k-means

KMEANS_K = 4


def _kmeans_points(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(reading_points(readings(spark, folder), drop_zero=True))


def kmeans_centers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Centres for k = 3 and 4 from the first distinct vectors, with point counts."""
    pts = _kmeans_points(spark, folder)
    c = coords(pts)
    first = km.first_distinct_vectors(c, 4)
    fits = km.lloyd_many(c, {3: first[:3], 4: first[:4]})
    parts = []
    for k in (3, 4):
        counts = (km.kmeans_assign(c, fits[k]).groupBy("cluster_id")
                  .agg(F.count(F.lit(1)).alias("n_points")))
        parts.append(km.centers_table(spark, {k: fits[k]}).join(counts, "cluster_id", "left"))
    out = parts[0].unionByName(parts[1])
    return out.select("k", "cluster_id", "center",
                      F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"))


def _k4(spark: SparkSession, folder: str):
    pts = _kmeans_points(spark, folder)
    return pts, km.kmeans_fit(coords(pts), KMEANS_K)


def kmeans_assign_job(spark: SparkSession, folder: str) -> DataFrame:
    pts, centers = _k4(spark, folder)
    return km.kmeans_assign(coords(pts), centers).withColumnRenamed("id", "reading_id")


def kmeans_cost_job(spark: SparkSession, folder: str) -> DataFrame:
    pts, centers = _k4(spark, folder)
    return km.kmeans_cost(coords(pts), centers)


def kmeans_sweep_job(spark: SparkSession, folder: str) -> DataFrame:
    pts = _kmeans_points(spark, folder)
    return km.kmeans_sweep(coords(pts), range(1, 11))


def kmeans_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 readings farthest from their nearest k = 4 centre."""
    pts, centers = _k4(spark, folder)
    a = km.kmeans_assign(coords(pts), centers)
    top = top_n(a, "dist", 20, "id")
    return top.join(pts.select("id", "well_id"), "id").select(
        F.col("id").alias("reading_id"), "well_id", "rank", "cluster_id", "dist")


# ---------------------------------------------------------------------------
# Neighbour scores

K_DIST = 5
K_LOF = 20


def usable_points(spark: SparkSession, folder: str) -> DataFrame:
    """``reading_points`` of the whole table. They follow from it row by row, so they are not stored."""
    return reading_points(readings(spark, folder), dedup=dedup_few_repeats)


def k_distance_job(spark: SparkSession, folder: str) -> DataFrame:
    pts = usable_points(spark, folder)
    kd = k_distance(knn_lists(coords(pts), K_DIST))
    return kd.withColumnRenamed("id", "reading_id")


def k_distance_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    pts = usable_points(spark, folder)
    kd = k_distance(knn_lists(coords(pts), K_DIST, last=True)).select("id", "k_distance")
    top = top_n(kd, "k_distance", 10, "id")
    return top.join(pts.select("id", "well_id"), "id").select(
        F.col("id").alias("reading_id"), "well_id", "rank", "k_distance")


SCORED_VIEW = "scored_readings"


def scored_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable reading with its k-distance, registered as view ``scored_readings``."""
    pts = usable_points(spark, folder)
    kd = k_distance(knn_lists(coords(pts), K_DIST, last=True)).select("id", "k_distance")
    rows = pts.select(F.col("id").alias("reading_id"), "well_id", "read_at",
                      *[F.col(f"x{i}").alias(m) for i, m in enumerate(MEASURES)])
    return scored_view(rows, kd.withColumnRenamed("id", "reading_id"), SCORED_VIEW, "reading_id")


def knn_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """For each 2024 reading, its 25 nearest readings taken before 2024."""
    fitted, scored = _fitted_and_scored(usable_points(spark, folder))
    return knn_search(scored, fitted, 25).select(F.col("id").alias("reading_id"), "neighbor_id",
                                                 "rank", "distance")


def knn_novelty_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of each 2024 reading to its 5th nearest earlier reading."""
    fitted, scored = _fitted_and_scored(usable_points(spark, folder))
    e = knn_search(scored, fitted, K_DIST)
    return (e.filter(F.col("rank") == K_DIST)
            .select(F.col("id").alias("reading_id"), F.col("distance").alias("score")))


def lof_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    pts = usable_points(spark, folder)
    scores = lof(coords(pts), K_LOF)
    top = top_n(scores, "lof", 10, "id")
    return top.join(pts.select("id", "well_id"), "id").select(
        F.col("id").alias("reading_id"), "well_id", "rank", "lof")


def lof_novelty_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    fitted, scored = _fitted_and_scored(usable_points(spark, folder))
    return lof_novelty(scored, fitted, K_LOF).withColumnRenamed("id", "reading_id")


def _points_by_well(points: DataFrame, k: int) -> DataFrame:
    """``(id, x*)`` of readings whose well has more than ``k``, stored, with the wells kept apart."""
    few = materialize(points.groupBy("well_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") <= k).select("well_id"))
    few = F.broadcast(few) if few.count() < 1_000_000 else few
    many = points.filter("well_id IS NOT NULL").join(few, "well_id", "left_anti")
    return stored(with_group_separation(many.select("id", *[f"x{i}" for i in range(len(MEASURES))], "well_id"), "well_id")
                       .drop("well_id"))


def per_well_lof_job(spark: SparkSession, folder: str) -> DataFrame:
    """LOF of each reading against its own well's readings; top 3 per well.

    Wells with 20 or fewer readings are skipped. Wells are kept apart by a
    separating coordinate, so one neighbour search serves all wells and a
    large well is split across tasks like any dense region.
    """
    pts = usable_points(spark, folder)
    scores = lof(_points_by_well(pts, K_LOF), K_LOF).join(pts.select("id", "well_id"), "id")
    top = top_n_per_group(scores, "well_id", "lof", 3, "id")
    return top.select("well_id", F.col("id").alias("reading_id"), "rank", "lof")


def per_well_kdistance_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per well, the three readings farthest from their 5th nearest reading of
    that well. Wells with 5 or fewer readings are skipped; one search serves all."""
    pts = usable_points(spark, folder)
    scores = k_distance(knn_lists(_points_by_well(pts, K_DIST), K_DIST, last=True)).select("id", "k_distance").join(pts.select("id", "well_id"), "id")
    top = top_n_per_group(scores, "well_id", "k_distance", 3, "id")
    return top.select("well_id", F.col("id").alias("reading_id"), "rank", "k_distance")


def _checked(points: DataFrame, some: DataFrame) -> DataFrame:
    """``some`` approximate k-distances with the ``exact`` ones beside them. For a
    few points of a table an exact search is cheap."""
    return some.join(exact_k_distance(points, some, K_DIST), "id")


def approx_kdistance_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of the 5-NN distance, for choosing an outlier cut-off.

    They come from approximate distances. Of the readings closest to each quantile, the
    closest whose distance an exact search confirms gives the value.
    """
    pts = coords(usable_points(spark, folder))
    kd = k_distance(approximate_knn(pts, K_DIST, lists=True, last=True)).select("id", "k_distance")
    probs = [0.5, 0.9, 0.99, 0.999]
    near = None
    for p, value in zip(probs, kd.approxQuantile("k_distance", probs, 1e-4)):
        some = kd.withColumn("off", F.abs(F.col("k_distance") - value)).orderBy("off", "id").limit(40).withColumn("p", F.lit(p))
        near = some if near is None else near.unionByName(some)
    return (_checked(pts, materialize(near)).groupBy("p")
            .agg(F.min_by("exact", F.struct(F.col("exact") != F.col("k_distance"), "off")).alias("value")))


def approx_kdistance_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten among the most isolated readings: of the hundred with the largest approximate
    5-NN distance, those with the largest exact one."""
    pts = coords(usable_points(spark, folder))
    kd = k_distance(approximate_knn(pts, K_DIST, lists=True, last=True)).select("id", "k_distance")
    likely = materialize(kd.orderBy(F.desc("k_distance"), "id").limit(100))
    return top_n(_checked(pts, likely), "exact", 10, "id").select(
        F.col("id").alias("reading_id"), F.col("exact").alias("score"))


# ---------------------------------------------------------------------------
# DBSCAN

EPS = 1000.0
MIN_SAMPLES = 3


def dbscan_core_points_job(spark: SparkSession, folder: str) -> DataFrame:
    pts = usable_points(spark, folder)
    core = dbscan_ops.core_points(coords(pts), EPS, MIN_SAMPLES)
    return core.select(F.col("id").alias("reading_id"), "n_neighbors", "is_core")


def dbscan_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    pts = usable_points(spark, folder)
    labels = dbscan_ops.dbscan(coords(pts), EPS, MIN_SAMPLES)
    return labels.select(F.col("id").alias("reading_id"), "cluster_id", "role")


def dbscan_noise(spark: SparkSession, folder: str) -> DataFrame:
    pts = usable_points(spark, folder)
    noise = dbscan_ops.noise_points(coords(pts), EPS, MIN_SAMPLES)
    return noise.join(pts.select("id", "well_id"), "id").select(
        F.col("id").alias("reading_id"), "well_id", "n_neighbors")


def dbscan_noise_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the noise readings with their neighbour counts and, beside them, their
    number; return the readings."""
    noise = materialize(dbscan_noise(spark, folder))
    return written(spark, "noise-readings", readings=noise,
                   count=noise.agg(F.count(F.lit(1)).alias("n_noise")))["readings"]


def dbscan_outlier_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return dbscan_noise(spark, folder).agg(F.count(F.lit(1)).alias("n_outliers"))


# ---------------------------------------------------------------------------
# Clean readings

#: Value that sensors report in place of a measurement they could not take.
SENTINEL = -9999.0


def clean_readings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the readings, one row each, into clean ones and ``(reading_id,
    well_id, read_at, reason)`` of the rejected: a measurement is missing or the
    sentinel, all are zero, or DBSCAN over the others makes the reading noise."""
    one = dedup_readings(raw.select(*[c for c in READING_COLUMNS if c != "status"]))
    missing = zero = None
    for m in MEASURES:
        gone = is_missing_number(F.col(m)) | (F.col(m) == SENTINEL)
        missing = gone if missing is None else missing | gone
        zero = F.col(m) == 0 if zero is None else zero & (F.col(m) == 0)
    one = materialize(one.withColumn("reason", F.when(missing, "missing").when(zero, "zero")))
    points = to_points(one.filter("reason IS NULL"), "reading_id", MEASURES)
    noise = materialize(dbscan_ops.noise_points(materialize(points), EPS, MIN_SAMPLES)
                        .select(F.col("id").alias("reading_id"), F.lit("outlier").alias("noise")))
    judged = (one.join(noise, "reading_id", "left")
              .withColumn("reason", F.coalesce("reason", "noise")))
    return (judged.filter("reason IS NULL").select("reading_id", "well_id", "read_at", *MEASURES),
            judged.filter("reason IS NOT NULL").select("reading_id", "well_id", "read_at", "reason"))


def clean_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean readings and, beside them, the rejected ones with their
    reason; return the clean ones."""
    clean, rejected = clean_readings(readings(spark, folder))
    base = work_path(spark, "clean-readings")
    clean.write.parquet(f"{base}/clean")
    rejected.write.parquet(f"{base}/rejected")
    return spark.read.parquet(f"{base}/clean")
