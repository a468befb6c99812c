"""Streaming jobs run to completion over the tables in a folder.

Each job streams a table from the folder (new files landing there are
picked up by later runs from the same checkpoint), writes its output table
under the session's checkpoint folder, and returns that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesift.plans import exports as ex
from tablesift.plans import wells as w
from tablesift.session import work_path
from tablesift.streaming import ingest as st


def stream_reading_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    base = work_path(spark, "reading-ingest")
    src = st.parquet_stream(spark, folder, "well_readings")
    st.run_stream(src, st.ingest_readings_batch(f"{base}/table"), f"{base}/checkpoint")
    return st.read_readings_table(spark, f"{base}/table")


def stream_missing_monitor_job(spark: SparkSession, folder: str) -> DataFrame:
    base = work_path(spark, "missing-monitor")
    src = st.parquet_stream(spark, folder, "well_readings")
    st.run_stream(src, st.daily_missing_batch(f"{base}/seen", f"{base}/counts"),
                  f"{base}/checkpoint")
    return st.read_daily_counts(spark, f"{base}/counts")


def stream_export_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    base = work_path(spark, "export-stream")
    src = st.parquet_stream(spark, folder, "export_lines")
    st.run_stream(src, st.ingest_exports_batch(f"{base}/target"), f"{base}/checkpoint")
    return ex.read_ingested(spark, f"{base}/target")


def stream_kmeans_scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    base = work_path(spark, "kmeans-scoring")
    pts = w.reading_points(w.readings(spark, folder), drop_zero=True)
    history = w.coords(pts.filter(F.col("read_at") < F.lit(w.SPLIT_AT)))
    st.fit_and_save_centers(history, w.KMEANS_K, f"{base}/model")
    centers = st.load_centers(spark, f"{base}/model")
    src = st.parquet_stream(spark, folder, "well_readings")
    st.run_stream(src, st.score_batch(centers, f"{base}/scored", w.SPLIT_AT, w.SCORED_UNTIL),
                  f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/scored").select("reading_id", "cluster_id", "dist")
