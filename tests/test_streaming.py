"""Streaming jobs: restarts and repeated deliveries never duplicate rows."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F
from tablesift.streaming import ingest as st

SCHEMA = ("reading_id long, well_id long, read_at timestamp_ntz, received_at timestamp_ntz, "
          "depth_ft double, water_level_ft double, temperature_c double, "
          "conductivity_us_cm double, ph double, turbidity_ntu double, status string")


def reading(rid, day, late_minutes, depth=1.0):
    at = dt.datetime(2023, 1, day, 12, 0)
    return (rid, 100001, at, at + dt.timedelta(minutes=late_minutes), depth, 2.0,
            None if rid % 2 else 3.0, 4.0, 7.0, 1.0, "ok")


def test_reading_ingest_survives_restart(spark, tmp_path):
    src = str(tmp_path / "src")
    first = [reading(1, 1, 1), reading(2, 1, 2), reading(3, 2, 5)]
    # reading 1 again (later), plus a reading that arrives 30 days late
    second = [reading(1, 1, 90), reading(4, 1, 30 * 24 * 60)]
    landing = os.path.join(src, "well_readings.parquet")
    spark.createDataFrame(first, SCHEMA).write.parquet(landing)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    st.run_stream(st.parquet_stream(spark, src, "well_readings"),
                  st.ingest_readings_batch(table), ckpt)
    spark.createDataFrame(second, SCHEMA).write.mode("append").parquet(landing)
    st.run_stream(st.parquet_stream(spark, src, "well_readings"),
                  st.ingest_readings_batch(table), ckpt)
    st.run_stream(st.parquet_stream(spark, src, "well_readings"),
                  st.ingest_readings_batch(table), ckpt)
    out = st.read_readings_table(spark, table).toPandas().sort_values("reading_id")
    assert list(out.reading_id) == [1, 2, 3, 4]
    assert out.received_at.iloc[0] == reading(1, 1, 1)[3]


def test_daily_missing_counts_once(spark, tmp_path):
    src = str(tmp_path / "src")
    rows = [reading(1, 1, 1), reading(2, 1, 2), reading(3, 2, 5)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(src, "well_readings.parquet"))
    seen, counts, ckpt = (str(tmp_path / n) for n in ("seen", "counts", "ckpt"))
    fn = st.daily_missing_batch(seen, counts)
    st.run_stream(st.parquet_stream(spark, src, "well_readings"), fn, ckpt)
    # the same batch replayed (as after a failure) must not count twice
    fn(spark.read.parquet(os.path.join(src, "well_readings.parquet")), 0)
    got = st.read_daily_counts(spark, counts).filter(F.col("measure") == "temperature_c")
    got = {str(r.day): (r.n_readings, r.n_missing) for r in got.collect()}
    assert got == {"2023-01-01": (2, 1), "2023-01-02": (1, 1)}


def test_centers_are_fitted_with_one_read_of_the_history(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    xs = [0.0, 1.0, 2.0, 3.0, 50.0, 51.0, 52.0, 90.0]
    points = spark.createDataFrame(list(enumerate(xs)), "id long, x0 double").mapInPandas(counted, "id long, x0 double")
    st.fit_and_save_centers(points, 2, str(tmp_path / "model"))
    assert sorted(c[0] for c in st.load_centers(spark, str(tmp_path / "model"))) == [1.5, 60.75]
    assert read.value == len(xs)


def test_scored_readings_are_written_once(spark, tmp_path):
    src, table = str(tmp_path / "src"), str(tmp_path / "scored")
    landing = os.path.join(src, "well_readings.parquet")
    centers = np.array([[0.0, 2, 3, 4, 7, 1], [10.0, 2, 3, 4, 7, 1]])
    for rows in ([reading(2, 1, 1), reading(4, 2, 5, 9.0)], [reading(2, 1, 90), reading(6, 1, 3, 7.0), reading(8, 31, 3)]):
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(landing)
        st.run_stream(st.parquet_stream(spark, src, "well_readings"),
                      st.score_batch(centers, table, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 31)), str(tmp_path / "ckpt"))
    got = spark.read.parquet(table).select("reading_id", "cluster_id", "dist").collect()
    assert sorted(map(tuple, got)) == [(2, 0, 1.0), (4, 1, 1.0), (6, 1, 3.0)]
