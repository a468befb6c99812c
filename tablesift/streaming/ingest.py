"""Structured Streaming jobs: reading ingestion, daily missing counts, export
file ingestion and k-means scoring.

Each job is a ``readStream`` source, a ``foreachBatch`` sink and a
checkpoint. Every batch function is idempotent (it anti-joins against what
is already written, or overwrites whole partitions), so a batch replayed
after a failure, or a restart from the checkpoint, neither loses nor
repeats rows.

Readings arrive up to 40 days after they are taken and may be delivered
again later. Written tables are partitioned by the month of ``read_at``; a
batch only looks at the months it touches (at most three for 40 days of
lateness), so its cost does not grow with the table.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablesift.functions.missing import is_missing_number
from tablesift.operators import kmeans as km
from tablesift.plans import exports as ex
from tablesift.plans import wells as w
from tablesift.session import exists, materialize


def parquet_stream(spark: SparkSession, folder: str, name: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the table ``<folder>/<name>.parquet`` (a file, or a folder
    of Parquet files to which new files are added as they land)."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A single file: watch its folder for files of that name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def run_stream(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None],
               checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start ``batch_fn`` on every micro-batch; with ``once`` process what is
    available and stop."""
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if once:
        q.awaitTermination()
    return q


def _month(col: str = "read_at"):
    return F.trunc(F.col(col), "month")


def _months_of(batch: DataFrame) -> list:
    return [r[0] for r in batch.select(_month()).distinct().collect()]


def _existing(spark: SparkSession, table: str, months: list | None, cols: list[str]) -> DataFrame | None:
    """Columns of the rows written so far, of all months unless some are given."""
    if not exists(spark, f"{table}/read_month=*"):
        return None
    t = spark.read.parquet(table)
    return (t if months is None else t.filter(F.col("read_month").isin(months))).select(*cols)


def _append_by_month(df: DataFrame, table: str) -> None:
    """Append rows partitioned by month of measurement, one file per month
    and task group."""
    (df.repartition("read_month").write.mode("append").partitionBy("read_month")
     .parquet(table))


# ---------------------------------------------------------------------------
# Readings, each written once


def ingest_readings_batch(table: str) -> Callable[[DataFrame, int], None]:
    """Batch function: keep each reading's earliest delivery in the batch,
    drop readings already in ``table``, append the rest by day."""

    def fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = w.dedup_readings(batch)
        if first.isEmpty():
            return
        # A repeated delivery may name another time of measurement, hence another month.
        seen = _existing(spark, table, None, ["reading_id"])
        new = first if seen is None else first.join(seen, "reading_id", "left_anti")
        _append_by_month(new.withColumn("read_month", _month()), table)

    return fn


def read_readings_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*w.READING_COLUMNS)


# ---------------------------------------------------------------------------
# Daily missing counts


def daily_missing_batch(seen_table: str, counts_table: str) -> Callable[[DataFrame, int], None]:
    """Batch function: record readings not seen before (one row per reading,
    with its missing flags), then recompute the counts of every day the
    batch touches and overwrite those days' partitions."""

    def fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = w.dedup_readings(batch)
        months = _months_of(first)
        if not months:
            return
        seen = _existing(spark, seen_table, months, ["reading_id"])
        new = first if seen is None else first.join(seen, "reading_id", "left_anti")
        flags = [is_missing_number(F.col(m)).cast("int").alias(f"m{i}")
                 for i, m in enumerate(w.MEASURES)]
        _append_by_month(new.select("reading_id", _month().alias("read_month"),
                                    F.to_date("read_at").alias("read_day"), *flags), seen_table)
        rows = spark.read.parquet(seen_table).filter(F.col("read_month").isin(months))
        per_day = rows.groupBy("read_month", "read_day").agg(
            F.count(F.lit(1)).alias("n_readings"),
            *[F.sum(f"m{i}").alias(f"s{i}") for i in range(len(w.MEASURES))])
        pairs = F.array(*[F.struct(F.lit(m).alias("measure"),
                                   F.col(f"s{i}").cast("long").alias("n_missing"))
                          for i, m in enumerate(w.MEASURES)])
        counts = per_day.select("read_month", F.col("read_day").alias("day"), "n_readings",
                                F.inline(pairs))
        key = "spark.sql.sources.partitionOverwriteMode"
        old = spark.conf.get(key, None)
        spark.conf.set(key, "dynamic")
        try:
            (counts.repartition("read_month").write.mode("overwrite")
             .partitionBy("read_month").parquet(counts_table))
        finally:
            if old is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old)

    return fn


def read_daily_counts(spark: SparkSession, counts_table: str) -> DataFrame:
    return spark.read.parquet(counts_table).select(
        F.col("day").cast("date").alias("day"), "measure", "n_readings", "n_missing")


# ---------------------------------------------------------------------------
# Export files


def ingest_exports_batch(target: str) -> Callable[[DataFrame, int], None]:
    """Batch function: ingest the lines of the files in the batch."""

    def fn(batch: DataFrame, batch_id: int) -> None:
        ex.ingest_export_files(batch, target)

    return fn


# ---------------------------------------------------------------------------
# k-means scoring of new readings


def fit_and_save_centers(history: DataFrame, k: int, path: str) -> None:
    """Fit k-means on the history points (first k distinct vectors as starts)
    and save the centres as a table. Every round reads the points, so they are stored first."""
    centers = km.kmeans_fit(materialize(history), k)
    km.centers_table(history.sparkSession, {k: centers}).write.mode("overwrite").parquet(path)


def load_centers(spark: SparkSession, path: str):
    import numpy as np
    rows = spark.read.parquet(path).orderBy("cluster_id").collect()
    return np.array([r["center"] for r in rows], dtype=np.float64)


def score_batch(centers, scored_table: str, split_at, until
                ) -> Callable[[DataFrame, int], None]:
    """Batch function: score new readings of the scoring period by their
    distance to the saved centres; readings already scored are skipped."""

    def fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pts = w.reading_points(batch, drop_zero=True)
        pts = pts.filter((F.col("read_at") >= F.lit(split_at)) & (F.col("read_at") < F.lit(until)))
        scored = materialize(km.kmeans_assign(pts.withColumn("read_month", _month()), centers, "read_month")
                             .withColumnRenamed("id", "reading_id"))
        months = [r[0] for r in scored.select("read_month").distinct().collect()]
        if not months:
            return
        seen = _existing(spark, scored_table, months, ["reading_id"])
        if seen is not None:
            scored = scored.join(seen, "reading_id", "left_anti")
        _append_by_month(scored, scored_table)

    return fn
