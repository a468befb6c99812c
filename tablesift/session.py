"""Session helpers: reading tables by name, materialising reused results and
choosing folders for written tables.

Written tables and checkpoints go under the folder the session names in
``spark.checkpoint.dir``, which on a cluster is shared storage. Nothing is
written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when it is unset."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several later uses.

    With a checkpoint folder the result is written there and its lineage is
    cut, so a lost executor costs a re-read rather than a recomputation.
    Without one it is persisted to memory and disk; lost blocks are then
    recomputed from lineage.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def stored(df: DataFrame) -> DataFrame:
    """Like ``materialize``, for large tables of numbers and lists. With a checkpoint folder
    they are written there as compressed columns, which take far fewer bytes than the rows
    of a checkpoint, and later steps read only the columns that they need."""
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        return materialize(df)
    path = work_path(spark, "stored")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path for a table this run writes, under the checkpoint folder."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to shared storage before running jobs "
            "that write tables")
    return f"{base.rstrip('/')}/tables/{name}-{uuid.uuid4().hex[:12]}"


def written(spark: SparkSession, job: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write the tables that a job makes side by side into a fresh folder, and read them back."""
    base = work_path(spark, job)
    for name, df in tables.items():
        df.write.parquet(f"{base}/{name}")
    return {name: spark.read.schema(df.schema).parquet(f"{base}/{name}") for name, df in tables.items()}


def exists(spark: SparkSession, pattern: str) -> bool:
    """Whether a path matches ``pattern``. Errors of the storage are raised."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return found is not None and len(found) > 0
