"""Column profiles that are stored file by file and merged when they are read.

A file's profile holds, for each column, its numbers of rows and of missing cells and two HyperLogLog
sketches: of its values, and of those that are not numbers. Sketches of several files merge
into that of all their values, each counted once. So a new file is read once, earlier ones
never again, and the profile of any set of files is a small aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesift.functions.missing import is_missing, is_numeric_text
from tablesift.operators.encoding import HLL_LG_K, column_action
from tablesift.session import exists

PROFILE_SCHEMA = "file string, column string, n_rows long, n_missing long, levels binary, texts binary"


def file_profiles(lines: DataFrame, cols: list[str], file_col: str) -> DataFrame:
    """``(file, column, n_rows, n_missing, levels, texts)`` for every file in ``lines``, in one
    pass; only counts and sketches are shuffled."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(cols):
        missing, value = is_missing(lines, c), F.col(c).cast("string")
        text = ~missing & ~is_numeric_text(value)
        aggs += [F.count_if(missing).alias(f"m{i}"),
                 F.hll_sketch_agg(F.when(~missing, value), HLL_LG_K).alias(f"l{i}"),
                 F.hll_sketch_agg(F.when(text, value), HLL_LG_K).alias(f"t{i}")]
    columns = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("n_missing"),
                                 F.col(f"l{i}").alias("levels"), F.col(f"t{i}").alias("texts"))
                        for i, c in enumerate(cols)])
    return (lines.groupBy(F.col(file_col).alias("file")).agg(*aggs)
            .select("file", "n_rows", F.inline(columns))
            .select("file", "column", "n_rows", "n_missing", "levels", "texts"))


def stored_profiles(spark: SparkSession, path: str) -> DataFrame:
    """The profiles kept under ``path``; none if nothing was added yet."""
    if not exists(spark, f"{path}/*.parquet"):
        return spark.createDataFrame([], PROFILE_SCHEMA)
    return spark.read.schema(PROFILE_SCHEMA).parquet(path)


def add_files(lines: DataFrame, cols: list[str], file_col: str, path: str) -> None:
    """Store the profiles of the files in ``lines`` under ``path``. Files that are stored already
    are left out, so adding one again changes nothing."""
    known = stored_profiles(lines.sparkSession, path).select(F.col("file").alias(file_col)).distinct()
    new = lines.join(known, file_col, "left_anti")
    file_profiles(new, cols, file_col).write.mode("append").parquet(path)


def running_plans(profiles: DataFrame, period: Column) -> DataFrame:
    """``(period, column, n_rows, missing_ratio, estimated_levels, action)``: for every period, a
    number derived from ``file``, what all files up to its end say of each column."""
    merged = (profiles.groupBy(period.alias("period"), "column")
              .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_missing").alias("n_missing"),
                   F.hll_union_agg("levels").alias("levels"), F.hll_union_agg("texts").alias("texts")))
    so_far = Window.partitionBy("column").orderBy("period")
    totals = merged.select(
        "period", "column", F.sum("n_rows").over(so_far).alias("n_rows"),
        F.sum("n_missing").over(so_far).alias("n_missing"),
        F.hll_sketch_estimate(F.hll_union_agg("levels").over(so_far)).alias("n_levels"),
        F.hll_sketch_estimate(F.hll_union_agg("texts").over(so_far)).alias("n_non_numeric"))
    return (totals.withColumn("missing_ratio", F.col("n_missing") / F.col("n_rows"))
            .select("period", "column", "n_rows", "missing_ratio",
                    F.col("n_levels").cast("double").alias("estimated_levels"), column_action().alias("action")))
