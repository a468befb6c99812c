"""Ranking, previews, row numbering and SQL views over results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, score: str, n: int, id_col: str = "id",
          rank_col: str = "rank") -> DataFrame:
    """The n rows with the highest ``score``, ties by smaller ``id_col``, with
    ``rank`` 1..n. Spark plans this as a bounded top-k, not a full sort."""
    order = [F.col(score).desc(), F.col(id_col).asc()]
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group_col: str, score: str, n: int, id_col: str = "id",
                    rank_col: str = "rank") -> DataFrame:
    """The n highest scores within each group (ties by smaller id)."""
    w = Window.partitionBy(group_col).orderBy(F.col(score).desc(), F.col(id_col).asc())
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .filter(F.col(rank_col) <= n))


def preview(df: DataFrame, order_cols: list[str], n: int = 5) -> DataFrame:
    """The first n rows in the given order, all columns unchanged."""
    return df.orderBy(*order_cols).limit(n)


def with_row_id(df: DataFrame, order_cols: list[str | Column], name: str = "row_id"
                ) -> DataFrame:
    """Number rows 0, 1, 2, ... in the given order with no gaps.

    The table is range-partitioned by the order, each partition is counted,
    and the counts (one number per partition) give each partition its
    offset; no step moves the table into one task. The result is
    materialised so that the numbers do not change between reads.
    """
    from tablesift.session import materialize

    spark = df.sparkSession
    n_parts = max(1, spark.sparkContext.defaultParallelism)
    ordered = df.repartitionByRange(n_parts, *order_cols).sortWithinPartitions(*order_cols)
    # Within a partition, monotonically_increasing_id counts up from
    # partition_index << 33 in row order, which is the sorted order here.
    ordered = materialize(ordered.withColumn("_part", F.spark_partition_id())
                          .withColumn("_pos", F.monotonically_increasing_id()
                                      - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    counts = sorted((r["_part"], r["n"]) for r in
                    ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, run = [], 0
    for part, n in counts:
        offsets.append((int(part), int(run)))
        run += n
    offs = spark.createDataFrame(offsets, "_part int, _offset long")
    numbered = (ordered.join(F.broadcast(offs), "_part")
                .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("long"))
                .drop("_part", "_offset", "_pos"))
    return materialize(numbered)


def scored_view(df: DataFrame, scores: DataFrame, name: str, id_col: str = "id") -> DataFrame:
    """Join scores to their rows and register the result as temporary view
    ``name``, so SQL can query it. Returns the view as a DataFrame."""
    joined = df.join(scores, id_col)
    joined.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
