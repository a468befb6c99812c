"""Missing-value profiles, row checks and simple clean-up steps.

Every profile is a single aggregation over the table (partial aggregation
runs before the shuffle), followed by an unpivot of one row per group into
one row per column. The number of Spark jobs does not grow with the number
of columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesift.functions.missing import MISSING_TOKENS, is_missing


def text_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def missing_count_expr(df: DataFrame, cols: list[str],
                       tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Number of missing cells among ``cols`` in each row."""
    terms = [is_missing(df, c, tokens).cast("long") for c in cols]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def row_completeness(df: DataFrame, cols: list[str],
                     tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Add ``n_filled`` and ``n_missing``, counted over ``cols``, to each row."""
    return (df.withColumn("n_missing", missing_count_expr(df, cols, tokens))
            .withColumn("n_filled", F.lit(len(cols)).cast("long") - F.col("n_missing")))


def rows_with_missing(df: DataFrame, cols: list[str],
                      tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Rows with at least one missing cell among ``cols``, with ``n_missing``."""
    return (df.withColumn("n_missing", missing_count_expr(df, cols, tokens))
            .filter(F.col("n_missing") > 0))


def _unpivot_counts(wide: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """(keys, n_rows, m_<col>...) -> (keys, column, n_rows, n_missing, missing_ratio)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"m_{i}").alias("n_missing"))
                      for i, c in enumerate(cols)])
    return (wide.select(*keys, "n_rows", F.inline(pairs))
            .withColumn("missing_ratio",
                        F.when(F.col("n_rows") > 0,
                               F.col("n_missing").cast("double") / F.col("n_rows"))))


def missing_profile(df: DataFrame, cols: list[str] | None = None,
                    group_cols: list[str] | None = None,
                    tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Missing share of each column, for the whole table or per group.

    Returns ``(group_cols..., column, n_rows, n_missing, missing_ratio)``.
    """
    cols = cols if cols is not None else df.columns
    group_cols = group_cols or []
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.sum(is_missing(df, c, tokens).cast("long")).alias(f"m_{i}") for i, c in enumerate(cols)]
    wide = df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)
    out = _unpivot_counts(wide, group_cols, cols)
    return out.withColumn("n_missing", F.coalesce(F.col("n_missing"), F.lit(0)).cast("long"))


def null_profile(df: DataFrame, cols: list[str] | None = None,
                 tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """``(column, n_rows, n_missing, missing_ratio)`` for each column."""
    return missing_profile(df, cols, None, tokens)


def drop_sparse_columns(df: DataFrame, cols: list[str] | None = None, max_missing: float = 0.1,
                        tokens: tuple[str, ...] = MISSING_TOKENS) -> tuple[DataFrame, DataFrame]:
    """Decide which columns to drop because their missing share is above
    ``max_missing`` (a share equal to the limit is kept).

    Returns ``(decisions, trimmed)``: decisions is ``(column, missing_ratio,
    kept)``; trimmed is ``df`` without the dropped columns. Only one row per
    column reaches the driver.
    """
    cols = cols if cols is not None else df.columns
    decisions = (null_profile(df, cols, tokens)
                 .select("column", "missing_ratio",
                         (F.coalesce(F.col("missing_ratio"), F.lit(0.0)) <= max_missing)
                         .alias("kept")))
    decided = decisions.collect()
    dropped = [r["column"] for r in decided if not r["kept"]]
    spark = df.sparkSession
    fixed = spark.createDataFrame(
        [(r["column"], r["missing_ratio"], r["kept"]) for r in decided],
        "column string, missing_ratio double, kept boolean")
    return fixed, df.drop(*dropped)


def fill_missing(df: DataFrame, cols: list[str], value: float = 0.0,
                 tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Replace missing cells of ``cols`` with ``value``; other values stay."""
    repl = {c: F.when(is_missing(df, c, tokens), F.lit(value).cast(df.schema[c].dataType))
            .otherwise(F.col(c)) for c in cols}
    return df.withColumns(repl)


def drop_zero_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows whose values in ``cols`` are all zero (negative zero included)."""
    any_nonzero = F.lit(False)
    for c in cols:
        any_nonzero = any_nonzero | (F.col(c) != 0.0)
    return df.filter(any_nonzero)
