"""Column typing and encoding.

Profiling (``numeric_profile``, ``classify_columns``, ``category_levels``)
unpivots the table into ``(column, value)`` pairs and aggregates them, so
all columns are profiled by one shuffle with map-side partial aggregation.
Only per-column summaries and bounded level lists reach the driver; the
encoding itself is one projection built from them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesift.functions.missing import (
    MISSING_TOKENS,
    is_missing,
    is_missing_typed,
    is_numeric_text,
    parse_number,
)
from tablesift.operators.profiles import null_profile

# Clean-up actions, in the order the rules are tried.
DROP_SPARSE = "drop_sparse"
NUMERIC = "numeric"
DROP_HIGH_CARDINALITY = "drop_high_cardinality"
DROP_MIXED = "drop_mixed"
ONE_HOT = "one_hot"


def _cells(df: DataFrame, cols: list[str], tokens: tuple[str, ...],
           keep_missing: bool = False) -> DataFrame:
    """Unpivot ``cols`` into ``(column, value, missing)`` rows, values as text."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"),
                 is_missing(df, c, tokens).alias("missing"))
        for c in cols])
    out = df.select(F.inline(pairs))
    return out if keep_missing else out.filter(~F.col("missing"))


def numeric_profile(df: DataFrame, cols: list[str],
                    tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """``(column, n_levels, n_non_numeric)``: distinct non-missing values of each
    column, and how many of them are not numeric text. Text compares exactly."""
    levels = _cells(df, cols, tokens).select("column", "value").distinct()
    prof = levels.groupBy("column").agg(
        F.count(F.lit(1)).alias("n_levels"),
        F.count_if(~is_numeric_text(F.col("value"))).alias("n_non_numeric"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return (names.join(prof, "column", "left")
            .select("column", F.coalesce("n_levels", F.lit(0)).cast("long").alias("n_levels"),
                    F.coalesce("n_non_numeric", F.lit(0)).cast("long").alias("n_non_numeric")))


def column_action(max_missing: float = 0.1, max_categories: int = 10, max_levels: int = 100) -> Column:
    """The clean-up action by ``missing_ratio``, ``n_non_numeric`` and ``n_levels``, first rule winning."""
    ratio = F.coalesce(F.col("missing_ratio"), F.lit(0.0))
    return (F.when(ratio > max_missing, F.lit(DROP_SPARSE))
            .when(F.col("n_non_numeric") == 0, F.lit(NUMERIC))
            .when(F.col("n_non_numeric") > max_categories, F.lit(DROP_HIGH_CARDINALITY))
            .when(F.col("n_levels") > max_levels, F.lit(DROP_MIXED))
            .otherwise(F.lit(ONE_HOT)))


def classify_columns(df: DataFrame, cols: list[str], max_missing: float = 0.1,
                     max_categories: int = 10, max_levels: int = 100,
                     tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """``(column, action, missing_ratio, n_levels, n_non_numeric)``.

    First rule wins: missing share above ``max_missing`` -> drop_sparse; no
    non-numeric value -> numeric; more than ``max_categories`` non-numeric
    values -> drop_high_cardinality; more than ``max_levels`` levels ->
    drop_mixed; else one_hot.
    """
    miss = null_profile(df, cols, tokens).select("column", "missing_ratio")
    prof = numeric_profile(df, cols, tokens)
    return (miss.join(prof, "column")
            .select("column", column_action(max_missing, max_categories, max_levels).alias("action"),
                    "missing_ratio", "n_levels", "n_non_numeric"))


# log2 of the HLL sketch size: relative standard error about 0.8%, so a 5%
# error is a six-sigma event.
HLL_LG_K = 14


def _hll(c: Column) -> Column:
    """Estimated distinct count of a text column (NULLs ignored)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K))


def approx_classify_columns(df: DataFrame, cols: list[str], max_missing: float = 0.1,
                            max_categories: int = 10, max_levels: int = 100,
                            tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """As ``classify_columns`` with HyperLogLog sketches for the level counts:
    one pass over the table with a fixed-size sketch per column, no shuffle
    of values, for tables too large to count levels exactly.

    Returns ``(column, action, missing_ratio, estimated_levels)``.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(cols):
        miss = is_missing(df, c, tokens)
        val = F.col(c).cast("string")
        aggs += [F.sum(miss.cast("long")).alias(f"m_{i}"),
                 _hll(F.when(~miss, val)).alias(f"l_{i}"),
                 _hll(F.when(~miss & ~is_numeric_text(val), val)).alias(f"t_{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"m_{i}").alias("n_missing"),
                              F.col(f"l_{i}").alias("n_levels"),
                              F.col(f"t_{i}").alias("n_non_numeric"))
                     for i, c in enumerate(cols)])
    return (wide.select("n_rows", F.inline(rows))
            .withColumn("missing_ratio", F.col("n_missing").cast("double") / F.col("n_rows"))
            .select("column", column_action(max_missing, max_categories, max_levels).alias("action"),
                    "missing_ratio", F.col("n_levels").cast("double").alias("estimated_levels")))


def approx_column_levels(df: DataFrame, cols: list[str] | None = None,
                         exact_below: int = 100) -> DataFrame:
    """``(column, estimated_levels)``: distinct non-NULL values per column.

    A HyperLogLog sketch per column gives the estimate in one pass. Columns
    whose estimate is near or below ``exact_below`` are then counted
    exactly; their distinct values are few, so that second pass is small.
    Values are compared as text, which for numbers is their value.
    """
    cols = cols or df.columns
    est = df.agg(*[_hll(F.col(c).cast("string")).alias(f"e_{i}")
                   for i, c in enumerate(cols)]).collect()[0]
    small = [c for i, c in enumerate(cols) if est[f"e_{i}"] <= 2 * exact_below]
    exact: dict[str, int] = {}
    if small:
        exact_row = df.agg(*[F.count_distinct(F.col(c)).alias(f"x_{i}")
                             for i, c in enumerate(small)]).collect()[0]
        exact = {c: exact_row[f"x_{i}"] for i, c in enumerate(small)}
    rows = [(c, float(exact.get(c, est[f"e_{i}"]))) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "column string, estimated_levels double")


def drop_high_cardinality(df: DataFrame, cols: list[str], max_categories: int = 10,
                          tokens: tuple[str, ...] = MISSING_TOKENS
                          ) -> tuple[DataFrame, DataFrame]:
    """Drop text columns with more than ``max_categories`` distinct non-numeric
    values. Returns ``(decisions, trimmed)`` with decisions ``(column,
    n_non_numeric, kept)``."""
    prof = numeric_profile(df, cols, tokens).collect()
    decided = [(r["column"], r["n_non_numeric"], r["n_non_numeric"] <= max_categories)
               for r in prof]
    dropped = [c for c, _, kept in decided if not kept]
    decisions = df.sparkSession.createDataFrame(
        decided, "column string, n_non_numeric bigint, kept boolean")
    return decisions, df.drop(*dropped)


def category_levels(df: DataFrame, cols: list[str],
                    tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """``(column, level, n_rows)`` over the whole table; all missing cells of a
    column form one level written as empty text."""
    cells = _cells(df, cols, tokens, keep_missing=True)
    return (cells.select("column", F.when(F.col("missing"), F.lit("")).otherwise(F.col("value"))
                         .alias("level"))
            .groupBy("column", "level").agg(F.count(F.lit(1)).alias("n_rows")))


def sample_levels(df: DataFrame, cols: list[str], fraction: float = 0.1, seed: int = 0,
                  id_col: str | None = None) -> DataFrame:
    """``(column, value)``: distinct values of each column in a repeatable sample
    of rows, an empty or NULL cell read as ``0``.

    With ``id_col`` the sample is a hash threshold on the id, so it does not
    depend on partitioning; otherwise ``DataFrame.sample`` with the seed.
    """
    if id_col:
        h = F.xxhash64(F.lit(seed), F.col(id_col))
        bucket = F.pmod(h, F.lit(1_000_000))
        rows = df.filter(bucket < F.lit(int(round(fraction * 1_000_000))))
    else:
        rows = df.sample(fraction=fraction, seed=seed)
    pairs = F.array(*[F.struct(F.lit(c).alias("column"),
                               F.when(F.col(c).isNull() | (F.col(c).cast("string") == ""),
                                      F.lit("0")).otherwise(F.col(c).cast("string"))
                               .alias("value")) for c in cols])
    return rows.select(F.inline(pairs)).distinct()


def _levels_of(df: DataFrame, col: str, limit: int) -> list:
    """Distinct values of one column, NULL included, failing above ``limit``."""
    vals = [r[0] for r in df.select(col).distinct().limit(limit + 1).collect()]
    if len(vals) > limit:
        raise ValueError(f"column {col!r} has more than {limit} levels")
    return vals


def _sorted_levels(levels: list) -> list:
    """Levels by code point, NULL last."""
    return sorted([v for v in levels if v is not None]) + ([None] if None in levels else [])


def binary_encode(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Replace a two-level column with one 0/1 column ``bin<col>`` that is 1 for
    the smaller level by code point (NULL counts as larger).

    Fails unless the column has exactly two levels, NULL counted as a level.
    """
    levels = _levels_of(df, col, 2)
    if len(levels) != 2:
        raise ValueError(f"column {col!r} has {len(levels)} levels, not 2")
    smaller = _sorted_levels(levels)[0]
    out = name or f"bin{col}"
    return df.withColumn(out, F.col(col).eqNullSafe(F.lit(smaller)).cast("int")).drop(col)


def one_hot_long(df: DataFrame, id_col: str, col: str, levels: list[str] | None = None,
                 tokens: tuple[str, ...] = MISSING_TOKENS, max_levels: int = 100) -> DataFrame:
    """``(id, feature, value)``: one 0/1 indicator per level of ``col``, named
    ``<col>_<level>``; missing cells form the level ``''``. No level is left
    out. Levels default to all values over the whole table."""
    miss = is_missing(df, col, tokens)
    level = F.when(miss, F.lit("")).otherwise(F.col(col).cast("string"))
    if levels is None:
        levels = [r[0] for r in df.select(level.alias("l")).distinct()
                  .limit(max_levels + 1).collect()]
        if len(levels) > max_levels:
            raise ValueError(f"column {col!r} has more than {max_levels} levels")
        levels = sorted(levels)
    feats = F.array(*[F.struct(F.lit(f"{col}_{lv}").alias("feature"),
                               (level == F.lit(lv)).cast("int").alias("value"))
                      for lv in levels])
    return df.select(F.col(id_col), F.inline(feats))


def one_hot_columns(df: DataFrame, col: str, levels: list[str],
                    tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Append a 0/1 column per level and drop ``col`` (wide form).

    Names are ``<col>_<level>``; names that collide without regard to case get
    a numeric suffix so that every column stays selectable.
    """
    miss = is_missing(df, col, tokens)
    level = F.when(miss, F.lit("")).otherwise(F.col(col).cast("string"))
    taken = {c.lower() for c in df.columns}
    new = {}
    for lv in levels:
        name = f"{col}_{lv}"
        base, n = name, 1
        while name.lower() in taken:
            name = f"{base}_{n}"
            n += 1
        taken.add(name.lower())
        new[name] = (level == F.lit(lv)).cast("int")
    return df.withColumns(new).drop(col)


def encode_by_dtype(df: DataFrame, id_col: str, text_cols: list[str], number_cols: list[str],
                    max_levels: int = 100) -> DataFrame:
    """``(id, feature, value)`` by column type.

    Numbers pass as themselves (NULL stays NULL). A text column's levels are
    its distinct values with NULL as one level: one level yields no feature,
    two yield ``bin<col>`` (1 for the smaller level, NULL larger), 3 up to
    ``max_levels`` yield ``<col>_<level>`` indicators (``<col>_`` for NULL),
    and more fail.
    """
    feats: list[Column] = []
    for c in number_cols:
        feats.append(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")))
    for c in text_cols:
        levels = _levels_of(df, c, max_levels)
        if len(levels) <= 1:
            continue
        if len(levels) == 2:
            smaller = _sorted_levels(levels)[0]
            feats.append(F.struct(F.lit(f"bin{c}").alias("feature"),
                                  F.col(c).eqNullSafe(F.lit(smaller)).cast("double")
                                  .alias("value")))
            continue
        for lv in _sorted_levels(levels):
            feats.append(F.struct(F.lit(f"{c}_{'' if lv is None else lv}").alias("feature"),
                                  F.col(c).eqNullSafe(F.lit(lv)).cast("double").alias("value")))
    return df.select(F.col(id_col), F.inline(F.array(*feats)))


# ---------------------------------------------------------------------------
# Automatic encoder: fit a small plan, then transform with one projection.


@dataclass
class EncoderPlan:
    """Per surviving column, its action and (for one-hot) its sorted levels."""

    columns: list[tuple[str, str, list[str]]] = field(default_factory=list)
    tokens: tuple[str, ...] = MISSING_TOKENS

    @property
    def features(self) -> list[str]:
        out = []
        for col, action, levels in self.columns:
            if action == NUMERIC:
                out.append(col)
            elif action == ONE_HOT:
                out.extend(f"{col}_{lv}" for lv in levels)
        return out

    def feature_exprs(self, df: DataFrame) -> list[Column]:
        """One double expression per feature, in ``features`` order."""
        exprs = []
        for col, action, levels in self.columns:
            dtype = df.schema[col].dataType
            miss = is_missing_typed(F.col(col), dtype, self.tokens)
            if action == NUMERIC:
                val = (parse_number(F.col(col)) if isinstance(dtype, T.StringType)
                       else F.col(col).cast("double"))
                exprs.append(F.when(miss, F.lit(0.0)).otherwise(F.coalesce(val, F.lit(0.0))))
            elif action == ONE_HOT:
                level = F.when(miss, F.lit("")).otherwise(F.col(col).cast("string"))
                exprs.extend((level == F.lit(lv)).cast("double") for lv in levels)
        return exprs

    def transform_long(self, df: DataFrame, id_col: str) -> DataFrame:
        """``(id, feature, value)``, one row per row and feature."""
        pairs = F.array(*[F.struct(F.lit(n).alias("feature"), e.alias("value"))
                          for n, e in zip(self.features, self.feature_exprs(df))])
        return df.select(F.col(id_col), F.inline(pairs))

    def transform_vector(self, df: DataFrame, id_col: str) -> DataFrame:
        """``(id, x0, x1, ...)``: the features as numbered double columns."""
        return df.select(F.col(id_col).alias("id"),
                         *[e.alias(f"x{i}") for i, e in enumerate(self.feature_exprs(df))])

    def to_json(self) -> str:
        return json.dumps({"columns": [list(c) for c in self.columns],
                           "tokens": list(self.tokens)})

    @classmethod
    def from_json(cls, text: str) -> "EncoderPlan":
        d = json.loads(text)
        return cls([(c, a, list(lv)) for c, a, lv in d["columns"]], tuple(d["tokens"]))

    def plan_table(self, spark: SparkSession) -> DataFrame:
        """The plan as a table ``(column, action, levels)``."""
        return spark.createDataFrame([(c, a, lv) for c, a, lv in self.columns],
                                     "column string, action string, levels array<string>")

    def save(self, spark: SparkSession, path: str) -> None:
        self.plan_table(spark).coalesce(1).write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str,
             tokens: tuple[str, ...] = MISSING_TOKENS) -> "EncoderPlan":
        rows = spark.read.schema("column string, action string, levels array<string>").json(
            path).collect()
        order = {}
        return cls([(r["column"], r["action"], list(r["levels"] or [])) for r in
                    sorted(rows, key=lambda r: order.setdefault(r["column"], len(order)))],
                   tokens)


def fit_encoder(df: DataFrame, cols: list[str], max_missing: float = 0.1,
                max_categories: int = 10, max_levels: int = 100,
                tokens: tuple[str, ...] = MISSING_TOKENS) -> tuple[EncoderPlan, DataFrame]:
    """Classify ``cols`` and collect the levels of one-hot columns.

    Returns the plan (numeric and one-hot columns in input order, one-hot
    levels sorted, missing as ``''``) and the classification table.
    """
    classes = classify_columns(df, cols, max_missing, max_categories, max_levels, tokens)
    actions = {r["column"]: r["action"] for r in classes.collect()}
    onehot = [c for c in cols if actions[c] == ONE_HOT]
    levels: dict[str, list[str]] = {c: [] for c in onehot}
    if onehot:
        for r in category_levels(df, onehot, tokens).select("column", "level").collect():
            levels[r["column"]].append(r["level"])
    plan = EncoderPlan([(c, actions[c], sorted(levels.get(c, []))) for c in cols
                        if actions[c] in (NUMERIC, ONE_HOT)], tokens)
    return plan, classes


def assemble_features(df: DataFrame, id_col: str, cols: list[str],
                      out_col: str = "features") -> tuple[DataFrame, DataFrame]:
    """``(id, features ARRAY<DOUBLE>)`` from numeric columns, in order, unscaled.

    Rows with a NULL or non-finite value yield no vector; their ids are
    returned as the second DataFrame.
    """
    vals = [F.col(c).cast("double") for c in cols]
    ok = F.lit(True)
    for v in vals:
        ok = ok & v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    flagged = df.select(F.col(id_col), F.array(*vals).alias(out_col), ok.alias("_ok"))
    good = flagged.filter(F.col("_ok")).drop("_ok")
    bad = flagged.filter(~F.col("_ok")).select(id_col)
    return good, bad
