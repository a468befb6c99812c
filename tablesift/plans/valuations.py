"""Jobs over condominium valuation lines, read from yearly tab-separated files
with every field kept as text.

A line has 32 text fields: the property and two comparable rentals.
Header lines repeat inside files (every field equals its column name) and
are removed before classification and encoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesift.functions.missing import is_missing_text, is_numeric_text
from tablesift.operators.column_history import add_files, running_plans, stored_profiles
from tablesift.operators.encoding import (
    EncoderPlan,
    approx_classify_columns,
    classify_columns,
    fit_encoder,
    numeric_profile,
    sample_levels,
)
from tablesift.operators.lof import lof
from tablesift.operators.neighbors import k_distance, knn_lists
from tablesift.operators.profiles import (
    drop_sparse_columns,
    missing_profile,
    row_completeness,
    rows_with_missing,
)
from tablesift.operators.results import top_n
from tablesift.session import materialize, read_table, work_path, written
from tablesift.sources.delimited import drop_header_rows
from tablesift.sources.records import read_records

META = ("row_id", "source_file", "line_no")
# Number columns of a valuation line, by kind.
INTEGER_FIELDS = ["year_built", "total_units", "gross_sqft", "est_gross_income",
                  "full_market_value",
                  "comp1_year_built", "comp1_total_units", "comp1_gross_sqft",
                  "comp1_full_market_value",
                  "comp2_year_built", "comp2_total_units", "comp2_gross_sqft",
                  "comp2_full_market_value"]
DECIMAL_FIELDS = ["gross_income_per_sqft", "market_value_per_sqft",
                  "comp1_gross_income_per_sqft", "comp1_dist_miles",
                  "comp2_gross_income_per_sqft", "comp2_dist_miles"]


def valuation_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "valuation_rows")


def fields_of(df: DataFrame) -> list[str]:
    """The text fields of a line, in table order."""
    return [c for c in df.columns if c not in META]


def fiscal_year(col: str = "source_file") -> Column:
    """The number after ``fy`` in a file path."""
    return F.regexp_extract(F.col(col), r"fy(\d+)", 1).cast("int")


def kept_lines(spark: SparkSession, folder: str) -> DataFrame:
    rows = valuation_rows(spark, folder)
    return drop_header_rows(rows, fields_of(rows))


def read_valuation_files(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the yearly files under ``path`` with the file and line it starts on; a
    file's first line is its header, later repeats of it are kept."""
    return read_records(spark, path).withColumnRenamed("file", "source_file")


def drop_header_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return kept_lines(spark, folder)


def row_completeness_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = valuation_rows(spark, folder)
    return row_completeness(rows, fields_of(rows)).select("row_id", "n_filled", "n_missing")


def rows_with_missing_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = valuation_rows(spark, folder)
    return rows_with_missing(rows, fields_of(rows)).select("row_id", "source_file", "line_no",
                                                           "n_missing")


def drop_sparse_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table without the fields that miss more than 10% of their cells; return
    which fields these are."""
    rows = valuation_rows(spark, folder)
    decisions, trimmed = drop_sparse_columns(rows, fields_of(rows), 0.1)
    return written(spark, "dense-valuations", decisions=decisions, rows=trimmed)["decisions"]


def numeric_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = valuation_rows(spark, folder)
    return numeric_profile(rows, fields_of(rows))


def sample_levels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values per field in a seeded 10% sample of lines."""
    rows = valuation_rows(spark, folder)
    return sample_levels(rows, fields_of(rows), 0.1, seed=0, id_col="row_id")


def classify_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = kept_lines(spark, folder)
    return classify_columns(rows, fields_of(rows))


def approx_classify_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = kept_lines(spark, folder)
    return approx_classify_columns(rows, fields_of(rows))


def quality_report_by_file_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells per file and field, header lines included."""
    rows = valuation_rows(spark, folder)
    return missing_profile(rows, fields_of(rows), ["source_file"])


# ---------------------------------------------------------------------------
# Encoding and detectors


def fit_valuation_encoder(lines: DataFrame) -> EncoderPlan:
    plan, _ = fit_encoder(lines, fields_of(lines))
    return plan


def auto_encode(lines: DataFrame, plan_path: str | None = None
                ) -> tuple[EncoderPlan, DataFrame]:
    """Fit the encoder on ``lines`` (header lines already dropped), optionally
    save the plan, and return it with the long feature table."""
    plan = fit_valuation_encoder(lines)
    if plan_path:
        plan.save(lines.sparkSession, plan_path)
    return plan, plan.transform_long(lines, "row_id")


def auto_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    """All-numeric features of the kept lines; the plan and the feature
    table are written, and the feature table is returned."""
    lines = kept_lines(spark, folder)
    base = work_path(spark, "valuation-encoding")
    _, feats = auto_encode(lines, f"{base}/plan")
    feats.write.mode("overwrite").parquet(f"{base}/features")
    return spark.read.parquet(f"{base}/features")


def encoder_fit_transform_new_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on fiscal years 2021-2023, save the plan, reload it and apply it
    unchanged to the 2024 lines."""
    lines = kept_lines(spark, folder).withColumn("_fy", fiscal_year())
    history = lines.filter(F.col("_fy").between(2021, 2023)).drop("_fy")
    new = lines.filter(F.col("_fy") == 2024).drop("_fy")
    path = work_path(spark, "valuation-plan")
    fit_valuation_encoder(history).save(spark, path)
    plan = EncoderPlan.load(spark, path)
    return plan.transform_long(new, "row_id")


def encoded_points(spark: SparkSession, folder: str) -> DataFrame:
    lines = kept_lines(spark, folder)
    plan = fit_valuation_encoder(lines)
    return materialize(plan.transform_vector(lines, "row_id"))


def kdistance_allpairs_job(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ten lines farthest from their k-th nearest neighbour after encoding."""
    pts = encoded_points(spark, folder)
    kd = k_distance(knn_lists(pts, k))
    top = top_n(kd, "k_distance", 10, "id")
    return top.select(F.col("id").alias("row_id"), "rank", "k_distance", "neighbors")


def lof_allpairs_job(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ten lines with the highest LOF after encoding."""
    pts = encoded_points(spark, folder)
    top = top_n(lof(pts, k), "lof", 10, "id")
    return top.select(F.col("id").alias("row_id"), "rank", "lof", "lrd", "k_distance")


# ---------------------------------------------------------------------------
# Typed ingestion and the latest valuation per property

_INT_TEXT = r"^[+-]?\d+$"
_DEC_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def validate_valuations(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into typed rows and a quarantine naming the first failing
    column. Missing cells become NULL; number cells must be digits with an
    optional sign (and one decimal point in decimal columns) after trimming
    spaces; the property code must be present."""
    checks = [F.when(is_missing_text(F.col("boro_block_lot")), F.lit("boro_block_lot"))]
    typed = {}
    for c, pattern, dtype in ([(c, _INT_TEXT, "int" if c == "year_built" else "long") for c in INTEGER_FIELDS]
                              + [(c, _DEC_TEXT, "double") for c in DECIMAL_FIELDS]):
        miss = is_missing_text(F.col(c))
        t = F.trim(F.col(c))
        ok = miss | (F.coalesce(t.rlike(pattern), F.lit(False)) & t.try_cast(dtype).isNotNull())
        checks.append(F.when(~ok, F.lit(c)))
        typed[c] = F.when(miss, F.lit(None).cast(dtype)).otherwise(t.try_cast(dtype))
    checked = lines.withColumn("failed_column", F.coalesce(*checks))
    good = (checked.filter(F.col("failed_column").isNull())
            .select("row_id", fiscal_year().alias("fiscal_year"), "source_file", "line_no",
                    "boro_block_lot",
                    *[c for c in fields_of(lines) if c not in typed and c != "boro_block_lot"],
                    *[typed[c].alias(c) for c in INTEGER_FIELDS + DECIMAL_FIELDS]))
    bad = checked.filter(F.col("failed_column").isNotNull()).select(
        "row_id", "source_file", "line_no", "failed_column")
    return good, bad


def valuation_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write typed valuation rows and a quarantine; return the typed rows."""
    good, bad = validate_valuations(kept_lines(spark, folder))
    base = work_path(spark, "valuation-ingest")
    good.write.mode("overwrite").parquet(f"{base}/typed")
    bad.write.mode("overwrite").parquet(f"{base}/quarantine")
    typed = spark.read.parquet(f"{base}/typed")
    return typed.select("row_id", "fiscal_year", "boro_block_lot", "year_built", "total_units",
                        "gross_sqft", "full_market_value", "market_value_per_sqft")


LATEST_COLUMNS = ["boro_block_lot", "fiscal_year", "row_id", "address", "full_market_value"]


def merge_latest(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch into a table keyed by ``boro_block_lot``: a row replaces
    the stored one if its fiscal year is larger, or equal with a larger
    row_id. Merging the same batch again changes nothing."""
    rows = batch if target is None else target.unionByName(batch)
    rest = [c for c in rows.columns if c not in ("boro_block_lot", "fiscal_year", "row_id")]
    best = (rows.groupBy("boro_block_lot")
            .agg(F.max(F.struct("fiscal_year", "row_id", *rest)).alias("_b")))
    return best.select("boro_block_lot", *[F.col(f"_b.{c}").alias(c)
                                           for c in ["fiscal_year", "row_id", *rest]])


def upsert_yearly_files(lines: DataFrame, target_path: str) -> DataFrame:
    """Merge the lines file year by file year into versioned snapshots under
    ``target_path``; returns the final snapshot."""
    spark = lines.sparkSession
    valid = (lines.filter(~is_missing_text(F.col("boro_block_lot")))
             .select("boro_block_lot", fiscal_year().alias("fiscal_year"), "row_id",
                     "address", "full_market_value"))
    valid = materialize(valid)
    years = sorted(r[0] for r in valid.select("fiscal_year").distinct().collect())
    current = None
    for v, year in enumerate(years):
        merged = merge_latest(current, valid.filter(F.col("fiscal_year") == year))
        path = f"{target_path}/v{v:05d}"
        merged.write.mode("overwrite").parquet(path)
        current = spark.read.parquet(path)
    return current


def latest_valuation_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    target = work_path(spark, "latest-valuation")
    out = upsert_yearly_files(kept_lines(spark, folder), target)
    return out.select(*LATEST_COLUMNS)


# ---------------------------------------------------------------------------
# Missing patterns, encoder drift


def missing_patterns(lines: DataFrame) -> DataFrame:
    """``(missing_columns, n_missing, n_rows)``: which fields are missing together.
    Lines are counted by pattern, so only distinct patterns are shuffled."""
    names = fields_of(lines)
    gone = F.filter(F.array(*[F.when(is_missing_text(c), F.lit(c)) for c in names]),
                    lambda c: c.isNotNull())
    return (lines.select(F.array_join(gone, ",").alias("missing_columns"),
                         F.size(gone).cast("int").alias("n_missing"))
            .groupBy("missing_columns", "n_missing").agg(F.count(F.lit(1)).alias("n_rows")))


def missing_patterns_job(spark: SparkSession, folder: str) -> DataFrame:
    return missing_patterns(kept_lines(spark, folder))


def encoder_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(column, fitted_action, new_action, n_unseen)``: each field's role by the old
    and by the new lines, and the new cells that an encoder fitted on the old cannot
    represent: text in a numeric field, or a level it has not met."""
    names = fields_of(old)
    fitted = classify_columns(old, names).select("column", F.col("action").alias("fitted_action"))
    fresh = classify_columns(new, names).select("column", F.col("action").alias("new_action"))
    fitted = materialize(fitted)
    action = {r.column: r.fitted_action for r in fitted.collect()}
    numeric = [c for c in names if action.get(c) == "numeric"]
    levels = [c for c in names if action.get(c) == "one_hot"]
    text = [F.count_if(~is_missing_text(c) & ~F.coalesce(is_numeric_text(c), F.lit(False))).alias(c)
            for c in numeric]
    # A one-hot field has at most 100 levels, so its old levels fit in an expression.
    level = lambda c: F.when(is_missing_text(c), F.lit("")).otherwise(F.col(c))
    known = (old.agg(*[F.collect_set(level(c)).alias(c) for c in levels]).first().asDict()
             if levels else {})
    unseen = [F.count_if(~level(c).isin(known[c]) if known[c] else F.lit(True)).alias(c) for c in levels]
    counts = (new.agg(*text, *unseen).unpivot([], numeric + levels, "column", "n_unseen")
              if numeric or levels else old.sparkSession.createDataFrame([], "column string, n_unseen long"))
    return (fitted.join(fresh, "column").join(counts, "column", "left")
            .select("column", "fitted_action", "new_action", "n_unseen"))


def encoder_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of the 2024 lines from those of fiscal years 2021 to 2023."""
    lines = kept_lines(spark, folder).withColumn("_fy", fiscal_year())
    return encoder_drift(lines.filter(F.col("_fy").between(2021, 2023)).drop("_fy"),
                         lines.filter(F.col("_fy") == 2024).drop("_fy"))


# ---------------------------------------------------------------------------
# Column actions over the years


def column_plan_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every field's clean-up action after each fiscal year's files, from stored profiles: the lines of a
    file are read when it arrives and never again."""
    lines, path = kept_lines(spark, folder), work_path(spark, "column-profiles")
    files = lines.select("source_file", fiscal_year().alias("year")).distinct().collect()
    for year in sorted({f.year for f in files}):
        arrived = lines.filter(F.col("source_file").isin([f.source_file for f in files if f.year == year]))
        add_files(arrived, fields_of(lines), "source_file", path)
    return running_plans(stored_profiles(spark, path), fiscal_year("file")).withColumnRenamed("period", "fiscal_year")


# ---------------------------------------------------------------------------
# Comparable rentals, market values

#: Details of a comparable rental that its own lines hold as well.
DETAILS = ["address", "neighborhood", "building_class", "year_built", "total_units", "gross_sqft"]


def restore_comparables(lines: DataFrame) -> DataFrame:
    """``lines`` with missing details of comparables filled in from the comparable's own latest line that has
    them, and ``restored``, an array of ``(column, value, source_row_id)`` with one entry per cell that
    was missing. Value and source are NULL where no line has the detail."""
    latest = (lines.filter(~is_missing_text("boro_block_lot")).groupBy(F.col("boro_block_lot").alias("_code"))
              .agg(*[F.max(F.when(~is_missing_text(d), F.struct(fiscal_year().alias("year"), "row_id", F.col(d).alias("value"))))
                     .alias(f"_{d}") for d in DETAILS]))
    out, cells = lines, []
    for comp in ("comp1", "comp2"):
        # A missing code becomes one of its own, since equal ones would meet in one task.
        code = F.col(f"{comp}_boro_block_lot")
        own = F.when(is_missing_text(code), F.concat(F.lit("\0"), F.col("row_id").cast("string"))).otherwise(code)
        found = latest.select("_code", *[F.col(f"_{d}").alias(f"_{comp}_{d}") for d in DETAILS])
        out = out.withColumn("_code", own).join(found, "_code", "left").drop("_code")
        cells += [f"{comp}_{d}" for d in DETAILS]
    restored = F.array(*[F.when(is_missing_text(c), F.struct(F.lit(c).alias("column"), F.col(f"_{c}.value").alias("value"),
                                                             F.col(f"_{c}.row_id").alias("source_row_id"))) for c in cells])
    filled = {c: F.when(is_missing_text(c), F.coalesce(F.col(f"_{c}.value"), F.col(c))).otherwise(F.col(c)) for c in cells}
    return out.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in lines.columns],
                      F.filter(restored, lambda r: r.isNotNull()).alias("restored"))


def restore_comparables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valuation lines with restored comparables; return the cells that were missing."""
    lines = written(spark, "restored-valuations", lines=restore_comparables(kept_lines(spark, folder)))["lines"]
    return lines.select("row_id", F.inline("restored"))


def market_value_scores(typed: DataFrame) -> DataFrame:
    """``(boro_block_lot, fiscal_year, row_id, full_market_value, usual_value, factor)``: how many times each
    property's value is above or below the median of its other years. A year counts by its last line, and
    properties with a single year are left out."""
    years = (typed.filter("full_market_value > 0").groupBy("boro_block_lot", "fiscal_year")
             .agg(F.max(F.struct("row_id", "full_market_value")).alias("last"))
             .select("boro_block_lot", F.struct("fiscal_year", "last.*").alias("year")))
    # A property has as many entries as there are fiscal years.
    lots = years.groupBy("boro_block_lot").agg(F.collect_list("year").alias("years")).filter(F.size("years") > 1)
    each = lots.select("boro_block_lot", "years", F.inline("years"))
    others = F.array_sort(F.transform(F.filter("years", lambda y: y["fiscal_year"] != F.col("fiscal_year")),
                                      lambda y: y["full_market_value"].cast("double")))
    n = F.size("others")
    usual = (F.get("others", F.floor((n - 1) / 2).cast("int")) + F.get("others", F.floor(n / 2).cast("int"))) / 2
    value = F.col("full_market_value")
    return (each.withColumn("others", others).withColumn("usual_value", usual)
            .select("boro_block_lot", "fiscal_year", "row_id", "full_market_value", "usual_value",
                    F.greatest(value / F.col("usual_value"), F.col("usual_value") / value).alias("factor")))


def market_value_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return market_value_scores(validate_valuations(kept_lines(spark, folder))[0])
