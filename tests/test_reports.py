"""Missing patterns, placeholders, encoder drift, clean readings and outlier
causes on small tables built here."""

import datetime as dt

import numpy as np
import pytest

from tablesift.plans import placeholders, valuations, wells


def test_missing_patterns_count_lines_by_their_missing_columns(spark):
    rows = [(1, "f", 2, "a", None), (2, "f", 3, "", "NaN"), (3, "f", 4, "b", '""'), (4, "f", 5, "x", "y")]
    df = spark.createDataFrame(rows, "row_id long, source_file string, line_no int, p string, q string")
    got = {tuple(r) for r in valuations.missing_patterns(df).collect()}
    assert got == {("q", 1, 2), ("p,q", 2, 1), ("", 0, 1)}


def test_encoder_drift_counts_cells_outside_the_fitted_plan(spark):
    schema = "row_id long, source_file string, line_no int, num string, cat string, wide string"
    old = spark.createDataFrame([(i, "f", i, str(i), "ab"[i % 2], f"w{i}") for i in range(20)], schema)
    new = spark.createDataFrame([(1, "f", 1, "oops", "c", "w"), (2, "f", 2, None, None, "w"),
                                 (3, "f", 3, "5", "a", "w")], schema)
    got = {r.column: (r.fitted_action, r.n_unseen) for r in valuations.encoder_drift(old, new).collect()}
    assert got == {"num": ("numeric", 1), "cat": ("one_hot", 2), "wide": ("drop_high_cardinality", None)}


def test_placeholders_in_text_and_decimal_columns(spark):
    rows = [("  ", 0.0), (" None ", -9999.0), ("-9999.0", 3.5), ("0", None), ("", float("nan")), ("fine", 1.0)]
    df = spark.createDataFrame(rows, "t string, d double")
    got = {(r.column, r.placeholder): r.n_cells for r in placeholders.placeholder_counts(df, "x", ["t", "d"]).collect()}
    assert got == {("t", "blank"): 1, ("t", "none"): 1, ("t", "-9999"): 1, ("t", "0"): 1, ("d", "0"): 1, ("d", "-9999"): 1}


def _readings(spark, values):
    at = dt.datetime(2022, 1, 1)
    rows = [(i, 7, at, at, *map(float, v), "ok") for i, v in enumerate(values)]
    kinds = ", ".join(f"{m} double" for m in wells.MEASURES)
    return spark.createDataFrame(rows, f"reading_id long, well_id long, read_at timestamp_ntz, "
                                       f"received_at timestamp_ntz, {kinds}, status string")


def test_clean_readings_names_the_first_reason(spark):
    near = [[10 + i, 5, 3, 100, 7, 1] for i in range(4)]
    odd = [[0] * 6, [-9999, 5, 3, 100, 7, 1], [float("nan")] + [0] * 5, [1e6, 5, 3, 100, 7, 1]]
    clean, rejected = wells.clean_readings(_readings(spark, near + odd))
    assert sorted(r.reading_id for r in clean.collect()) == [0, 1, 2, 3]
    assert {r.reading_id: r.reason for r in rejected.collect()} == {4: "zero", 5: "missing", 6: "missing", 7: "outlier"}
