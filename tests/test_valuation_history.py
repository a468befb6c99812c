"""Column actions over the years, restored comparables and market values, against plain Python."""

import os
import re
import statistics

import pytest
from pyspark.sql import functions as F

from tablesift.operators.column_history import add_files, running_plans, stored_profiles
from tablesift.operators.encoding import classify_columns
from tablesift.plans import valuations as val
from tablesift.session import exists, work_path


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not found")
    return path


def _year(file):
    return int(re.search(r"fy(\d+)", file)[1])


def _gone(text):
    return text is None or text in ("", '""') or text.lower() == "nan"


def test_actions_after_each_year(spark, folder):
    lines = val.kept_lines(spark, folder).cache()
    got = {(r.fiscal_year, r.column): r for r in val.column_plan_history_job(spark, folder).collect()}
    years = sorted({_year(r[0]) for r in lines.select("source_file").distinct().collect()})
    assert len(got) == 32 * len(years)
    for year in years:
        part = lines.filter(val.fiscal_year() <= year)
        n = part.count()
        for e in classify_columns(part, val.fields_of(lines)).collect():
            g = got[year, e.column]
            assert g.n_rows == n and g.missing_ratio == pytest.approx(e.missing_ratio)
            assert abs(g.estimated_levels - e.n_levels) <= 0.05 * e.n_levels
            if not any(abs(x - t) <= 0.05 * t for x, t in ((e.n_levels, 100), (e.n_non_numeric, 10))):
                assert g.action == e.action, (year, e.column)


def test_a_file_added_again_changes_nothing(spark):
    path = work_path(spark, "profiles-test")
    lines = spark.createDataFrame([("f1", "a"), ("f1", None), ("f2", "a"), ("f2", "7"), ("f3", None)], "file string, c string")
    assert stored_profiles(spark, path).count() == 0
    add_files(lines.filter("file = 'f1'"), ["c"], "file", path)
    add_files(lines, ["c"], "file", path)
    add_files(lines.filter("file = 'f2'").withColumn("c", F.lit("new")), ["c"], "file", path)
    plans = running_plans(stored_profiles(spark, path), F.substring("file", 2, 1).cast("int")).orderBy("period").collect()
    assert [(r.period, r.n_rows, round(r.estimated_levels)) for r in plans] == [(1, 2, 1), (2, 4, 2), (3, 5, 2)]


def test_restored_comparables(spark, folder):
    lines = val.kept_lines(spark, folder).collect()
    own, want = {}, {}
    for r in sorted(lines, key=lambda r: (_year(r.source_file), r.row_id)):
        for d in val.DETAILS:
            if not _gone(r.boro_block_lot) and not _gone(r[d]):
                own[r.boro_block_lot, d] = (r[d], r.row_id)
    for r in lines:
        for comp in ("comp1", "comp2"):
            for d in val.DETAILS:
                if _gone(r[f"{comp}_{d}"]):
                    want[r.row_id, f"{comp}_{d}"] = own.get((r[f"{comp}_boro_block_lot"], d), (None, None))
    got = val.restore_comparables_job(spark, folder).collect()
    assert len(got) == len(want) and {(r.row_id, r.column): (r.value, r.source_row_id) for r in got} == want
    assert exists(spark, f"{os.path.dirname(work_path(spark, 'x'))}/restored-valuations-*/lines/*.parquet")


def test_market_values(spark, folder):
    last = {}
    for r in sorted(val.valuation_ingest_job(spark, folder).collect(), key=lambda r: r.row_id):
        if (r.full_market_value or 0) > 0:
            last.setdefault(r.boro_block_lot, {})[r.fiscal_year] = (r.row_id, r.full_market_value)
    want = {}
    for lot, years in last.items():
        for year, (row, value) in years.items():
            if len(years) > 1:
                usual = statistics.median([v for y, (_, v) in years.items() if y != year])
                want[lot, year] = (row, value, usual, pytest.approx(max(value / usual, usual / value)))
    got = {(r[0], r[1]): tuple(r[2:]) for r in val.market_value_scores_job(spark, folder).collect()}
    assert got == want and want
