"""Line parsing, missing-cell rules, classification thresholds and encoders."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesift.operators.encoding import (
    EncoderPlan,
    binary_encode,
    classify_columns,
    encode_by_dtype,
    fit_encoder,
    one_hot_columns,
)
from tablesift.operators.profiles import fill_missing, null_profile, row_completeness
from tablesift.operators.results import top_n, with_row_id
from tablesift.sources.delimited import (
    drop_header_rows,
    parse_lines,
    scan_headerless,
    scan_inferred,
    scan_with_header,
)

TAB = "\t"


def lines_df(spark, lines, name="f.tsv"):
    rows = [(name, i + 1, ln) for i, ln in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_edge_lines(spark):
    # Made-up export lines covering quoting, blanks, short lines and CR endings.
    lines = ["a\tb\tc", "1\t\tx", '2\t""\ty', '3\t""""""\tz', "a\tb\tc", '4\tNaN\t"p\tq"',
             '5\t \t"s ""t"""', "6\t7", "", "8\t9\t10\r"]
    df = lines_df(spark, lines)
    rows = {r.line_no: r for r in scan_with_header(df, ["a", "b", "c"]).collect()}
    assert 1 not in rows and 9 not in rows
    assert rows[2].b is None and rows[3].b is None
    assert rows[4].b == '""'
    assert (rows[5].a, rows[5].b, rows[5].c) == ("a", "b", "c")
    assert rows[7].b == " " and rows[7].c == 's "t"'
    assert rows[8].c is None
    assert rows[10].c == "10"
    done = row_completeness(scan_with_header(df, ["a", "b", "c"]), ["a", "b", "c"])
    miss = {r.line_no: r.n_missing for r in done.collect()}
    assert miss == {2: 1, 3: 1, 4: 1, 5: 0, 6: 1, 7: 0, 8: 1, 10: 0}
    headerless = scan_headerless(df, 3)
    assert headerless.count() == len(lines) - 1


def test_inferred_types(spark):
    # Made-up numeric export with a repeated header, NaN and spaces.
    df = lines_df(spark, ["id\tv", "1\t2.5", "id\tv", "3\t NaN", " 4 \t1e3", "5\t"])
    out = scan_inferred(df, ["id", "v"])
    types = dict(out.dtypes)
    assert types["id"] == "bigint" and types["v"] == "double"
    vals = sorted((r.id, r.v) for r in out.collect())
    assert vals[0] == (1, 2.5) and np.isnan(vals[1][1]) and vals[2] == (4, 1000.0)
    assert vals[3] == (5, None)


def test_drop_header_rows_keeps_partial_matches(spark):
    df = spark.createDataFrame([("a", "b"), ("a", "x"), (None, "b"), ("a", "b")], "a string, b string")
    assert drop_header_rows(df, ["a", "b"]).count() == 2


def thresholds(spark):
    """20 rows exercising each classification threshold."""
    rows = []
    words = [f"w{i}" for i in range(11)]
    for i in range(20):
        rows.append((i,
                     "" if i < 2 else str(i * 1.5),           # at_limit: 2 missing = 10%
                     "" if i < 3 else str(i),                 # over_limit: 3 missing
                     words[i % 10],                           # ten words
                     words[i % 11],                           # eleven words
                     ["1", "2", "n/a"][i % 3],                # mixed
                     "" if i == 0 else ["x", "y"][i % 2],     # gappy
                     ["no", "yes"][i % 2],                    # flag
                     ["a", "A", "a.b"][i % 3]))               # cased
    return spark.createDataFrame(rows, "id long, at_limit string, over_limit string, ten string, "
                                       "eleven string, mixed string, gappy string, flag string, "
                                       "cased string")


def test_classification_thresholds(spark):
    df = thresholds(spark)
    cols = [c for c in df.columns if c != "id"]
    act = {r.column: r.action for r in classify_columns(df, cols).collect()}
    assert act == {"at_limit": "numeric", "over_limit": "drop_sparse", "ten": "one_hot",
                   "eleven": "drop_high_cardinality", "mixed": "one_hot", "gappy": "one_hot",
                   "flag": "one_hot", "cased": "one_hot"}
    act2 = {r.column: r.action for r in classify_columns(df, ["mixed"], max_levels=2).collect()}
    assert act2 == {"mixed": "drop_mixed"}
    plan, _ = fit_encoder(df, cols)
    feats = plan.features
    assert "gappy_" in feats and "gappy_x" in feats and "gappy_y" in feats
    assert len([f for f in feats if f.startswith("ten_")]) == 10
    long = plan.transform_long(df, "id").filter(F.col("feature") == "at_limit")
    assert sorted(r.value for r in long.collect())[:2] == [0.0, 0.0]
    wide = one_hot_columns(df, "cased", ["A", "a", "a.b"])
    assert len([c for c in wide.columns if c.lower().startswith("cased_a")]) == 3


def test_plan_round_trip(spark, tmp_path):
    df = thresholds(spark)
    plan, _ = fit_encoder(df, [c for c in df.columns if c != "id"])
    plan.save(spark, str(tmp_path / "plan"))
    again = EncoderPlan.load(spark, str(tmp_path / "plan"))
    assert again.columns == plan.columns
    assert EncoderPlan.from_json(plan.to_json()).columns == plan.columns


def test_binary_and_dtype_encoding(spark):
    df = thresholds(spark)
    out = binary_encode(df.select("id", "flag"), "flag")
    assert {r.flag_bin if False else r.binflag for r in out.filter("id % 2 = 0").collect()} == {1}
    with pytest.raises(ValueError):
        binary_encode(df.select("id", "mixed"), "mixed")
    enc = encode_by_dtype(df, "id", ["flag", "mixed"], [])
    names = {r.feature for r in enc.collect()}
    assert names == {"binflag", "mixed_1", "mixed_2", "mixed_n/a"}


def test_profiles_and_fill(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), ""), (None, "NaN"), (0.0, " ")],
                               "v double, t string")
    prof = {r.column: (r.n_missing, r.missing_ratio) for r in null_profile(df).collect()}
    assert prof == {"v": (2, 0.5), "t": (2, 0.5)}
    filled = [r.v for r in fill_missing(df, ["v"]).collect()]
    assert filled == [1.0, 0.0, 0.0, 0.0]


def test_row_ids_are_contiguous_and_ordered(spark):
    rng = np.random.default_rng(1)
    rows = [(int(i), int(t)) for i, t in zip(rng.permutation(3000), rng.integers(0, 50, 3000))]
    df = spark.createDataFrame(rows, "k long, t long").repartition(7)
    out = with_row_id(df, ["t", "k"]).toPandas().sort_values("row_id")
    assert list(out.row_id) == list(range(3000))
    assert list(zip(out.t, out.k)) == sorted(zip(out.t, out.k))


def test_top_n_ties_by_id(spark):
    df = spark.createDataFrame([(5, 1.0), (3, 2.0), (4, 2.0), (1, 0.5)], "id long, s double")
    got = [(r.id, r.rank) for r in top_n(df, "s", 3).collect()]
    assert sorted(got, key=lambda x: x[1]) == [(3, 1), (4, 2), (5, 3)]
