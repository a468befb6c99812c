"""Delimited text as DataFrames.

``parse_lines`` and the ``scan_*`` functions work on a table of raw lines
``(file_name, line_no, line)``, the form a line reader or an ingestion log
delivers. ``records.read_records`` reads the files themselves.

Line rules: one trailing carriage return is removed, fields are split on the
separator, a field wrapped in double quotes is unquoted (a doubled quote
inside stands for one), and an empty field, a quoted empty field or an absent
field is NULL. Fields keep their text exactly otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesift.functions.missing import (
    INTEGER_PATTERN,
    NUMERIC_PATTERN,
    strip_space,
)


def drop_header_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Remove rows in which every field of ``cols`` equals its own column name.

    A row matching only some names, or holding a NULL, is kept.
    """
    cols = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    is_header = F.lit(True)
    for c in cols:
        is_header = is_header & F.col(c).eqNullSafe(F.lit(c))
    return df.filter(~is_header)


def clean_line(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column, sep: str = "\t") -> Column:
    """Split a cleaned line into unquoted fields; empty fields become NULL."""
    raw = F.split(line, _regex_escape(sep), -1)

    def unquote(f: Column) -> Column:
        quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        inner = F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        val = F.when(quoted, inner).otherwise(f)
        return F.when(val == "", F.lit(None).cast("string")).otherwise(val)

    return F.transform(raw, unquote)


def _regex_escape(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in sep)


def parse_lines(lines: DataFrame, sep: str = "\t", line_col: str = "line") -> DataFrame:
    """Add ``clean`` (line without a trailing CR), ``is_blank`` and ``fields``."""
    clean = clean_line(F.col(line_col))
    return (lines.withColumn("clean", clean)
            .withColumn("is_blank", F.col("clean") == "")
            .withColumn("fields", split_fields(F.col("clean"), sep)))


def field(i: int) -> Column:
    """The i-th (zero-based) parsed field, NULL when absent."""
    return F.get(F.col("fields"), i)


def header_names(lines: DataFrame, sep: str = "\t") -> list[str]:
    """Column names from line 1 of the first file (one row reaches the driver)."""
    first = (parse_lines(lines.filter(F.col("line_no") == 1), sep)
             .orderBy("file_name").select("fields").limit(1).collect())
    if not first:
        raise ValueError("no header line found")
    return [f for f in first[0]["fields"]]


def is_header_line(names: list[str]) -> Column:
    """True where the parsed fields are exactly the header names."""
    return F.col("fields") == F.array(*[F.lit(n) for n in names])


def _positional(lines: DataFrame, names: list[str], sep: str) -> tuple[DataFrame, list[Column]]:
    parsed = parse_lines(lines, sep)
    return parsed, [field(i).alias(n) for i, n in enumerate(names)]


def scan_headerless(lines: DataFrame, n_fields: int = 6, sep: str = "\t") -> DataFrame:
    """Every non-empty line is a row; fields are named ``_c0`` to ``_c{n-1}``."""
    names = [f"_c{i}" for i in range(n_fields)]
    parsed, cols = _positional(lines, names, sep)
    return parsed.filter(~F.col("is_blank")).select("file_name", "line_no", *cols)


def scan_with_header(lines: DataFrame, names: list[str] | None = None, sep: str = "\t") -> DataFrame:
    """Line 1 of each file is the header and not a row; every later non-empty
    line is a row, repeated header lines included. All fields are text."""
    names = names or header_names(lines, sep)
    parsed, cols = _positional(lines, names, sep)
    return (parsed.filter((F.col("line_no") > 1) & ~F.col("is_blank"))
            .select("file_name", "line_no", *cols))


def scan_inferred(lines: DataFrame, names: list[str] | None = None, sep: str = "\t") -> DataFrame:
    """As ``scan_with_header`` without lines equal to the header, and with each
    column typed from all its values: BIGINT if every value is an integer,
    DOUBLE if every value is numeric text or NaN, else STRING.

    One aggregation decides the types; the cast is one projection.
    """
    names = names or header_names(lines, sep)
    parsed, cols = _positional(lines, names, sep)
    rows = (parsed.filter((F.col("line_no") > 1) & ~F.col("is_blank")
                          & ~is_header_line(names))
            .select("file_name", "line_no", *cols))
    checks = []
    for n in names:
        c = F.col(n)
        checks.append(F.bool_and(c.isNull() | c.rlike(INTEGER_PATTERN)).alias(f"i_{n}"))
        checks.append(F.bool_and(c.isNull() | c.rlike(NUMERIC_PATTERN)
                                 | (F.lower(strip_space(c)) == "nan")).alias(f"d_{n}"))
    verdict = rows.agg(*checks).collect()[0]
    out = []
    for n in names:
        c = F.col(n)
        if verdict[f"i_{n}"] in (True, None):
            out.append(strip_space(c).try_cast(T.LongType()).alias(n))
        elif verdict[f"d_{n}"]:
            out.append(F.when(F.lower(strip_space(c)) == "nan", F.lit(float("nan")))
                       .otherwise(strip_space(c).try_cast(T.DoubleType())).alias(n))
        else:
            out.append(c.alias(n))
    return rows.select("file_name", "line_no", *out)
