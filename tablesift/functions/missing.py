"""Column expressions that decide whether a cell is missing or numeric.

One rule is used everywhere: a cell is missing when it is NULL, NaN (a
floating value, or the text ``NaN`` in any letter case), or one of the
missing tokens, by default the empty text and the two-character text ``""``.
Whitespace, ``none`` and ``0`` are values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that counts as a number: optional sign, digits with an optional point
# (or a point and digits), an optional exponent, optional surrounding spaces.
NUMERIC_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Text that counts as an integer: optional sign and digits, optional spaces.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
# Text cells read as missing besides NULL and NaN: empty, and a quoted empty.
MISSING_TOKENS = ("", '""')


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c: str | Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Missing test for a text column: NULL, a token, or NaN in any case."""
    col = _as_col(c)
    test = col.isNull() | (F.lower(col) == F.lit("nan"))
    if tokens:
        test = test | col.isin(*tokens)
    return test


def is_missing_number(c: str | Column) -> Column:
    """Missing test for a floating column: NULL or NaN."""
    col = _as_col(c)
    return col.isNull() | F.isnan(col)


def is_missing_typed(c: str | Column, dtype: T.DataType,
                     tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Missing test chosen by the column's Spark type."""
    if isinstance(dtype, T.StringType):
        return is_missing_text(c, tokens)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return is_missing_number(c)
    return _as_col(c).isNull()


def is_missing(df: DataFrame, name: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Missing test for column ``name`` of ``df``."""
    return is_missing_typed(F.col(name), df.schema[name].dataType, tokens)


def is_numeric_text(c: str | Column) -> Column:
    """True where the text matches NUMERIC_PATTERN (NULL stays NULL)."""
    return _as_col(c).rlike(NUMERIC_PATTERN)


def is_integer_text(c: str | Column) -> Column:
    return _as_col(c).rlike(INTEGER_PATTERN)


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_as_col(c), r"^\s+|\s+$", "")


def parse_number(c: str | Column) -> Column:
    """The double value of numeric text, NULL for anything else."""
    col = _as_col(c)
    return F.when(is_numeric_text(col), strip_space(col).try_cast(T.DoubleType()))


def parse_integer(c: str | Column) -> Column:
    """The BIGINT value of integer text, NULL for anything else."""
    col = _as_col(c)
    return F.when(is_integer_text(col), strip_space(col).try_cast(T.LongType()))
