"""Values that stand in for missing ones, across the valuation, collision and
reading tables. Null counts overlook such cells; a user decides which are real."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesift.functions.missing import is_missing, parse_number
from tablesift.plans import valuations, wells
from tablesift.session import materialize, read_table

#: Words that people and systems write for "no value", in lower case.
WORDS = ("none", "null", "n/a", "unknown", "unspecified")
NUMBERS = {-9999.0: "-9999", 0.0: "0"}


def placeholder(df: DataFrame, name: str) -> Column:
    """The placeholder that a text or decimal cell holds, or NULL."""
    cell = F.col(name)
    text = isinstance(df.schema[name].dataType, T.StringType)
    number = parse_number(cell) if text else cell
    found = [F.when(number == value, F.lit(label)) for value, label in NUMBERS.items()]
    if text:
        word = F.lower(F.trim(cell))
        found = [F.when(word == "", F.lit("blank")), F.when(word.isin(*WORDS), word), *found]
    return F.when(~is_missing(df, name), F.coalesce(*found))


def placeholder_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """``(table_name, column, placeholder, n_cells, share)`` for the columns of one table."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), placeholder(df, c).alias("placeholder")) for c in columns])
    n = df.count()
    return (df.select(F.explode(F.filter(cells, lambda c: c["placeholder"].isNotNull())).alias("c"))
            .groupBy("c.column", "c.placeholder").agg(F.count(F.lit(1)).alias("n_cells"))
            .select(F.lit(table).alias("table_name"), "column", "placeholder", "n_cells",
                    (F.col("n_cells") / F.lit(max(n, 1))).alias("share")))


def disguised_missing_job(spark: SparkSession, folder: str) -> DataFrame:
    values = valuations.valuation_rows(spark, folder)
    reports = read_table(spark, folder, "collision_reports")
    readings = materialize(wells.dedup_readings(wells.readings(spark, folder)))
    loose = lambda df: [f.name for f in df.schema if isinstance(f.dataType, (T.StringType, T.DoubleType))]
    return (placeholder_counts(values, "valuation_rows", valuations.fields_of(values))
            .unionByName(placeholder_counts(reports, "collision_reports", loose(reports)))
            .unionByName(placeholder_counts(readings, "well_readings", loose(readings))))
