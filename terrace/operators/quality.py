"""Data-quality checks.

Each check returns a small report DataFrame (so it can be stored or
compared) and, through the ``raise_error`` flag, either warns or raises
``ValueError`` when the check fails.  All counting runs as Spark
aggregations; only the one-row results reach the driver.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

COUNT_REPORT = "expected bigint, actual bigint, passed boolean"


class CheckFailed(ValueError):
    """A data-quality check failed and the caller asked for an error."""


def _report(spark: SparkSession, expected: int, actual: int, what: str, raise_error: bool) -> DataFrame:
    passed = expected == actual
    if not passed:
        msg = f"{what}: expected {expected} rows, found {actual}"
        if raise_error:
            raise CheckFailed(msg)
        warnings.warn(msg, stacklevel=3)
    return spark.createDataFrame([(expected, actual, passed)], COUNT_REPORT)


def count_of(inserted) -> int:
    """Row count of a DataFrame or a list of rows; any other input is an error."""
    if isinstance(inserted, DataFrame):
        return inserted.count()
    if isinstance(inserted, list):
        return len(inserted)
    raise TypeError(f"cannot count rows of {type(inserted).__name__}; pass a DataFrame or a list")


def check_count_matches(
    table: DataFrame,
    inserted,
    raise_error: bool = False,
    prior_count: int = 0,
    expected_count: int | None = None,
) -> DataFrame:
    """Compare a written table's row count with what was written to it.

    ``inserted`` is the frame or list of rows that was written (its count is
    ``expected``), or pass ``expected_count`` when the write already counted
    its rows.  For an append, ``prior_count`` rows that were in the table
    before are subtracted from the table's count first.
    """
    expected = expected_count if expected_count is not None else count_of(inserted)
    actual = table.count() - prior_count
    return _report(table.sparkSession, expected, actual, "row count check", raise_error)


def check_count_expected(table: DataFrame, n: int, raise_error: bool = False) -> DataFrame:
    """Compare a table's row count (repeats counted) with the given number."""
    return _report(table.sparkSession, int(n), table.count(), "expected row count", raise_error)


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key value that repeats (``duplicate``) and per NULL key (``null``).

    ``occurrences`` counts rows, exact repeats included.  An empty result
    means the key holds.
    """
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    problem = F.when(any_null, F.lit("null")).when(F.col("occurrences") > 1, F.lit("duplicate"))
    return (
        grouped.withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
        .select(*keys, "problem", "occurrences")
    )


def check_primary_key(df: DataFrame, keys: Sequence[str], raise_error: bool = True) -> DataFrame:
    """Report key violations; raise (or warn) when there is any."""
    violations = primary_key_violations(df, keys)
    found = violations.limit(1).count()
    if found:
        msg = f"primary key {list(keys)} is violated"
        if raise_error:
            raise CheckFailed(msg)
        warnings.warn(msg, stacklevel=2)
    return violations


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, null_count, passed)`` for each listed column, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    stacked = ", ".join(f"'{c}', c{i}" for i, c in enumerate(columns))
    return counts.selectExpr(f"stack({len(columns)}, {stacked}) as (column_name, null_count)").withColumn(
        "passed", F.col("null_count") == 0
    )


def check_not_null(df: DataFrame, columns: Sequence[str], raise_error: bool = False) -> DataFrame:
    """NULL counts of the required columns; raise (or warn) when any is NULL."""
    report = null_counts(df, columns)
    failed = [r["column_name"] for r in report.filter(~F.col("passed")).collect()]
    if failed:
        msg = f"NULLs found in required columns {failed}"
        if raise_error:
            raise CheckFailed(msg)
        warnings.warn(msg, stacklevel=2)
    return report


def column_null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, rows, nulls, null_share)`` for every column, one scan."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)
    ]
    stacked = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    return (
        df.agg(*aggs)
        .selectExpr("__rows as rows", f"stack({len(cols)}, {stacked}) as (column_name, nulls)")
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "rows",
            "nulls",
            F.try_divide(F.col("nulls"), F.col("rows")).alias("null_share"),
        )
    )


def column_fill(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, row_count, filled, characters)`` for every column, one scan.

    ``filled`` counts values that are neither NULL nor empty text.  ``characters`` is the total length of a text
    column in code points (0 if it has no text), and NULL for other types.
    """
    text = [isinstance(f.dataType, StringType) for f in df.schema.fields]
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, (name, is_text) in enumerate(zip(df.columns, text, strict=True)):
        column = F.col(f"`{name}`")
        aggs.append(F.count_if(F.length(column) > 0 if is_text else column.isNotNull()).alias(f"filled_{i}"))
        aggs.append((F.coalesce(F.sum(F.length(column)), F.lit(0)) if is_text else F.lit(None).cast("bigint")).alias(f"characters_{i}"))
    rows = F.array(*(
        F.struct(F.lit(name).alias("column_name"), F.col(f"filled_{i}").alias("filled"), F.col(f"characters_{i}").alias("characters"))
        for i, name in enumerate(df.columns)))
    return df.agg(*aggs).select("row_count", F.explode(rows).alias("c")).select(
        F.lit(table_name).alias("table_name"), "c.column_name", "row_count", "c.filled", "c.characters")
