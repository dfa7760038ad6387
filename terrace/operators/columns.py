"""Projection-level operators: casts, renames, drops, defaults and schema fitting.

Each is a single ``select``/``withColumns`` so Catalyst collapses a chain of
them into one projection inside the scan's codegen stage.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructType,
)

from terrace.functions.dates import iso_date
from terrace.functions.numbers import to_decimal, to_double, to_int, to_long
from terrace.functions.text import blank_to_null

TypeLike = DataType | str


def _as_type(t: TypeLike) -> DataType:
    if isinstance(t, DataType):
        return t
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(t)


def safe_cast(c: Column, source: DataType, target: TypeLike) -> Column:
    """Cast that turns malformed text, NaN and overflow into NULL instead of failing.

    Integers truncate toward zero (text goes through a decimal, so ``'12.7'``
    is 12); decimals round half up; dates read ``yyyy-MM-dd`` text.
    """
    target = _as_type(target)
    numeric_source = isinstance(source, NumericType)
    if isinstance(target, IntegerType):
        return to_int(c, source)
    if isinstance(target, LongType):
        return to_long(c, source)
    if isinstance(target, DecimalType):
        return to_decimal(c, target.precision, target.scale)
    if isinstance(target, (DoubleType, FloatType)):
        d = c.try_cast(DoubleType()) if numeric_source else to_double(c)
        return F.when(~F.isnan(d), d).cast(target)
    if isinstance(target, DateType):
        if isinstance(source, DateType):
            return c
        return iso_date(c)
    if isinstance(target, StringType):
        return c.cast(StringType())
    return c.try_cast(target)


def cast_columns(df: DataFrame, types: Mapping[str, TypeLike]) -> DataFrame:
    """Retype columns in place; a column not in ``df`` is ignored."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    casts = {
        name: safe_cast(F.col(name), fields[name], t) for name, t in types.items() if name in fields
    }
    return df.withColumns(casts) if casts else df


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by map, all at once and case-sensitively; absent names are skipped.

    Renaming all columns in one ``toDF`` makes swaps (a -> b, b -> a) work,
    which a sequence of ``withColumnRenamed`` calls cannot do.
    """
    return df.toDF(*[mapping.get(name, name) for name in df.columns])


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Header text to snake case: lower case, blanks and hyphens become ``_``.

    ``Median Age`` becomes ``median_age`` and ``Foreign-born`` becomes
    ``foreign_born``; names already in snake case are unchanged.
    """
    return rename_columns(df, {c: re.sub(r"[\s\-]+", "_", c.strip()).lower() for c in df.columns})


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove columns; naming an absent column is not an error."""
    return df.drop(*list(columns))


def add_default_column(df: DataFrame, name: str, data_type: TypeLike, default=None) -> DataFrame:
    """Append a column of the given type that holds ``default`` (or NULL) on every row."""
    return df.withColumn(name, F.lit(default).cast(_as_type(data_type)))


def drop_null_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows in which any listed column is NULL (NaN and ``''`` are not NULL)."""
    if not subset:
        return df
    cond = F.lit(True)
    for c in subset:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def blank_to_null_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Set each listed text column to NULL where it is exactly the empty string."""
    return df.withColumns({c: blank_to_null(c) for c in columns})


def split_table(
    df: DataFrame, parts: Mapping[str, Sequence[str]], distinct: Iterable[str] = ()
) -> dict[str, DataFrame]:
    """Project one wide table into narrow ones, ``{name: columns}``.

    Parts named in ``distinct`` keep one row per distinct combination.
    """
    distinct = set(distinct)
    out = {}
    for name, cols in parts.items():
        part = df.select(*cols)
        out[name] = part.distinct() if name in distinct else part
    return out


def filter_in_ignore_case(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Keep rows whose upper-cased value is one of ``values`` (upper-case, untrimmed).

    The list is folded into the filter as literals, so it is pushed to the
    scan as an IN predicate; NULL never matches.
    """
    values = list(values)
    return df.filter(F.upper(F.col(column)).isin(values))


def conform_to_schema(df: DataFrame, target: StructType) -> DataFrame:
    """Shape ``df`` to ``target``: names matched ignoring case, values cast, gaps NULL."""
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in target.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(safe_cast(F.col(src.name), src.dataType, field.dataType).alias(field.name))
    return df.select(*cols)
