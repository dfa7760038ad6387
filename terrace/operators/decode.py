"""Code-to-label decoding against a ``(format, code, label)`` lookup."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.numbers import code_to_key
from terrace.operators.relational import BROADCAST_MAX_ROWS, small_or_none, unique_lookup


def label_lookup(labels: DataFrame) -> DataFrame:
    """Normalize a label table: codes trimmed of blanks, one row per (format, code).

    Labels are kept as given (untrimmed).  When a code is listed twice the
    smallest label wins, so a join against it never adds rows.
    """
    trimmed = labels.select("format", F.trim(F.col("code")).alias("code"), "label")
    return unique_lookup(trimmed, ["format", "code"])


def decode_labels(
    df: DataFrame,
    labels: DataFrame,
    columns: Mapping[str, str],
    numeric: Iterable[str] = (),
    renames: Mapping[str, str] | None = None,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Replace codes with labels, ``{column: format}``, leaving unknown codes as text.

    Columns named in ``numeric`` hold numeric codes and are first turned into
    integer text (101.0 -> '101'); the others match as stored.  NULL stays
    NULL and the row count never changes.  The lookup is made unique,
    size-checked and broadcast once: every decoded column joins the same
    broadcast (matching format and code), so Spark reuses one exchange and
    the fact table is never shuffled.  ``renames`` optionally gives the
    decoded columns new names in place.
    """
    numeric = set(numeric)
    renames = dict(renames or {})
    lookup = label_lookup(labels)
    small = small_or_none(lookup, max_broadcast_rows)
    side = (small if small is not None else lookup).select(
        F.col("format").alias("__format"), F.col("code").alias("__code"), F.col("label").alias("__label")
    )
    out = df
    for column, fmt in columns.items():
        key = code_to_key(column) if column in numeric else F.col(column).cast("string")
        out = out.withColumn(column, key)
        match = (F.col("__code") == F.col(column)) & (F.col("__format") == F.lit(fmt))
        out = out.join(side, match, "left")
        out = out.withColumn(column, F.coalesce(F.col("__label"), F.col(column))).drop(
            "__format", "__code", "__label"
        )
    if renames:
        out = out.withColumnsRenamed(renames)
    return out
