"""Text helpers: blank handling, match keys and label splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrace.functions.numbers import to_decimal

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnLike) -> Column:
    """NULL where the text is exactly ``''``; blanks-only text stays as it is."""
    return F.nullif(_col(c), F.lit(""))


def upper_key(c: ColumnLike) -> Column:
    """Upper-cased text for matching (Unicode rules, no trimming)."""
    return F.upper(_col(c))


# A label is "<city>, <state or country>"; the split is at the LAST comma.
_PLACE_LABEL = r"^(.*),([^,]*)$"


def split_place_label(c: ColumnLike, blank_state: str | None = "") -> tuple[Column, Column]:
    """Split a port label at its last comma into (city, state), both trimmed.

    A label without a comma is all city, and its state is ``blank_state``
    (``''`` by default, or ``None`` for NULL).  Earlier commas stay in the city.
    """
    label = _col(c)
    has_comma = F.instr(label, ",") > 0
    city = F.when(has_comma, F.regexp_extract(label, _PLACE_LABEL, 1)).otherwise(label)
    state = F.when(has_comma, F.trim(F.regexp_extract(label, _PLACE_LABEL, 2)))
    if blank_state is not None:
        state = F.when(label.isNotNull(), F.coalesce(state, F.lit(blank_state)))
    return F.trim(city), state


def split_to_numbers(
    c: ColumnLike, separator: str = ",", count: int = 2, precision: int = 38, scale: int = 18
) -> list[Column]:
    """The first ``count`` items of a separated text as doubles.

    Each item is trimmed and read as decimal(precision, scale), rounding half
    up, then as double; a missing or non-numeric item is NULL.
    """
    parts = F.split(_col(c), separator)
    return [to_decimal(F.get(parts, i), precision, scale).cast("double") for i in range(count)]
