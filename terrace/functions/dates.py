"""Date conversions for the arrival and temperature sources."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Day numbers in the arrival records count from this epoch.
SAS_EPOCH = _dt.date(1960, 1, 1)
# Day numbers that land inside the calendar Spark prints (years 1 to 9999).
_FIRST_DAY = (_dt.date(1, 1, 1) - SAS_EPOCH).days
_LAST_DAY = (_dt.date(9999, 12, 31) - SAS_EPOCH).days

# Layouts tried, in order, for the digit-only "compact" dates.
COMPACT_LAYOUTS = ("yyyyMMdd", "MMddyyyy")

DATE_KINDS = ("SAS", "compact", "iso")


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sas_date(c: ColumnLike) -> Column:
    """Date from a day count since 1960-01-01, truncating a fractional count.

    0 is 1960-01-01, -1 is 1959-12-31, 20545 is 2016-04-01.  NULL, NaN or a
    count outside years 1-9999 gives NULL instead of an overflow error.
    """
    days = _col(c).try_cast("int")
    in_range = days.between(_FIRST_DAY, _LAST_DAY)
    return F.when(in_range, F.date_add(F.lit(SAS_EPOCH), days))


def _layout_positions(layout: str) -> tuple[int, int, int]:
    """1-based start of the year, month and day fields in an eight-character layout."""
    if len(layout) != 8 or min(layout.find("yyyy"), layout.find("MM"), layout.find("dd")) < 0:
        raise ValueError(f"unsupported compact date layout {layout!r}; use yyyy, MM and dd in 8 characters")
    return layout.find("yyyy") + 1, layout.find("MM") + 1, layout.find("dd") + 1


def _digits_to_date(text: Column, layout: str) -> Column:
    """Date from eight known digits laid out as ``layout``, NULL if not a calendar date.

    Plain arithmetic (no formatter), so invalid text costs no parse failure.
    """
    y_at, m_at, d_at = _layout_positions(layout)
    year = F.substring(text, y_at, 4).cast("int")
    month = F.substring(text, m_at, 2).cast("int")
    day = F.substring(text, d_at, 2).cast("int")
    month_ok = (year >= 1) & month.between(1, 12)
    last = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(month_ok, F.when(day.between(F.lit(1), last), F.make_date(year, month, day)))


def compact_date(c: ColumnLike, layouts: Sequence[str] = ("yyyyMMdd",)) -> Column:
    """Date from exactly eight digits, trying each layout in turn.

    Anything that is not eight digits, or not a real calendar date in any
    layout (``'02302016'``, ``'4012016'``, ``'D/S'``), gives NULL.
    """
    text = _col(c).cast("string")
    parsed = F.coalesce(*[_digits_to_date(text, fmt) for fmt in layouts])
    return F.when(text.rlike("^[0-9]{8}$"), parsed)


def iso_date(c: ColumnLike) -> Column:
    """Date from ``yyyy-MM-dd`` text; anything else is NULL."""
    return F.try_to_date(_col(c).cast("string"), "yyyy-MM-dd")


def to_date_of_kind(c: ColumnLike, kind: str) -> Column:
    """Dispatch on a named date kind; an unknown kind is a ``ValueError``."""
    if kind == "SAS":
        return sas_date(c)
    if kind == "compact":
        return compact_date(c, COMPACT_LAYOUTS)
    if kind == "iso":
        return iso_date(c)
    raise ValueError(f"unknown date kind {kind!r}; expected one of {DATE_KINDS}")


def month_of(c: ColumnLike) -> Column:
    """Calendar month (1-12) of a date or ``yyyy-MM-dd`` text."""
    return F.month(iso_date(c)).cast("int")
