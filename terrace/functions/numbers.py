"""Numeric casts that never fail a job.

ANSI mode makes a plain ``cast`` throw on malformed text or overflow, so all
of these go through ``try_cast``.  A number in text has digits, a sign, a point
and an exponent, and nothing else: ``'N/A'``, ``'NaN'``, ``'12d'`` and out-of-range values
become NULL.  Where a whole number is wanted, the fraction is cut off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, NumericType, StringType

ColumnLike = Column | str

_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_PLAIN = r"^(?<sign>[+-]?)(?=\.?\d)(?<whole>\d*)(\.\d*)?$"
# Holds any bigint with a fraction; larger numbers are out of range anyway.
_WITH_EXPONENT = "decimal(38,18)"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _integral(c: ColumnLike, target: str, source_type: DataType | None) -> Column:
    c = _col(c)
    if source_type is not None and isinstance(source_type, NumericType):
        # double -> int truncates toward zero; NaN and overflow are NULL under try_cast
        return c.try_cast(target)
    text = F.trim(c.cast("string"))
    whole = F.regexp_replace(text, _PLAIN, "${sign}0${whole}").try_cast(target)
    scaled = F.when(text.rlike(_NUMBER), text.try_cast(_WITH_EXPONENT).try_cast(target))
    # Most text is a whole number already; the patterns are only tried on the rest.
    return F.coalesce(text.try_cast(target), F.when(text.rlike("[eE]"), scaled).otherwise(whole))


def to_int(c: ColumnLike, source_type: DataType | None = StringType()) -> Column:
    """Integer value of text or a number, truncated toward zero.

    Surrounding blanks are ignored; malformed text, NaN and values outside the
    int range give NULL.  Pass ``source_type=DoubleType()`` for numeric input.
    """
    return _integral(c, "int", source_type)


def to_long(c: ColumnLike, source_type: DataType | None = StringType()) -> Column:
    """Like :func:`to_int`, for 64-bit integers."""
    return _integral(c, "bigint", source_type)


def to_double(c: ColumnLike) -> Column:
    """Double value of text: blanks ignored, malformed text, NaN and infinity NULL."""
    text = F.trim(_col(c).cast("string"))
    d = text.try_cast(DoubleType())
    return F.when(text.rlike(_NUMBER) & (F.abs(d) != F.lit(float("inf"))), d)


def to_decimal(c: ColumnLike, precision: int, scale: int) -> Column:
    """Fixed-point value of text, rounding half up; a value that does not fit is NULL.

    ``'1.2345'`` as (5,3) is 1.235 and ``'9.9995'`` as (4,3) overflows to NULL.
    """
    return F.trim(_col(c).cast("string")).try_cast(f"decimal({precision},{scale})")


def code_to_key(c: ColumnLike) -> Column:
    """Numeric code as the integer text used by lookups: 101.0 -> '101'.

    Truncates toward zero; NULL, NaN and values beyond 64 bits give NULL.
    """
    return _col(c).try_cast("bigint").cast("string")
