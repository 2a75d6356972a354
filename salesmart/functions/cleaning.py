"""Column expressions that clean and parse raw text cells.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none raises under ANSI mode, a bad cell becomes NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DataType

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A whole number as text: optional sign, digits, optionally a point followed only by zeros
# ("3.0" is the whole number 3).
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Trim spaces; empty text becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def upper_text(c: str | Column) -> Column:
    return F.upper(clean_text(c))


def lower_text(c: str | Column) -> Column:
    return F.lower(clean_text(c))


def digits_only(c: str | Column) -> Column:
    """Keep only the digits of a code (``02134-1234`` gives ``021341234``); none gives NULL."""
    return F.nullif(F.regexp_replace(_col(c), r"[^0-9]", ""), F.lit(""))


def strict_date(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` strictly: impossible dates and other layouts give NULL."""
    col = _col(c)
    return F.when(col.rlike(ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))


def is_whole_number(c: str | Column) -> Column:
    return F.coalesce(F.trim(_col(c)).rlike(WHOLE_NUMBER), F.lit(False))


def whole_number(c: str | Column, dtype: str | DataType = "int") -> Column:
    """A whole number written as text (``3`` or ``3.0``), NULL otherwise or on overflow."""
    t = F.trim(_col(c))
    digits = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(is_whole_number(c), digits.try_cast(dtype))


def to_decimal(c: str | Column, dtype: DataType) -> Column:
    """Text to an exact decimal; text that is not a number gives NULL."""
    return F.trim(_col(c)).try_cast(dtype)
