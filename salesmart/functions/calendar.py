"""Date parts and keys computed in place, without a join to the calendar."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# English month names, January to December, used as report column names.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: str | Column) -> Column:
    """``yyyyMMdd`` as an integer; NULL for a NULL date."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def yyyymm(c: str | Column) -> Column:
    d = _col(c)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_start_of(yyyymm_col: str | Column) -> Column:
    """First day of the month written as ``yyyymm``."""
    m = _col(yyyymm_col)
    return F.make_date((m / 100).cast("int"), (m % 100).cast("int"), F.lit(1))


def run_date_as_date(c: str | Column) -> Column:
    """A ``yyyyMMdd`` run-date text as a date."""
    return F.try_to_date(_col(c), "yyyyMMdd")
