"""Exact money arithmetic and the ratio rules shared by views and measures.

Amounts are decimals; rounding is half up on exact values. Ratios are returned as doubles
computed from the exact sums, so every engine that divides the same two sums agrees.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from salesmart.schemas import MONEY, MONEY_SUM

WIDE = "decimal(38,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_money(c: str | Column) -> Column:
    """Round half up to cents and type as decimal(18,2)."""
    return F.round(_col(c), 2).cast(MONEY)


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column, typed decimal(28,2); NULL when every value is NULL."""
    return F.sum(_col(c)).cast(MONEY_SUM)


def div(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as a double: NULL when ``a`` is NULL, 0 when ``b`` is 0 or NULL."""
    a, b = _col(a), _col(b)
    return (
        F.when(a.isNull(), F.lit(None).cast("double"))
        .when(b.isNull() | (b == 0), F.lit(0.0))
        .otherwise(a.cast("double") / b.cast("double"))
    )


def diff(a: str | Column, b: str | Column) -> Column:
    """``a - b`` where one NULL counts as 0 and two NULLs give NULL."""
    a, b = _col(a), _col(b)
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0))
    )


def pct(a: str | Column, b: str | Column) -> Column:
    """``div(a, b) * 100``."""
    return div(a, b) * F.lit(100.0)


def floor_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for non-negative whole decimals with ``b > 0``.

    A decimal quotient is rounded to a limited scale, which can push a value just below
    an integer up to it; one correction step on each side makes the result exact.
    """
    q0 = F.floor(a / b).cast(WIDE)
    q1 = F.when(q0 * b > a, q0 - 1).otherwise(q0).cast(WIDE)
    return F.when((q1 + 1) * b <= a, q1 + 1).otherwise(q1).cast(WIDE)


def rounded_margin_pct(profit: str | Column, net: str | Column) -> Column:
    """``profit / net * 100`` rounded half up to 2 places from the exact ratio.

    With profit ``p`` and net ``n`` in whole cents, the rounded percentage in hundredths is
    ``sign * floor((20000 * |p| + |n|) / (2 * |n|))``. Integer arithmetic means no
    intermediate decimal rounding can move a value that sits next to a half. 0 when net is
    0, whatever the profit; otherwise NULL when profit is NULL.
    """
    p_cents = (_col(profit) * 100).cast(WIDE)
    n_cents = (_col(net) * 100).cast(WIDE)
    numerator = (F.abs(p_cents) * 20000 + F.abs(n_cents)).cast(WIDE)
    denominator = (F.abs(n_cents) * 2).cast(WIDE)
    sign = F.signum(p_cents) * F.signum(n_cents)
    value = sign * floor_div(numerator, denominator).cast("double") / F.lit(100.0)
    return (
        F.when(F.coalesce(n_cents, F.lit(0)) == 0, F.lit(0.0))
        .when(_col(profit).isNull(), F.lit(None).cast("double"))
        .otherwise(value)
    )


def margin_pct(profit: str | Column, net: str | Column) -> Column:
    """Unrounded ``profit / net * 100``: 0 when net is 0, otherwise NULL when profit is NULL."""
    return F.when(F.coalesce(_col(net), F.lit(0)) == 0, F.lit(0.0)).otherwise(pct(profit, net))
