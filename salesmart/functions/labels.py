"""Short display labels for money amounts."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def short_money_label(c: str | Column) -> Column:
    """``1.2M`` from a million, ``1.2K`` from a thousand, else a grouped whole number.

    Rounding is half up on the exact decimal (``format_number`` alone would round half to
    even), so 999.50 gives ``1,000`` and 1250 gives ``1.3K``. Negative amounts always take
    the whole-number form.
    """
    v = F.col(c) if isinstance(c, str) else c
    dec = v.cast("decimal(28,2)")  # leaves room for every digit of the quotients
    millions = F.round(dec / F.lit(1000000).cast("decimal(7,0)"), 1)
    thousands = F.round(dec / F.lit(1000).cast("decimal(4,0)"), 1)
    whole = F.round(dec, 0)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(dec >= 1000000, F.concat(F.format_number(millions, 1), F.lit("M")))
        .when(dec >= 1000, F.concat(F.format_number(thousands, 1), F.lit("K")))
        .otherwise(F.format_number(whole, 0))
    )
