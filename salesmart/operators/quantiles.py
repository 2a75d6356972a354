"""Exact quantile groups without sorting the table.

The limit between two groups is one row: the k-th in the chosen order. A small sample brackets it,
one count tells how many rows lie before the bracket, and the bracket is narrowed until few rows
are left, which are then looked at one by one. All limits of all orders are searched together, so
the table is scanned a few times and never shuffled.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

#: Sampled rows per wanted row, and how many are looked at one by one. At least 100.
SAMPLE = 5_000


@dataclass
class Bracket:
    """The search for the row at ``place`` (from 1) of an order, known to lie after ``low`` and not after
    ``high`` (None: no bound), with ``before`` rows up to ``low`` and ``inside`` rows between the two."""

    columns: list[str]
    place: int
    inside: int
    before: int = 0
    low: tuple | None = None
    high: tuple | None = None

    def holds(self, df: DataFrame) -> Column:
        found = F.lit(True) if self.low is None else ~upto(df, self.columns, self.low)
        return found if self.high is None else found & upto(df, self.columns, self.high)


def upto(df: DataFrame, columns: list[str], row: tuple) -> Column:
    """Whether a row of ``df`` comes before ``row`` in the order of ``columns``, or is equal to it."""
    limit = F.struct(*[F.lit(value).cast(df.schema[c].dataType).alias(c) for c, value in zip(columns, row, strict=True)])
    return F.struct(*columns) <= limit


def _inside(df: DataFrame, brackets: list[Bracket], share: float | None = None, seed: int = 0) -> list[list[tuple]]:
    """The sorted rows inside each bracket, or about a ``share`` of them, in one scan."""
    if not brackets:
        return []
    names = sorted({c for b in brackets for c in b.columns})
    flags = [b.holds(df).alias(f"_{i}") for i, b in enumerate(brackets)]
    rows = df.select(*names, *flags).where(functools.reduce(operator.or_, [F.col(f"_{i}") for i in range(len(brackets))]))
    found = (rows if share is None else rows.sample(min(1.0, share), seed)).collect()
    return [sorted(tuple(row[c] for c in b.columns) for row in found if row[f"_{i}"]) for i, b in enumerate(brackets)]


def rows_at(df: DataFrame, wanted: list[tuple[list[str], int]], sample: int = SAMPLE) -> list[tuple]:
    """For each ``(columns, place)`` the row that is at ``place`` (from 1) when ``df`` is sorted by ``columns``.

    The columns must be non-NULL and identify a row. About ``sample`` rows per wanted row reach the
    driver at a time. ``df`` is read repeatedly, so pass a stored table.
    """
    total = df.count()
    brackets = [Bracket(columns, place, total) for columns, place in wanted]
    seed = 0
    while wide := [b for b in brackets if b.inside > sample]:
        seed += 1
        cuts = []
        drawn = _inside(df, wide, sample * len(wide) / sum(b.inside for b in wide), seed)
        for b, rows in zip(wide, drawn, strict=True):
            # Four standard deviations of a sampled rank to both sides of the expected one.
            middle, reach = len(rows) * (b.place - b.before) / b.inside, 2 * len(rows) ** 0.5 + 1
            cuts.append([rows[int(k)] if 0 <= k < len(rows) else None for k in (middle - reach, middle + reach)])
        sides = [(i, j, row) for i, pair in enumerate(cuts) for j, row in enumerate(pair) if row is not None]
        if not sides:
            continue
        counts = df.agg(*[F.count_if(upto(df, wide[i].columns, row)).alias(f"_{i}_{j}") for i, j, row in sides]).first()
        for i, j, row in sides:
            b, count = wide[i], counts[f"_{i}_{j}"]
            end = b.before + b.inside
            if count < b.place and count > b.before:
                b.low, b.before, b.inside = row, count, end - count
            elif b.place <= count < end:
                b.high, b.inside = row, count - b.before
    return [rows[b.place - b.before - 1] for b, rows in zip(brackets, _inside(df, brackets), strict=True)]


def add_tiles(df: DataFrame, orders: dict[str, list[str]], tiles: int, sample: int = SAMPLE) -> DataFrame:
    """Add, per entry of ``orders``, a column with the row's group (1 to ``tiles``) in the order of its columns.

    Groups are those of SQL's ``ntile``: sizes differ by at most one, larger groups first. An
    order's columns must be non-NULL and identify a row. Pass a stored table.
    """
    total = df.count()
    size, larger = divmod(total, tiles)
    ends = [t * size + min(t, larger) for t in range(1, tiles)]
    ends = [end for end in ends if end < total]  # with fewer rows than groups, the last ones are empty
    found = rows_at(df, [(columns, end) for columns in orders.values() for end in ends], sample) if total else []
    groups = {}
    for n, (name, columns) in enumerate(orders.items()):
        limits = found[n * len(ends) : (n + 1) * len(ends)]
        groups[name] = functools.reduce(operator.add, [F.when(upto(df, columns, row), 0).otherwise(1) for row in limits], F.lit(1))
    return df.withColumns(groups)
