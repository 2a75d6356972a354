"""Dense surrogate keys that scale past one task, and stable key extension.

A global ``row_number()`` over an unpartitioned window runs in a single task. Instead:

1. count the rows; when they fit one range (``rows_per_range``), number them directly;
2. otherwise draw a bounded sample of the ordering columns (at most ``20 * ranges`` rows
   reach the driver), sort it and fix ``ranges - 1`` boundaries as literals;
3. find each row's range with a balanced binary tree of comparisons (``log2(ranges)``
   comparisons per row, all built-in expressions);
4. count rows per range (one small row per range reaches the driver) and turn the counts
   into offsets;
5. number rows within each range with ``row_number()`` partitioned by range and add the
   range's offset.

Boundaries are literals, so recomputing a lost partition reproduces the same ranges. The
ordering columns must identify a row (keys are unique), which makes the numbering
deterministic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

# A range is sorted and held by one task, so it has to fit in a small share of an executor's memory.
DEFAULT_ROWS_PER_RANGE = 500_000
MAX_RANGES = 4096
SAMPLES_PER_RANGE = 20


def _lexi_less(cols: list[str], bound: tuple) -> Column:
    """``(c1, c2, ...) < (b1, b2, ...)`` in lexicographic order."""
    expr = None
    for i in reversed(range(len(cols))):
        lt = F.col(cols[i]) < F.lit(bound[i])
        if expr is None:
            expr = lt
        else:
            expr = lt | ((F.col(cols[i]) == F.lit(bound[i])) & expr)
    return expr


def _range_tree(cols: list[str], bounds: list[tuple], lo: int, hi: int) -> Column:
    """Range index in ``[lo, hi]``: the number of boundaries that are <= the row."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi + 1) // 2
    return F.when(_lexi_less(cols, bounds[mid - 1]), _range_tree(cols, bounds, lo, mid - 1)).otherwise(
        _range_tree(cols, bounds, mid, hi)
    )


def _sample_bounds(df: DataFrame, cols: list[str], ranges: int, n: int, seed: int) -> list[tuple]:
    wanted = min(ranges * SAMPLES_PER_RANGE, 100_000)
    fraction = min(1.0, wanted / max(n, 1))
    sample = sorted(tuple(r) for r in df.select(*cols).sample(False, fraction, seed).collect())
    if not sample:
        return []
    step = len(sample) / ranges
    bounds = []
    for i in range(1, ranges):
        b = sample[min(len(sample) - 1, int(round(i * step)))]
        if not bounds or b > bounds[-1]:
            bounds.append(b)
    return bounds


def assign_surrogate_keys(
    df: DataFrame,
    order_by: list[str],
    key: str,
    start: int = 1,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    key_type: str = "int",
    seed: int = 17,
) -> DataFrame:
    """Add ``key`` numbering rows ``start, start + 1, ...`` in ``order_by`` order.

    ``order_by`` columns must be non-NULL and unique together. The input is evaluated
    several times (count, sample, range counts, numbering); persist or checkpoint it
    first when it is expensive to recompute.
    """
    spark = df.sparkSession
    n = df.count()
    if n == 0:
        return df.withColumn(key, F.lit(None).cast(key_type))
    ranges = min(MAX_RANGES, max(1, math.ceil(n / rows_per_range)))
    if ranges == 1:
        w = Window.orderBy(*[F.col(c).asc() for c in order_by])
        return df.withColumn(key, (F.row_number().over(w) + F.lit(start - 1)).cast(key_type))

    bounds = _sample_bounds(df, order_by, ranges, n, seed)
    tagged = df.withColumn("_key_range", _range_tree(order_by, bounds, 0, len(bounds)))
    counts = sorted((r["_key_range"], r["count"]) for r in tagged.groupBy("_key_range").count().collect())
    offsets, running = [], start - 1
    for rng, cnt in counts:
        offsets.append((rng, running))
        running += cnt
    offset_df = spark.createDataFrame(offsets, "_key_range int, _key_offset long")
    w = Window.partitionBy("_key_range").orderBy(*[F.col(c).asc() for c in order_by])
    return (
        tagged.join(F.broadcast(offset_df), "_key_range")
        .withColumn(key, (F.row_number().over(w) + F.col("_key_offset")).cast(key_type))
        .drop("_key_range", "_key_offset")
    )


def max_key(df: DataFrame, key: str) -> int:
    """Greatest key in use, 0 for an empty table (one value reaches the driver)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def extend_keys(
    existing: DataFrame,
    incoming: DataFrame,
    natural_key: str,
    key: str,
    order_by: list[str] | None = None,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Give members of ``incoming`` that ``existing`` lacks unused keys; keep every old key.

    New members are numbered from the existing maximum plus 1 in ``order_by`` order
    (default: the natural key). Returns ``existing`` plus the new rows, with the columns
    of ``existing``.
    """
    order_by = order_by or [natural_key]
    new = incoming.join(existing.select(natural_key), natural_key, "left_anti")
    start = max_key(existing, key) + 1
    numbered = assign_surrogate_keys(new, order_by, key, start=start, rows_per_range=rows_per_range)
    return existing.unionByName(numbered.select(*existing.columns))
