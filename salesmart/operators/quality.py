"""Constraints as data-quality queries: each returns the violations (or their counts), so
a caller can fail the load or set rows aside. Parquet cannot enforce keys or NOT NULL,
so these checks stand in for the database constraints."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that occur more than once, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_references(fact: DataFrame, fk: str, dim: DataFrame, pk: str | None = None) -> DataFrame:
    """Non-NULL foreign keys with no dimension row."""
    pk = pk or fk
    return fact.where(F.col(fk).isNotNull()).join(dim.select(F.col(pk).alias(fk)), fk, "left_anti")


def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """One ``(column_name, null_rows)`` row per column, from a single aggregate pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_rows)").select(
        "column_name", F.col("null_rows").cast("long")
    )


def count_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """``(rule, violations)`` for named boolean violation tests, in one pass."""
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stack}) as (rule, violations)").select(
        "rule", F.col("violations").cast("long")
    )


def outside(col: str, start: dt.date, end: dt.date) -> Column:
    c = F.col(col)
    return c.isNotNull() & ((c < F.lit(start)) | (c > F.lit(end)))


def too_long(limits: dict[str, int]) -> Column:
    """Any text column longer, in characters, than its limit."""
    cond = None
    for col, limit in limits.items():
        term = F.coalesce(F.char_length(F.col(col)) > limit, F.lit(False))
        cond = term if cond is None else cond | term
    return cond
