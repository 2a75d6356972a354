"""Upserts and the one-day fact merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from salesmart.functions.calendar import date_key
from salesmart.operators.keys import DEFAULT_ROWS_PER_RANGE, assign_surrogate_keys, max_key
from salesmart.session import new_work_dir

MERGE_NUMBERS = ["quantity", "unit_price", "discount", "gross_sales", "discount_amt", "net_sales", "cogs", "profit"]


def upsert(target: DataFrame | None, source: DataFrame, keys: list[str]) -> DataFrame:
    """Replace matched rows, insert new ones, keep the others.

    ``source`` must hold one row per key (checked by the caller's deduplication). With no
    target the result is the source. Only the key columns of the source take part in the
    anti-join, so the shuffle of the wide target is keyed and narrow.
    """
    if target is None:
        return source
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def merge_fact_sales(
    fact: DataFrame,
    source: DataFrame,
    dims_customers: DataFrame,
    dims_products: DataFrame,
    dims_regions: DataFrame,
    now: dt.datetime,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    order_by: tuple = ("order_id", "order_line"),
) -> DataFrame:
    """Merge staged lines into the fact on ``(order_id, order_line)``.

    A matched line takes the source's numbers and ``_loaded_at = now``; its keys, dates and
    ship mode stay. A new line gets keys looked up in the dimensions and ``sales_key``
    from the fact's maximum plus 1 in ``order_by`` order. Nothing is
    deleted. The result carries ``_action`` (``updated``, ``inserted`` or NULL).
    """
    keys = ["order_id", "order_line"]
    src = source.select(*keys, *[F.col(c).alias(f"_src_{c}") for c in MERGE_NUMBERS])
    merged = fact.join(src, keys, "left")
    matched = F.col("_src_quantity").isNotNull()
    updated = merged.select(
        *[
            (F.when(matched, F.col(f"_src_{c}")).otherwise(F.col(c))).cast(fact.schema[c].dataType).alias(c)
            if c in MERGE_NUMBERS
            else (F.when(matched, F.lit(now).cast("timestamp")).otherwise(F.col(c))).alias(c)
            if c == "_loaded_at"
            else F.col(c)
            for c in fact.columns
        ],
        F.when(matched, F.lit("updated")).alias("_action"),
    )
    # Numbering reads the new lines up to four times, so they are looked for once and written.
    path = new_work_dir(source.sparkSession, "new_lines")
    source.join(fact.select(*keys), keys, "left_anti").write.parquet(path)
    new = source.sparkSession.read.schema(source.schema).parquet(path)
    start = max_key(fact, "sales_key") + 1
    new = assign_surrogate_keys(new, list(order_by), "sales_key", start=start, rows_per_range=rows_per_range, key_type="long")
    new = new.join(dims_customers.select("customer_id", "customer_key"), "customer_id", "left")
    new = new.join(dims_products.select("product_id", "product_key"), "product_id", "left")
    new = new.join(dims_regions.select("region", "region_key"), "region", "left")
    new = new.withColumns({
        "date_key": date_key("order_date"),
        "ship_date_key": date_key("ship_date"),
        "_loaded_at": F.lit(now).cast("timestamp"),
    })
    inserted = new.select(
        *[F.col(c).cast(fact.schema[c].dataType).alias(c) for c in fact.columns], F.lit("inserted").alias("_action")
    )
    return updated.unionByName(inserted)


def merge_counts(merged: DataFrame) -> DataFrame:
    """Rows affected by a merge: ``inserted`` and ``updated``, both always present."""
    counts = merged.agg(
        F.count_if(F.col("_action") == "inserted").alias("inserted"),
        F.count_if(F.col("_action") == "updated").alias("updated"),
    )
    return counts.selectExpr("stack(2, 'inserted', inserted, 'updated', updated) as (action, rows)").select(
        "action", F.col("rows").cast("long")
    )
