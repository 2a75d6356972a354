"""The keyed sales fact and the keyed dimensions it points to."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from salesmart.functions.calendar import date_key
from salesmart.operators.dimensions import dim_customer, dim_product, dim_region
from salesmart.operators.keys import DEFAULT_ROWS_PER_RANGE, assign_surrogate_keys
from salesmart.operators.star import Star
from salesmart.schemas import FACT_SALES


@dataclass
class KeyedDims:
    customers: DataFrame
    products: DataFrame
    regions: DataFrame


def keyed_dims(star: Star, now: dt.datetime | None = None, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> KeyedDims:
    return KeyedDims(
        customers=dim_customer(star.customers, now, rows_per_range),
        products=dim_product(star.products, rows_per_range),
        regions=dim_region(star.lines, rows_per_range),
    )


def lookup_keys(lines: DataFrame, dims: KeyedDims) -> DataFrame:
    """Swap natural ids for surrogate keys; an unmatched line stays with a NULL key."""
    out = lines.join(dims.customers.where("is_current").select("customer_id", "customer_key"), "customer_id", "left")
    out = out.join(dims.products.select("product_id", "product_key"), "product_id", "left")
    return out.join(dims.regions.select("region", "region_key"), "region", "left")


def fact_sales(
    star: Star,
    dims: KeyedDims,
    now: dt.datetime | None = None,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    keep_ids: bool = False,
) -> DataFrame:
    """The gold fact: one row per clean line, with date keys, dimension keys, filled cost
    and ``sales_key`` numbering lines in ``(order_id, order_line)`` order.

    ``keep_ids`` keeps the natural ids and dates beside the keys (for reports that read
    them from the line behind the fact row).
    """
    # Numbering reads its input several times, so the lines get their numbers before they are joined.
    lines = assign_surrogate_keys(
        star.lines, ["order_id", "order_line"], "sales_key", rows_per_range=rows_per_range, key_type="long"
    )
    numbered = lookup_keys(lines, dims).withColumns(
        {
            "date_key": date_key("order_date"),
            "ship_date_key": date_key("ship_date"),
            "_loaded_at": F.lit(now).cast("timestamp") if now else F.current_timestamp(),
        }
    )
    cols = [F.col(f.name).cast(f.dataType) for f in FACT_SALES.fields]
    if keep_ids:
        cols += [F.col(c) for c in ("customer_id", "product_id", "region", "order_date", "ship_date")]
    return numbered.select(*cols)
