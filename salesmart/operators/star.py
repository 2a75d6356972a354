"""The star: fact lines with their dimensions, and the joins reports use.

:class:`Star` holds the clean lines with filled cost (the *fact lines*) next to the clean
customer and product tables and the calendar. Surrogate keys are a one-to-one relabelling
of the natural ids inside one snapshot, so a report that only needs "lines whose customer
has a dimension row" joins on the natural id and never computes keys: ``sales_key`` and
the dimension keys stay out of report plans and cost nothing there. The keyed gold tables
come from :func:`salesmart.operators.facts.fact_sales`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from salesmart.functions.calendar import yyyymm
from salesmart.operators.cleanse import clean_customers, clean_products, clean_sales, impute_cogs
from salesmart.operators.dimensions import CALENDAR_END, CALENDAR_START, dim_date
from salesmart.sources.feeds import Feeds

# The calendar has one row per day between fixed bounds; at 13 years it is under 5,000
# rows, far below any broadcast limit, so joins to it are hinted as broadcasts.
MAX_BROADCAST_CALENDAR_DAYS = 200_000


@dataclass
class Star:
    """Fact lines plus the clean dimension sources they are reported by."""

    lines: DataFrame
    customers: DataFrame
    products: DataFrame
    calendar: DataFrame
    calendar_bounds: tuple = field(default=(CALENDAR_START, CALENDAR_END))

    def calendar_for_join(self) -> DataFrame:
        start, end = self.calendar_bounds
        if (end - start).days + 1 <= MAX_BROADCAST_CALENDAR_DAYS:
            return F.broadcast(self.calendar)
        return self.calendar


def build_star(
    spark: SparkSession,
    feeds: Feeds,
    now: dt.datetime | None = None,
    calendar: tuple = (CALENDAR_START, CALENDAR_END),
) -> Star:
    """Clean the three feeds and assemble the star (no surrogate keys, nothing written)."""
    sales = clean_sales(feeds.sales, now)
    customers = clean_customers(feeds.customers, now)
    products = clean_products(feeds.products, now)
    lines = fact_lines(sales, products)
    return Star(lines, customers, products, dim_date(spark, *calendar), calendar)


def fact_lines(clean_sales_df: DataFrame, clean_products_df: DataFrame) -> DataFrame:
    """Clean lines with cost filled from the product's standard cost, plus ``yyyymm``."""
    lines = impute_cogs(clean_sales_df, clean_products_df)
    return lines.withColumn("yyyymm", yyyymm("order_date")).withColumn("year", F.year("order_date"))


def with_customers(lines: DataFrame, customers: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Lines joined to the customer dimension on id (inner: lines without a match drop)."""
    return lines.join(customers.select("customer_id", *cols), "customer_id", how)


def with_products(lines: DataFrame, products: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    return lines.join(products.select("product_id", *cols), "product_id", how)


def with_region(lines: DataFrame) -> DataFrame:
    """Lines that have a region dimension row, that is a non-NULL cleaned region."""
    return lines.where(F.col("region").isNotNull())


def star_join(star: Star, customer_cols: list[str] = (), product_cols: list[str] = (),
              calendar_cols: list[str] = (), region: bool = False) -> DataFrame:
    """Fact lines joined (inner) to just the dimensions a query needs."""
    out = star.lines
    if calendar_cols:
        cal = star.calendar_for_join().select(F.col("date").alias("order_date"), *calendar_cols)
        out = out.drop(*[c for c in calendar_cols if c in out.columns]).join(cal, "order_date")
    if region:
        out = with_region(out)
    if product_cols:
        out = with_products(out, star.products, list(product_cols))
    if customer_cols:
        out = with_customers(out, star.customers, list(customer_cols))
    return out


def sales_by_ship_date(star: Star) -> DataFrame:
    """Net sales, lines and orders by ship month, for every line with a ship date."""
    lines = star.lines.where(F.col("ship_date").isNotNull()).withColumn("ship_yyyymm", yyyymm("ship_date"))
    return lines.groupBy("ship_yyyymm").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("net_sales").cast("decimal(28,2)").alias("net_sales"),
    )


def slice_star(star: Star, years: list[int] = (), regions: list[str] = (), categories: list[str] = ()) -> DataFrame:
    """Fact lines restricted by order year, region and product category.

    An empty list means no filter. The category filter is applied to the product
    dimension first and reaches the fact through a semi-join, so only matching products'
    ids are shuffled or broadcast.
    """
    lines = star.lines
    if years:
        lines = lines.where(F.col("year").isin(list(years)))
    if regions:
        lines = lines.where(F.col("region").isin(list(regions)))
    if categories:
        chosen = star.products.where(F.col("category").isin(list(categories))).select("product_id")
        lines = lines.join(chosen, "product_id", "left_semi")
    return lines


def restrict_to_regions(lines: DataFrame, grants: DataFrame, principal: str) -> DataFrame:
    """Lines of the regions granted to ``principal`` (exact match). A semi-join, so a
    region granted twice does not repeat lines; no grant gives no rows; NULL regions
    never match."""
    granted = grants.where(F.col("principal") == F.lit(principal)).select("region").distinct()
    return lines.join(granted, "region", "left_semi")
