"""The three summary views: monthly sales, customer RFM and product performance.

Each aggregates the fact lines by natural key first and joins dimension attributes to the
(much smaller) aggregate where the grouping allows, so the wide dimension columns never
travel through the line-level shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from salesmart.functions.money import money_sum, rounded_margin_pct
from salesmart.operators.star import Star, star_join

MONTHLY_KEYS = ["year", "quarter", "quarter_label", "month", "month_name", "yyyymm", "region", "category",
                "sub_category", "segment"]


def monthly_sales(star: Star) -> DataFrame:
    """Orders, units, gross, discounts, net, cost, profit and margin by month, region,
    category, sub-category and segment.

    Lines without a calendar day, region, product or customer row are left out. The
    margin is rounded half up from the exact ratio; ``order_count`` is a distinct count
    per group and must never be summed across groups.
    """
    lines = star_join(
        star,
        customer_cols=["segment"],
        product_cols=["category", "sub_category"],
        calendar_cols=["year", "quarter", "quarter_label", "month", "month_name", "yyyymm"],
        region=True,
    )
    agg = lines.groupBy(*MONTHLY_KEYS).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").cast("long").alias("units_sold"),
        money_sum("gross_sales").alias("gross_sales"),
        money_sum("discount_amt").alias("total_discounts"),
        money_sum("net_sales").alias("net_sales"),
        money_sum("cogs").alias("total_cogs"),
        money_sum("profit").alias("gross_profit"),
    )
    return agg.withColumn("profit_margin_pct", rounded_margin_pct("gross_profit", "net_sales"))


def monthly_sales_for_year(star: Star, year: int = 2024) -> DataFrame:
    """The monthly view for one year in ascending month order (the standard smoke query)."""
    out = monthly_sales(star).where(F.col("year") == F.lit(year))
    return out.select(
        "yyyymm", "region", "category", "sub_category", "segment", "order_count", "units_sold", "net_sales",
        "gross_profit", "profit_margin_pct",
    ).orderBy("yyyymm")


def customer_rfm(star: Star, as_of: dt.date = dt.date(2025, 1, 1), customer_dim: DataFrame | None = None) -> DataFrame:
    """Recency, frequency and monetary value per buying customer.

    ``avg_order_value`` here is the mean net per *line*, as the view has always defined
    it (the measure of the same name is per order). Aggregation is by customer id first
    (partial aggregation absorbs a customer with a huge share of lines), then the
    dimension attributes are joined to one row per customer.
    """
    dim = customer_dim if customer_dim is not None else star.customers
    per_customer = star.lines.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.min("order_date").alias("first_order_date"),
        F.count_distinct("order_id").alias("frequency"),
        money_sum("net_sales").alias("monetary_value"),
        F.sum("net_sales").alias("_net"),
        F.count(F.lit(1)).alias("_lines"),
    )
    attrs = ["customer_id", "customer_name", "segment", "country", "state"]
    if "customer_key" in dim.columns:
        attrs = ["customer_key"] + attrs
    out = per_customer.join(dim.select(*attrs), "customer_id")
    out = out.withColumns({
        "recency_days": F.datediff(F.lit(as_of).cast("date"), F.col("last_order_date")).cast("int"),
        "avg_order_value": F.col("_net").cast("double") / F.col("_lines").cast("double"),
    })
    cols = attrs + ["recency_days", "frequency", "monetary_value", "avg_order_value", "first_order_date",
                    "last_order_date"]
    return out.select(*cols)


def product_performance(star: Star, product_dim: DataFrame | None = None) -> DataFrame:
    """Units, net sales, profit, rounded margin and plain mean discount per sold product."""
    dim = product_dim if product_dim is not None else star.products
    per_product = star.lines.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units_sold"),
        money_sum("net_sales").alias("net_sales"),
        money_sum("profit").alias("gross_profit"),
        F.sum("discount").alias("_disc"),
        F.count(F.lit(1)).alias("_lines"),
    )
    attrs = ["product_id", "product_name", "category", "sub_category", "brand", "list_price"]
    if "product_key" in dim.columns:
        attrs = ["product_key"] + attrs
    out = per_product.join(dim.select(*attrs), "product_id")
    out = out.withColumns({
        "profit_margin_pct": rounded_margin_pct("gross_profit", "net_sales"),
        "avg_discount_rate": F.col("_disc").cast("double") / F.col("_lines").cast("double"),
    })
    return out.select(*attrs, "units_sold", "net_sales", "gross_profit", "profit_margin_pct", "avg_discount_rate")
