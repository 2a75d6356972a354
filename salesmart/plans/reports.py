"""Datasets behind the dashboard pages and the ad-hoc business questions.

Every report is one ``groupBy`` (or rollup) over the fact lines joined to the dimensions
it needs; distinct counts are recounted at each grain, never summed from finer groups.
Small result sets (a few segments or regions) get their totals from a one-row aggregate
cross-joined back, never from a window over the lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from salesmart.functions.calendar import MONTH_NAMES
from salesmart.functions.labels import short_money_label
from salesmart.functions.money import diff, div, margin_pct, money_sum, pct
from salesmart.functions.measures import (
    avg_order_value,
    avg_units_per_order,
    discount_rate_pct,
    gross_profit,
    profit_margin_pct,
    revenue_per_customer,
    total_cogs,
    total_discounts,
    total_gross_sales,
    total_net_sales,
    total_orders,
    total_units_sold,
    unique_customers,
)
from salesmart.operators.dimensions import lookup_as_of
from salesmart.operators.star import Star, restrict_to_regions, slice_star, with_customers, with_products, with_region

SUM = "decimal(28,2)"


def summarize(lines: DataFrame, by: list[str], measures: dict) -> DataFrame:
    """Any measures at any grain: one ``groupBy(by).agg(...)`` of aggregate Columns."""
    return lines.groupBy(*by).agg(*[m.alias(name) for name, m in measures.items()])


def measures_at_grain(star: Star, by: tuple = ("year", "region")) -> DataFrame:
    """The base measures at a grain (default order year and region), over all lines:
    a NULL attribute is its own group, so totals hold."""
    lines = star.lines.withColumn("year", F.year("order_date").cast("int"))
    return summarize(lines, list(by), {
        "total_gross_sales": total_gross_sales(),
        "total_net_sales": total_net_sales(),
        "total_units_sold": total_units_sold(),
        "total_orders": total_orders(),
        "total_discounts": total_discounts(),
        "total_cogs": total_cogs(),
        "gross_profit": gross_profit(),
        "profit_margin_pct": profit_margin_pct(),
        "discount_rate_pct": discount_rate_pct(),
        "avg_order_value": avg_order_value(),
        "avg_units_per_order": avg_units_per_order(),
        "unique_customers": unique_customers(),
        "revenue_per_customer": revenue_per_customer(),
    })


def sliced_summary(star: Star, years: list[int] = (), regions: list[str] = (), categories: list[str] = ()) -> DataFrame:
    """Net, profit and orders by month for a slice chosen by year, region and category."""
    lines = slice_star(star, years, regions, categories)
    return lines.groupBy("yyyymm").agg(
        F.count_distinct("order_id").alias("order_count"),
        money_sum("net_sales").alias("net_sales"),
        money_sum("profit").alias("gross_profit"),
    )


def executive_kpis(star: Star, targets: DataFrame, year: int = 2024) -> DataFrame:
    """One row for a year: net against target, profit, margin and year-on-year growth.

    Both years come from one scan with conditional sums; the target is a one-row
    aggregate; the two single rows are cross-joined.
    """
    y = F.year("order_date")
    facts = star.lines.where(y.isin(year, year - 1)).agg(
        F.sum(F.when(y == year, F.col("net_sales"))).cast(SUM).alias("net_sales"),
        F.sum(F.when(y == year, F.col("profit"))).cast(SUM).alias("gross_profit"),
        F.sum(F.when(y == year - 1, F.col("net_sales"))).cast(SUM).alias("net_sales_py"),
    )
    tgt = targets.where(F.col("yyyymm").between(year * 100 + 1, year * 100 + 12)).agg(
        money_sum("target_sales").alias("target_sales")
    )
    out = facts.crossJoin(tgt)
    return out.select(
        F.lit(year).cast("int").alias("year"),
        "net_sales",
        "target_sales",
        diff("net_sales", "target_sales").cast(SUM).alias("sales_vs_target"),
        pct("net_sales", "target_sales").alias("attainment_pct"),
        "gross_profit",
        pct("gross_profit", "net_sales").alias("profit_margin_pct"),
        "net_sales_py",
        pct(diff("net_sales", "net_sales_py"), "net_sales_py").alias("yoy_growth_pct"),
    )


def target_attainment(star: Star, targets: DataFrame) -> DataFrame:
    """Net sales against targets per month and region: target, difference, difference
    percent and attainment percent. A full outer join keeps months with only one side."""
    net = with_region(star.lines).groupBy("yyyymm", "region").agg(money_sum("net_sales").alias("net_sales"))
    tgt = targets.groupBy("yyyymm", "region").agg(money_sum("target_sales").alias("target_sales"))
    out = net.join(tgt, ["yyyymm", "region"], "full_outer")
    return out.select(
        "yyyymm", "region", "net_sales", "target_sales",
        diff("net_sales", "target_sales").cast(SUM).alias("sales_vs_target"),
        pct(diff("net_sales", "target_sales"), "target_sales").alias("sales_vs_target_pct"),
        pct("net_sales", "target_sales").alias("sales_attainment_pct"),
    )


def sales_by_region(star: Star) -> DataFrame:
    return star.lines.groupBy("region").agg(money_sum("net_sales").alias("net_sales"),
                                            money_sum("profit").alias("gross_profit"))


def segment_mix(star: Star) -> DataFrame:
    """Net by customer segment and each segment's share of the total."""
    seg = with_customers(star.lines, star.customers, ["segment"]).groupBy("segment").agg(
        money_sum("net_sales").alias("net_sales")
    )
    total = seg.agg(F.sum("net_sales").alias("_total"))
    return seg.crossJoin(F.broadcast(total)).select(
        "segment", "net_sales", F.coalesce(pct("net_sales", "_total"), F.lit(0.0)).alias("share_pct")
    )


def sales_by_state(star: Star) -> DataFrame:
    lines = with_customers(star.lines, star.customers, ["country", "state"])
    return lines.groupBy("country", "state").agg(money_sum("net_sales").alias("net_sales"),
                                                 F.count_distinct("order_id").alias("orders"))


def region_trend(star: Star) -> DataFrame:
    return with_region(star.lines).groupBy("region", "yyyymm").agg(money_sum("net_sales").alias("net_sales"))


def _region_matrix(lines: DataFrame) -> DataFrame:
    agg = with_region(lines).rollup("region").agg(
        money_sum("net_sales").alias("net_sales"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("profit").alias("_profit"),
        F.grouping("region").alias("_g"),
    )
    return agg.select(
        "region", (F.col("_g") == 1).alias("is_total"), "net_sales", "orders",
        margin_pct("_profit", "net_sales").alias("profit_margin_pct"),
    )


def region_matrix(star: Star) -> DataFrame:
    """Net, orders and margin per region plus a grand-total row (orders recounted)."""
    return _region_matrix(star.lines)


def region_restricted_sales(star: Star, grants: DataFrame, principal: str) -> DataFrame:
    lines = restrict_to_regions(star.lines, grants, principal)
    return lines.select("order_id", "order_line", "region", "net_sales")


def region_kpis_for_principal(star: Star, grants: DataFrame, principal: str) -> DataFrame:
    """The region matrix over only the principal's granted regions."""
    return _region_matrix(restrict_to_regions(star.lines, grants, principal))


def category_breakdown(star: Star) -> DataFrame:
    """Net and orders by category and sub-category, with subtotals and a grand total."""
    lines = with_products(star.lines, star.products, ["category", "sub_category"])
    agg = lines.rollup("category", "sub_category").agg(
        money_sum("net_sales").alias("net_sales"),
        F.count_distinct("order_id").alias("orders"),
        F.grouping_id("category", "sub_category").alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "sub_category").when(F.col("_gid") == 1, "category").otherwise("total")
    return agg.select(level.alias("level"), "category", "sub_category", "net_sales", "orders")


def margin_vs_volume(star: Star) -> DataFrame:
    per = star.lines.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units_sold"),
        money_sum("net_sales").alias("net_sales"),
        F.sum("profit").alias("_profit"),
    )
    keys = ["product_id"] + (["product_key"] if "product_key" in star.products.columns else [])
    out = per.join(star.products.select(*keys), "product_id")
    cols = (["product_key"] if "product_key" in keys else []) + ["product_id", "units_sold", "net_sales"]
    return out.select(*cols, margin_pct("_profit", "net_sales").alias("profit_margin_pct"))


def product_table(star: Star) -> DataFrame:
    lines = with_products(star.lines, star.products, ["product_name", "category"])
    agg = lines.groupBy("product_name", "category").agg(
        F.sum("quantity").cast("long").alias("units_sold"),
        money_sum("net_sales").alias("net_sales"),
        F.sum("profit").alias("_profit"),
    )
    return agg.select("product_name", "category", "units_sold", "net_sales",
                      margin_pct("_profit", "net_sales").alias("profit_margin_pct"))


def discount_margin_by_subcategory(star: Star) -> DataFrame:
    lines = with_products(star.lines, star.products, ["category", "sub_category"])
    agg = lines.groupBy("category", "sub_category").agg(
        money_sum("net_sales").alias("net_sales"),
        F.sum("discount_amt").alias("_disc"),
        F.sum("gross_sales").alias("_gross"),
        F.sum("profit").alias("_profit"),
    )
    return agg.select("category", "sub_category", "net_sales",
                      pct("_disc", "_gross").alias("discount_rate_pct"),
                      margin_pct("_profit", "net_sales").alias("profit_margin_pct"))


def sales_heatmap(star: Star) -> DataFrame:
    """Years as rows, the twelve months as columns, net sales as values. The month values
    are listed, so the pivot needs no extra job to find them."""
    pivot = (
        star.lines.withColumn("_month", F.month("order_date"))
        .groupBy(F.year("order_date").cast("int").alias("year"))
        .pivot("_month", list(range(1, 13)))
        .agg(F.sum("net_sales").cast(SUM))
    )
    return pivot.select("year", *[F.col(str(m)).alias(MONTH_NAMES[m - 1]) for m in range(1, 13)])


def net_sales_label(star: Star) -> DataFrame:
    per = star.lines.groupBy("region").agg(money_sum("net_sales").alias("net_sales"))
    return per.select("region", "net_sales", short_money_label("net_sales").alias("label"))


def approx_unique_buyers_monthly(star: Star, rsd: float = 0.01) -> DataFrame:
    """Distinct buyers and orders per month and region by HyperLogLog++ sketches.

    Sketches merge in the partial aggregate, so the shuffle carries a fixed-size register
    array per group instead of every distinct id; ``rsd`` 0.01 keeps the estimate well
    inside 5%.
    """
    return with_region(star.lines).groupBy("yyyymm", "region").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_buyers"),
        F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders"),
    )


# ----------------------------------------------------------------- customer history


def sales_with_customer_as_of(star: Star, history: DataFrame) -> DataFrame:
    """Each clean line with the customer version valid at order time (midnight UTC)."""
    lines = star.lines.select("order_id", "order_line", "order_date", "customer_id", "net_sales")
    at = F.to_timestamp(F.col("order_date"))
    out = lookup_as_of(lines, history, at, ["customer_key", "segment"])
    return out.select("order_id", "order_line", "order_date", "customer_id", "customer_key", "segment", "net_sales")


def segment_sales_as_of_vs_current(star: Star, history: DataFrame) -> DataFrame:
    """Net by segment at order time beside net by the customer's current segment."""
    as_of = sales_with_customer_as_of(star, history)
    current = history.where(F.col("is_current")).select("customer_id", F.col("segment").alias("_cur_segment"))
    both = as_of.join(current, "customer_id", "left")
    left = both.groupBy("segment").agg(money_sum("net_sales").alias("net_sales_as_of"))
    right = both.groupBy(F.col("_cur_segment").alias("_seg")).agg(money_sum("net_sales").alias("net_sales_current"))
    out = left.join(right, left["segment"].eqNullSafe(right["_seg"]), "full_outer")
    return out.select(F.coalesce("segment", "_seg").alias("segment"), "net_sales_as_of", "net_sales_current")


def segment_migrations(history: DataFrame) -> DataFrame:
    """Customers moving between segments per year, from consecutive history versions."""
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    steps = history.select(
        "customer_id", "valid_from", F.col("segment").alias("to_segment"),
        F.lag("segment").over(w).alias("from_segment"),
        F.lag("valid_from").over(w).alias("_prev_from"),
    ).where(F.col("_prev_from").isNotNull() & ~F.col("from_segment").eqNullSafe(F.col("to_segment")))
    return steps.groupBy(F.year("valid_from").cast("int").alias("year"), "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers")
    )
