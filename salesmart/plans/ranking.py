"""Rankings, top-k lists, previews and RFM scoring.

Dense ranks are global orderings; instead of one unpartitioned window they use the
range-numbered keys of :func:`salesmart.operators.keys.assign_surrogate_keys`, which number
rows across many tasks. Quantile groups need no numbering, only the limits between them. Top-k lists use ``orderBy().limit(n)``, which Spark runs as a bounded per-task
top-k (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from salesmart.functions.money import div, money_sum
from salesmart.operators.keys import DEFAULT_ROWS_PER_RANGE, assign_surrogate_keys
from salesmart.operators.quantiles import add_tiles
from salesmart.operators.star import Star
from salesmart.session import checkpoint_root


def dense_rank_desc(df: DataFrame, value: str, rank: str = "rank", rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Dense rank by ``value`` descending (equal values share a rank, no gaps); rows with a
    NULL value get rank 0. Distinct values are numbered, then joined back."""
    values = df.select(F.col(value).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    values = values.withColumn("_neg", -F.col("_v"))
    ranked = assign_surrogate_keys(values, ["_neg"], rank, rows_per_range=rows_per_range).select("_v", rank)
    out = df.join(ranked, df[value] == ranked["_v"], "left").drop("_v")
    return out.withColumn(rank, F.coalesce(F.col(rank), F.lit(0)).cast("int"))


def _top10_flag(rank: str = "rank") -> F.Column:
    return F.when((F.col(rank) >= 1) & (F.col(rank) <= 10), F.lit("Top 10")).otherwise(F.lit("Others"))


def name_sales_rank(lines: DataFrame, members: DataFrame, id_col: str, name_col: str,
                    rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Rank member *names* by net sales: members sharing a name merge; unsold names get 0."""
    per_member = lines.groupBy(id_col).agg(F.sum("net_sales").alias("_net"))
    by_name = members.select(id_col, name_col).join(per_member, id_col, "left").groupBy(name_col).agg(
        F.sum("_net").cast("decimal(28,2)").alias("net_sales")
    )
    checkpoint_root(lines.sparkSession)
    ranked = dense_rank_desc(by_name.checkpoint(), "net_sales", rows_per_range=rows_per_range)  # read several times
    return ranked.select(name_col, "net_sales", "rank", _top10_flag().alias("top10_flag"))


def product_sales_rank(star: Star, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    return name_sales_rank(star.lines, star.products, "product_id", "product_name", rows_per_range)


def customer_sales_rank(star: Star, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    return name_sales_rank(star.lines, star.customers, "customer_id", "customer_name", rows_per_range)


def region_totals(star: Star) -> DataFrame:
    """Net sales per year, region and product or customer name. A missing region is empty text
    here. Lines are summed per id before names are looked up, so a busy id moves few rows."""

    def totals(entity: str, members: DataFrame, id_col: str, name_col: str) -> DataFrame:
        region = F.coalesce("region", F.lit("")).alias("region")
        per_id = star.lines.groupBy(id_col, "year", region).agg(F.sum("net_sales").alias("_net"))
        named = per_id.join(members.select(id_col, F.col(name_col).alias("name")), id_col)
        return named.groupBy(F.lit(entity).alias("entity"), "year", "region", "name").agg(money_sum("_net").alias("net_sales"))

    return totals("product", star.products, "product_id", "product_name").unionByName(
        totals("customer", star.customers, "customer_id", "customer_name"))


def sales_rank_within_region(totals: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Dense rank by net sales within entity, year and region, from :func:`region_totals`.

    The distinct totals are numbered over all groups at once and each group's first number is
    taken off, so a large group is ranked by many tasks. Pass a stored table: it is read repeatedly.
    """
    group = ["entity", "year", "region"]
    values = totals.select(*group, "net_sales").distinct().withColumn("_neg", -F.col("net_sales"))
    numbered = assign_surrogate_keys(values, [*group, "_neg"], "_n", rows_per_range=rows_per_range, key_type="long").drop("_neg")
    first = numbered.groupBy(*group).agg(F.min("_n").alias("_first"))
    ranked = totals.join(numbered, [*group, "net_sales"]).join(first, group)
    ranked = ranked.withColumn("rank", (F.col("_n") - F.col("_first") + 1).cast("int"))
    return ranked.select("entity", "year", F.nullif("region", F.lit("")).alias("region"), "name", "net_sales", "rank",
                         _top10_flag().alias("top10_flag"))


def _numbered(df: DataFrame, n: int, *order: F.Column) -> DataFrame:
    """The first ``n`` rows, numbered from 1 in ``position``; only those rows meet in one task."""
    best = df.orderBy(*order).limit(n)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *best.columns)


def top_products(star: Star, n: int = 10, measure: str = "net_sales") -> DataFrame:
    """The top ``n`` product names by net sales (or ``units_sold``), with both figures."""
    by_name = star.lines.join(star.products.select("product_id", "product_name"), "product_id").groupBy(
        "product_name"
    ).agg(money_sum("net_sales").alias("net_sales"), F.sum("quantity").cast("long").alias("units_sold"))
    return _numbered(by_name, n, F.desc(measure), F.asc("product_name"))


def top_customers(star: Star, n: int = 10) -> DataFrame:
    """The best ``n`` customers by net sales, with order count and net per order."""
    per_customer = star.lines.groupBy("customer_id").agg(
        money_sum("net_sales").alias("net_sales"), F.count_distinct("order_id").alias("orders")
    )
    out = per_customer.join(star.customers.select("customer_id", "customer_name"), "customer_id")
    out = out.withColumn("avg_order_value", div("net_sales", "orders"))
    out = out.select("customer_id", "customer_name", "net_sales", "orders", "avg_order_value")
    return _numbered(out, n, F.desc("net_sales"), F.asc("customer_id"))


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows in a repeatable order."""
    return df.orderBy(*(order_by or df.columns[:1])).limit(n)


def rfm_segments(rfm: DataFrame, tiles: int = 5) -> DataFrame:
    """Recency, frequency and monetary quintiles and a combined code such as ``545``.

    Recency orders by days descending, frequency and money ascending, ties by customer id,
    so 5 is the most recent, frequent or valuable. Only the limits between quintiles are looked
    for, which takes a few scans of ``rfm``, so pass a stored table.
    """
    base = rfm.select("customer_id", "recency_days", "frequency", "monetary_value", (-F.col("recency_days")).alias("_neg_recency"))
    orders = {"r_score": "_neg_recency", "f_score": "frequency", "m_score": "monetary_value"}
    out = add_tiles(base, {score: [value, "customer_id"] for score, value in orders.items()}, tiles)
    return out.drop("_neg_recency").withColumn("rfm_code", F.concat(*[F.col(score).cast("string") for score in orders]))
