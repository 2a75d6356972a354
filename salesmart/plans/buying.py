"""Buying patterns: cohorts of customers over time, and products bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from salesmart.functions.money import money_sum


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Buyers by the month of their first purchase, followed to the latest order month.

    The lines are aggregated once, to customer and month. What is left after that has one row
    per cohort and month, so filling the months without buyers needs no further join.
    """
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    active = lines.groupBy("customer_id", month.alias("_month")).agg(F.sum("net_sales").alias("_net"))
    active = active.withColumn("_cohort", F.min("_month").over(Window.partitionBy("customer_id")))
    cells = active.groupBy("_cohort", "_month").agg(F.count(F.lit(1)).alias("_active"), money_sum("_net").alias("_net"))
    cohorts = cells.groupBy("_cohort").agg(
        F.max("_month").alias("_last"),
        F.map_from_entries(F.collect_list(F.struct(F.col("_month") - F.col("_cohort"), F.struct("_active", "_net")))).alias("_cells"),
    )
    cohorts = cohorts.withColumn("_last", F.max("_last").over(Window.partitionBy(F.lit(1))))
    rows = cohorts.select(
        "_cohort", F.try_element_at("_cells", F.lit(0))["_active"].alias("cohort_customers"), "_cells",
        F.explode(F.sequence(F.lit(0), F.col("_last") - F.col("_cohort"))).alias("months_since"),
    ).withColumn("_cell", F.try_element_at("_cells", F.col("months_since")))
    found = F.coalesce(F.col("_cell._active"), F.lit(0))
    return rows.select(
        (F.floor(F.col("_cohort") / 12) * 100 + F.col("_cohort") % 12 + 1).cast("int").alias("cohort_yyyymm"),
        "months_since", "cohort_customers", found.alias("active_customers"), F.col("_cell._net").alias("net_sales"),
        (found.cast("double") / F.col("cohort_customers") * 100).alias("retention_pct"),
    )


def order_pair_counts(lines: DataFrame) -> DataFrame:
    """Orders per pair of products, ``product_a <= product_b``.

    A product paired with itself counts the orders that hold it, and the pair of NULLs counts
    all orders. The lines are shuffled once, and an order's pairs are given out product by
    product, so that a very large order never holds all its pairs in one row.
    """
    orders = lines.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("_items"))
    firsts = orders.select("_items", F.explode(F.sequence(F.lit(0), F.size("_items"))).alias("_n"))
    seconds = F.when(F.col("_n") < F.size("_items"), F.slice("_items", F.col("_n") + 1, F.size("_items"))).otherwise(
        F.array(F.lit(None).cast("string")))  # one past the last product stands for the order itself
    pairs = firsts.select(F.get("_items", "_n").alias("product_a"), F.explode(seconds).alias("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_orders"))


def products_bought_together(counts: DataFrame) -> DataFrame:
    """Confidence and lift of every product pair, from :func:`order_pair_counts`.

    ``counts`` is read three times, so pass a stored table.
    """
    single = counts.where(F.col("product_a") == F.col("product_b"))
    total = counts.where(F.col("product_a").isNull()).select(F.col("pair_orders").alias("_all"))
    out = counts.where(F.col("product_a") < F.col("product_b"))
    out = out.join(single.select("product_a", F.col("pair_orders").alias("orders_a")), "product_a")
    out = out.join(single.select("product_b", F.col("pair_orders").alias("orders_b")), "product_b")
    both, a, b = (F.col(c).cast("double") for c in ("pair_orders", "orders_a", "orders_b"))
    return out.crossJoin(F.broadcast(total)).select(  # one row
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b", (both / a).alias("confidence_ab"),
        (both / b).alias("confidence_ba"), (both * F.col("_all") / (a * b)).alias("lift"),
    )
