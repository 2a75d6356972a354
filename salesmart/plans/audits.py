"""Load audits: duplicates, orphans, late and corrected lines, control totals, stage counts
and rule checks on the built star."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from salesmart.functions.calendar import run_date_as_date, yyyymm
from salesmart.functions.cleaning import clean_text
from salesmart.functions.money import money_sum
from salesmart.operators.cleanse import (
    SALES_KEY,
    clean_sales_with_lineage,
    newest_first,
    parse_customers,
    parse_products,
    parse_sales,
    valid_sales_rows,
)
from salesmart.operators.dimensions import CALENDAR_END, CALENDAR_START
from salesmart.operators.quality import check_not_null, count_rules, outside, too_long
from salesmart.schemas import FACT_SALES, SALES_COLUMNS, required_columns
from salesmart.sources.feeds import Feeds

# Longest text each star column may hold, in characters, as the warehouse declares it.
CUSTOMER_TEXT_LIMITS = {
    "customer_id": 50, "customer_name": 200, "email": 200, "segment": 50, "postal_code": 20,
    "country": 100, "state": 100, "city": 100,
}
PRODUCT_TEXT_LIMITS = {
    "product_id": 50, "product_name": 500, "category": 100, "sub_category": 100, "brand": 100,
}


def dq_duplicate_keys(feeds: Feeds) -> DataFrame:
    """Natural keys occurring in two or more raw rows, per entity, with distinct runs."""
    sales = feeds.sales.select(
        F.concat_ws("#", clean_text("order_id"), F.trim(F.col("order_line"))).alias("key_value"),
        clean_text("order_id").alias("_id"), "_run_date",
    ).where(F.col("_id").isNotNull())
    # An order line that is NULL leaves the key as the order id followed by '#'.
    sales = sales.withColumn("key_value", F.when(F.col("key_value").contains("#"), F.col("key_value")).otherwise(
        F.concat(F.col("key_value"), F.lit("#"))))
    customers = feeds.customers.select(clean_text("customer_id").alias("key_value"), "_run_date")
    products = feeds.products.select(clean_text("product_id").alias("key_value"), "_run_date")
    parts = []
    for entity, df in (("sales", sales.select("key_value", "_run_date")), ("customers", customers),
                       ("products", products)):
        grouped = df.where(F.col("key_value").isNotNull()).groupBy("key_value").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("_run_date").alias("runs")
        ).where(F.col("rows") >= 2)
        parts.append(grouped.select(F.lit(entity).alias("entity"), "key_value", "rows", "runs"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def dq_orphan_keys(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customer and product ids on clean lines with no clean master row."""
    cust = lines.join(customers.select("customer_id"), "customer_id", "left_anti").groupBy(
        F.col("customer_id").alias("id")).agg(F.count(F.lit(1)).alias("lines"), money_sum("net_sales").alias("net_sales"))
    prod = lines.join(products.select("product_id"), "product_id", "left_anti").groupBy(
        F.col("product_id").alias("id")).agg(F.count(F.lit(1)).alias("lines"), money_sum("net_sales").alias("net_sales"))
    return cust.select(F.lit("customer").alias("kind"), "*").unionByName(
        prod.select(F.lit("product").alias("kind"), "*"))


def dq_missing_required(fact: DataFrame) -> DataFrame:
    """NULL counts of every required fact column (0 included)."""
    cols = [c for c in required_columns(FACT_SALES) if c not in ("ship_date_key", "region_key", "ship_mode")]
    return check_not_null(fact, cols)


def dq_domain_violations(fact: DataFrame, customers: DataFrame, products: DataFrame,
                         calendar: tuple = (CALENDAR_START, CALENDAR_END)) -> DataFrame:
    """Counts of discount range, profit arithmetic, out-of-calendar dates and over-long text."""
    start, end = calendar
    fact_rules = count_rules(fact, {
        "discount_range": (F.col("discount") < 0) | (F.col("discount") > 1),
        "profit_arithmetic": F.col("cogs").isNotNull() & ~F.col("profit").eqNullSafe(F.col("net_sales") - F.col("cogs")),
        "outside_calendar": outside("order_date", start, end) | outside("ship_date", start, end),
    })
    text = customers.select(too_long(CUSTOMER_TEXT_LIMITS).alias("_bad")).unionByName(
        products.select(too_long(PRODUCT_TEXT_LIMITS).alias("_bad"))
    ).agg(F.count_if("_bad").cast("long").alias("violations")).select(F.lit("text_length").alias("rule"), "violations")
    return fact_rules.unionByName(text)


def late_line_report(feed: DataFrame) -> DataFrame:
    """Lines first arriving (validly) more than one day after their order date."""
    valid = valid_sales_rows(feed)
    first = valid.groupBy(*SALES_KEY).agg(F.min("_run_date").alias("_first_run"))
    survivors = valid.withColumn("_rn", F.row_number().over(
        Window.partitionBy(*SALES_KEY).orderBy(*newest_first([f"raw_{c}" for c in SALES_COLUMNS])))).where("_rn = 1")
    out = survivors.select(*SALES_KEY, "order_date").join(first, SALES_KEY)
    out = out.withColumn("first_run_date", run_date_as_date("_first_run"))
    out = out.withColumn("days_late", F.datediff("first_run_date", "order_date"))
    return out.where(F.col("days_late") > 1).select(*SALES_KEY, "order_date", "first_run_date", "days_late")


def correction_audit(feed: DataFrame) -> DataFrame:
    """Lines changed by later runs: first and final quantity and net, and version count.

    One aggregate per line finds the first valid row (``min_by`` over an ordering struct,
    with a NULL flag before each raw value so NULLs sort last) and counts distinct
    versions; the final values come from the clean survivor. Partial aggregation keeps a
    line with very many copies from gathering in one place.
    """
    valid = valid_sales_rows(feed)
    first_order = F.struct(
        F.col("_run_date"), F.col("_ingested_at"),
        *[F.struct(F.col(f"raw_{c}").isNull(), F.col(f"raw_{c}")) for c in SALES_COLUMNS],
    )
    agg = valid.groupBy(*SALES_KEY).agg(
        F.min_by(F.struct("_run_date", "quantity", "net_sales"), first_order).alias("_first"),
        F.count_distinct(F.struct("quantity", "unit_price", "discount", "cogs")).alias("versions"),
    ).where(F.col("versions") >= 2)
    last = clean_sales_with_lineage(feed).select(
        *SALES_KEY, F.col("_run_date").alias("last_run_date"), F.col("quantity").alias("last_quantity"),
        F.col("net_sales").alias("last_net_sales"),
    )
    out = agg.join(last, SALES_KEY)
    return out.select(
        *SALES_KEY,
        F.col("_first._run_date").alias("first_run_date"),
        "last_run_date",
        F.col("_first.quantity").alias("first_quantity"),
        "last_quantity",
        F.col("_first.net_sales").alias("first_net_sales"),
        "last_net_sales",
        "versions",
    )


def load_control_totals(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row: clean customers, products, lines, orders, units, gross and net."""
    line_totals = lines.agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("long").alias("units"), money_sum("gross_sales").alias("gross_sales"),
        money_sum("net_sales").alias("net_sales"),
    )
    c = customers.agg(F.count(F.lit(1)).alias("customers"))
    p = products.agg(F.count(F.lit(1)).alias("products"))
    return c.crossJoin(p).crossJoin(line_totals).select(
        "customers", "products", "lines", "orders", "units", "gross_sales", "net_sales")


def stage_row_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """``(stage_table, rows)`` for every table after every load stage."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("stage_table"), "rows")
        for table, df in stages.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_reconciliation(feeds: Feeds) -> DataFrame:
    """Where every landed row went, per entity and run day.

    A valid row of a key's latest run is kept once and otherwise repeated; valid rows of earlier
    runs are superseded. Rows are counted per key and run before keys are compared, so a key
    that is sent very often moves few rows.
    """
    sales, customers, products = (parse(f) for parse, f in (
        (parse_sales, feeds.sales), (parse_customers, feeds.customers), (parse_products, feeds.products)))
    entities = (
        ("sales", sales, SALES_KEY, F.col("reason").isNull()),
        ("customers", customers, ["customer_id"], F.col("customer_id").isNotNull() & F.col("customer_name").isNotNull()),
        ("products", products, ["product_id"], F.col("product_id").isNotNull() & F.col("product_name").isNotNull()),
    )
    keyed = None
    for entity, rows, key, valid in entities:
        text = F.when(valid, F.to_json(F.struct(*key)))
        part = rows.select(F.lit(entity).alias("entity"), F.col("_run_date").alias("run_date"), text.alias("_key"))
        keyed = part if keyed is None else keyed.unionByName(part)
    counts = keyed.groupBy("entity", "_key", "run_date").agg(F.count(F.lit(1)).alias("_rows"))
    latest = F.col("run_date") == F.max("run_date").over(Window.partitionBy("entity", "_key"))
    valid = F.col("_key").isNotNull()
    counts = counts.withColumns({
        "rejected_rows": F.when(~valid, F.col("_rows")),
        "repeated_rows": F.when(valid & latest, F.col("_rows") - 1),
        "superseded_rows": F.when(valid & ~latest, F.col("_rows")),
        "kept_rows": F.when(valid & latest, F.lit(1)),
    })
    return counts.groupBy("entity", "run_date").agg(F.sum("_rows").alias("landed_rows"), *[
        F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
        for c in ("rejected_rows", "repeated_rows", "superseded_rows", "kept_rows")])


def month_close_restatement(sales_feed: DataFrame) -> DataFrame:
    """Each month's net as known when it closed, and what late and corrected lines changed since.

    A month closes with the run of the next month's first day. A row is its line's version at
    that close if it had landed by then and the next newer version had not, so one pass over
    each line's versions finds both sides.
    """
    versions = Window.partitionBy(*SALES_KEY).orderBy(*newest_first([f"raw_{c}" for c in SALES_COLUMNS]))
    close = F.date_format(F.add_months(F.trunc("order_date", "month"), 1), "yyyyMMdd")
    rows = valid_sales_rows(sales_feed).withColumns({
        "yyyymm": yyyymm("order_date"), "_close": close,
        "_next_run": F.lag("_run_date").over(versions), "_newest": F.row_number().over(versions) == 1,
    })
    known = (F.col("_run_date") <= F.col("_close")) & (F.col("_next_run").isNull() | (F.col("_next_run") > F.col("_close")))
    lines = rows.groupBy(*SALES_KEY, "yyyymm").agg(
        F.max(F.when(known, F.col("net_sales"))).alias("_then"), F.max(F.when(F.col("_newest"), F.col("net_sales"))).alias("_now"))
    lines = lines.where(F.col("_then").isNotNull() | F.col("_now").isNotNull())
    late = F.col("_then").isNull()
    changed = ~late & ~F.col("_then").eqNullSafe(F.col("_now"))

    def total(c: F.Column) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")

    return lines.groupBy("yyyymm").agg(
        total(F.col("_then")).alias("net_at_close"), F.count_if(late).alias("late_lines"),
        total(F.when(late, F.col("_now"))).alias("late_net"), F.count_if(changed).alias("corrected_lines"),
        total(F.when(changed, F.coalesce("_now", F.lit(0)) - F.col("_then"))).alias("corrected_net"),
        total(F.col("_now")).alias("net_final"))
