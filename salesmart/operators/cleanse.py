"""Cleaning, validation and deduplication of the raw feeds (the silver layer).

The order matters: rows are trimmed, parsed and validated *before* deduplication, so a
padded id cannot escape and a bad copy cannot displace a good one. Among valid rows of one
natural key the newest run wins, then the newest landing time, then the smallest values
in column order with NULLs last, which makes the survivor deterministic.

Deduplication is ``row_number() == 1`` over the natural key. Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so every map task keeps one row per key
and a key that repeats millions of times does not flood a single reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from salesmart.functions.cleaning import (
    clean_text,
    digits_only,
    is_whole_number,
    lower_text,
    strict_date,
    to_decimal,
    upper_text,
    whole_number,
)
from salesmart.functions.money import round_money
from salesmart.schemas import (
    CUSTOMER_COLUMNS,
    MONEY,
    PRODUCT_COLUMNS,
    RATE,
    SALES_COLUMNS,
    SILVER_CUSTOMERS,
    SILVER_PRODUCTS,
    SILVER_SALES,
    UNIT_PRICE,
)

SALES_KEY = ["order_id", "order_line"]
SALES_REQUIRED = ["order_id", "customer_id", "product_id", "order_date"]
REASONS = ["missing_required", "bad_order_date", "bad_order_line", "bad_quantity", "bad_unit_price"]


def _ts(now: dt.datetime | Column | None) -> Column:
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    return F.lit(now).cast("timestamp")


def dedup_by_key(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """One row per key: the first in ``order_by`` order."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def newest_first(tiebreak: list[str]) -> list[Column]:
    """Newest run, then newest landing, then smallest ``tiebreak`` values, NULLs last."""
    return [F.col("_run_date").desc(), F.col("_ingested_at").desc()] + [
        F.col(c).asc_nulls_last() for c in tiebreak
    ]


def drop_missing(df: DataFrame, required: list[str]) -> DataFrame:
    return df.dropna(subset=required)


def fill_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), v) for c, v in defaults.items()})


def filter_positive(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = None
    for c in cols:
        term = F.coalesce(F.col(c) > 0, F.lit(False))
        cond = term if cond is None else cond & term
    return df.where(cond)


def derive_line_amounts(df: DataFrame) -> DataFrame:
    """gross = round(quantity * price); discount = round(gross * rate); net = gross - discount;
    profit = net - cogs (NULL with no cogs). Each rounding is half up to cents."""
    gross = round_money(F.col("quantity") * F.col("unit_price"))
    out = df.withColumn("gross_sales", gross)
    out = out.withColumn("discount_amt", round_money(F.col("gross_sales") * F.col("discount")))
    out = out.withColumn("net_sales", (F.col("gross_sales") - F.col("discount_amt")).cast(MONEY))
    return out.withColumn("profit", (F.col("net_sales") - F.col("cogs")).cast(MONEY))


# ---------------------------------------------------------------------------- sales


def parse_sales(feed: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Parse and normalise every sales feed row, adding ``reason``: the first failed check
    (NULL for a valid row). Raw text is kept in ``raw_*`` columns for tie-breaking, and ``keep``
    names further columns to pass on."""
    raw = {c: F.col(c) for c in SALES_COLUMNS}
    order_id = clean_text(raw["order_id"])
    customer_id = clean_text(raw["customer_id"])
    product_id = clean_text(raw["product_id"])
    order_date_text = clean_text(raw["order_date"])
    order_date = strict_date(raw["order_date"])
    order_line = whole_number(raw["order_line"], "smallint")
    quantity = whole_number(raw["quantity"], "int")
    unit_price = to_decimal(raw["unit_price"], UNIT_PRICE)
    reason = (
        F.when(
            order_id.isNull() | customer_id.isNull() | product_id.isNull() | order_date_text.isNull(),
            F.lit("missing_required"),
        )
        .when(order_date.isNull(), F.lit("bad_order_date"))
        .when(order_line.isNull(), F.lit("bad_order_line"))
        .when(~is_whole_number(raw["quantity"]) | ~F.coalesce(quantity > 0, F.lit(False)), F.lit("bad_quantity"))
        .when(~F.coalesce(unit_price > 0, F.lit(False)), F.lit("bad_unit_price"))
    )
    return feed.select(
        order_id.alias("order_id"),
        order_line.alias("order_line"),
        order_date.alias("order_date"),
        strict_date(raw["ship_date"]).alias("ship_date"),
        clean_text(raw["ship_mode"]).alias("ship_mode"),
        customer_id.alias("customer_id"),
        product_id.alias("product_id"),
        upper_text(raw["region"]).alias("region"),
        quantity.alias("quantity"),
        unit_price.alias("unit_price"),
        F.coalesce(to_decimal(raw["discount"], RATE), F.lit(0).cast(RATE)).alias("discount"),
        to_decimal(raw["cogs"], MONEY).alias("cogs"),
        *[raw[c].alias(f"raw_{c}") for c in SALES_COLUMNS],
        "_source_path",
        "_run_date",
        "_ingested_at",
        *keep,
        reason.alias("reason"),
    )


def valid_sales_rows(feed: DataFrame) -> DataFrame:
    """Feed rows that pass validation, cleaned and priced, before deduplication."""
    return derive_line_amounts(parse_sales(feed).where(F.col("reason").isNull()).drop("reason"))


def landed_valid_sales(feed: DataFrame) -> DataFrame:
    """Feed rows that pass validation, as they landed: clean key, ``raw_*`` text and lineage.

    Everything else follows from the text, so rows are moved in this form and parsed afterwards.
    """
    return parse_sales(feed).where(F.col("reason").isNull()).select(
        *SALES_KEY, *[f"raw_{c}" for c in SALES_COLUMNS], "_source_path", "_run_date", "_ingested_at")


def priced_sales(landed: DataFrame) -> DataFrame:
    """Rows of :func:`landed_valid_sales`, parsed and priced as :func:`valid_sales_rows` gives them.

    The key columns are passed on, not parsed again, so that Spark knows that rows are still dealt by them."""
    keys = {f"_{c}": c for c in SALES_KEY}
    feed = landed.select(*[F.col(c).alias(k) for k, c in keys.items()], *[F.col(f"raw_{c}").alias(c) for c in SALES_COLUMNS],
                         "_source_path", "_run_date", "_ingested_at")
    parsed = parse_sales(feed, keep=list(keys)).drop(*SALES_KEY, "reason").withColumnsRenamed(keys)
    return derive_line_amounts(parsed.select(*SALES_KEY, *[c for c in parsed.columns if c not in SALES_KEY]))


def sales_quarantine(feed: DataFrame) -> DataFrame:
    """Every feed row that fails validation, with the first failing reason."""
    return (
        parse_sales(feed)
        .where(F.col("reason").isNotNull())
        .select("order_id", F.col("raw_order_line").alias("order_line"), "_source_path", "reason")
    )


def clean_sales_with_lineage(feed: DataFrame) -> DataFrame:
    """One valid row per ``(order_id, order_line)``: the newest, with lineage kept."""
    newest = dedup_by_key(landed_valid_sales(feed), SALES_KEY, newest_first([f"raw_{c}" for c in SALES_COLUMNS]))
    return priced_sales(newest)


def clean_sales(feed: DataFrame, now: dt.datetime | Column | None = None) -> DataFrame:
    """The clean order lines: one priced row per order line, newest version winning."""
    out = clean_sales_with_lineage(feed).withColumn("_silver_loaded_at", _ts(now))
    return out.select([F.col(f.name).cast(f.dataType) for f in SILVER_SALES.fields])


# ------------------------------------------------------------------------ customers


def parse_customers(feed: DataFrame) -> DataFrame:
    """Trimmed and normalised customer rows (not yet validated or deduplicated)."""
    return feed.select(
        clean_text("customer_id").alias("customer_id"),
        clean_text("customer_name").alias("customer_name"),
        upper_text("segment").alias("segment"),
        clean_text("country").alias("country"),
        clean_text("state").alias("state"),
        clean_text("city").alias("city"),
        digits_only(clean_text("postal_code")).alias("postal_code"),
        lower_text("email").alias("email"),
        "_source_path",
        "_run_date",
        "_ingested_at",
    )


def valid_customer_rows(feed: DataFrame) -> DataFrame:
    return drop_missing(parse_customers(feed), ["customer_id", "customer_name"])


def clean_customers_with_lineage(feed: DataFrame) -> DataFrame:
    rows = valid_customer_rows(feed)
    return dedup_by_key(rows, ["customer_id"], newest_first(CUSTOMER_COLUMNS[1:]))


def clean_customers(feed: DataFrame, now: dt.datetime | Column | None = None) -> DataFrame:
    """One current clean row per customer id."""
    out = clean_customers_with_lineage(feed).withColumn("_silver_loaded_at", _ts(now))
    return out.select([F.col(f.name).cast(f.dataType) for f in SILVER_CUSTOMERS.fields])


# ------------------------------------------------------------------------- products


def parse_products(feed: DataFrame) -> DataFrame:
    return feed.select(
        clean_text("product_id").alias("product_id"),
        clean_text("product_name").alias("product_name"),
        clean_text("category").alias("category"),
        clean_text("sub_category").alias("sub_category"),
        clean_text("brand").alias("brand"),
        to_decimal("standard_cost", MONEY).alias("standard_cost"),
        to_decimal("list_price", MONEY).alias("list_price"),
        "_source_path",
        "_run_date",
        "_ingested_at",
    )


def valid_product_rows(feed: DataFrame) -> DataFrame:
    return drop_missing(parse_products(feed), ["product_id", "product_name"])


def clean_products_with_lineage(feed: DataFrame) -> DataFrame:
    rows = valid_product_rows(feed)
    return dedup_by_key(rows, ["product_id"], newest_first(PRODUCT_COLUMNS[1:]))


def clean_products(feed: DataFrame, now: dt.datetime | Column | None = None) -> DataFrame:
    """One current clean row per product id, prices as decimal(18,2)."""
    out = clean_products_with_lineage(feed).withColumn("_silver_loaded_at", _ts(now))
    return out.select([F.col(f.name).cast(f.dataType) for f in SILVER_PRODUCTS.fields])


# -------------------------------------------------------------------------- staging


def loaded_since(df: DataFrame, now: dt.datetime, hours: int = 24, col: str = "_ingested_at") -> DataFrame:
    """Rows landed at or after ``now`` minus ``hours``."""
    return df.where(F.col(col) >= F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {int(hours)} HOURS"))


STAGE_SALES_COLUMNS = [f.name for f in SILVER_SALES.fields if f.name != "_silver_loaded_at"]


def stage_sales(feed: DataFrame, now: dt.datetime, hours: int = 24) -> DataFrame:
    """Clean lines whose surviving row landed in the ``hours`` before ``now``.

    Only feed rows landed at or before ``now`` take part, so the result is what a refresh
    at ``now`` would have seen. Business and amount columns only.
    """
    landed = feed.where(F.col("_ingested_at") <= F.lit(now).cast("timestamp"))
    lines = loaded_since(clean_sales_with_lineage(landed), now, hours)
    return lines.select([F.col(f.name).cast(f.dataType) for f in SILVER_SALES.fields if f.name != "_silver_loaded_at"])


def stage_customers(clean: DataFrame) -> DataFrame:
    return clean.select(*CUSTOMER_COLUMNS)


def stage_products(clean: DataFrame) -> DataFrame:
    return clean.select(*PRODUCT_COLUMNS)


def filter_run_date(stage: DataFrame, run_date: dt.date | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Lines ordered on one day; by default the day before ``now`` (UTC)."""
    if run_date is None:
        day = F.date_sub(F.to_date(F.lit(now).cast("timestamp") if now else F.current_timestamp()), 1)
    else:
        day = F.lit(run_date).cast("date")
    return stage.where(F.col("order_date") == day)


def impute_cogs(lines: DataFrame, products: DataFrame) -> DataFrame:
    """A missing line cost becomes standard cost times quantity; profit is recomputed.

    The product side carries only ``product_id`` and ``standard_cost``; Spark broadcasts
    it when it is small and shuffles otherwise (adaptive execution splits a skewed
    product key). Grouping by product tells Spark that no product repeats, so it leaves the
    join out of plans that read neither cost nor profit.
    """
    costs = products.groupBy("product_id").agg(F.max("standard_cost").alias("_std_cost"))
    out = lines.join(costs, "product_id", "left")
    out = out.withColumn(
        "cogs", F.coalesce(F.col("cogs"), (F.col("_std_cost") * F.col("quantity")).cast(MONEY)).cast(MONEY)
    )
    return out.withColumn("profit", (F.col("net_sales") - F.col("cogs")).cast(MONEY)).drop("_std_cost")
