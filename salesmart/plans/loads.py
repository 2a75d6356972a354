"""Load pipelines: land raw files, upsert clean tables, build and publish the star, merge
one day into the fact, and run the daily load incrementally with persisted state.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from salesmart.functions.calendar import run_date_as_date
from salesmart.functions.cleaning import strict_date
from salesmart.operators import cleanse
from salesmart.operators.cleanse import SALES_KEY, dedup_by_key, newest_first
from salesmart.operators.dimensions import customer_history, dim_customer, dim_date, dim_product, dim_region, scd2_apply
from salesmart.operators.facts import KeyedDims, fact_sales, keyed_dims
from salesmart.operators.keys import DEFAULT_ROWS_PER_RANGE, assign_surrogate_keys, max_key
from salesmart.operators.merge import merge_counts, merge_fact_sales, upsert
from salesmart.operators.quality import check_not_null
from salesmart.operators.star import Star, fact_lines
from salesmart.plans.views import customer_rfm, monthly_sales, product_performance
from salesmart.schemas import (
    CUSTOMER_COLUMNS,
    DIM_CUSTOMER,
    FACT_SALES,
    FEED_COLUMNS,
    MONEY,
    PRODUCT_COLUMNS,
    SALES_COLUMNS,
    SILVER_CUSTOMERS,
    SILVER_PRODUCTS,
    SILVER_SALES,
    STAR_SCHEMAS,
    conform_to_schema,
    feed_schema,
    required_columns,
)
from salesmart.session import list_dir, new_work_dir, read_text, write_text
from salesmart.sources.dropzone import MALFORMED, append_log, ingestion_log, land_csv, read_bronze, read_log, read_quarantine
from salesmart.sources.feeds import Feeds
from salesmart.sources.sinks import commit_version, create_star_tables, read_fact, read_versioned, replace_table, write_fact_clustered

ENTITIES = ("sales", "customers", "products")


# ------------------------------------------------------------------- bronze


def bronze_ingest(spark: SparkSession, drop_zone: str, bronze_root: str, run_dates: list[str] | None = None,
                  now: dt.datetime | None = None, origin: bool = False) -> DataFrame:
    """Land each entity's drop-zone CSVs in the raw history and append the run log.

    Each entity is read with its declared text schema, stamped with lineage and written into
    ``_run_date`` partitions (a rerun replaces its days). Malformed records are set aside under
    ``_malformed``. The log counts the records of both, read back from the written partitions.
    Returns the whole run log.
    """
    batches = {}
    for entity in ENTITIES:
        history, quarantine = f"{bronze_root}/{entity}", f"{bronze_root}/_malformed/{entity}"
        land_csv(spark, drop_zone, entity, history, quarantine, run_dates, now, origin)
        landed = read_bronze(spark, history, entity).select("_run_date").unionAll(
            read_quarantine(spark, quarantine, entity).select("_run_date"))
        if run_dates is not None:
            landed = landed.where(F.col("_run_date").isin(list(run_dates)))
        batches[entity] = landed
    append_log(ingestion_log(batches), f"{bronze_root}/_log")
    return read_log(spark, f"{bronze_root}/_log")


def landed_records(spark: SparkSession, drop_zone: str, bronze_root: str, entity: str, origin: bool = False) -> DataFrame:
    """Land one entity's CSV files and list every record: its values, or its text if it is malformed."""
    history, quarantine = f"{bronze_root}/{entity}", f"{bronze_root}/_malformed/{entity}"
    land_csv(spark, drop_zone, entity, history, quarantine, origin=origin)
    records = read_bronze(spark, history, entity).unionByName(read_quarantine(spark, quarantine, entity), allowMissingColumns=True)
    return records.select(*FEED_COLUMNS[entity], "_source_path", MALFORMED)


# ------------------------------------------------------------------- silver


CLEANERS = {
    "sales": (cleanse.clean_sales, SALES_KEY, SILVER_SALES),
    "customers": (cleanse.clean_customers, ["customer_id"], SILVER_CUSTOMERS),
    "products": (cleanse.clean_products, ["product_id"], SILVER_PRODUCTS),
}


def silver_load(spark: SparkSession, entity: str, raw: DataFrame, table_root: str, now: dt.datetime) -> DataFrame:
    """Clean ``raw`` rows of one entity and upsert them into its clean table.

    The new table state is written as a new version; when the write fails, the previous
    version stays current. Returns the committed clean table.
    """
    clean, keys, schema = CLEANERS[entity]
    source = clean(raw, now)
    target = read_versioned(spark, table_root, schema)
    path = commit_version(upsert(target, source, keys), table_root, spark)
    return spark.read.schema(schema).parquet(path)


def master_staging(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customer and product business columns stacked as ``entity, id, name, attrs``:
    ``attrs`` joins the remaining columns in table order with ``|``, NULL as empty text,
    decimals with 2 places."""

    def attrs(cols: list[str]) -> F.Column:
        return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])

    c = customers.select(F.lit("customer").alias("entity"), F.col("customer_id").alias("id"),
                         F.col("customer_name").alias("name"), attrs(CUSTOMER_COLUMNS[2:]).alias("attrs"))
    p = products.select(F.lit("product").alias("entity"), F.col("product_id").alias("id"),
                        F.col("product_name").alias("name"), attrs(PRODUCT_COLUMNS[2:]).alias("attrs"))
    return c.unionByName(p)


def refresh_staging(df: DataFrame, path: str) -> DataFrame:
    """Replace the staging table at ``path`` with ``df``; returns the written table."""
    replace_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# --------------------------------------------------------------------- gold


@dataclass
class StarTables:
    root: str
    fact: DataFrame
    missing_required: DataFrame


def stored_star(tables: dict[str, DataFrame]) -> Star:
    """The written star tables as reports read them: fact lines with the ids behind their keys."""
    lines = tables["fact_sales"]
    for name, key, natural in (("dim_customer", "customer_key", "customer_id"), ("dim_product", "product_key", "product_id"),
                               ("dim_region", "region_key", "region")):
        lines = lines.join(tables[name].select(key, natural), key, "left")
    lines = lines.withColumns({
        "order_date": F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"),
        "ship_date": F.to_date(F.col("ship_date_key").cast("string"), "yyyyMMdd"),
        "yyyymm": F.floor(F.col("date_key") / 100).cast("int"), "year": F.floor(F.col("date_key") / 10000).cast("int"),
    })
    return Star(lines, tables["dim_customer"], tables["dim_product"], tables["dim_date"])


def register_views(tables: dict[str, DataFrame]) -> None:
    """Make the star tables and the three summary views over them queryable by name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    star = stored_star(tables)
    monthly_sales(star).createOrReplaceTempView("vw_monthly_sales")
    customer_rfm(star).createOrReplaceTempView("vw_customer_rfm")
    product_performance(star).createOrReplaceTempView("vw_product_performance")


def gold_star_build(spark: SparkSession, star: Star, root: str, now: dt.datetime,
                    database: str | None = None, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> StarTables:
    """Build the four dimensions and the fact, write them with the gold types, and
    register them. Required columns that are NULL are counted into ``missing_required``
    (and written beside the tables), never filled.

    The dimensions are written first and read back, so the fact's key lookups and the
    key numbering read finished tables instead of recomputing the cleaning. ``database``
    names a catalog database that gets a table over each written folder.
    """
    dims = keyed_dims(star, now, rows_per_range)
    written = {}
    for name, df in (("dim_date", star.calendar), ("dim_customer", dims.customers),
                     ("dim_product", dims.products), ("dim_region", dims.regions)):
        replace_table(conform_to_schema(df, STAR_SCHEMAS[name]), f"{root}/{name}")
        written[name] = spark.read.schema(STAR_SCHEMAS[name]).parquet(f"{root}/{name}")
    stored = KeyedDims(written["dim_customer"], written["dim_product"], written["dim_region"])
    fact = conform_to_schema(fact_sales(star, stored, now, rows_per_range), FACT_SALES)
    write_fact_clustered(fact, f"{root}/fact_sales")
    fact_read = read_fact(spark, f"{root}/fact_sales", FACT_SALES)
    written["fact_sales"] = fact_read
    missing = check_not_null(fact_read, required_columns(FACT_SALES))
    replace_table(missing, f"{root}/_checks_missing_required")
    if database:
        create_star_tables(spark, database, root, STAR_SCHEMAS)
    register_views(written)
    return StarTables(root, fact_read, spark.read.parquet(f"{root}/_checks_missing_required"))


# ----------------------------------------------------------------- one-day merge


@dataclass
class DayMerge:
    merged: DataFrame
    counts: DataFrame


def fact_daily_merge(spark: SparkSession, feeds: Feeds, run_date: str, now: dt.datetime,
                     rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DayMerge:
    """Merge one run day's staged lines into the fact built from the earlier runs.

    Target: the fact over feed rows before ``run_date``. Dimensions for the day: the
    target's plus members first seen in the run, keyed from each maximum plus 1. Source:
    clean lines of the run ordered the day before it, cost filled from clean products as
    of the run.
    """
    before = feeds.before_run(run_date)
    through = feeds.through_run(run_date)
    day = feeds.of_run(run_date)
    # The lines and the target are read several times, so each is worked out once and written.
    root = new_work_dir(spark, "daily_merge")
    products_before = cleanse.clean_products(before.products, now)
    lines_before = refresh_staging(fact_lines(cleanse.clean_sales(before.sales, now), products_before), f"{root}/lines")
    star_before = Star(lines_before, cleanse.clean_customers(before.customers, now), products_before, dim_date(spark))
    dims = keyed_dims(star_before, now, rows_per_range)
    target = refresh_staging(fact_sales(star_before, dims, now, rows_per_range), f"{root}/fact_before")

    day_customers = cleanse.clean_customers(day.customers, now)
    day_products = cleanse.clean_products(day.products, now)
    order_day = (F.to_date(F.lit(run_date), "yyyyMMdd") - F.expr("INTERVAL 1 DAY")).cast("date")
    run_lines = cleanse.clean_sales(day.sales, now)
    day_lines = run_lines.where(F.col("order_date") == order_day)
    customers_r = _extend(dims.customers.select("customer_id", "customer_key"), day_customers.select("customer_id"),
                          "customer_id", "customer_key", rows_per_range)
    products_r = _extend(dims.products.select("product_id", "product_key"), day_products.select("product_id"),
                         "product_id", "product_key", rows_per_range)
    regions_r = _extend(dims.regions.select("region", "region_key"),
                        run_lines.select("region").where(F.col("region").isNotNull()).distinct(),
                        "region", "region_key", rows_per_range)
    source = cleanse.impute_cogs(day_lines, cleanse.clean_products(through.products, now))
    merged = merge_fact_sales(target, source, customers_r, products_r, regions_r, now, rows_per_range)
    return DayMerge(merged, merge_counts(merged))


@dataclass
class Backfill:
    fact: DataFrame
    affected: DataFrame


def backfill_fact(spark: SparkSession, feeds: Feeds, first: dt.date, last: dt.date, root: str, now: dt.datetime,
                  rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> Backfill:
    """Merge the clean lines ordered from ``first`` to ``last`` into the fact that punctual loads left.

    Target: the fact over the rows that landed the day after their order. Late lines are
    inserted and corrected ones updated. The merged fact is written to ``root``, and beside it
    the rows updated and inserted per order date.
    """
    lines = refresh_staging(cleanse.clean_sales(feeds.sales, now), f"{root}/clean_sales")
    customers, products = cleanse.clean_customers(feeds.customers, now), cleanse.clean_products(feeds.products, now)
    star = Star(fact_lines(lines, products), customers, products, dim_date(spark))
    keyed = keyed_dims(star, now, rows_per_range)
    dims = KeyedDims(refresh_staging(keyed.customers, f"{root}/dim_customer"), refresh_staging(keyed.products, f"{root}/dim_product"),
                     refresh_staging(keyed.regions, f"{root}/dim_region"))
    on_time = run_date_as_date("_run_date") == F.date_add(strict_date("order_date"), 1)
    # Numbering reads these lines up to four times.
    punctual_lines = refresh_staging(fact_lines(cleanse.clean_sales(feeds.sales.where(on_time), now), products), f"{root}/punctual_lines")
    punctual = Star(punctual_lines, customers, products, star.calendar)
    target = refresh_staging(fact_sales(punctual, dims, now, rows_per_range), f"{root}/fact_before")
    source = star.lines.where(F.col("order_date").between(F.lit(first), F.lit(last)))
    merged = refresh_staging(
        merge_fact_sales(target, source, dims.customers, dims.products, dims.regions, now, rows_per_range,
                         ("order_date", *SALES_KEY)), f"{root}/fact_sales")
    affected = merged.where(F.col("_action").isNotNull()).groupBy("date_key").agg(
        F.count_if(F.col("_action") == "updated").alias("updated"), F.count_if(F.col("_action") == "inserted").alias("inserted"))
    return Backfill(merged.select(*FACT_SALES.fieldNames()), refresh_staging(affected, f"{root}/affected_by_order_date"))


def _extend(existing: DataFrame, incoming: DataFrame, natural: str, key: str, rows_per_range: int) -> DataFrame:
    new = incoming.distinct().join(existing.select(natural), natural, "left_anti")
    start = max_key(existing, key) + 1
    return existing.unionByName(assign_surrogate_keys(new, [natural], key, start=start, rows_per_range=rows_per_range))
