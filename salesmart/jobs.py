"""Ready-to-run jobs: each takes a session and the folder holding the Parquet tables
(``sales_feed``, ``customer_feed``, ``product_feed``, ``sales_targets``,
``region_grants``) and returns the job's result as a DataFrame.

The parameters each job accepts (load time, run day, year, principal, ...) have fixed
defaults, so a run is repeatable; pass other values for other questions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from salesmart.operators import cleanse
from salesmart.operators.dimensions import customer_history, dim_customer, dim_date, dim_product, dim_region
from salesmart.operators.facts import fact_sales, keyed_dims
from salesmart.operators.keys import extend_keys
from salesmart.operators.star import Star, build_star, sales_by_ship_date as _sales_by_ship_date
from salesmart.plans import activity, attributes, buying, journal, periods, ranking, reports, views
from salesmart.plans.loads import master_staging, refresh_staging
from salesmart.session import new_work_dir
from salesmart.sources.feeds import FeedPaths, Feeds, latest_partition, read_grants, read_targets

# Load time stamped on clean and star rows when the caller gives none.
DEFAULT_NOW = dt.datetime(2025, 3, 31, 0, 0, 0)
DEFAULT_AS_OF = dt.date(2025, 1, 1)
DEFAULT_YEAR = 2024
DEFAULT_PRINCIPAL = "mgr.south@corp.example"
DEFAULT_RUN_DATE = "20240115"


def _feeds(spark: SparkSession, folder: str) -> Feeds:
    return Feeds.read(spark, FeedPaths.in_folder(folder))


def _star(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW) -> Star:
    return build_star(spark, _feeds(spark, folder), now)


def _stored_lines(star: Star) -> Star:
    """The star with its lines written once, for jobs that number them and so read them several times."""
    return replace(star, lines=refresh_staging(star.lines, new_work_dir(star.lines.sparkSession, "lines")))


def _targets(spark: SparkSession, folder: str) -> DataFrame:
    return read_targets(spark, FeedPaths.in_folder(folder).targets)


def _grants(spark: SparkSession, folder: str) -> DataFrame:
    return read_grants(spark, FeedPaths.in_folder(folder).grants)


# ------------------------------------------------------------------ clean layer


def latest_run_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales rows of the newest run, unchanged, copies included."""
    feed = _feeds(spark, folder).sales
    return latest_partition(feed).select(
        "order_id", "order_line", "order_date", "customer_id", "product_id", "quantity", "unit_price",
        "_source_path", "_run_date",
    )


def sales_quarantine(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Set aside every raw sales row failing validation, with its first failing reason, in
    the table ``sales_quarantine`` under ``root`` (default: a new work folder)."""
    return refresh_staging(cleanse.sales_quarantine(_feeds(spark, folder).sales),
                           f"{root or new_work_dir(spark, 'quarantine')}/sales_quarantine")


def sales_staging_refresh(spark: SparkSession, folder: str, now: dt.datetime | None = None,
                          root: str | None = None) -> DataFrame:
    """Replace the table ``stg_sales`` under ``root`` (default: a new work folder) with the
    clean lines whose surviving row landed in the 24 hours before ``now`` (default: the
    latest landing time in the feed)."""
    feed = _feeds(spark, folder).sales
    if now is None:
        now = feed.agg(F.max("_ingested_at")).first()[0]
    return refresh_staging(cleanse.stage_sales(feed, now), f"{root or new_work_dir(spark, 'staging')}/stg_sales")


def master_staging_refresh(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW,
                           root: str | None = None) -> DataFrame:
    """Replace the tables ``stg_customers`` and ``stg_products`` under ``root`` (default: a new
    work folder); returns their rows stacked as ``entity, id, name, attrs``."""
    feeds, root = _feeds(spark, folder), root or new_work_dir(spark, "staging")
    return master_staging(
        refresh_staging(cleanse.stage_customers(cleanse.clean_customers(feeds.customers, now)), f"{root}/stg_customers"),
        refresh_staging(cleanse.stage_products(cleanse.clean_products(feeds.products, now)), f"{root}/stg_products"),
    )


# ------------------------------------------------------------------- dimensions


def dim_date_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar dimension, 2018-01-01 to 2030-12-31 (does not read the feeds)."""
    return dim_date(spark)


def dim_customer_current(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    feeds = _feeds(spark, folder)
    return dim_customer(cleanse.clean_customers(feeds.customers, now), now)


def dim_product_keys(spark: SparkSession, folder: str) -> DataFrame:
    return dim_product(cleanse.clean_products(_feeds(spark, folder).products))


def dim_region_keys(spark: SparkSession, folder: str) -> DataFrame:
    return dim_region(cleanse.clean_sales(_feeds(spark, folder).sales))


def stable_key_extension(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Product keys as of ``run_date``, extended by products that appear later."""
    products = _feeds(spark, folder).products
    existing = dim_product(cleanse.clean_products(products.where(F.col("_run_date") <= F.lit(run_date))))
    incoming = cleanse.clean_products(products)
    out = extend_keys(existing.select("product_id", "product_key"), incoming.select("product_id"), "product_id",
                      "product_key")
    return out.select("product_id", "product_key")


def customer_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    return customer_history(_feeds(spark, folder).customers)


def fact_sales_build(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    star = _stored_lines(_star(spark, folder, now))
    return fact_sales(star, keyed_dims(star, now), now)


def table_preview(spark: SparkSession, folder: str, n: int = 20, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The first ``n`` fact rows by ``sales_key``."""
    fact = fact_sales_build(spark, folder, now)
    return ranking.preview(fact.select("sales_key", "order_id", "order_line", "date_key", "quantity", "net_sales"), n, ["sales_key"])


# ------------------------------------------------------------------------ views


def monthly_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return views.monthly_sales(_star(spark, folder))


def monthly_sales_for_year(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return views.monthly_sales_for_year(_star(spark, folder), year)


def customer_rfm(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    star = _star(spark, folder)
    return views.customer_rfm(star, as_of, dim_customer(star.customers, DEFAULT_NOW))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return views.product_performance(star, dim_product(star.products))


# ---------------------------------------------------------------------- periods


def net_sales_to_date_daily(spark: SparkSession, folder: str) -> DataFrame:
    return periods.net_sales_to_date_daily(_star(spark, folder))


def growth_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return periods.growth_monthly(_star(spark, folder))


def rolling_3m_sales(spark: SparkSession, folder: str) -> DataFrame:
    return periods.rolling_3m_sales(_star(spark, folder))


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return periods.revenue_trend(_star(spark, folder))


def yoy_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    return periods.yoy_waterfall(_star(spark, folder))


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return periods.daily_trend(_star(spark, folder))


def qtd_vs_target(spark: SparkSession, folder: str) -> DataFrame:
    return periods.qtd_vs_target(_star(spark, folder), _targets(spark, folder))


def seasonality_index(spark: SparkSession, folder: str) -> DataFrame:
    return periods.seasonality_index(_star(spark, folder))


def new_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return periods.new_customers_monthly(_star(spark, folder))


def new_vs_returning(spark: SparkSession, folder: str) -> DataFrame:
    return periods.new_vs_returning(_star(spark, folder))


# ---------------------------------------------------------------------- ranking


def product_sales_rank(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.product_sales_rank(_star(spark, folder))


def customer_sales_rank(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.customer_sales_rank(_star(spark, folder))


def top_products(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return ranking.top_products(_star(spark, folder), n)


def top_customers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return ranking.top_customers(_star(spark, folder), n)


def rfm_segments(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return ranking.rfm_segments(refresh_staging(customer_rfm(spark, folder, as_of), new_work_dir(spark, "rfm")))


# ---------------------------------------------------------------------- reports


def executive_kpis(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.executive_kpis(_star(spark, folder), _targets(spark, folder), year)


def target_attainment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.target_attainment(_star(spark, folder), _targets(spark, folder))


def sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_region(_star(spark, folder))


def segment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_mix(_star(spark, folder))


def sales_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_state(_star(spark, folder))


def region_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.region_trend(_star(spark, folder))


def region_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.region_matrix(_star(spark, folder))


def region_restricted_sales(spark: SparkSession, folder: str, principal: str = DEFAULT_PRINCIPAL) -> DataFrame:
    return reports.region_restricted_sales(_star(spark, folder), _grants(spark, folder), principal)


def region_kpis_for_principal(spark: SparkSession, folder: str, principal: str = DEFAULT_PRINCIPAL) -> DataFrame:
    return reports.region_kpis_for_principal(_star(spark, folder), _grants(spark, folder), principal)


def category_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_breakdown(_star(spark, folder))


def margin_vs_volume(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    star.products = dim_product(star.products)
    return reports.margin_vs_volume(star)


def product_table(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_table(_star(spark, folder))


def discount_margin_by_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    return reports.discount_margin_by_subcategory(_star(spark, folder))


def sales_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_heatmap(_star(spark, folder))


def net_sales_label(spark: SparkSession, folder: str) -> DataFrame:
    return reports.net_sales_label(_star(spark, folder))


def approx_unique_buyers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_unique_buyers_monthly(_star(spark, folder))


def measures_at_grain(spark: SparkSession, folder: str) -> DataFrame:
    return reports.measures_at_grain(_star(spark, folder))


def sliced_summary(
    spark: SparkSession,
    folder: str,
    years: tuple = (2023, 2024),
    regions: tuple = ("NORTHEAST", "PACIFIC"),
    categories: tuple = ("Hardware",),
) -> DataFrame:
    return reports.sliced_summary(_star(spark, folder), list(years), list(regions), list(categories))


def sales_by_ship_date(spark: SparkSession, folder: str) -> DataFrame:
    return _sales_by_ship_date(_star(spark, folder))


def sales_with_customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    feeds = _feeds(spark, folder)
    star = build_star(spark, feeds, DEFAULT_NOW)
    return reports.sales_with_customer_as_of(star, customer_history(feeds.customers))


def segment_sales_as_of_vs_current(spark: SparkSession, folder: str) -> DataFrame:
    feeds = _feeds(spark, folder)
    star = build_star(spark, feeds, DEFAULT_NOW)
    return reports.segment_sales_as_of_vs_current(star, customer_history(feeds.customers))


def segment_migrations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_migrations(customer_history(_feeds(spark, folder).customers))


def period_measures_by_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """To-date, prior-period, growth, rolling and buyer measures by region, category and segment."""
    feeds = _feeds(spark, folder)
    days = attributes.buyer_days(cleanse.clean_sales(feeds.sales), cleanse.clean_products(feeds.products),
                                 cleanse.clean_customers(feeds.customers))
    return attributes.period_measures_by_attribute(refresh_staging(days, new_work_dir(spark, "buyer_days")))


def sales_rank_within_region(spark: SparkSession, folder: str) -> DataFrame:
    """Product and customer names ranked by net sales within each year and region."""
    totals = ranking.region_totals(_star(spark, folder))
    return ranking.sales_rank_within_region(refresh_staging(totals, new_work_dir(spark, "region_totals")))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many buyers of each first-purchase month buy again in later months."""
    return buying.customer_cohorts(cleanse.clean_sales(_feeds(spark, folder).sales))


def active_customers_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Exact numbers of active customers and orders over the last 7, 30, 90 and 365 days, for every day."""
    seen = cleanse.clean_sales(_feeds(spark, folder).sales).select("region", "order_date", "customer_id", "order_id")
    return activity.active_rolling(refresh_staging(seen, new_work_dir(spark, "activity")))


def monthly_summary_journal(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every change that each run day made to the monthly sales summary, which is written beside it."""
    return journal.keep_summary(spark, _feeds(spark, folder), root or new_work_dir(spark, "monthly_summary"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Support, confidence and lift of every two products that share an order."""
    counts = buying.order_pair_counts(cleanse.clean_sales(_feeds(spark, folder).sales))
    return buying.products_bought_together(refresh_staging(counts, new_work_dir(spark, "order_pairs")))


# ------------------------------------------------------------------------ loads


def late_sales_backfill(spark: SparkSession, folder: str, first: dt.date = dt.date(DEFAULT_YEAR, 1, 1),
                        last: dt.date = dt.date(DEFAULT_YEAR, 12, 31), now: dt.datetime = DEFAULT_NOW,
                        root: str | None = None) -> DataFrame:
    """The whole fact after merging late and corrected lines of a range of order dates; the rows
    affected per order date are written beside it under ``root``."""
    from salesmart.plans.loads import backfill_fact

    return backfill_fact(spark, _feeds(spark, folder), first, last, root or new_work_dir(spark, "backfill"), now).fact


def silver_sales_load(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW,
                      table_root: str | None = None) -> DataFrame:
    """Clean the raw sales history and upsert it into the clean sales table (a fresh one
    under the shared work folder unless ``table_root`` names an existing table)."""
    from salesmart.plans.loads import silver_load

    root = table_root or new_work_dir(spark, "silver_sales")
    return silver_load(spark, "sales", _feeds(spark, folder).sales, root, now)


def silver_customers_load(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW,
                          table_root: str | None = None) -> DataFrame:
    from salesmart.plans.loads import silver_load

    root = table_root or new_work_dir(spark, "silver_customers")
    return silver_load(spark, "customers", _feeds(spark, folder).customers, root, now)


def silver_products_load(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW,
                         table_root: str | None = None) -> DataFrame:
    from salesmart.plans.loads import silver_load

    root = table_root or new_work_dir(spark, "silver_products")
    return silver_load(spark, "products", _feeds(spark, folder).products, root, now)


def gold_star_build(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW,
                    root: str | None = None, database: str = "salesmart") -> DataFrame:
    """Build, type and write the star, and name its tables in ``database``; returns the written fact."""
    from salesmart.plans.loads import gold_star_build as build

    return build(spark, _stored_lines(_star(spark, folder, now)), root or new_work_dir(spark, "gold"), now, database).fact


def fact_daily_merge(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE,
                     now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The whole fact after merging one run day's lines; written as a new fact version."""
    from salesmart.plans.loads import fact_daily_merge as merge
    from salesmart.sources.sinks import commit_version

    merged = merge(spark, _feeds(spark, folder), run_date, now).merged
    path = commit_version(merged, new_work_dir(spark, "fact_merge"), spark)
    from salesmart.schemas import FACT_SALES

    return spark.read.parquet(path).select(*FACT_SALES.fieldNames())


def merge_row_counts(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE,
                     now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    from salesmart.plans.loads import fact_daily_merge as merge

    return merge(spark, _feeds(spark, folder), run_date, now).counts


def replay_daily_loads(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW, chunk: str = "year",
                       state_root: str | None = None) -> DataFrame:
    """Run the daily load for every run day in order (resuming any state already in
    ``state_root``) and return the final fact."""
    from salesmart.plans.daily import DAILY_FACT_COLUMNS, LoadState, replay

    state = LoadState(spark, state_root or new_work_dir(spark, "daily_state"))
    return replay(state, _feeds(spark, folder), now, chunk).fact().select(*DAILY_FACT_COLUMNS)


def daily_load(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE, now: dt.datetime = DEFAULT_NOW,
               chunk: str = "year", state_root: str | None = None) -> DataFrame:
    """The fact after loading ``run_date`` on top of all earlier run days."""
    from salesmart.plans.daily import DAILY_FACT_COLUMNS, LoadState, daily_load as run

    state = LoadState(spark, state_root or new_work_dir(spark, "daily_state"))
    return run(state, _feeds(spark, folder), run_date, now, chunk).select(*DAILY_FACT_COLUMNS)


# ----------------------------------------------------------------------- audits


def load_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans.audits import load_control_totals as totals

    star = _star(spark, folder)
    return totals(cleanse.clean_sales(_feeds(spark, folder).sales), star.customers, star.products)


def stage_row_counts(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Rows of every table after each load stage: raw, clean and star."""
    from salesmart.plans.audits import stage_row_counts as counts

    feeds = _feeds(spark, folder)
    star = build_star(spark, feeds, now)
    clean_lines = cleanse.clean_sales(feeds.sales, now)
    return counts({
        "raw_sales": feeds.sales,
        "raw_customers": feeds.customers,
        "raw_products": feeds.products,
        "clean_sales": clean_lines,
        "clean_customers": star.customers,
        "clean_products": star.products,
        "dim_date": star.calendar,
        "dim_customer": star.customers,
        "dim_product": star.products,
        "dim_region": clean_lines.select("region").where(F.col("region").isNotNull()).distinct(),
        "fact_sales": star.lines,
    })


def late_line_report(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans.audits import late_line_report as report

    return report(_feeds(spark, folder).sales)


def correction_audit(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans.audits import correction_audit as audit

    return audit(_feeds(spark, folder).sales)


def dq_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans.audits import dq_duplicate_keys as dups

    return dups(_feeds(spark, folder))


def dq_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans.audits import dq_orphan_keys as orphans

    feeds = _feeds(spark, folder)
    return orphans(cleanse.clean_sales(feeds.sales), cleanse.clean_customers(feeds.customers),
                   cleanse.clean_products(feeds.products))


def dq_missing_required(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    from salesmart.plans.audits import dq_missing_required as missing

    return missing(fact_sales_build(spark, folder, now))


def dq_domain_violations(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    from salesmart.plans.audits import dq_domain_violations as violations

    star = _star(spark, folder, now)
    return violations(star.lines, star.customers, star.products)


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans.audits import load_reconciliation as reconcile

    return reconcile(_feeds(spark, folder))


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans.audits import month_close_restatement as restate

    return restate(_feeds(spark, folder).sales)
