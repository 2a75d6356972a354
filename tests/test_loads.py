"""Incremental loads: chunked replay equals finer replay, reruns change nothing, history
applied incrementally equals history built at once."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators.cleanse import clean_sales
from salesmart.operators.dimensions import customer_history, scd2_apply
from salesmart.operators.merge import merge_fact_sales
from salesmart.plans.daily import DAILY_FACT_COLUMNS, STATE_SCHEMAS, LoadState, Step, daily_load, load_step, replay
from salesmart.plans.loads import bronze_ingest, fact_daily_merge, silver_load
from salesmart.schemas import FACT_SALES, FEED_COLUMNS, SILVER_SALES
from salesmart.sources.feeds import FeedPaths, Feeds
from salesmart.sources.sinks import create_star_tables
from tests.conftest import data_dir

NOW = dt.datetime(2025, 3, 31)


def fresh(label):
    return tempfile.mkdtemp(prefix=f"{label}-", dir="/tmp")


def business(df):
    return sorted(tuple(r) for r in df.select(*DAILY_FACT_COLUMNS).collect())


def test_replay_chunking_does_not_change_the_fact(spark):
    feeds = Feeds.read(spark, FeedPaths.in_folder(data_dir("sf0.001")))
    coarse = replay(LoadState(spark, fresh("coarse")), feeds, NOW, "all", through="20220430").fact()
    fine = replay(LoadState(spark, fresh("fine")), feeds, NOW, "month", through="20220430").fact()
    assert business(coarse) == business(fine)
    keys = [r.sales_key for r in coarse.collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_rerun_of_a_day_changes_no_business_value(spark):
    feeds = Feeds.read(spark, FeedPaths.in_folder(data_dir("sf0.001")))
    state = replay(LoadState(spark, fresh("rerun")), feeds, NOW, "all", through="20220315")
    before = business(state.fact())
    load_step(state, feeds, "20220315", "20220315", NOW)
    assert business(state.fact()) == before


def test_loading_an_older_day_again_keeps_newer_corrections(spark):
    feeds = Feeds.read(spark, FeedPaths.in_folder(data_dir("sf0.001")))
    root = fresh("older")
    state = replay(LoadState(spark, root), feeds, NOW, "month", through="20220204")
    newest, marker = business(state.fact()), state.last_step()[1]
    older = daily_load(state, feeds, "20220105", NOW, "month")
    cut = replay(LoadState(spark, fresh("cut")), feeds, NOW, "all", through="20220105").fact()
    assert business(older) == business(cut)
    assert business(state.fact()) == newest
    assert state.last_step()[1] == marker


def test_a_day_rewrites_only_the_buckets_it_touches(spark, monkeypatch):
    feeds = Feeds.read(spark, FeedPaths.in_folder(data_dir("sf0.001")))
    state = replay(LoadState(spark, fresh("buckets"), ids_per_bucket=20), feeds, NOW, "all", through="20220430")
    before = state.at(state.last_step()[0])
    whole = replay(LoadState(spark, fresh("whole")), feeds, NOW, "all", through="20220501").fact()
    # A load that stops before its marker leaves the state as it was.
    with monkeypatch.context() as stopped:
        stopped.setattr(LoadState, "commit", lambda self, step: None)
        replay(state, feeds, NOW, "day", through="20220501")
    assert state.at(state.last_step()[0]) == before
    replay(state, feeds, NOW, "day", through="20220501")
    after = state.at(state.last_step()[0])
    assert business(state.fact()) == business(whole)
    orders = state.touched(feeds.of_run("20220501").sales.where("order_id is not null").withColumn("order_id", F.trim("order_id")), "order_id")
    for table in ("fact", "silver_sales"):
        written = {b for b, step in after.places[table].items() if step == after.number}
        assert written <= set(orders) and len(written) < len(before.places[table])


def test_star_tables_and_views_hold_the_written_rows(spark):
    folder = data_dir("sf0.001")
    fact = jobs.gold_star_build(spark, folder, root=fresh("gold"), database="star_test")
    again = jobs.gold_star_build(spark, folder, root=fresh("gold"), database="star_test")
    rows = sorted(tuple(r) for r in fact.drop("_loaded_at").collect())
    assert rows == sorted(tuple(r) for r in again.drop("_loaded_at").collect())
    assert rows == sorted(tuple(r) for r in spark.table("star_test.fact_sales").drop("_loaded_at", "yyyymm").collect())
    for name in ("dim_date", "dim_customer", "dim_product", "dim_region"):
        assert spark.table(f"star_test.{name}").count() == spark.table(name).count() > 0
    monthly = jobs.monthly_sales_summary(spark, folder)
    assert sorted(map(str, spark.table("vw_monthly_sales").collect())) == sorted(map(str, monthly.collect()))
    assert "customer_key" in spark.table("vw_customer_rfm").columns
    assert "product_key" in spark.table("vw_product_performance").columns


def test_staging_and_quarantine_tables_are_written(spark):
    folder, root = data_dir("sf0.001"), fresh("staging")
    staged = jobs.sales_staging_refresh(spark, folder, root=root)
    set_aside = jobs.sales_quarantine(spark, folder, root=root)
    masters = jobs.master_staging_refresh(spark, folder, root=root)
    tables = {name: spark.read.parquet(f"{root}/{name}") for name in ("stg_sales", "sales_quarantine", "stg_customers", "stg_products")}
    assert tables["stg_sales"].count() == staged.count() and len(staged.columns) == 16
    assert tables["sales_quarantine"].count() == set_aside.count() > 0
    assert (len(tables["stg_customers"].columns), len(tables["stg_products"].columns)) == (8, 7)
    assert tables["stg_customers"].count() + tables["stg_products"].count() == masters.count()


def test_full_replay_has_one_row_per_clean_line(spark):
    feeds = Feeds.read(spark, FeedPaths.in_folder(data_dir("sf0.001")))
    fact = replay(LoadState(spark, fresh("full")), feeds, NOW, "year").fact()
    lines = clean_sales(feeds.sales, NOW)
    assert fact.count() == lines.count()
    joined = fact.join(lines.select("order_id", "order_line", F.col("net_sales").alias("n2")), ["order_id", "order_line"])
    assert joined.where(F.col("net_sales") != F.col("n2")).count() == 0


def test_incremental_history_equals_batch_history(spark):
    feed = Feeds.read(spark, FeedPaths.in_folder(data_dir("odd"))).customers
    batch = customer_history(feed)
    history = spark.createDataFrame([], STATE_SCHEMAS["history"])
    for lo, hi in (("0", "20221231"), ("20230101", "20231231"), ("20240101", "99999999")):
        part = feed.where((F.col("_run_date") >= lo) & (F.col("_run_date") <= hi))
        history = spark.createDataFrame(scd2_apply(history, part).collect(), STATE_SCHEMAS["history"])
    again = scd2_apply(history, feed)  # replaying rows already applied adds nothing
    cols = [c for c in batch.columns]
    assert sorted(tuple(r) for r in history.select(*cols).collect()) == sorted(tuple(r) for r in batch.collect())
    assert again.count() == history.count()


def test_silver_rerun_changes_no_row(spark):
    feeds = Feeds.read(spark, FeedPaths.in_folder(data_dir("odd")))
    root = fresh("silver")
    first = sorted(tuple(r) for r in silver_load(spark, "sales", feeds.sales, root, NOW).collect())
    second = sorted(tuple(r) for r in silver_load(spark, "sales", feeds.sales, root, NOW).collect())
    assert first == second


def test_merge_counts_cover_the_days_lines(spark):
    feeds = Feeds.read(spark, FeedPaths.in_folder(data_dir("sf0.01")))
    result = fact_daily_merge(spark, feeds, "20231226", NOW)
    counts = {r.action: r.rows for r in result.counts.collect()}
    day = clean_sales(feeds.of_run("20231226").sales, NOW).where(F.col("order_date") == dt.date(2023, 12, 25))
    assert counts["inserted"] + counts["updated"] == day.count()
    keys = [r.sales_key for r in result.merged.collect()]
    assert len(keys) == len(set(keys))


def test_bronze_rerun_replaces_its_day(spark):
    root = fresh("bronze")
    rows = [("O1", "1", "2024-01-01", "", "", "C", "P", "X", "1", "1.00", "0", "1.00")]
    cols = ["order_id", "order_line", "order_date", "ship_date", "ship_mode", "customer_id", "product_id", "region",
            "quantity", "unit_price", "discount", "cogs"]
    for entity, header in (("sales", cols), ("customers", FEED_COLUMNS["customers"]), ("products", FEED_COLUMNS["products"])):
        folder = os.path.join(root, "landing", entity, "_run_date=20240102")
        os.makedirs(folder)
        with open(os.path.join(folder, "a.csv"), "w") as fh:
            fh.write(",".join(header) + "\n")
            fh.write(",".join(rows[0][: len(header)]) + "\n")
    log1 = sorted(tuple(r) for r in bronze_ingest(spark, f"{root}/landing", f"{root}/bronze").collect())
    log2 = sorted(tuple(r) for r in bronze_ingest(spark, f"{root}/landing", f"{root}/bronze",
                                                  run_dates=["20240102"]).collect())
    assert log1 == log2
    assert {r[0]: r[2] for r in log2} == {"sales": 1, "customers": 1, "products": 1}
    assert spark.read.parquet(f"{root}/bronze/sales").count() == 1


def test_a_table_of_the_same_name_is_never_dropped(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS other_star")
    path = fresh("other") + "/rows"
    spark.range(3).write.parquet(path)
    spark.sql(f"CREATE TABLE other_star.dim_date USING parquet LOCATION '{path}'")
    with pytest.raises(ValueError, match="not made by a star build"):
        create_star_tables(spark, "other_star", fresh("gold"), {"dim_date": STATE_SCHEMAS["history"]})
    assert spark.table("other_star.dim_date").count() == 3


def test_a_large_bucket_is_written_by_several_tasks(spark):
    state, step = LoadState(spark, fresh("buckets")), Step(1, "20240102")
    products = spark.range(1, 1001).selectExpr("concat('PROD-', id) as product_id", "int(id) as product_key", "'20240102' as _first_run")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # stands for rows that are too many for one task
    try:
        state.write("dim_product", step, products)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = [name for name in os.listdir(f"{state.root}/dim_product/step=000001/_bucket=0") if name.endswith(".parquet")]
    assert len(files) > 1
    assert sorted(state.scan("dim_product", step).collect()) == sorted(products.collect())


def test_new_lines_of_a_merge_are_looked_for_once(spark):
    fact = spark.createDataFrame([], FACT_SALES)
    source = spark.createDataFrame([], SILVER_SALES)
    dims = [spark.createDataFrame([], f"{name} string, {key} int") for name, key in (
        ("customer_id", "customer_key"), ("product_id", "product_key"), ("region", "region_key"))]
    plan = merge_fact_sales(fact, source, *dims, NOW)._jdf.queryExecution().analyzed().toString()
    assert "LeftAnti" not in plan
