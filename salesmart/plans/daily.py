"""The daily load with persisted state: land, clean, keep history, extend keys, merge.

State lives in a folder (on the cluster, under ``spark.checkpoint.dir``). Every table of the
load (clean tables, customer history, product and region keys, fact) is cut into buckets of
neighbouring ids. A *step* reads and writes only the buckets that its rows fall into: ids are
given in order, so a day's lines meet the newest orders and a few older ones, and its cost
follows the day and not the years before it. Written buckets are never changed. A progress
marker, written last, says where each bucket lies, so a half-written step changes nothing and
is simply redone, a stopped replay resumes from the last marker, and older states stay readable.

A step may cover one run day or several consecutive ones. It is set-based but keeps the
day-by-day meaning exactly: within the step, a line's keys are those known at its first
valid arrival run, customer versions and new keys are ordered by run, and a missing
cost uses the product's clean standard cost as of the surviving row's run. So a replay
in yearly steps gives the same fact as one in daily steps, while running a handful of
Spark jobs instead of thousands. Rerunning the last day is a no-op apart from
``_loaded_at`` of the lines it touches.
"""

from __future__ import annotations

import copy
import datetime as dt
import json
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.functions.calendar import date_key
from salesmart.operators import cleanse
from salesmart.operators.cleanse import SALES_KEY, dedup_by_key, newest_first
from salesmart.operators.dimensions import TRACKED, scd2_apply
from salesmart.operators.keys import DEFAULT_ROWS_PER_RANGE, assign_surrogate_keys, max_key
from salesmart.operators.merge import MERGE_NUMBERS, upsert
from salesmart.schemas import (
    DIM_CUSTOMER,
    FACT_SALES,
    MONEY,
    PRODUCT_COLUMNS,
    SALES_COLUMNS,
    SILVER_CUSTOMERS,
    SILVER_PRODUCTS,
    SILVER_SALES,
)
from salesmart.session import list_dir, new_work_dir, read_text, write_text
from salesmart.sources.dropzone import append_bronze, ingestion_log
from salesmart.sources.feeds import Feeds

RUN = StructField("_run_date", StringType(), True)


def _with(schema: StructType, *fields: StructField) -> StructType:
    return StructType(list(schema.fields) + list(fields))


STATE_SCHEMAS = {
    "silver_sales": _with(SILVER_SALES, RUN),
    "silver_customers": _with(SILVER_CUSTOMERS, RUN),
    "silver_products": _with(SILVER_PRODUCTS, RUN),
    "product_costs": StructType([
        StructField("product_id", StringType(), True), RUN,
        StructField("standard_cost", MONEY, True),
    ]),
    "history": _with(DIM_CUSTOMER, StructField("_opened_run", StringType(), True)),
    "dim_product": StructType([
        StructField("product_id", StringType(), True), StructField("product_key", FACT_SALES["product_key"].dataType, True),
        StructField("_first_run", StringType(), True),
    ]),
    "dim_region": StructType([
        StructField("region", StringType(), True), StructField("region_key", FACT_SALES["region_key"].dataType, True),
        StructField("_first_run", StringType(), True),
    ]),
    "fact": _with(FACT_SALES, StructField("_first_run", StringType(), True)),
    "log": StructType([
        StructField("entity", StringType(), True), StructField("run_date", StringType(), True),
        StructField("rows", FACT_SALES["sales_key"].dataType, True),
    ]),
}

IDENTITY = ["order_date", "ship_date", "ship_mode", "customer_id", "product_id", "region"]

DAILY_FACT_COLUMNS = ["sales_key", "date_key", "customer_key", "product_key", "region_key", "order_id", "order_line",
                      "quantity", "net_sales", "cogs", "profit"]


#: The id that says which bucket a row of each table lies in.
BUCKET_KEYS = {
    "silver_sales": "order_id", "silver_customers": "customer_id", "silver_products": "product_id",
    "product_costs": "product_id", "history": "customer_id", "dim_product": "product_id", "dim_region": "region",
    "fact": "order_id", "log": "run_date",
}

#: Buckets for ids that do not end in a number.
OTHER_BUCKETS = 64

#: Parts that the ids of a bucket are dealt to when it is written; a full bucket of lines is too much to sort in one task.
BUCKET_PARTS = 16


@dataclass
class Step:
    """The state after a step: its last run day, the step that wrote each bucket, and the greatest keys."""

    number: int = 0
    run: str | None = None
    places: dict[str, dict[str, int]] = field(default_factory=dict)
    keys: dict[str, int] = field(default_factory=dict)


@dataclass
class LoadState:
    """A folder of load state. ``ids_per_bucket`` consecutive ids share a bucket; it must not change later."""

    spark: SparkSession
    root: str
    ids_per_bucket: int = 1_000_000

    def last_step(self, before: str | None = None) -> tuple[int, str | None]:
        """The newest step and its last run day; with ``before``, the newest that ends before that day.

        A step that ends on the same day as a later one, or after it, was loaded again since
        and no longer counts.
        """
        names = (re.fullmatch(r"step=(\d+)_run=(.*)", name) for name in list_dir(self.spark, f"{self.root}/_progress"))
        steps: list[tuple[int, str]] = []
        for step, run in sorted((int(m[1]), m[2]) for m in names if m):
            steps = [s for s in steps if s[1] < run] + [(step, run)]
        steps = [s for s in steps if before is None or s[1] < before]
        return steps[-1] if steps else (0, None)

    def at(self, number: int) -> Step:
        """The state after a committed step; step 0 is empty."""
        if not number:
            return Step()
        name = next(n for n in list_dir(self.spark, f"{self.root}/_progress") if n.startswith(f"step={number:06d}_"))
        return Step(**json.loads(read_text(self.spark, f"{self.root}/_progress/{name}")))

    def bucket(self, key: str) -> Column:
        number = F.regexp_extract(key, "([0-9]+)$", 1).try_cast("decimal(38,0)")
        return F.coalesce(F.floor(number / self.ids_per_bucket).cast("string"),
                          F.concat(F.lit("other"), F.pmod(F.xxhash64(key), F.lit(OTHER_BUCKETS))))

    def touched(self, df: DataFrame, key: str) -> list[str]:
        """Names of the buckets that the rows of ``df`` fall into."""
        return sorted(row[0] for row in df.select(self.bucket(key)).distinct().collect())

    def scan(self, table: str, step: Step, buckets: list[str] | None = None) -> DataFrame:
        """A table as it was after ``step``, or only some buckets of it."""
        places = step.places.get(table, {})
        paths = [f"{self.root}/{table}/step={places[b]:06d}/_bucket={b}" for b in (places if buckets is None else buckets) if b in places]
        schema = STATE_SCHEMAS[table]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, table: str, step: Step, df: DataFrame) -> None:
        """Write the buckets that ``df`` holds, whole, and make ``step`` point to them. Large ones are written by several tasks."""
        columns = [F.col(f.name).cast(f.dataType) for f in STATE_SCHEMAS[table].fields]
        path = f"{self.root}/{table}/step={step.number:06d}"
        part = F.pmod(F.xxhash64(BUCKET_KEYS[table]), F.lit(BUCKET_PARTS))
        df.select(*columns, self.bucket(BUCKET_KEYS[table]).alias("_bucket")).repartition("_bucket", part).write.mode("overwrite").partitionBy("_bucket").parquet(path)
        written = [name.removeprefix("_bucket=") for name in list_dir(self.spark, path) if name.startswith("_bucket=")]
        step.places[table] = step.places.get(table, {}) | dict.fromkeys(written, step.number)

    def commit(self, step: Step) -> None:
        write_text(self.spark, f"{self.root}/_progress/step={step.number:06d}_run={step.run}", json.dumps(vars(step)))

    def fact(self) -> DataFrame:
        return self.scan("fact", self.at(self.last_step()[0]))


def _between(df: DataFrame, lo: str, hi: str) -> DataFrame:
    return df.where((F.col("_run_date") >= F.lit(lo)) & (F.col("_run_date") <= F.lit(hi)))


def _written(df: DataFrame) -> DataFrame:
    """``df`` written once, for steps that read it several times."""
    path = new_work_dir(df.sparkSession, "load_step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_step(state: LoadState, feeds: Feeds, lo: str, hi: str, now: dt.datetime,
              rows_per_range: int = DEFAULT_ROWS_PER_RANGE, prev: int | None = None) -> int:
    """Apply the run days ``lo``..``hi`` to the state of step ``prev`` (default: the last one);
    return the new step."""
    last, _ = state.last_step()
    old = state.at(last if prev is None else prev)
    step = Step(last + 1, hi, copy.deepcopy(old.places), dict(old.keys))
    rows = Feeds(_between(feeds.sales, lo, hi), _between(feeds.customers, lo, hi), _between(feeds.products, lo, hi))

    # Land the raw rows (a rerun replaces its run-day partitions) and log the counts.
    for entity in ("sales", "customers", "products"):
        append_bronze(rows.entity(entity), f"{state.root}/bronze/{entity}")
    counts = ingestion_log({e: rows.entity(e) for e in ("sales", "customers", "products")}).checkpoint()
    old_log = state.scan("log", old, state.touched(counts, "run_date"))
    state.write("log", step, old_log.join(counts.select("run_date").distinct(), "run_date", "left_anti").unionByName(counts))

    # Clean tables: newest run wins, so this step's survivors replace older rows.
    # The step's validated rows and survivors feed several writes; they are written as compressed
    # columns to the shared checkpoint folder, so the raw rows are cleaned once.
    valid_sales = _written(cleanse.landed_valid_sales(rows.sales))
    sales_surv = cleanse.priced_sales(dedup_by_key(valid_sales, SALES_KEY, newest_first([f"raw_{c}" for c in SALES_COLUMNS])))
    sales_surv = _written(sales_surv.drop(*[f"raw_{c}" for c in SALES_COLUMNS]).withColumn("_silver_loaded_at", F.lit(now).cast("timestamp")))
    orders = state.touched(sales_surv, "order_id")
    _upsert_state(state, "silver_sales", old, step, sales_surv, SALES_KEY, orders)

    cust_surv = cleanse.clean_customers_with_lineage(rows.customers).withColumn("_silver_loaded_at", F.lit(now).cast("timestamp")).checkpoint()
    customers = state.touched(cust_surv, "customer_id")
    _upsert_state(state, "silver_customers", old, step, cust_surv, ["customer_id"], customers)

    prod_snap = dedup_by_key(cleanse.valid_product_rows(rows.products), ["product_id", "_run_date"],
                             newest_first(PRODUCT_COLUMNS[1:])).checkpoint()
    prod_surv = dedup_by_key(prod_snap, ["product_id"], newest_first(PRODUCT_COLUMNS[1:]))
    products = state.touched(prod_snap, "product_id")
    _upsert_state(state, "silver_products", old, step, prod_surv.withColumn("_silver_loaded_at", F.lit(now).cast("timestamp")), ["product_id"], products)
    _upsert_state(state, "product_costs", old, step, prod_snap, ["product_id", "_run_date"], products)

    # Customer history, then keys for members first seen in this step.
    history = scd2_apply(state.scan("history", old, customers), rows.customers.checkpoint(), rows_per_range, old.keys.get("customer_key", 0) + 1)
    state.write("history", step, history)
    new_products = prod_snap.groupBy("product_id").agg(F.min("_run_date").alias("_first_run"))
    _extend_state(state, "dim_product", old, step, new_products, "product_id", "product_key", products, rows_per_range)
    new_regions = cleanse.priced_sales(valid_sales).where(F.col("region").isNotNull()).groupBy("region").agg(F.min("_run_date").alias("_first_run")).checkpoint()
    _extend_state(state, "dim_region", old, step, new_regions, "region", "region_key", state.touched(new_regions, "region"), rows_per_range)
    history = state.scan("history", step)
    dim_product = state.scan("dim_product", step)
    dim_region = state.scan("dim_region", step)
    product_costs = state.scan("product_costs", step)

    # Lines of this step: identity (dates, ship mode, customer, product, region) from the
    # row that survives in the line's first valid arrival run, because later runs only
    # update numbers; numbers and cost from the newest survivor, cost as of its run.
    first_run = [F.col("_run_date").asc(), *newest_first([f"raw_{c}" for c in SALES_COLUMNS])[1:]]
    identity = cleanse.priced_sales(dedup_by_key(valid_sales, SALES_KEY, first_run)).select(*SALES_KEY, F.col("_run_date").alias("_first_run"), *IDENTITY)
    numbers = _fill_cost(sales_surv, product_costs).select(*SALES_KEY, *MERGE_NUMBERS)
    lines = identity.join(numbers, SALES_KEY)
    fact = _merge_lines(state.scan("fact", old, orders), lines, history, dim_product, dim_region, now, rows_per_range,
                        old.keys.get("sales_key", 0) + 1)
    state.write("fact", step, fact)
    for table, key, buckets in (("fact", "sales_key", orders), ("history", "customer_key", customers),
                                ("dim_product", "product_key", products), ("dim_region", "region_key", None)):
        step.keys[key] = max(old.keys.get(key, 0), max_key(state.scan(table, step, buckets), key))
    state.commit(step)
    return step.number


def _upsert_state(state: LoadState, table: str, old: Step, step: Step, rows: DataFrame, keys: list[str], buckets: list[str]) -> None:
    """Upsert ``rows``, which lie in ``buckets``, into a table."""
    state.write(table, step, upsert(state.scan(table, old, buckets), rows.select(*STATE_SCHEMAS[table].fieldNames()), keys))


def _extend_state(state: LoadState, table: str, old: Step, step: Step, members: DataFrame, natural_key: str, key: str,
                  buckets: list[str], rows_per_range: int) -> None:
    """Number the ``members`` that a table lacks, in order of the run that brought them, then id."""
    known = state.scan(table, old, buckets)
    new = members.join(known.select(natural_key), natural_key, "left_anti").checkpoint()
    numbered = assign_surrogate_keys(new, ["_first_run", natural_key], key, start=old.keys.get(key, 0) + 1, rows_per_range=rows_per_range)
    state.write(table, step, known.unionByName(numbered.select(*known.columns)))


def _fill_cost(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Missing cost = the product's clean standard cost as of the line's run x quantity."""
    has = lines.where(F.col("cogs").isNotNull())
    need = lines.where(F.col("cogs").isNull())
    c = costs.select("product_id", F.col("_run_date").alias("_cost_run"), "standard_cost")
    joined = need.join(c, (need["product_id"] == c["product_id"]) & (c["_cost_run"] <= need["_run_date"]), "left").drop(
        c["product_id"])
    w = Window.partitionBy(*SALES_KEY).orderBy(F.col("_cost_run").desc_nulls_last())
    picked = joined.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    picked = picked.withColumn("cogs", (F.col("standard_cost") * F.col("quantity")).cast(MONEY)).drop(
        "_rn", "_cost_run", "standard_cost")
    out = has.unionByName(picked)
    return out.withColumn("profit", (F.col("net_sales") - F.col("cogs")).cast(MONEY))


def _merge_lines(fact: DataFrame, lines: DataFrame, history: DataFrame, dim_product: DataFrame,
                 dim_region: DataFrame, now: dt.datetime, rows_per_range: int, start: int) -> DataFrame:
    """Known lines take the new numbers; new lines get keys as of their first arrival, and
    numbers from ``start``."""
    loaded = F.lit(now).cast("timestamp")
    src = lines.select(*SALES_KEY, *[F.col(c).alias(f"_src_{c}") for c in MERGE_NUMBERS])
    joined = fact.join(src, SALES_KEY, "left")
    hit = F.col("_src_quantity").isNotNull()
    updated = joined.select(*[
        F.when(hit, F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c) if c in MERGE_NUMBERS
        else F.when(hit, loaded).otherwise(F.col(c)).alias(c) if c == "_loaded_at"
        else F.col(c)
        for c in fact.columns
    ])

    new = lines.join(fact.select(*SALES_KEY), SALES_KEY, "left_anti")
    versions = history.select("customer_id", "customer_key", "_opened_run", F.col("valid_from").alias("_vf"))
    with_cust = new.join(versions, (new["customer_id"] == versions["customer_id"]) &
                         (versions["_opened_run"] <= new["_first_run"]), "left").drop(versions["customer_id"])
    w = Window.partitionBy(*SALES_KEY).orderBy(F.col("_vf").desc_nulls_last())
    with_cust = with_cust.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_vf", "_opened_run")
    p = dim_product.select("product_id", "product_key", F.col("_first_run").alias("_p_first"))
    r = dim_region.select("region", "region_key", F.col("_first_run").alias("_r_first"))
    keyed = with_cust.join(p, "product_id", "left").join(r, "region", "left")
    keyed = keyed.withColumns({
        "product_key": F.when(F.col("_p_first") <= F.col("_first_run"), F.col("product_key")),
        "region_key": F.when(F.col("_r_first") <= F.col("_first_run"), F.col("region_key")),
        "date_key": date_key("order_date"),
        "ship_date_key": date_key("ship_date"),
        "_loaded_at": loaded,
    })
    keyed = _written(keyed.select("_first_run", *[c for c in fact.columns if c in keyed.columns and c != "_first_run"]))
    keyed = assign_surrogate_keys(keyed, ["_first_run", "order_id", "order_line"], "sales_key",
                                  start=start, rows_per_range=rows_per_range, key_type="long")
    inserted = keyed.select(*[F.col(c).cast(fact.schema[c].dataType).alias(c) for c in fact.columns])
    return updated.unionByName(inserted)


def run_days(feeds: Feeds) -> list[str]:
    """Distinct run days of the three feeds, ascending (one small value per day)."""
    days = feeds.sales.select("_run_date").unionByName(feeds.customers.select("_run_date")).unionByName(
        feeds.products.select("_run_date")).where(F.col("_run_date").isNotNull()).distinct()
    return sorted(r[0] for r in days.collect())


def chunk_runs(days: list[str], chunk: str) -> list[tuple[str, str]]:
    """Group consecutive run days into steps: ``day``, ``month``, ``year`` or ``all``."""
    width = {"day": 8, "month": 6, "year": 4, "all": 0}[chunk]
    groups: list[list[str]] = []
    for d in days:
        if groups and d[:width] == groups[-1][-1][:width]:
            groups[-1].append(d)
        else:
            groups.append([d])
    return [(g[0], g[-1]) for g in groups]


def replay(state: LoadState, feeds: Feeds, now: dt.datetime, chunk: str = "year", through: str | None = None,
           rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> LoadState:
    """Run every remaining run day (up to ``through``) in order, resuming after the last
    committed step."""
    _, done = state.last_step()
    days = [d for d in run_days(feeds) if (done is None or d > done) and (through is None or d <= through)]
    for lo, hi in chunk_runs(days, chunk):
        load_step(state, feeds, lo, hi, now, rows_per_range)
    return state


def daily_load(state: LoadState, feeds: Feeds, run_date: str, now: dt.datetime, chunk: str = "year",
               rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Bring the state up to the day before ``run_date``, then load ``run_date`` alone.
    Returns the fact after that day.

    A day that was loaded before is loaded again from the last state without it, and the days
    after it follow once more, so late rows of an old day get in and newer corrections stay.
    A stop in between leaves a state that the next load carries on from.
    """
    _, done = state.last_step()
    prev, reached = state.last_step(before=run_date)
    earlier = [d for d in run_days(feeds) if (reached is None or d > reached) and d < run_date]
    for lo, hi in chunk_runs(earlier, chunk):
        prev = load_step(state, feeds, lo, hi, now, rows_per_range, prev)
    step = load_step(state, feeds, run_date, run_date, now, rows_per_range, prev)
    if done is not None and done > run_date:
        replay(state, feeds, now, chunk, through=done, rows_per_range=rows_per_range)
    return state.scan("fact", state.at(step))
