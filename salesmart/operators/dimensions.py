"""Star-schema dimensions: calendar, customers (snapshot and type 2 history), products,
regions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from salesmart.functions.calendar import date_key
from salesmart.operators.asof import as_of_join
from salesmart.operators.cleanse import newest_first, valid_customer_rows, dedup_by_key
from salesmart.operators.keys import DEFAULT_ROWS_PER_RANGE, assign_surrogate_keys, max_key
from salesmart.schemas import CUSTOMER_COLUMNS, DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, DIM_REGION

CALENDAR_START = dt.date(2018, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)
TRACKED = CUSTOMER_COLUMNS[1:]


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Inclusive calendar, one row per day, with the 13 calendar columns.

    Weekdays count from Sunday = 1; weeks are ISO weeks. The row count is fixed by the
    bounds (4,748 days for the default 2018 to 2030), so joins may broadcast it.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    d = F.col("date")
    out = days.select(
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_label"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week"),
        F.dayofmonth(d).alias("day"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        (F.year(d) * 100 + F.month(d)).alias("yyyymm"),
    )
    return out.select([F.col(f.name).cast(f.dataType) for f in DIM_DATE.fields])


def dim_customer(
    customers: DataFrame, now: dt.datetime | None = None, rows_per_range: int = DEFAULT_ROWS_PER_RANGE
) -> DataFrame:
    """Keyed snapshot of the current clean customers: keys 1..N in customer id order, all
    current, valid from ``now``, open-ended."""
    keyed = assign_surrogate_keys(customers, ["customer_id"], "customer_key", rows_per_range=rows_per_range)
    out = keyed.withColumns(
        {
            "is_current": F.lit(True),
            "valid_from": F.lit(now).cast("timestamp") if now else F.current_timestamp(),
            "valid_to": F.lit(None).cast("timestamp"),
        }
    )
    return out.select([F.col(f.name).cast(f.dataType) for f in DIM_CUSTOMER.fields])


def dim_product(products: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Keyed product attributes, keys 1..N in product id order, no history."""
    keyed = assign_surrogate_keys(products, ["product_id"], "product_key", rows_per_range=rows_per_range)
    return keyed.select([F.col(f.name).cast(f.dataType) for f in DIM_PRODUCT.fields])


def dim_region(lines: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Keyed distinct non-NULL regions of the clean lines, keys in region order."""
    regions = lines.select("region").where(F.col("region").isNotNull()).distinct()
    keyed = assign_surrogate_keys(regions, ["region"], "region_key", rows_per_range=rows_per_range)
    return keyed.select([F.col(f.name).cast(f.dataType) for f in DIM_REGION.fields])


# ------------------------------------------------------------------ type 2 history


def _same(a_prefix: str, b_prefix: str, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        term = F.col(f"{a_prefix}{c}").eqNullSafe(F.col(f"{b_prefix}{c}"))
        cond = term if cond is None else cond & term
    return cond


def customer_snapshots(feed: DataFrame) -> DataFrame:
    """Per run day, one clean row per customer id (same tie rule as the clean table)."""
    rows = valid_customer_rows(feed)
    return dedup_by_key(rows, ["customer_id", "_run_date"], newest_first(TRACKED))


def _versions_from_snapshots(snapshots: DataFrame, current: DataFrame | None) -> DataFrame:
    """Rows that open a new version: those differing from the version before them.

    ``current`` (optional) holds each customer's current version before these snapshots;
    it takes part only as the starting point of the comparison.
    """
    seq = snapshots.select(
        "customer_id", *TRACKED, F.col("_ingested_at").alias("valid_from"),
        F.col("_run_date").alias("_opened_run"), F.lit(False).alias("_existing"),
    )
    if current is not None:
        seq = seq.unionByName(
            current.select("customer_id", *TRACKED, "valid_from", "_opened_run", F.lit(True).alias("_existing"))
        )
        # Snapshots older than the current version are already part of the history.
        cur_run = F.max(F.when(F.col("_existing"), F.col("_opened_run"))).over(Window.partitionBy("customer_id"))
        seq = seq.withColumn("_cur_run", cur_run).where(
            F.col("_existing") | F.col("_cur_run").isNull() | (F.col("_opened_run") >= F.col("_cur_run"))
        ).drop("_cur_run")
    # On a tie (a rerun of the day that opened the current version) the existing version
    # comes first, so an identical snapshot adds nothing.
    w = Window.partitionBy("customer_id").orderBy(
        F.col("_opened_run"), F.col("_existing").desc(), F.col("valid_from")
    )
    prev = seq.select(
        "*", *[F.lag(c).over(w).alias(f"_prev_{c}") for c in TRACKED], F.lag("customer_id").over(w).alias("_prev_id")
    )
    opens = prev.where(~F.col("_existing") & (F.col("_prev_id").isNull() | ~_same("", "_prev_", TRACKED)))
    return opens.select("customer_id", *TRACKED, "valid_from", "_opened_run")


def _close_versions(versions: DataFrame) -> DataFrame:
    """Set ``valid_to`` to the next version's start and flag the last as current."""
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    out = versions.withColumn("valid_to", F.lead("valid_from").over(w))
    return out.withColumn("is_current", F.col("valid_to").isNull())


def customer_history(feed: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE, keep_run: bool = False) -> DataFrame:
    """Type 2 history of customers from the whole raw feed.

    Runs are processed in run-date order; a row opens a version when any tracked
    attribute differs (NULL equal to NULL) from the current version. Keys number versions
    by ``valid_from`` then customer id. The window is per customer and holds one row per
    run in which the customer appears.
    """
    versions = _close_versions(_versions_from_snapshots(customer_snapshots(feed), None))
    keyed = assign_surrogate_keys(versions, ["valid_from", "customer_id"], "customer_key", rows_per_range=rows_per_range)
    cols = [F.col(f.name).cast(f.dataType) for f in DIM_CUSTOMER.fields]
    if keep_run:
        cols.append(F.col("_opened_run"))
    return keyed.select(*cols)


def scd2_apply(
    history: DataFrame, feed_rows: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE, start: int | None = None
) -> DataFrame:
    """Apply new customer feed rows (one or more runs) to an existing history.

    ``history`` has the dimension columns plus ``_opened_run``. Changed customers get a
    new version and their previous one is closed; new customers get a first version;
    rows equal to the current version add nothing, so replaying rows is a no-op. New
    versions take keys from ``start`` (default: the existing maximum plus 1), by ``valid_from``
    then id. ``history`` may leave out customers that ``feed_rows`` does not name.
    """
    current = history.where(F.col("is_current"))
    opens = _versions_from_snapshots(customer_snapshots(feed_rows), current)
    start = max_key(history, "customer_key") + 1 if start is None else start
    new_keyed = assign_surrogate_keys(
        opens, ["valid_from", "customer_id"], "customer_key", start=start, rows_per_range=rows_per_range
    )
    cols = [f.name for f in DIM_CUSTOMER.fields if f.name not in ("valid_to", "is_current")] + ["_opened_run"]
    combined = history.select(*cols).unionByName(new_keyed.select(*cols))
    closed = _close_versions(combined)
    return closed.select(*[F.col(f.name).cast(f.dataType) for f in DIM_CUSTOMER.fields], "_opened_run")


def lookup_as_of(lines: DataFrame, history: DataFrame, at: Column, cols: list[str]) -> DataFrame:
    """Attach the customer version valid at ``at`` to each line.

    A time before a customer's first version takes the first version. Lines of customers with no
    version keep NULLs. Versions follow each other without gaps, so their starts suffice.
    """
    return as_of_join(lines, history, "customer_id", at, F.col("valid_from"), cols, extend_first=True)
