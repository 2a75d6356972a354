"""The monthly sales summary kept current, and a journal of every change that a load makes to it.

The summary groups order lines by month, region, category and segment. A load can change a
line's figures, but also move older lines to another group, when a customer's segment or a
product's category or cost changes. Everything that counts for a line holds for a stretch of run
days: the line's own version, its customer's and its product's. Where the three overlap, the
line adds its figures to one group at the start of the overlap and takes them away at its end.
Summed per run day and group, these signed changes are the journal, and their total is the summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from salesmart.functions.money import money_sum
from salesmart.operators.cleanse import SALES_KEY, dedup_by_key, newest_first, valid_product_rows, valid_sales_rows
from salesmart.operators.dimensions import customer_snapshots
from salesmart.schemas import PRODUCT_COLUMNS, SALES_COLUMNS
from salesmart.sources.feeds import Feeds

GROUPS = ["yyyymm", "region", "category", "segment"]
FIGURES = ["lines", "units", "net_sales", "gross_profit"]


def _stretches(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``start`` and ``end`` (open: NULL): the run that brought a version, and the one that replaced it."""
    later = Window.partitionBy(*keys).orderBy("_run_date")
    return versions.withColumn("start", F.col("_run_date")).withColumn("end", F.lead("_run_date").over(later))


def _with_time_before(versions: DataFrame, key: str) -> DataFrame:
    """Versions and, for each member, the time before its first one, when nothing is known of it."""
    before = versions.groupBy(key).agg(F.min("start").alias("end"))
    return versions.unionByName(before, allowMissingColumns=True)


def _overlap(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join on ``key`` where two stretches overlap; rows without a partner keep theirs."""
    right = right.withColumnsRenamed({key: "_key", "start": "_start", "end": "_end"})
    meets = (F.coalesce(F.col("_start") < F.col("end"), F.lit(True))) & (F.coalesce(F.col("start") < F.col("_end"), F.lit(True)))
    # greatest and least pass over NULL, which stands for an open side.
    return left.join(right, (F.col(key) == F.col("_key")) & meets, "left").withColumns({
        "start": F.greatest("start", "_start"), "end": F.least("end", "_end"),
    }).drop("_key", "_start", "_end")


def summary_changes(feeds: Feeds) -> DataFrame:
    """Changes of the monthly summary per run day and group, new minus old, without those that cancel out."""
    raw = [f"raw_{c}" for c in SALES_COLUMNS]
    lines = _stretches(dedup_by_key(valid_sales_rows(feeds.sales), [*SALES_KEY, "_run_date"], newest_first(raw)), SALES_KEY)
    no_cost = F.col("cogs").isNull()

    def where(condition: Column, value: str) -> Column:
        return F.when(condition, F.col(value)).otherwise(0)

    # Lines of one customer, product, month and region that live equally long move together.
    keys = ["customer_id", "product_id", "yyyymm", "region", "start", "end"]
    lines = lines.withColumn("yyyymm", (F.year("order_date") * 100 + F.month("order_date")).cast("int")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), money_sum("net_sales").alias("net_sales"),
        F.sum(where(~no_cost, "profit")).alias("known_profit"),
        F.sum(where(no_cost, "net_sales")).alias("open_net"), F.sum(where(no_cost, "quantity")).alias("open_units"),
    )
    customers = _stretches(customer_snapshots(feeds.customers).select("customer_id", "_run_date", "segment"), ["customer_id"]).drop("_run_date")
    products = dedup_by_key(valid_product_rows(feeds.products), ["product_id", "_run_date"], newest_first(PRODUCT_COLUMNS[1:]))
    products = _stretches(products.select("product_id", "_run_date", "category", "standard_cost"), ["product_id"]).drop("_run_date")
    known = _overlap(_overlap(lines, _with_time_before(customers, "customer_id"), "customer_id"), _with_time_before(products, "product_id"), "product_id")
    # A missing cost is the product's standard cost at the time; without one the profit counts as 0.
    profit = F.col("known_profit") + F.coalesce(F.col("open_net") - F.col("standard_cost") * F.col("open_units"), F.lit(0))
    edges = F.explode(F.array(F.struct(F.col("start").alias("run_date"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("run_date"), F.lit(-1).alias("sign"))))
    changes = known.withColumn("gross_profit", profit).select("*", edges.alias("edge")).where("edge.run_date is not null")
    summed = changes.groupBy(F.col("edge.run_date").alias("run_date"), *GROUPS).agg(*[
        F.sum(F.col(f) * F.col("edge.sign")).cast("long" if f in ("lines", "units") else "decimal(28,2)").alias(f"{f}_change") for f in FIGURES
    ])
    return summed.where(" or ".join(f"{f}_change <> 0" for f in FIGURES))


def keep_summary(spark: SparkSession, feeds: Feeds, root: str) -> DataFrame:
    """Write the journal (partitioned by run day) and the summary it adds up to; returns the journal.

    Writing a run day again replaces it, so neither table changes.
    """
    changes = summary_changes(feeds)
    changes.repartition("run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(f"{root}/journal")
    journal = spark.read.schema(changes.schema).parquet(f"{root}/journal").select(*changes.columns)
    summary = journal.groupBy(*GROUPS).agg(*[F.sum(f"{f}_change").alias(f) for f in FIGURES]).where("lines <> 0")
    summary.write.mode("overwrite").parquet(f"{root}/summary")
    return journal
