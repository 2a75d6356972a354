"""A change feed of order lines, for systems that follow the clean table.

Every batch of the feed appends the changes that it makes. The table of changes is also the memory
of the stream: it holds, for each order line and landing time, the newest version that landed then.
A batch looks up the lines that it touches, works out their changes from its first landing time on,
and writes only those. Nothing is kept in executors' memory, and no stored row is written again.

A batch writes one folder named after its number, so a batch that is repeated after a failure
replaces its own changes and no change is lost or given twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators.cleanse import SALES_KEY, dedup_by_key, valid_sales_rows
from salesmart.schemas import SALES_COLUMNS
from salesmart.session import list_dir

#: A change of one of these is a correction.
COMPARED = ["quantity", "unit_price", "discount", "cogs"]
FIGURES = {"quantity": "int", "unit_price": "decimal(18,4)", "discount": "decimal(8,4)", "cogs": "decimal(18,2)",
           "net_sales": "decimal(18,2)", "profit": "decimal(18,2)"}
RAW = [f"raw_{c}" for c in SALES_COLUMNS]

#: ``landed`` is the newest version of a line among the rows of one landing time.
STORED = (
    "order_id string, order_line smallint, changed_at timestamp, change string, quantity int, net_sales decimal(18,2), "
    "profit decimal(18,2), previous_net_sales decimal(18,2), "
    f"landed struct<run: string, raw: struct<{', '.join(f'{c}: string' for c in RAW)}>, "
    f"figures: struct<{', '.join(f'{c}: {kind}' for c, kind in FIGURES.items())}>>"
)

#: A landing time that changed nothing.
UNCHANGED = "none"


def _stored(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest row of each line and landing time, optionally only from batches older than ``before``."""
    batches = sorted(int(name.removeprefix("batch=")) for name in list_dir(spark, path) if name.startswith("batch="))
    paths = [f"{path}/batch={n:09d}" for n in batches if before is None or n < before]
    if not paths:
        return None
    return spark.read.schema(f"{STORED}, batch int").option("basePath", path).parquet(*paths)


def sales_changes(rows: DataFrame) -> DataFrame:
    """Changes of order lines over ``rows`` (key, ``changed_at``, ``landed``; any number for one time).

    One row per line and landing time. ``change`` says whether the line is new, corrected or as before.
    """
    # One shuffle by line serves both windows.
    by_line = rows.repartition(*SALES_KEY)
    order = [F.col("landed.run").desc(), *[F.col(f"landed.raw.{c}").asc_nulls_last() for c in RAW]]
    landed = dedup_by_key(by_line, [*SALES_KEY, "changed_at"], order)
    in_time = Window.partitionBy(*SALES_KEY).orderBy("changed_at")
    version = F.max(F.struct("landed.run", "changed_at", "landed.figures")).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    lines = landed.withColumn("_now", version["figures"]).withColumn("_before", F.lag("_now").over(in_time))
    same = F.lit(True)
    for name in COMPARED:
        same = same & F.col(f"_now.{name}").eqNullSafe(F.col(f"_before.{name}"))
    change = F.when(F.col("_before").isNull(), "insert").when(same, UNCHANGED).otherwise("update")
    return lines.select(*SALES_KEY, "changed_at", change.alias("change"), "_now.quantity", "_now.net_sales", "_now.profit",
                        F.col("_before.net_sales").alias("previous_net_sales"), "landed")


def append_changes(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write the changes that one batch of raw sales rows makes to the lines stored so far."""
    figures = F.struct(*[F.col(c).cast(kind).alias(c) for c, kind in FIGURES.items()])
    rows = valid_sales_rows(batch).select(
        *SALES_KEY, F.col("_ingested_at").alias("changed_at"),
        F.struct(F.coalesce("_run_date", F.lit("")).alias("run"), F.struct(*RAW).alias("raw"), figures.alias("figures")).alias("landed"),
    )
    stored = _stored(batch.sparkSession, path, before=batch_id)
    if stored is None:
        changes = sales_changes(rows)
    else:
        rows = rows.persist()
        first = rows.groupBy(*SALES_KEY).agg(F.min("changed_at").alias("_first"))
        known = stored.join(first, SALES_KEY, "left_semi").select(*rows.columns)
        changes = sales_changes(known.unionByName(rows)).join(first, SALES_KEY).where("changed_at >= _first").drop("_first")
    changes.write.mode("overwrite").parquet(f"{path}/batch={batch_id:09d}")
    rows.unpersist()


def stream_changes(feed: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the changes of a streamed sales feed to the table at ``path``, exactly once.

    How the stream is cut into batches does not matter, nor does the order in which files arrive.
    Invalid rows, copies and rows that lose to a newer version give no change.
    """
    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: append_changes(batch, batch_id, path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """The change feed: each change as the newest batch left it."""
    newest = dedup_by_key(_stored(spark, path).drop("landed"), [*SALES_KEY, "changed_at"], [F.col("batch").desc()])
    return newest.where(F.col("change") != UNCHANGED).drop("batch")
