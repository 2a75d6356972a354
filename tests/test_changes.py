"""The change feed against working out every state of the clean lines from scratch."""

import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from salesmart.operators.cleanse import valid_sales_rows
from salesmart.schemas import SALES_COLUMNS, feed_schema
from salesmart.sources.feeds import FeedPaths, Feeds
from salesmart.streaming.changes import read_changes, stream_changes
from tests.conftest import data_dir


def brute_force(feed):
    lines = defaultdict(list)
    for row in valid_sales_rows(feed).collect():
        lines[row.order_id, row.order_line].append(row)
    found = []
    for key, rows in lines.items():
        before = None
        for time in sorted({row._ingested_at for row in rows}):
            known = [row for row in rows if row._ingested_at <= time]
            newest = max((row._run_date, row._ingested_at) for row in known)
            ties = [row for row in known if (row._run_date, row._ingested_at) == newest]
            now = min(ties, key=lambda row: [(row[f"raw_{c}"] is None, row[f"raw_{c}"] or "") for c in SALES_COLUMNS])
            figures = now.quantity, now.unit_price, now.discount, now.cogs
            if before is None or figures != before[0]:
                found.append((*key, time, "update" if before else "insert", now.quantity, now.net_sales, now.profit, before and before[1]))
            before = figures, now.net_sales
    return sorted(map(str, found))


@pytest.mark.parametrize("files", [1, 3])
def test_changes_do_not_depend_on_batches(spark, files):
    """Three batches with a restart before each; the second cuts through rows of one landing time."""
    feed = Feeds.read(spark, FeedPaths.in_folder(data_dir("odd"))).sales.where("_run_date < '20220701'")
    # Made-up corrections: every line lands once more, in two rows of the same time.
    again = feed.where("quantity is not null").withColumns({"_run_date": F.lit("20220702"), "_ingested_at": F.lit("2022-07-02 01:00:00").cast("timestamp")})
    first, second = again.withColumn("quantity", F.lit("7")), again.where("order_line < '3'").withColumn("quantity", F.lit("6"))
    root = tempfile.mkdtemp(prefix="changes-", dir="/tmp")
    parts = [feed, first, second] if files == 3 else [feed.unionAll(first).unionAll(second)]
    for part in parts:
        part.coalesce(2).write.mode("append").parquet(f"{root}/feed")
        stream = spark.readStream.schema(feed_schema("sales")).parquet(f"{root}/feed")
        stream_changes(stream, f"{root}/changes", f"{root}/_cp").awaitTermination()
    whole = spark.read.schema(feed_schema("sales")).parquet(f"{root}/feed")
    found = sorted(str(tuple(row)) for row in read_changes(spark, f"{root}/changes").collect())
    assert found == brute_force(whole) and len(found) > 100


def test_changes_do_not_depend_on_the_order_of_arrival(spark):
    feed = Feeds.read(spark, FeedPaths.in_folder(data_dir("odd"))).sales.where("_run_date < '20220701'")
    # Made-up corrections, which arrive before the lines that they correct.
    later = feed.withColumns({"quantity": F.lit("7"), "_run_date": F.lit("20220702"), "_ingested_at": F.lit("2022-07-02 01:00:00").cast("timestamp")})
    root = tempfile.mkdtemp(prefix="changes-", dir="/tmp")
    for part in (later, feed):
        part.coalesce(2).write.mode("append").parquet(f"{root}/feed")
        stream = spark.readStream.schema(feed_schema("sales")).parquet(f"{root}/feed")
        stream_changes(stream, f"{root}/changes", f"{root}/_cp").awaitTermination()
    whole = spark.read.schema(feed_schema("sales")).parquet(f"{root}/feed")
    found = sorted(str(tuple(row)) for row in read_changes(spark, f"{root}/changes").collect())
    assert found == brute_force(whole) and len(found) > 100
