"""The summary journal against summaries built from scratch after single run days."""

import tempfile

import pytest
from pyspark.sql import functions as F

from salesmart.operators.star import build_star
from salesmart.plans.journal import FIGURES, GROUPS, keep_summary
from salesmart.sources.feeds import FeedPaths, Feeds
from tests.conftest import data_dir


def rows(df):
    return sorted(str(tuple(str(v) for v in row)) for row in df.collect())


def rebuilt(spark, feeds):
    """The summary over all given feed rows, from the star."""
    star = build_star(spark, feeds)
    lines = star.lines.select("customer_id", "product_id", "order_date", "region", "quantity", "net_sales", "profit")
    lines = lines.join(star.customers.select("customer_id", "segment"), "customer_id", "left").join(star.products.select("product_id", "category"), "product_id", "left")
    lines = lines.withColumn("yyyymm", F.year("order_date") * 100 + F.month("order_date"))
    money = [F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)") for c in ("net_sales", "profit")]
    return lines.groupBy(*GROUPS).agg(F.count("*"), F.sum("quantity"), *money)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_journal_adds_up_to_the_summary_of_any_day(spark, scale):
    feeds, root = Feeds.read(spark, FeedPaths.in_folder(data_dir(scale))), tempfile.mkdtemp(prefix="journal-", dir="/tmp")
    journal = keep_summary(spark, feeds, root).cache()
    for day in ("20220310", "20231101", "20240620", "99999999"):
        total = journal.where(F.col("run_date") <= day).groupBy(*GROUPS).agg(*[F.sum(f"{f}_change").alias(f) for f in FIGURES]).where("lines <> 0")
        assert rows(total) == rows(rebuilt(spark, feeds.through_run(day))), day
    assert rows(spark.read.parquet(f"{root}/summary").select(*GROUPS, *FIGURES)) == rows(total)
    again = keep_summary(spark, feeds, root)
    assert rows(again) == rows(journal)
