"""Quantile groups equal SQL's ntile, and only a search over few rows is left at the end."""

import random

import pytest
from pyspark.sql import Window, functions as F

from salesmart.operators.quantiles import add_tiles, rows_at


@pytest.mark.parametrize(("rows", "sample"), [(0, 100), (1, 100), (3, 100), (2003, 100), (2003, 9999)])
def test_groups_equal_ntile(spark, rows, sample):
    draw = random.Random(rows)
    data = [(f"é{i:05d}" if i % 3 else f"Z{i}", draw.choice([1, 1, 1, 2, 7]), round(draw.gauss(0, 50), 2)) for i in range(rows)]
    df = spark.createDataFrame(data, "id string, orders int, spent double").selectExpr("id", "orders", "cast(spent as decimal(12,2)) spent")
    got = add_tiles(df, {"o": ["orders", "id"], "s": ["spent", "id"]}, 5, sample)
    expected = df.select("*", F.ntile(5).over(Window.orderBy("orders", "id")).alias("o"), F.ntile(5).over(Window.orderBy("spent", "id")).alias("s"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_first_and_last_row(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("n"))
    assert rows_at(df, [(["n"], 1), (["n"], 1000), (["n"], 500)], 100) == [(0,), (999,), (499,)]
