"""Range-numbered surrogate keys equal a plain global row_number, whatever the ranges."""

from pyspark.sql import Window, functions as F

from salesmart.operators.keys import assign_surrogate_keys, extend_keys


def test_range_numbering_matches_row_number(spark):
    # Keys with ties on the first column, so range boundaries fall inside a run of equals.
    rows = [(f"K{i % 37:03d}", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "a string, b int")
    fast = assign_surrogate_keys(df, ["a", "b"], "k", start=5, rows_per_range=97)
    slow = df.withColumn("k", F.row_number().over(Window.orderBy("a", "b")) + 4)
    assert sorted(fast.collect()) == sorted(slow.select("a", "b", F.col("k").cast("int")).collect())


def test_single_range_and_empty_input(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "id string")
    assert [r.k for r in assign_surrogate_keys(df, ["id"], "k").orderBy("id").collect()] == [1, 2, 3]
    empty = spark.createDataFrame([], "id string")
    assert assign_surrogate_keys(empty, ["id"], "k").count() == 0


def test_extend_keys_keeps_existing_and_numbers_new_in_order(spark):
    existing = spark.createDataFrame([("B", 1), ("C", 2)], "id string, key int")
    incoming = spark.createDataFrame([("A",), ("B",)], "id string")
    out = {r.id: r.key for r in extend_keys(existing, incoming, "id", "key").collect()}
    assert out == {"B": 1, "C": 2, "A": 3}


def test_a_range_fits_into_a_share_of_a_task(spark):
    numbered = assign_surrogate_keys(spark.range(600_000), ["id"], "k")
    assert "_key_range" in numbered._jdf.queryExecution().analyzed().toString()
