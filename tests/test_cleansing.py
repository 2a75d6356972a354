"""Cleaning rules on small hand-made feeds, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from salesmart.functions.labels import short_money_label
from salesmart.functions.money import rounded_margin_pct
from salesmart.operators.cleanse import clean_customers, clean_sales, sales_quarantine
from salesmart.operators.merge import upsert
from salesmart.schemas import feed_schema

T0 = dt.datetime(2024, 1, 2, 1, 0)
T1 = dt.datetime(2024, 1, 3, 1, 0)


def sales_row(order_id, line, qty, price, disc, cogs, region="Northeast", customer="C1", order_date="2024-01-01",
              run="20240102", at=T0, path="landing/sales/20240102/sales_20240102_p000.csv"):
    return (order_id, line, order_date, "2024-01-03", "Ground", customer, "P1", region, qty, price, disc, cogs,
            "sales", path, run, at)


def test_clean_sales_rules(spark):
    rows = [
        sales_row("ORD-1", "1", "3", "19.99", "0.15", "30.00", region=" northeast "),
        sales_row("ORD-1", "1", "3", "19.99", "0.15", "30.00"),           # exact copy
        sales_row(" ORD-1 ", "1", "3", "19.99", "0.15", "30.00"),          # copy with a padded id
        sales_row("ORD-1", "2", "1", "10.05", "0.10", "12.00"),            # half-cent tie
        sales_row("ORD-2", "1", "2", "5.00", None, "20.00"),               # no discount
        sales_row("ORD-3", "1", "1", "5.00", "0", "1.00", customer=None),  # no customer
        sales_row("ORD-4", "1", "0", "5.00", "0", "1.00"),                 # zero quantity
        sales_row("ORD-5", "1", "1", "-1.00", "0", "1.00"),                # negative price
        sales_row("ORD-6", "1", "1", "5.00", "0", "1.00", order_date="2024-02-30"),  # impossible date
        sales_row("ORD-7", "1", "3.0", "8.00", "0", None),                 # 3.0 is a whole number
        sales_row("ORD-8", "x", "1", "8.00", "0", "1.00"),                 # bad line number
        sales_row("ORD-9", "1", "2.5", "8.00", "0", "1.00"),               # fractional quantity
    ]
    feed = spark.createDataFrame(rows, feed_schema("sales"))
    got = {(r.order_id, r.order_line): r for r in clean_sales(feed, T1).collect()}
    assert set(got) == {("ORD-1", 1), ("ORD-1", 2), ("ORD-2", 1), ("ORD-7", 1)}
    a = got[("ORD-1", 1)]
    assert (str(a.gross_sales), str(a.discount_amt), str(a.net_sales), str(a.profit), a.region) == (
        "59.97", "9.00", "50.97", "20.97", "NORTHEAST")
    b = got[("ORD-1", 2)]
    assert (str(b.gross_sales), str(b.discount_amt), str(b.net_sales), str(b.profit)) == ("10.05", "1.01", "9.04", "-2.96")
    c = got[("ORD-2", 1)]
    assert (str(c.discount_amt), str(c.net_sales), str(c.profit)) == ("0.00", "10.00", "-10.00")
    assert got[("ORD-7", 1)].quantity == 3 and got[("ORD-7", 1)].profit is None
    reasons = {r.order_id: r.reason for r in sales_quarantine(feed).collect()}
    assert reasons == {"ORD-3": "missing_required", "ORD-4": "bad_quantity", "ORD-5": "bad_unit_price",
                       "ORD-6": "bad_order_date", "ORD-8": "bad_order_line", "ORD-9": "bad_quantity"}


def test_newest_run_wins_and_invalid_rows_never_win(spark):
    rows = [
        sales_row("ORD-1", "1", "1", "10.00", "0", "1.00", run="20240102", at=T0),
        sales_row("ORD-1", "1", "4", "10.00", "0", "1.00", run="20240103", at=T1),
        sales_row("ORD-1", "1", "-4", "10.00", "0", "1.00", run="20240104", at=T1),  # a return: invalid
    ]
    feed = spark.createDataFrame(rows, feed_schema("sales"))
    [line] = clean_sales(feed, T1).collect()
    assert line.quantity == 4


def test_clean_customers(spark):
    # Made-up customer rows for the test.
    rows = [("CUST-1", "Ann", " home office ", "USA", "Ohio", "Akron", "02134-1234", " A@Example.COM ",
             "customers", "p", "20240102", T0),
            ("CUST-2", None, "Retail", "USA", "Ohio", "Akron", "n/a", "b@x", "customers", "p", "20240102", T0)]
    feed = spark.createDataFrame(rows, feed_schema("customers"))
    [c] = clean_customers(feed, T1).collect()
    assert (c.segment, c.postal_code, c.email, c.country) == ("HOME OFFICE", "021341234", "a@example.com", "USA")


def test_labels_round_half_up(spark):
    values = ["999.49", "999.50", "1000", "1250", "999950", "1000000", "-2500000"]
    df = spark.createDataFrame([(v,) for v in values], "v string").select(F.col("v").cast("decimal(28,2)").alias("v"))
    got = [r.l for r in df.select(short_money_label("v").alias("l")).collect()]
    assert got == ["999", "1,000", "1.0K", "1.3K", "1,000.0K", "1.0M", "-2,500,000"]


def test_rounded_margin_is_exact_near_halves(spark):
    # 19.565 exactly rounds up; 19.56499985 rounds down even though a 6-place decimal would not.
    df = spark.createDataFrame([("19565", "100000"), ("1956499985", "10000000000"), ("-1", "3"), ("5", "0")],
                               "p string, n string").select(
        F.col("p").cast("decimal(28,2)").alias("p"), F.col("n").cast("decimal(28,2)").alias("n"))
    got = [r.m for r in df.select(rounded_margin_pct("p", "n").alias("m")).collect()]
    assert got == [19.57, 19.56, -33.33, 0.0]


def test_upsert_replaces_matched_and_keeps_others(spark):
    target = spark.createDataFrame([("O1", 1, 1), ("O1", 2, 2)], "order_id string, order_line int, quantity int")
    source = spark.createDataFrame([("O1", 2, 5), ("O1", 3, 7)], "order_id string, order_line int, quantity int")
    out = sorted(tuple(r) for r in upsert(target, source, ["order_id", "order_line"]).collect())
    assert out == [("O1", 1, 1), ("O1", 2, 5), ("O1", 3, 7)]


def test_only_landed_text_is_moved_to_find_the_newest_lines(spark):
    feed = spark.createDataFrame([sales_row("ORD-1", "1", "3", "19.99", "0.15", "30.00")], feed_schema("sales"))
    plan = clean_sales(feed, T1)._jdf.queryExecution().optimizedPlan().toString()
    assert "gross_sales" in plan.split("Window ")[0]
    assert "gross_sales" not in plan.split("Window ", 1)[1]
