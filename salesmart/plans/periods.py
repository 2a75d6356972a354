"""Time intelligence: to-date sums, prior periods, growth and rolling windows.

All share one shape: aggregate the fact lines to one row per period, fill the gaps between
those rows, then apply windows. Filling needs only each row and the next one, so the lines are
read once, and the windows run over the small aggregated series (one row per day or month).
An empty period is a row with a NULL sum, so ``lag(12)`` is always the same month a year
earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from salesmart.functions.calendar import yyyymm
from salesmart.functions.money import diff, div, money_sum
from salesmart.operators.star import Star

SUM = "decimal(28,2)"


def fill_periods(totals: DataFrame, period: str, step: str) -> DataFrame:
    """``totals`` (one row per ``period``, a date) with a row for every missing period in between.

    Missing periods have NULL in all other columns. ``step`` is the interval between periods.
    """
    following = F.lead(period).over(Window.orderBy(period))
    until = F.coalesce(F.date_sub(following, 1), F.col(period))
    every = F.sequence(F.col(period), until, F.expr(f"INTERVAL {step}"))
    values = [c for c in totals.columns if c != period]
    filled = totals.where(F.col(period).isNotNull()).withColumn("_every", every).select("*", F.posexplode("_every").alias("_n", "_period"))
    return filled.select(F.col("_period").alias(period), *[F.when(F.col("_n") == 0, F.col(c)).alias(c) for c in values])


def daily_series(lines: DataFrame) -> DataFrame:
    """Gap-free daily net sales: ``date, net_sales`` (NULL when empty)."""
    return fill_periods(lines.groupBy(F.col("order_date").alias("date")).agg(money_sum("net_sales").alias("net_sales")), "date", "1 DAY")


def monthly_series(lines: DataFrame) -> DataFrame:
    """Gap-free monthly net sales: ``month_start, yyyymm, net_sales`` (NULL when empty)."""
    net = lines.groupBy(F.trunc("order_date", "month").alias("month_start")).agg(money_sum("net_sales").alias("net_sales"))
    return fill_periods(net, "month_start", "1 MONTH").select("month_start", yyyymm("month_start").alias("yyyymm"), "net_sales")


def _month_order() -> Window:
    return Window.orderBy("month_start")


def _running(partition: list[Column], order: str) -> Window:
    return Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def net_sales_to_date_daily(star: Star) -> DataFrame:
    """Month-, quarter- and year-to-date net sales for every day of the sales period."""
    d = F.col("date")
    return daily_series(star.lines).select(
        "date",
        "net_sales",
        F.sum("net_sales").over(_running([F.year(d), F.month(d)], "date")).cast(SUM).alias("net_sales_mtd"),
        F.sum("net_sales").over(_running([F.year(d), F.quarter(d)], "date")).cast(SUM).alias("net_sales_qtd"),
        F.sum("net_sales").over(_running([F.year(d)], "date")).cast(SUM).alias("net_sales_ytd"),
    )


def growth_monthly(star: Star) -> DataFrame:
    """Monthly net with prior month, prior year, and month-on-month and year-on-year growth."""
    s = monthly_series(star.lines)
    w = _month_order()
    s = s.withColumns({
        "net_sales_pm": F.lag("net_sales", 1).over(w),
        "net_sales_py": F.lag("net_sales", 12).over(w),
    })
    s = s.withColumns({
        "yoy_growth": div(diff("net_sales", "net_sales_py"), "net_sales_py"),
        "mom_growth": div(diff("net_sales", "net_sales_pm"), "net_sales_pm"),
    })
    return s.select(
        "yyyymm", "net_sales", "net_sales_pm", "net_sales_py", "yoy_growth",
        (F.col("yoy_growth") * 100).alias("yoy_growth_pct"), "mom_growth",
        (F.col("mom_growth") * 100).alias("mom_growth_pct"),
    )


def rolling_3m_sales(star: Star) -> DataFrame:
    """Net sales of the month and the two calendar months before it."""
    s = monthly_series(star.lines)
    w = _month_order().rowsBetween(-2, 0)
    return s.select("yyyymm", "net_sales", F.sum("net_sales").over(w).cast(SUM).alias("net_sales_3m"))


def revenue_trend(star: Star) -> DataFrame:
    """Monthly net beside the same month a year earlier, keyed by year and month."""
    s = monthly_series(star.lines)
    return s.select("yyyymm", "net_sales", F.lag("net_sales", 12).over(_month_order()).alias("net_sales_py"))


def yoy_waterfall(star: Star) -> DataFrame:
    """Monthly change against the prior year and its running total within each year."""
    s = revenue_trend(star).withColumn("delta", diff("net_sales", "net_sales_py").cast(SUM))
    w = _running([(F.col("yyyymm") / 100).cast("int")], "yyyymm")
    return s.withColumn("running_delta", F.sum("delta").over(w).cast(SUM))


def daily_trend(star: Star) -> DataFrame:
    """Daily net beside the net of the date twelve months earlier (month ends clamp, so
    2024-02-29 reads 2023-02-28)."""
    days = F.datediff("date", F.add_months("date", -12))
    order = Window.orderBy("date")
    prior = F.when(days == 366, F.lag("net_sales", 366).over(order)).otherwise(F.lag("net_sales", 365).over(order))
    return daily_series(star.lines).select("date", "net_sales", prior.alias("net_sales_py"))


def qtd_vs_target(star: Star, targets: DataFrame) -> DataFrame:
    """Quarter-to-date net at each month end against the whole quarter's target."""
    s = monthly_series(star.lines).withColumns({
        "_year": F.year("month_start"), "_quarter": F.quarter("month_start"),
    })
    s = s.withColumn("net_sales_qtd", F.sum("net_sales").over(_running([F.col("_year"), F.col("_quarter")], "yyyymm")).cast(SUM))
    t = targets.select(
        (F.col("yyyymm") / 100).cast("int").alias("_year"),
        (((F.col("yyyymm") % 100) - 1) / 3 + 1).cast("int").alias("_quarter"),
        "target_sales",
    ).groupBy("_year", "_quarter").agg(money_sum("target_sales").alias("quarter_target"))
    out = s.join(t, ["_year", "_quarter"], "left")
    return out.select(
        "yyyymm", "net_sales_qtd", "quarter_target",
        (div("net_sales_qtd", "quarter_target") * 100).alias("attainment_pct"),
    )


def seasonality_index(star: Star) -> DataFrame:
    """Mean monthly net per calendar month across years, over the mean of all months."""
    monthly = star.lines.groupBy("yyyymm").agg(F.sum("net_sales").alias("_net"))
    monthly = monthly.withColumn("month", (F.col("yyyymm") % 100).cast("int"))
    per_month = monthly.groupBy("month").agg(F.sum("_net").alias("_s"), F.count(F.lit(1)).alias("_n"))
    overall = monthly.agg(F.sum("_net").alias("_ts"), F.count(F.lit(1)).alias("_tn"))
    out = per_month.crossJoin(overall)  # one row on the right
    avg = F.col("_s").cast("double") / F.col("_n").cast("double")
    return out.select(
        "month",
        avg.alias("avg_monthly_net"),
        (avg / (F.col("_ts").cast("double") / F.col("_tn").cast("double"))).alias("seasonality_index"),
    )


def new_customers_monthly(star: Star, customer_col: str = "customer_id") -> DataFrame:
    """Unique buyers and buyers whose first purchase ever falls in the month.

    Lines shrink to one row per customer and month first, so a customer with a huge share of
    lines is a few rows by the time its first month is looked up.
    """
    month = F.trunc("order_date", "month").alias("month_start")
    bought = star.lines.groupBy(customer_col, month).agg(F.count(F.lit(1)).alias("_lines"))
    first = F.min("month_start").over(Window.partitionBy(customer_col))
    counts = bought.withColumn("_new", F.col("month_start") == first).groupBy("month_start").agg(
        F.count(customer_col).alias("unique_customers"), F.count_if("_new").alias("new_customers")
    )
    return fill_periods(counts, "month_start", "1 MONTH").select(
        yyyymm("month_start").alias("yyyymm"),
        F.coalesce("unique_customers", F.lit(0)).cast("long").alias("unique_customers"),
        F.coalesce("new_customers", F.lit(0)).cast("long").alias("new_customers"),
    )


def new_vs_returning(star: Star, customer_col: str = "customer_id") -> DataFrame:
    """Per month: unique buyers, new buyers and returning buyers (unique minus new)."""
    out = new_customers_monthly(star, customer_col)
    return out.withColumn("returning_customers", F.col("unique_customers") - F.col("new_customers"))
