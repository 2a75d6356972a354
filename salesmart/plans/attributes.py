"""Period measures for every value of an attribute (region, category, segment) at every grain.

The lines are aggregated once to attribute value, day and customer. Each period measure is a sum
over a range of days, read as the difference of two running totals, so its cost depends on the
number of days and attribute values and not on the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from salesmart.functions.money import diff, div, money_sum

ATTRIBUTES = ["region", "category", "segment"]
GRAINS = ["day", "month", "quarter", "year"]
GROUP = ["attribute", "value"]
PERIOD = [*GROUP, "grain", "period_start"]
SUM = "decimal(28,2)"


def buyer_days(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Net sales per attribute value, day and customer. A missing value is empty text here."""
    described = lines.join(products.select("product_id", "category"), "product_id", "left")
    daily = described.groupBy("order_date", "customer_id", "region", "category").agg(F.sum("net_sales").alias("_net"))
    daily = daily.join(customers.select("customer_id", "segment"), "customer_id", "left")
    stacked = daily.select("order_date", "customer_id", "_net", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.coalesce(a, F.lit("")).alias("value")) for a in ATTRIBUTES])).alias("_group"))
    return stacked.groupBy("_group.attribute", "_group.value", "order_date", "customer_id").agg(money_sum("_net").alias("net_sales"))


def _start(day: str | Column, grain: str) -> Column:
    return F.to_date(F.date_trunc(grain, day))


def _grains(day: str) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), _start(day, g).alias("period_start")) for g in GRAINS]))


def _last_day(start: Column, grain: str) -> Column:
    months = {"month": 1, "quarter": 3, "year": 12}
    return start if grain == "day" else F.date_sub(F.add_months(start, months[grain]), 1)


def _ranges(start: Column, end: Column, grain: str) -> dict[str, tuple[Column, Column]]:
    """For each measure, the day before its first day and its last day."""

    def earlier(months: int) -> tuple[Column, Column]:
        first, last = F.add_months(start, -months), F.add_months(end, -months)
        return F.date_sub(first, 1), last if grain == "day" else F.last_day(last)

    back = F.add_months(end, -3)
    return {
        "net_sales": (F.date_sub(start, 1), end),
        "net_sales_mtd": (F.date_sub(_start(end, "month"), 1), end),
        "net_sales_qtd": (F.date_sub(_start(end, "quarter"), 1), end),
        "net_sales_ytd": (F.date_sub(_start(end, "year"), 1), end),
        "net_sales_py": earlier(12),
        "net_sales_pm": earlier(1),
        "net_sales_3m": (F.when(end == F.last_day(end), F.last_day(back)).otherwise(back), end),
    }


def _range_ends(groups: DataFrame, first: Column, last: Column) -> DataFrame:
    """Both ends of every measure's range, for every group and period from ``first`` to ``last``."""
    parts = []
    for grain in GRAINS:
        step = F.expr(f"INTERVAL {3 if grain == 'quarter' else 1} {'MONTH' if grain == 'quarter' else grain.upper()}")
        periods = groups.select(*GROUP, F.lit(grain).alias("grain"),
                                F.explode(F.sequence(_start(first, grain), _start(last, grain), step)).alias("period_start"))
        start = F.col("period_start")
        ends = [F.struct(F.lit(name).alias("measure"), day.alias("day"), F.lit(sign).alias("sign"))
                for name, (before, end) in _ranges(start, _last_day(start, grain), grain).items()
                for day, sign in ((before, -1), (end, 1))]
        parts.append(periods.select(*PERIOD, F.inline(F.array(*ends))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def period_measures_by_attribute(days: DataFrame) -> DataFrame:
    """All period measures from :func:`buyer_days`; ``days`` is read several times, so pass a stored table.

    Periods run without gaps from the first to the last day of any group. A sum over days without
    sales is NULL. A day that an earlier month lacks becomes that month's last day.
    """
    bounds = days.agg(F.min("order_date"), F.max("order_date")).first()
    first, last = (F.lit(d).cast("date") for d in bounds)
    net = days.groupBy(*GROUP, "order_date").agg(F.sum("net_sales").alias("_net"))
    groups = days.select(*GROUP).distinct()
    year_end = _last_day(_start(last, "year"), "year")
    calendar = groups.select(*GROUP, F.explode(F.sequence(first, year_end)).alias("day"))
    running = Window.partitionBy(*GROUP).orderBy("day")
    totals = calendar.join(net.withColumnRenamed("order_date", "day"), [*GROUP, "day"], "left").select(
        *GROUP, "day", F.sum("_net").over(running).cast(SUM).alias("_sum"), F.count("_net").over(running).alias("_days"))

    ends = _range_ends(groups, first, last)
    names = list(_ranges(F.lit(None), F.lit(None), "day"))
    read = ends.join(totals, [*GROUP, "day"], "left")

    def over_range(name: str) -> Column:
        mine = F.col("measure") == name
        total = F.sum(F.when(mine, F.col("_sum") * F.col("sign"))).cast(SUM)
        return F.when(F.sum(F.when(mine, F.col("_days") * F.col("sign"))) > 0, total).alias(name)

    sums = read.groupBy(*PERIOD).agg(*[over_range(n) for n in names])
    unique = days.select(*GROUP, "customer_id", _grains("order_date").alias("_p")).groupBy(*GROUP, "_p.grain", "_p.period_start").agg(
        F.count_distinct("customer_id").alias("_unique"))
    new = days.groupBy(*GROUP, "customer_id").agg(F.min("order_date").alias("_first")).select(
        *GROUP, _grains("_first").alias("_p")).groupBy(*GROUP, "_p.grain", "_p.period_start").agg(F.count(F.lit(1)).alias("_new"))
    out = sums.join(unique, PERIOD, "left").join(new, PERIOD, "left")
    return out.select(
        "attribute", F.nullif("value", F.lit("")).alias("value"), "grain", "period_start", *names,
        (div(diff("net_sales", "net_sales_py"), "net_sales_py") * 100).alias("yoy_growth_pct"),
        (div(diff("net_sales", "net_sales_pm"), "net_sales_pm") * 100).alias("mom_growth_pct"),
        F.coalesce("_unique", F.lit(0)).alias("unique_customers"), F.coalesce("_new", F.lit(0)).alias("new_customers"),
    )
