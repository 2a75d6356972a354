"""Exact numbers of distinct customers and orders over moving windows of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

WINDOWS = (7, 30, 90, 365)


def active_rolling(lines: DataFrame, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Customers and orders of the last ``windows`` days, per calendar day, region and overall.

    Distinct counts of different days do not add up, but stretches of presence do: a customer
    who buys is active from that day until the window has passed or until the next purchase,
    whichever comes first. Each stretch adds one at its start and takes one away after its end,
    and running sums over days give exact counts. So a row is needed per customer and day with
    a purchase, not per day of a window.

    Days run from the first to the last order without gaps. A NULL region is a group of its own.
    """
    ids = F.explode(F.create_map(F.lit("customer"), F.col("customer_id").cast("string"), F.lit("order"), F.col("order_id").cast("string")))
    seen = lines.where(F.col("order_date").isNotNull()).select("region", "order_date", ids.alias("kind", "id")).where("id is not null").distinct()
    groups = F.explode(F.array(F.struct("region", F.lit(False).alias("is_total")), F.struct(F.lit(None).cast("string").alias("region"), F.lit(True).alias("is_total"))))
    seen = seen.select(groups.alias("group"), "kind", "id", "order_date").distinct()
    later = Window.partitionBy("group", "kind", "id").orderBy("order_date")
    stretches = seen.withColumn("next", F.lead("order_date").over(later)).withColumn("window_days", F.explode(F.array(*map(F.lit, windows))))
    edges = F.explode(F.array(
        F.struct(F.col("order_date").alias("date"), F.lit(1).alias("step")),
        F.struct(F.least(F.date_add("order_date", F.col("window_days")), "next").alias("date"), F.lit(-1).alias("step")),
    ))
    steps = stretches.select("group", "window_days", "kind", edges.alias("edge")).groupBy("group", "window_days", F.col("edge.date").alias("date")).agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("edge.step")).otherwise(0)).alias(kind) for kind in ("customer", "order")]
    )
    # One row per group, window and day from here on.
    first, last = lines.agg(F.min("order_date"), F.max("order_date")).first()
    days = steps.select("group", "window_days").distinct().select(
        "group", "window_days", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("date"))
    filled = days.join(steps, (days["group"].eqNullSafe(steps["group"])) & (days["window_days"] == steps["window_days"]) & (days["date"] == steps["date"]), "left")
    return filled.select(
        days["group"]["region"].alias("region"), days["group"]["is_total"].alias("is_total"), days["date"], days["window_days"],
        *[F.sum(F.coalesce(kind, F.lit(0))).over(Window.partitionBy(days["group"], days["window_days"]).orderBy(days["date"])).alias(name)
          for kind, name in (("customer", "active_customers"), ("order", "orders"))],
    )
