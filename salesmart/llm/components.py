"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import keep


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Every node links its smaller neighbours to the smallest of them until each has a single
    smaller neighbour: a forest. Then each node takes over its parent's parent until all point
    at their roots, which halves the depth each time. Work per pass is proportional to the
    links; nothing is gathered in one place. Self-links and NULL ends are ignored; a table
    without links gives no rows.
    """
    current = keep(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state, before = _state(current), None
    while state != before and state[0]:
        least = current.selectExpr("a", "b", "min(b) over (partition by a) as least")
        ends = F.explode(F.when(F.col("b") == F.col("least"), F.array("a")).otherwise(F.array("a", "b")))
        current = keep(least.select(ends.alias("a"), F.col("least").alias("b")).distinct(), "links")
        state, before = _state(current), state
    while state[0]:
        parents = current.select(F.col("a").alias("b"), F.col("b").alias("above"))
        current = keep(current.join(parents, "b", "left").select("a", F.coalesce("above", "b").alias("b"), F.col("above").isNotNull().alias("moved")), "links")
        if not current.where("moved").limit(1).count():
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select("b", "b").distinct())
