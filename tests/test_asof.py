"""The as-of join equals a search through all versions of each row's key, however keys are cut."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from salesmart.operators.asof import as_of_join

ROWS = "id int, who string, day date, price int"
VERSIONS = "who string, since date, price int, note string"


def day(n):
    return None if n is None else dt.date(2024, 1, 1) + dt.timedelta(n)


def made_up(seed):
    """Rows of a busy key with one crowded day, of quiet keys, and without key or day; and their versions."""
    draw = random.Random(seed)
    rows = [(i, draw.choice(["busy"] * 8 + ["a", "b", "unknown", None]), day(draw.choice([30] * 4 + [None, *range(0, 90, 2)])), -1) for i in range(900)]
    times = {who: draw.sample(range(-5, 95), n) for who, n in (("busy", 25), ("a", 3), ("b", 1), (None, 2))}
    versions = [(who, day(t), None if t % 7 == 0 else t, f"{who}{t}") for who, ts in times.items() for t in ts]
    return rows, [*versions, ("busy", day(30), 30, "of the crowded day"), ("a", None, 5, "without start")]


def searched(rows, versions, extend_first):
    out = []
    for i, who, at, _ in rows:
        own = sorted(((v[1], v[2] if v[2] is not None else -99, v[3]), v[2:]) for v in versions if v[0] == who and who and v[1])
        valid = [v for (start, *_), v in own if at and start <= at]
        best = valid[-1] if valid else own[0][1] if own and at and extend_first else (None, None)
        out.append((i, who, at, *best))
    return sorted(out, key=lambda r: r[0])


@pytest.mark.parametrize("rows_per_range", [10, 120, 10_000])
@pytest.mark.parametrize("extend_first", [False, True])
def test_equals_a_search_through_all_versions(spark, rows_per_range, extend_first):
    rows, versions = made_up(rows_per_range)
    joined = as_of_join(spark.createDataFrame(rows, ROWS), spark.createDataFrame(versions, VERSIONS), "who", F.col("day"),
                        F.col("since"), ["price", "note"], extend_first=extend_first, rows_per_range=rows_per_range)
    assert joined.columns == ["id", "who", "day", "price", "note"]
    assert sorted((tuple(r) for r in joined.collect()), key=lambda r: r[0]) == searched(rows, versions, extend_first)


def test_versions_in_force_can_be_ordered_by_another_column(spark):
    rows = spark.createDataFrame([(1, "a", day(5), 0), (1, "a", day(5), 0), (2, "a", day(1), 0)], ROWS)
    versions = spark.createDataFrame([("a", day(1), 9, "x"), ("a", day(3), 2, "y")], VERSIONS)
    joined = as_of_join(rows, versions, "who", F.col("day"), F.col("since"), ["note"], newest=F.col("price"))
    assert sorted((r.id, r.note) for r in joined.collect()) == [(1, "x"), (1, "x"), (2, "x")]


def test_empty_sides(spark):
    rows, versions = made_up(1)
    none, no_rows = spark.createDataFrame([], VERSIONS), spark.createDataFrame([], ROWS)
    some = spark.createDataFrame(rows, ROWS)
    assert as_of_join(some, none, "who", F.col("day"), F.col("since"), ["note"], rows_per_range=50).where("note is null").count() == len(rows)
    assert as_of_join(no_rows, spark.createDataFrame(versions, VERSIONS), "who", F.col("day"), F.col("since"), ["note"]).isEmpty()
