"""As-of join: give each row the version of its key that was valid at the row's time.

Rows and versions of a key meet in one stream in time order, and the newest version seen so far
is carried forward. No row is ever paired with more than one version, so a key with a long
history costs no more than one with a short history.

A key with very many rows is cut into time ranges that hold about as many rows each, so that no
task gets all of it. Every range but the first starts with the newest version of the ranges
before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from salesmart.session import checkpoint_root

ROWS_PER_RANGE = 5_000_000
#: Most ranges of one key. Ranges grow beyond this; they are sorted with spilling.
MAX_RANGES = 256


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    at: Column,
    since: Column,
    cols: list[str],
    newest: Column | None = None,
    extend_first: bool = False,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``cols`` of the newest version with ``since <= at`` to every row of ``rows``.

    ``at`` (over ``rows``) and ``since`` (over ``versions``) are numbers, dates or timestamps of
    one type. ``newest`` orders the versions that are in force at the same time; by default the
    one with the latest ``since`` wins. With ``extend_first`` a key's first version also holds for
    the time before it.

    Every row comes back once. A row without a key, a time or a version in force gets NULLs, and
    versions without a key or ``since`` are left out. ``cols`` take the place of columns of the
    same name in ``rows``.
    """
    lines = rows.select(F.col(key).alias("_key"), at.alias("_time"), F.struct(*[c for c in rows.columns if c not in cols]).alias("_row"))
    found = versions.where(F.col(key).isNotNull() & since.isNotNull()).select(
        F.col(key).alias("_key"), since.alias("_time"),
        F.struct((since if newest is None else newest).alias("_rank"), F.struct(*cols).alias("_cols")).alias("_version"),
    )
    if extend_first:  # NULL stands for the beginning of time, and sorts there
        first = F.row_number().over(Window.partitionBy("_key").orderBy("_time", "_version")) == 1
        found = found.withColumn("_first", first).withColumn("_time", F.when(~F.col("_first"), F.col("_time"))).drop("_first")

    # Rows without a key would meet in one task, so they are spread over many ranges.
    spread = F.when(F.col("_key").isNull(), F.pmod(F.xxhash64("_row"), F.lit(1 << 20)).cast("int")).otherwise(0)
    cuts = _time_cuts(lines, rows_per_range)
    if cuts is None:
        lines, found = lines.withColumn("_range", spread), found.withColumn("_range", F.lit(0))
    else:
        # A row at the very time of a cut may go to either side of it. If one time has so many
        # rows that several cuts fall on it, its rows are dealt to all ranges between them.
        before, until = _cuts_before("_time"), F.size(F.filter("_cuts", lambda cut: cut <= F.col("_time")))
        dealt = before + F.pmod(F.xxhash64("_row"), (until - before + 1).cast("long")).cast("int")
        lines = lines.join(cuts, "_key", "left").withColumn("_range", F.when(F.col("_cuts").isNull() | F.col("_time").isNull(), spread).otherwise(dealt)).drop("_cuts")
        found = found.join(cuts, "_key", "left").withColumn("_range", F.when(F.col("_cuts").isNull() | F.col("_time").isNull(), 0).otherwise(_cuts_before("_time")))
        found = found.drop("_cuts").unionByName(_openings(found, cuts))

    stream = lines.unionByName(found, allowMissingColumns=True)
    so_far = Window.partitionBy("_key", "_range").orderBy("_time", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    matched = stream.withColumn("_version", F.max("_version").over(so_far)).where(F.col("_row").isNotNull())
    version = F.when(F.col("_time").isNotNull(), F.col("_version._cols"))
    return matched.select("_row.*", *[version[c].alias(c) for c in cols])


def _cuts_before(time: str) -> Column:
    return F.size(F.filter("_cuts", lambda cut: cut < F.col(time)))


def _time_cuts(lines: DataFrame, rows_per_range: int) -> DataFrame | None:
    """Times that cut the keys with over ``rows_per_range`` rows into ranges, or None without such keys.

    The cuts are written before use, because approximate quantiles could differ when a lost task
    is repeated.
    """
    checkpoint_root(lines.sparkSession)
    timed = lines.where(F.col("_key").isNotNull() & F.col("_time").isNotNull())
    hot = timed.groupBy("_key").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > rows_per_range).checkpoint()
    largest = hot.agg(F.max("_rows")).first()[0]
    if largest is None:
        return None
    ranges = min(MAX_RANGES, -(-largest // rows_per_range))
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    return timed.join(hot, "_key", "left_semi").groupBy("_key").agg(F.percentile_approx("_time", shares).alias("_cuts")).checkpoint()


def _openings(found: DataFrame, cuts: DataFrame) -> DataFrame:
    """For each later range of a cut key, the newest version of the ranges before it."""
    best = found.join(cuts.select("_key"), "_key", "left_semi").groupBy("_key", "_range").agg(F.max("_version").alias("_version"))
    upto = Window.partitionBy("_key").orderBy("_range")
    best = best.select("_key", "_range", F.max("_version").over(upto).alias("_version"), F.lead("_range").over(upto).alias("_next"))
    later = best.join(cuts.select("_key", F.size("_cuts").alias("_last")), "_key")
    # Each one opens the ranges up to the next that has versions of its own.
    opened = F.filter(F.sequence(F.lit(0), F.coalesce("_next", "_last")), lambda n: n > F.col("_range"))
    start = F.lit(None).cast(found.schema["_time"].dataType).alias("_time")
    return later.select("_key", start, "_version", F.explode(opened).alias("_range"))
