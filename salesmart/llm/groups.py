"""Walk the groups of a sorted partition inside ``mapInPandas``, and split large groups."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def consecutive(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Yield the runs of rows with equal ``key``, also where a run crosses batches."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[key].to_numpy()
        cuts = [0, *((values[1:] != values[:-1]).nonzero()[0] + 1), len(values)]
        for start, end in zip(cuts, cuts[1:]):
            part = batch.iloc[start:end]
            if rest and rest[0][key].iloc[0] != part[key].iloc[0]:
                yield rest[0] if len(rest) == 1 else pd.concat(rest)
                rest = []
            rest.append(part)
    if rest:
        yield rest[0] if len(rest) == 1 else pd.concat(rest)


def block_pairs(members: DataFrame, group: Column, size: Column, member: Column, block: int) -> DataFrame:
    """Split groups into blocks of about ``block`` rows and send each pair of blocks to one task.

    Adds ``task`` (identity of the pair of blocks), ``side`` (0 for the first block, 1 for
    the second) and ``same`` (both blocks are one). Every two members of a group meet in
    exactly one task, and no task holds more than about two blocks.
    """
    blocks = F.ceil(size / block).cast("int")
    return (
        members.withColumn("_blocks", blocks).withColumn("_own", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("task", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
        .withColumn("side", (F.col("_own") > F.col("_other")).cast("int"))
        .withColumn("same", F.col("_own") == F.col("_other"))
        .drop("_blocks", "_own", "_other")
    )
