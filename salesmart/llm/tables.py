"""Reading corpus tables and keeping intermediate results in the shared work folder."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and ``text`` of the corpus; a missing text is the empty text."""
    return read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    several readers share one computation.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, work: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: StructType, ids: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``mapInPandas`` that gives ``ids`` back as they are; pandas would round large ones beside a NULL."""
    types = {name: df.schema[name].dataType for name in ids}
    result = StructType([StructField(f.name, StringType()) if f.name in types else f for f in schema])
    as_text = df.withColumns({name: F.col(name).cast("string") for name in ids})
    return as_text.mapInPandas(work, result).withColumns({name: F.col(name).cast(kind) for name, kind in types.items()})


def text_key(text: Column) -> Column:
    """128-bit identity of a text (two independent 64-bit hashes), NULL read as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(F.hex(F.xxhash64(text)), F.lit("-"), F.hex(F.xxhash64(F.lit(1), text)))


def vocabulary(folder: str | None, name: str) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def small(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``rows`` (narrow) rows, otherwise as it is."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
