"""Readers for the landed feeds and the planning tables.

A feed table holds one row per CSV line as it landed: text business columns plus the
lineage columns ``_source_file``, ``_source_path``, ``_run_date`` and ``_ingested_at``.
All readers declare their schema, so no inference job runs and the scan reads only the
columns a plan asks for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from salesmart.schemas import GRANTS, TARGETS, feed_schema

FEED_TABLES = {"sales": "sales_feed", "customers": "customer_feed", "products": "product_feed"}


def read_table(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Scan a stored table with a declared schema (or the file's own for Parquet)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_feed(spark: SparkSession, path: str, entity: str, fmt: str = "parquet") -> DataFrame:
    """One raw feed (``sales``, ``customers`` or ``products``) with its declared schema."""
    return read_table(spark, path, feed_schema(entity), fmt)


def read_targets(spark: SparkSession, path: str) -> DataFrame:
    """Planned net sales per month and region.

    Rows that repeat the same month and region are copies, so each pair counts once.
    """
    return read_table(spark, path, TARGETS).dropDuplicates(["yyyymm", "region"])


def read_grants(spark: SparkSession, path: str) -> DataFrame:
    """Which regions each principal may see; a repeated grant counts once."""
    return read_table(spark, path, GRANTS).dropDuplicates()


def latest_partition(df: DataFrame, col: str = "_run_date") -> DataFrame:
    """Only the rows of the newest run, as an incremental step reads them.

    The greatest run date is fetched first and applied as a plain filter, so on a table
    partitioned by run date only the newest partition's files are scanned.
    """
    newest = df.agg(F.max(col)).first()[0]
    return df.where(F.col(col) == F.lit(newest))


@dataclass(frozen=True)
class FeedPaths:
    """Where the raw feeds and planning tables live."""

    sales: str
    customers: str
    products: str
    targets: str | None = None
    grants: str | None = None

    @classmethod
    def in_folder(cls, folder: str) -> "FeedPaths":
        """The standard table names inside one folder of Parquet tables."""
        base = folder.rstrip("/")
        return cls(
            sales=f"{base}/sales_feed.parquet",
            customers=f"{base}/customer_feed.parquet",
            products=f"{base}/product_feed.parquet",
            targets=f"{base}/sales_targets.parquet",
            grants=f"{base}/region_grants.parquet",
        )

    def path(self, entity: str) -> str:
        return {"sales": self.sales, "customers": self.customers, "products": self.products}[entity]


@dataclass
class Feeds:
    """The three raw feeds as DataFrames."""

    sales: DataFrame
    customers: DataFrame
    products: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, paths: FeedPaths) -> "Feeds":
        return cls(
            sales=read_feed(spark, paths.sales, "sales"),
            customers=read_feed(spark, paths.customers, "customers"),
            products=read_feed(spark, paths.products, "products"),
        )

    def entity(self, name: str) -> DataFrame:
        return {"sales": self.sales, "customers": self.customers, "products": self.products}[name]

    def where(self, condition) -> "Feeds":
        """The same filter on all three feeds (for example a run-date range)."""
        return Feeds(self.sales.where(condition), self.customers.where(condition), self.products.where(condition))

    def through_run(self, run_date: str) -> "Feeds":
        return self.where(F.col("_run_date") <= F.lit(run_date))

    def before_run(self, run_date: str) -> "Feeds":
        return self.where(F.col("_run_date") < F.lit(run_date))

    def of_run(self, run_date: str) -> "Feeds":
        return self.where(F.col("_run_date") == F.lit(run_date))
