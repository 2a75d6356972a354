"""Writers: versioned clean tables, the star tables, the warehouse publish.

Plain Parquet cannot overwrite a table that the same plan reads, and a failed overwrite
would leave it half written. Clean tables are therefore *versioned*: every upsert writes a
complete new version folder, and Spark's committer writes ``_SUCCESS`` only when the job
succeeds. Readers take the newest version that has ``_SUCCESS``, so a failed merge leaves
the table as it was. Atomic multi-table commits belong to a table format such as Delta or
Iceberg when one is installed; this module needs none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from salesmart.session import list_dir, path_exists

VERSION_PREFIX = "v="
#: Marks the catalog tables that :func:`create_star_tables` made.
STAR_PROPERTY = "salesmart.star"


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version of a versioned table, or None."""
    root = root.rstrip("/")
    versions = [name for name in list_dir(spark, root) if name.startswith(VERSION_PREFIX)]
    for name in sorted(versions, reverse=True):
        if path_exists(spark, f"{root}/{name}/_SUCCESS"):
            return f"{root}/{name}"
    return None


def read_versioned(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The newest committed version; an empty table of ``schema`` when none exists."""
    path = current_version(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def commit_version(df: DataFrame, root: str, spark: SparkSession | None = None) -> str:
    """Write ``df`` as the next version of a versioned table and return its path."""
    spark = spark or df.sparkSession
    root = root.rstrip("/")
    versions = [name for name in list_dir(spark, root) if name.startswith(VERSION_PREFIX)]
    numbers = [int(name[len(VERSION_PREFIX):]) for name in versions if name[len(VERSION_PREFIX):].isdigit()]
    path = f"{root}/{VERSION_PREFIX}{(max(numbers) + 1 if numbers else 1):06d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Create or fully replace a table that no running plan reads."""
    df.write.mode("overwrite").format(fmt).save(path)


def write_fact_clustered(fact: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> None:
    """Lay out the fact for date and key lookups, in place of secondary indexes.

    Rows are range-partitioned on ``(date_key, customer_key, product_key)`` so a busy
    month is split over many tasks instead of landing in one, sorted within each task,
    and written into ``yyyymm`` folders. Month filters prune folders; the sort makes
    Parquet min/max statistics skip row groups for key lookups.
    """
    n = max(1, int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    (
        fact.withColumn("yyyymm", (F.col("date_key") / 100).cast("int"))
        .repartitionByRange(n, "date_key", "customer_key", "product_key")
        .sortWithinPartitions("date_key", "customer_key", "product_key")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("yyyymm")
        .parquet(path)
    )


def read_fact(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a fact written by :func:`write_fact_clustered`, in declared column order."""
    return spark.read.parquet(path).select([F.col(f.name).cast(f.dataType) for f in schema.fields])


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", options: dict | None = None) -> None:
    """Publish to a SQL database: dimensions usually ``overwrite`` (with ``truncate``), the
    fact ``append``. ``options`` pass through (``batchsize``, ``numPartitions``, driver,
    credentials); ``numPartitions`` bounds concurrent connections.
    """
    opts = {"batchsize": "10000", "numPartitions": "8"}
    opts.update(options or {})
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    for key, value in opts.items():
        writer = writer.option(key, value)
    writer.save()


def create_star_tables(spark: SparkSession, database: str, root: str, schemas: dict[str, StructType]) -> None:
    """Name the typed star tables written under ``root`` in a catalog database.

    A table that an earlier build named is named anew, and its files stay. Tables made here carry
    the property :data:`STAR_PROPERTY`; any other table of the same name is an error.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}'")
    for name, schema in schemas.items():
        table = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(table):
            properties = {row["key"] for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
            if STAR_PROPERTY not in properties:
                raise ValueError(f"{table} exists and was not made by a star build")
            spark.sql(f"DROP TABLE {table}")
        cols = [f"`{f.name}` {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}" for f in schema.fields]
        by_month = name == "fact_sales"
        spark.sql(
            f"CREATE TABLE {table} ({', '.join(cols + ['yyyymm int'] * by_month)}) USING parquet "
            f"{'PARTITIONED BY (yyyymm) ' * by_month}LOCATION '{root}/{name}' TBLPROPERTIES ('{STAR_PROPERTY}' = 'true')"
        )
        if by_month:
            spark.sql(f"MSCK REPAIR TABLE {table}")
