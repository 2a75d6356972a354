"""Declared schemas of every table the library reads or writes.

Raw feeds are read with an all-text schema, so postal codes keep their leading zeros and
nothing is inferred. Clean (silver) and star (gold) tables have fixed types; money is an
exact decimal from the first cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
UNIT_PRICE = DecimalType(18, 4)
RATE = DecimalType(8, 4)
MONEY_SUM = DecimalType(28, 2)

LINEAGE_COLUMNS = ["_source_file", "_source_path", "_run_date", "_ingested_at"]

SALES_COLUMNS = [
    "order_id", "order_line", "order_date", "ship_date", "ship_mode", "customer_id",
    "product_id", "region", "quantity", "unit_price", "discount", "cogs",
]
CUSTOMER_COLUMNS = [
    "customer_id", "customer_name", "segment", "country", "state", "city", "postal_code", "email",
]
PRODUCT_COLUMNS = [
    "product_id", "product_name", "category", "sub_category", "brand", "standard_cost", "list_price",
]

FEED_COLUMNS = {"sales": SALES_COLUMNS, "customers": CUSTOMER_COLUMNS, "products": PRODUCT_COLUMNS}


def _struct(fields: list[tuple[str, DataType, bool]]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


def text_schema(columns: list[str]) -> StructType:
    """All-text schema for a drop-zone CSV of the given columns."""
    return _struct([(c, StringType(), True) for c in columns])


def feed_schema(entity: str) -> StructType:
    """Schema of a raw feed row: text business columns plus lineage."""
    return StructType(
        text_schema(FEED_COLUMNS[entity]).fields
        + [
            StructField("_source_file", StringType(), True),
            StructField("_source_path", StringType(), True),
            StructField("_run_date", StringType(), True),
            StructField("_ingested_at", TimestampType(), True),
        ]
    )


SILVER_SALES = _struct([
    ("order_id", StringType(), False),
    ("order_line", ShortType(), False),
    ("order_date", DateType(), False),
    ("ship_date", DateType(), True),
    ("ship_mode", StringType(), True),
    ("customer_id", StringType(), False),
    ("product_id", StringType(), False),
    ("region", StringType(), True),
    ("quantity", IntegerType(), False),
    ("unit_price", UNIT_PRICE, False),
    ("discount", RATE, False),
    ("cogs", MONEY, True),
    ("gross_sales", MONEY, False),
    ("discount_amt", MONEY, False),
    ("net_sales", MONEY, False),
    ("profit", MONEY, True),
    ("_silver_loaded_at", TimestampType(), True),
])

SILVER_CUSTOMERS = _struct([
    ("customer_id", StringType(), False),
    ("customer_name", StringType(), False),
    ("segment", StringType(), True),
    ("country", StringType(), True),
    ("state", StringType(), True),
    ("city", StringType(), True),
    ("postal_code", StringType(), True),
    ("email", StringType(), True),
    ("_silver_loaded_at", TimestampType(), True),
])

SILVER_PRODUCTS = _struct([
    ("product_id", StringType(), False),
    ("product_name", StringType(), False),
    ("category", StringType(), True),
    ("sub_category", StringType(), True),
    ("brand", StringType(), True),
    ("standard_cost", MONEY, True),
    ("list_price", MONEY, True),
    ("_silver_loaded_at", TimestampType(), True),
])

DIM_DATE = _struct([
    ("date_key", IntegerType(), False),
    ("date", DateType(), False),
    ("year", ShortType(), False),
    ("quarter", ByteType(), False),
    ("quarter_label", StringType(), False),
    ("month", ByteType(), False),
    ("month_name", StringType(), False),
    ("week", ByteType(), False),
    ("day", ByteType(), False),
    ("day_of_week", ByteType(), False),
    ("day_name", StringType(), False),
    ("is_weekend", BooleanType(), False),
    ("yyyymm", IntegerType(), False),
])

DIM_CUSTOMER = _struct([
    ("customer_key", IntegerType(), False),
    ("customer_id", StringType(), False),
    ("customer_name", StringType(), False),
    ("segment", StringType(), True),
    ("country", StringType(), True),
    ("state", StringType(), True),
    ("city", StringType(), True),
    ("postal_code", StringType(), True),
    ("email", StringType(), True),
    ("is_current", BooleanType(), False),
    ("valid_from", TimestampType(), True),
    ("valid_to", TimestampType(), True),
])

DIM_PRODUCT = _struct([
    ("product_key", IntegerType(), False),
    ("product_id", StringType(), False),
    ("product_name", StringType(), False),
    ("category", StringType(), True),
    ("sub_category", StringType(), True),
    ("brand", StringType(), True),
    ("standard_cost", MONEY, True),
    ("list_price", MONEY, True),
])

DIM_REGION = _struct([
    ("region_key", IntegerType(), False),
    ("region", StringType(), False),
])

FACT_SALES = _struct([
    ("sales_key", LongType(), False),
    ("date_key", IntegerType(), False),
    ("ship_date_key", IntegerType(), True),
    ("customer_key", IntegerType(), False),
    ("product_key", IntegerType(), False),
    ("region_key", IntegerType(), True),
    ("order_id", StringType(), False),
    ("order_line", ShortType(), False),
    ("ship_mode", StringType(), True),
    ("quantity", IntegerType(), False),
    ("unit_price", UNIT_PRICE, False),
    ("discount", RATE, False),
    ("gross_sales", MONEY, False),
    ("discount_amt", MONEY, False),
    ("net_sales", MONEY, False),
    ("cogs", MONEY, False),
    ("profit", MONEY, False),
    ("_loaded_at", TimestampType(), False),
])

TARGETS = _struct([
    ("yyyymm", IntegerType(), True),
    ("region", StringType(), True),
    ("target_sales", MONEY, True),
])

GRANTS = _struct([
    ("principal", StringType(), True),
    ("region", StringType(), True),
])

STAR_SCHEMAS = {
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_region": DIM_REGION,
    "fact_sales": FACT_SALES,
}


def conform_to_schema(df: DataFrame, schema: StructType, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Cast to the declared types and column order.

    Columns absent from ``df`` take their default (a literal or expression), or NULL when
    there is none. A column that is present keeps its NULLs: a default never hides one.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            expr = F.col(field.name)
        elif field.name in defaults:
            expr = defaults[field.name]
        else:
            expr = F.lit(None)
        cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def required_columns(schema: StructType) -> list[str]:
    """Columns the schema declares NOT NULL."""
    return [f.name for f in schema.fields if not f.nullable]
