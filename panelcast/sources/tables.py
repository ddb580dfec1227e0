"""Explicit schemas and readers for the five raw tables.

Every reader takes the folder holding the tables and reads them with a declared
schema, so types never depend on inference. NaN in a measure becomes NULL on
input unless the caller asks for the raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelcast.columns import BLOCK, CATEGORY, COUNT, DATE, ITEM, PRICE, REQUEST_ID, SHOP
from panelcast.functions.columns import nan_to_null

SALES_SCHEMA = T.StructType([
    T.StructField(DATE, T.StringType()),
    T.StructField(BLOCK, T.IntegerType()),
    T.StructField(SHOP, T.LongType()),
    T.StructField(ITEM, T.LongType()),
    T.StructField(PRICE, T.DoubleType()),
    T.StructField(COUNT, T.DoubleType()),
])
REQUESTS_SCHEMA = T.StructType([
    T.StructField(REQUEST_ID, T.LongType()),
    T.StructField(SHOP, T.LongType()),
    T.StructField(ITEM, T.LongType()),
])
ITEMS_SCHEMA = T.StructType([
    T.StructField("item_name", T.StringType()),
    T.StructField(ITEM, T.LongType()),
    T.StructField(CATEGORY, T.IntegerType()),
])
SHOPS_SCHEMA = T.StructType([
    T.StructField("shop_name", T.StringType()),
    T.StructField(SHOP, T.LongType()),
])
CATEGORIES_SCHEMA = T.StructType([
    T.StructField("item_category_name", T.StringType()),
    T.StructField(CATEGORY, T.IntegerType()),
])

# Table file names inside a data folder, with their schemas.
TABLES = {
    "sales": ("sales_train", SALES_SCHEMA),
    "requests": ("forecast_requests", REQUESTS_SCHEMA),
    "items": ("item_catalog", ITEMS_SCHEMA),
    "shops": ("shops", SHOPS_SCHEMA),
    "categories": ("item_categories", CATEGORIES_SCHEMA),
}


def table_location(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{TABLES[table][0]}.parquet"


def table_pattern(data_dir: str, table: str) -> str:
    """A glob matching exactly the table's file or folder.

    File stream sources need a folder or a pattern, not a single file path.
    """
    return f"{data_dir.rstrip('/')}/{TABLES[table][0]}.[p]arquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    name, schema = TABLES[table]
    return spark.read.schema(schema).parquet(table_location(data_dir, table))


def read_sales(spark: SparkSession, data_dir: str, nan_as_null: bool = True) -> DataFrame:
    """Raw daily sales; NaN price or count read as NULL unless ``nan_as_null`` is off."""
    df = read_table(spark, data_dir, "sales")
    if nan_as_null:
        df = df.withColumns({PRICE: nan_to_null(PRICE), COUNT: nan_to_null(COUNT)})
    return df


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests")


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "items")


def read_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shops")


def read_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "categories")
