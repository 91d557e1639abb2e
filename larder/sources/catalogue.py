"""Readers for the catalogue's input tables, each a ``<name>.parquet`` file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from larder.schema import BRONZE_SCHEMA, SILVER_SCHEMA

DUMP = "product_dump"
BRONZE = "bronze_products"
SILVER = "silver_products"
DUMP_FILES = "dump_files"
CACHE_ENTRIES = "cache_entries"


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, table_name))


def product_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest full dump as string columns. The publisher determines which columns it has."""
    return read_table(spark, data_dir, DUMP)


def dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered files, one row per file."""
    return read_table(spark, data_dir, DUMP_FILES)


def bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw revisions ingested into the bronze table."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(table_path(data_dir, BRONZE))


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published, typed products from the silver table."""
    return spark.read.schema(SILVER_SCHEMA).parquet(table_path(data_dir, SILVER))
