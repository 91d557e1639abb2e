"""Temporary lakehouses for jobs that write tables."""

from pyspark.sql import SparkSession

from larder.layers.lakehouse import Lakehouse
from larder.sources.catalogue import BRONZE, SILVER, table_path
from larder.sources.scratch import new_scratch_path


def create_scratch_lakehouse(
    spark: SparkSession, bronze_from: str | None = None, silver_from: str | None = None
) -> Lakehouse:
    """Create a scratch lakehouse, optionally seeding bronze and silver from data directories without copying."""
    lakehouse = Lakehouse(spark, new_scratch_path(spark, "lakehouse"))
    if bronze_from:
        lakehouse.bronze.adopt(table_path(bronze_from, BRONZE))
    if silver_from:
        lakehouse.silver.adopt(table_path(silver_from, SILVER))
    return lakehouse
