"""Jobs that build and maintain the silver table. Tags are returned as comma-separated strings."""

from pyspark.sql import DataFrame, SparkSession

from larder.layers.cleaning import (
    newest_revisions,
    get_latest_revisions,
    get_valid_revisions,
    with_tags_joined,
)
from larder.layers.silver import build_change_feed, if_newer
from larder.plans.workspace import create_scratch_lakehouse
from larder.schema import CODE, MODIFIED, NAME
from larder.sources.catalogue import bronze_products, product_dump, silver_products


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial silver table from the latest valid bronze revisions per code, keeping ties."""
    silver = create_scratch_lakehouse(spark).silver
    return with_tags_joined(
        silver.read(silver.upsert(newest_revisions(bronze_products(spark, data_dir))))
    )


def silver_one_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate all of bronze to exactly one row per code, as required for an upsert source."""
    return get_latest_revisions(bronze_products(spark, data_dir))


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert cleaned bronze into silver by code and return the table with each row's merge action."""
    silver = create_scratch_lakehouse(spark, silver_from=data_dir).silver
    merged_version = silver.upsert(
        get_latest_revisions(bronze_products(spark, data_dir)), is_unique=True
    )
    return with_tags_joined(silver.read_written(merged_version))


def silver_merge_newer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned dump into silver, updating a row only if the source row is strictly newer."""
    silver = create_scratch_lakehouse(spark, silver_from=data_dir).silver
    merged_version = silver.upsert(
        get_latest_revisions(product_dump(spark, data_dir)), if_newer, is_unique=True
    )
    return with_tags_joined(silver.read_written(merged_version))


def silver_delete_withdrawn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete products missing from the full dump and return all original rows with an ``is_deleted`` flag."""
    silver = create_scratch_lakehouse(spark, silver_from=data_dir).silver
    return silver.delete_withdrawn(product_dump(spark, data_dir)).select(
        CODE, MODIFIED, NAME, "is_deleted"
    )


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the dump against silver and return added, removed and changed products, with the changed columns."""
    return build_change_feed(
        silver_products(spark, data_dir),
        get_valid_revisions(product_dump(spark, data_dir)),
    )


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the bronze rows that fail validation, each with its first rejection reason."""
    quarantine = create_scratch_lakehouse(spark).quarantine
    return quarantine.rejected(quarantine.sort_out(bronze_products(spark, data_dir)))
