"""Jobs that analyse the product revision history in bronze."""

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import growth
from larder.layers import history
from larder.plans.workspace import create_scratch_lakehouse
from larder.schema import CODE, GRADE, NAME, SUGARS
from larder.sources.catalogue import bronze_products


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 product history and return each version's validity period, name, grade and sugars."""
    table = create_scratch_lakehouse(spark).table("product_history")
    history_df = table.read(
        table.overwrite(history.product_history(bronze_products(spark, data_dir)))
    )
    return history_df.select(
        CODE,
        "version_no",
        "valid_from_t",
        "valid_to_t",
        "is_current",
        NAME,
        GRADE,
        SUGARS,
    )


def grade_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nutrition grade transitions between consecutive product revisions."""
    return history.grade_transitions(bronze_products(spark, data_dir))


def recipe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ingredients added or removed by each product revision."""
    return history.find_recipe_changes(bronze_products(spark, data_dir))


def approx_catalogue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cardinality sketch of each load's codes, then estimate per-load and cumulative product counts."""
    summary_table = create_scratch_lakehouse(spark).table("load_summaries")
    summary_table.append(growth.load_summaries(bronze_products(spark, data_dir)))
    return growth.estimate_catalogue_growth(summary_table.read())
