"""Jobs that each apply one cleaning step to bronze, to inspect its effect in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.analytics.quality import compute_quantile_bounds
from larder.operators import clean
from larder.operators.columns import select_existing_columns
from larder.operators.dedupe import latest_per_key
from larder.operators.skew import find_hot_keys
from larder.schema import (
    CODE,
    GRADE,
    GRADES,
    IDENTITY_COLUMNS,
    MODIFIED,
    NUTRIENT_BOUNDS,
    NUTRIENTS,
    PRODUCT_COLUMNS,
    TAGS,
)
from larder.sources.catalogue import bronze_products


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings, "unknown", "n/a" and "na" with null in every string column."""
    return clean.normalize_missing(bronze_products(spark, data_dir))


def cast_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the modification time and nutrients to numeric types; unparseable values become null."""
    return clean.cast_numbers(
        _read_bronze_nutrients(spark, data_dir), [MODIFIED], NUTRIENTS
    )


def clean_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the product columns and drop rows missing a code or a name."""
    return clean.drop_incomplete(_products(spark, data_dir), IDENTITY_COLUMNS)


def clean_all_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the product columns and drop rows that are all null apart from code and name."""
    return clean.drop_empty_rows(_products(spark, data_dir), ignore=IDENTITY_COLUMNS)


def clean_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the rows whose nutrients are all null or within the fixed plausible bounds."""
    return clean.drop_outliers(
        clean.cast_numbers(_read_bronze_nutrients(spark, data_dir), doubles=NUTRIENTS),
        NUTRIENT_BOUNDS,
    )


def filter_outliers_by_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the rows where each nutrient is null or between 0 and its column's exact 99th percentile."""
    nutrients_df = clean.cast_numbers(
        _read_bronze_nutrients(spark, data_dir), doubles=NUTRIENTS
    )
    return clean.drop_outliers(nutrients_df, compute_quantile_bounds(nutrients_df))


def clean_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw grade and its cleaned grade (a to e, or null)."""
    grades = bronze_products(spark, data_dir).select(
        CODE, MODIFIED, F.col(GRADE).alias("raw_grade"), GRADE
    )
    return clean.restrict_values(grades, GRADE, GRADES)


def clean_parse_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's ingredient list; return the tag count and the tags without their language prefixes."""
    parsed = clean.split_tags(_products(spark, data_dir), TAGS)
    return parsed.select(
        CODE,
        MODIFIED,
        F.array_size(TAGS).alias("n_tags"),
        F.array_join(TAGS, ",").alias(TAGS),
    )


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest rows per code, including ties, whether or not they would pass cleaning."""

    def parse_values(raw_df: DataFrame) -> DataFrame:
        return clean.cast_numbers(clean.normalize_missing(raw_df), longs=[MODIFIED])

    products = select_existing_columns(
        bronze_products(spark, data_dir), PRODUCT_COLUMNS
    )
    return latest_per_key(
        products, CODE, MODIFIED, find_hot_keys(products, [CODE]), parse_values
    )


def _read_bronze_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_existing_columns(
        bronze_products(spark, data_dir), [CODE, MODIFIED, *NUTRIENTS]
    )


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_existing_columns(normalize_missing(spark, data_dir), PRODUCT_COLUMNS)
