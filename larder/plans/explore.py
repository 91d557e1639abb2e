"""Jobs that explore and profile the wide dump."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.analytics import explore
from larder.layers.bronze import modified_seconds
from larder.operators import profile, sketches
from larder.operators.columns import require_columns
from larder.operators.dedupe import any_per_key
from larder.schema import (
    NUTRIENT_COLUMN_MARKER,
    BRANDS,
    CATEGORICAL_COLUMNS,
    CATEGORIES,
    CODE,
    GRADE,
    PRODUCT_COLUMNS,
)
from larder.sources.catalogue import product_dump

# The exploration sample: 1% of the rows, drawn with a fixed seed.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def explore_clean_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply basic cleaning to the dump for profiling, keeping duplicates and raw timestamps, grades and tags."""
    return explore.clean_dump(product_dump(spark, data_dir))


def explore_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a dump in one row: its shape, row count after cleaning, duplicate codes and time range."""
    return explore.report(product_dump(spark, data_dir))


def sample_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 1% sample of the dump's rows, with the raw product columns."""
    return require_columns(_read_dump_sample(spark, data_dir), PRODUCT_COLUMNS)


def explore_sample_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's null rate from the 1% sample, to help choose which columns to keep."""
    rates = profile.null_rates(_read_dump_sample(spark, data_dir))
    return rates.select("col_name", F.col("n_rows").alias("n_sampled"), "null_rate")


def profile_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact missing-value count and the null rate of every dump column."""
    is_nutrient = (
        F.col("col_name").contains(NUTRIENT_COLUMN_MARKER).alias("is_nutrient")
    )
    return profile.null_rates(product_dump(spark, data_dir)).select(
        "col_name", is_nutrient, "n_missing", "null_rate"
    )


def profile_row_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by their number of null fields, showing what the empty-row filter removes."""
    return explore.row_nulls(product_dump(spark, data_dir))


def profile_nutrient_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of each nutrient before outliers are removed, to choose plausible bounds."""
    return explore.compute_nutrient_quantiles(product_dump(spark, data_dir))


def profile_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of each categorical column in the cleaned dump."""
    return profile.distinct_counts(
        explore_clean_dump(spark, data_dir), CATEGORICAL_COLUMNS
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every raw dump column, shuffling only sketches."""
    return sketches.approx_distinct_counts(product_dump(spark, data_dir))


def profile_grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw grade value, to reveal invalid grades."""
    return (
        explore_clean_dump(spark, data_dir)
        .groupBy(GRADE)
        .agg(F.count("*").alias("n_rows"))
    )


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent categories and brands of the cleaned dump."""
    return profile.top_values(
        explore_clean_dump(spark, data_dir), [CATEGORIES, BRANDS], 10
    )


def profile_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest modification times in the cleaned dump."""
    return profile.time_range(explore_clean_dump(spark, data_dir), modified_seconds())


def profile_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned rows per modification year, to check whether the dump suits incremental loading."""
    return profile.year_histogram(
        explore_clean_dump(spark, data_dir), modified_seconds(), "modified_year"
    )


def audit_duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most duplicated codes with their earliest and latest modification times."""
    return profile.top_duplicate_keys(
        explore_clean_dump(spark, data_dir), CODE, modified_seconds(), 10
    )


def peek_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ten raw ingredient lists alongside their parsed form."""
    return explore.preview_ingredients(product_dump(spark, data_dir))


def dedupe_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one arbitrary cleaned row per code, for analyses where the revision does not matter."""
    return any_per_key(explore_clean_dump(spark, data_dir), [CODE])


def _read_dump_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sample_rows(
        product_dump(spark, data_dir), SAMPLE_FRACTION, SAMPLE_SEED
    )
