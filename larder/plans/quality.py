"""Data quality audit and repair jobs."""

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import quality, repair
from larder.sources.catalogue import bronze_products, product_dump, silver_products


def silver_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and distinct code counts at each cleaning stage between bronze and silver."""
    return quality.count_rows_by_stage(bronze_products(spark, data_dir))


def dump_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the dump against the silver schema's types and required columns before it is loaded."""
    return quality.audit_schema(product_dump(spark, data_dir))


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-bounds bronze values per nutrient, and the rows where only that nutrient is out of bounds."""
    return quality.outlier_report(bronze_products(spark, data_dir))


def nutrition_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver products whose nutrient values are within bounds but mutually inconsistent."""
    return quality.find_nutrient_violations(silver_products(spark, data_dir))


def bulk_edit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bulk updates: timestamps shared by many products, which make the load watermark less reliable."""
    return quality.find_bulk_edit_times(product_dump(spark, data_dir))


def load_null_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns whose null rate changes sharply between consecutive bronze loads."""
    return quality.detect_null_drift(bronze_products(spark, data_dir))


def barcode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dump's valid and invalid barcodes, grouping invalid ones by failure reason."""
    return quality.audit_barcodes(product_dump(spark, data_dir))


def editor_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected dump rows by editor and reason to identify accounts that submit invalid data."""
    return quality.count_rejections_by_editor(product_dump(spark, data_dir))


def repair_shifted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign fields shifted into the next column and return the full dump with repaired rows flagged."""
    return repair.repair_shifted_rows(product_dump(spark, data_dir))
