"""Jobs that link categories, brands and codes across products."""

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import entities
from larder.sources.catalogue import silver_products


def category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full category hierarchy from the products' partial category paths."""
    return entities.build_category_ancestors(silver_products(spark, data_dir))


def brand_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group brands that are linked, directly or transitively, by co-occurring on products."""
    return entities.find_brand_families(silver_products(spark, data_dir))


def duplicate_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products listed under multiple codes, which deduplication by exact code misses."""
    return entities.find_duplicate_groups(silver_products(spark, data_dir))
