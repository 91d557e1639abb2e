"""Nutrition reports by market, food group, category, label and serving."""

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import markets, nutrients
from larder.sources.catalogue import product_dump, silver_products


def market_grade_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the grade distribution per country, counting a product in every country where it is sold."""
    return markets.compute_grade_distribution(silver_products(spark, data_dir))


def market_best_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands per country by mean grade."""
    return markets.rank_brands_by_grade(silver_products(spark, data_dir))


def nutrition_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard cube of counts and mean nutrient values by food group and grade, with all subtotals."""
    return markets.build_nutrition_cube(silver_products(spark, data_dir))


def category_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and outlier counts per category and nutrient."""
    return markets.compute_category_benchmarks(silver_products(spark, data_dir))


def label_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean sugars and salt for products with and without each label, within a food group."""
    return markets.compare_nutrients_by_label(silver_products(spark, data_dir))


def serving_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dump's free-text serving and pack sizes and compute each product's nutrients per serving."""
    return nutrients.compute_serving_nutrition(product_dump(spark, data_dir))
