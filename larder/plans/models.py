"""Machine learning jobs on the silver table."""

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import models, nutrients
from larder.sources.catalogue import silver_products


def predict_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on nutrient values and predict the nutrition grade of ungraded products."""
    return models.predict_grade(silver_products(spark, data_dir))


def predict_food_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on product names and ingredients and predict the food group of unclassified products."""
    return models.predict_food_group(silver_products(spark, data_dir))


def impute_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing energy values with a model trained on fat, carbohydrates and proteins."""
    return models.impute_energy(silver_products(spark, data_dir))


def nutrient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into eight clusters by nutritional profile."""
    return nutrients.cluster_by_nutrients(silver_products(spark, data_dir))


def healthier_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a nutritionally similar, better-graded alternative from the same food group for each product."""
    return nutrients.find_healthier_alternatives(silver_products(spark, data_dir))
