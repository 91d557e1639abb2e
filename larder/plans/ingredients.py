"""Jobs that analyse ingredient lists."""

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import ingredients, synonyms
from larder.sources.catalogue import bronze_products, product_dump, silver_products


def product_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the dump's raw ingredient lists into one row per tag, with its position and language."""
    return ingredients.explode_raw_tags(product_dump(spark, data_dir))


def approx_frequent_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingredients that account for at least 0.5% of all tags in bronze, without counting the long tail."""
    return ingredients.find_frequent_ingredients(bronze_products(spark, data_dir))


def ingredient_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingredient pairs that co-occur in at least five recipes, with their lift."""
    return ingredients.find_ingredient_pairs(silver_products(spark, data_dir))


def frequent_ingredient_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two to five ingredients, with a minimum support of both ten recipes and 0.5%."""
    return ingredients.find_frequent_itemsets(silver_products(spark, data_dir))


def ingredient_grade_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten ingredients per grade, ranked by lift rather than raw frequency."""
    return ingredients.compute_grade_lift(silver_products(spark, data_dir))


def similar_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all near-duplicate ingredient lists, such as a recipe sold under several brands."""
    return ingredients.find_similar_recipes(silver_products(spark, data_dir))


def ingredient_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an English synonym for each non-English tag, based on usage context and frequency."""
    return synonyms.learn_synonyms(bronze_products(spark, data_dir))
