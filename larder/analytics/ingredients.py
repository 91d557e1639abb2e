"""Ingredient analytics. A recipe is the set of a product's non-empty ingredient tags."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.numbers import exact_ratio, total
from larder.functions.tags import (
    ingredient_set,
    parse_tags,
    sorted_ingredient_set,
    tag_language,
    tag_name,
)
from larder.functions.text import is_missing
from larder.operators.columns import with_columns_no_inline
from larder.operators.dedupe import top_per_key
from larder.operators.itemsets import (
    frequent_itemsets,
    frequent_pairs,
    build_weighted_baskets,
)
from larder.operators.similarity import find_similar_sets
from larder.operators.sketches import heavy_hitters
from larder.schema import CODE, GRADE, MODIFIED, TAGS
from larder.sources.scratch import materialize, materialize_with_metrics


def explode_raw_tags(raw: DataFrame) -> DataFrame:
    """Explode each raw tag list into one row per tag, with its position, language and name."""
    return (
        raw.where(~is_missing(F.col(CODE)) & ~is_missing(F.col(TAGS)))
        .select(CODE, MODIFIED, F.posexplode(F.split(TAGS, ",")).alias("place", "tag"))
        .select(
            CODE,
            MODIFIED,
            (F.col("place") + 1).alias("tag_no"),
            tag_language(F.col("tag")).alias("tag_language"),
            tag_name(F.col("tag")).alias("ingredient"),
        )
    )


def find_frequent_ingredients(raw: DataFrame, min_share: float = 1 / 200) -> DataFrame:
    """Find ingredients that make up at least ``min_share`` of all raw tags, with approximate counts, in one scan.

    The threshold is lowered by 10% to cover the sketch's error, so there are no false negatives.
    """
    ingredients = (
        raw.where(~is_missing(F.col(TAGS)))
        .select(F.explode(parse_tags(F.col(TAGS))).alias("ingredient"))
        .where(F.col("ingredient") != "")
    )
    frequent = heavy_hitters(
        ingredients, "ingredient", 0.9 * min_share, tracked=math.ceil(30 / min_share)
    )
    return frequent.withColumnRenamed("n_total", "n_tags_total")


def find_ingredient_pairs(silver: DataFrame, min_recipes: int = 5) -> DataFrame:
    """Find ingredient pairs that co-occur in at least ``min_recipes`` recipes, with their lift (observed / expected)."""
    recipes, n_recipes = _materialize_recipes(silver)
    lift = (
        F.col("n_both")
        * float(n_recipes)
        / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    return frequent_pairs(recipes, min_recipes).select(
        F.col("a").alias("ingredient_a"),
        F.col("b").alias("ingredient_b"),
        "n_both",
        "n_a",
        "n_b",
        lift.alias("lift"),
    )


def find_frequent_itemsets(
    silver: DataFrame,
    min_recipes: int = 10,
    min_support: Fraction = Fraction(1, 200),
    max_size: int = 5,
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` ingredients that meet both ``min_recipes`` and ``min_support``."""
    recipes, n_recipes = _materialize_recipes(silver)
    return frequent_itemsets(
        recipes, max(min_recipes, math.ceil(n_recipes * min_support)), max_size
    ).select(
        F.array_join("itemset", ",").alias("ingredient_set"),
        F.size("itemset").alias("n_ingredients"),
        F.col("n_baskets").alias("n_products"),
        F.try_divide("n_baskets", F.lit(n_recipes)).alias("support"),
    )


def compute_grade_lift(
    silver: DataFrame, n: int = 10, min_products: int = 10
) -> DataFrame:
    """Return the top ``n`` ingredients per grade by lift: share within the grade over share among all graded products."""
    n_in_grade = F.col("n_in_grade")
    n_overall = F.col("n_overall")
    is_ingredient = F.col("ingredient") != ""
    graded = silver.where(F.isnotnull(GRADE)).select(GRADE, TAGS)
    # The empty tag is never an ingredient, so append it to every recipe as a sentinel to count products in the same pass.
    counts = materialize(
        with_columns_no_inline(graded, {TAGS: ingredient_set(F.col(TAGS))})
        .where(F.size(TAGS) > 0)
        .select(GRADE, F.explode(F.array_append(TAGS, "")).alias("ingredient"))
        .groupBy(GRADE, "ingredient")
        .agg(F.count("*").alias("n_in_grade"))
        .withColumn(
            "n_overall", F.sum(n_in_grade).over(Window.partitionBy("ingredient"))
        )
    )
    sizes = counts.where(~is_ingredient).select(
        GRADE, n_in_grade.alias("grade_size"), n_overall.alias("overall_size")
    )
    # Within a grade, lift is proportional to this ratio, so the sizes are only needed for the top n rows.
    order_by = [
        exact_ratio(n_in_grade, n_overall).desc(),
        n_in_grade.desc(),
        "ingredient",
    ]
    top = top_per_key(
        counts.where(is_ingredient & (n_overall >= min_products)), [GRADE], order_by, n
    )
    lift = (n_in_grade / F.col("grade_size")) / (n_overall / F.col("overall_size"))
    return top.join(sizes, GRADE).select(
        GRADE, "ingredient", n_in_grade, n_overall, lift.alias("lift"), "rank_no"
    )


def find_similar_recipes(
    silver: DataFrame, threshold: Fraction = Fraction(4, 5), min_size: int = 8
) -> DataFrame:
    """Find all pairs of distinct recipes with a Jaccard similarity of at least ``threshold``.

    Recipes with fewer than ``min_size`` ingredients are excluded because they match by chance.
    """

    def recipe_struct(side: str) -> Column:
        return F.struct(
            F.array_join(f"{side}.items", ",").alias("text"),
            F.col(f"{side}.weight").alias("n"),
        )

    return (
        find_similar_sets(
            build_weighted_baskets(
                silver, sorted_ingredient_set(F.col(TAGS)), min_size
            ),
            threshold,
        )
        .select(
            F.sort_array(F.array(recipe_struct("one"), recipe_struct("other"))).alias(
                "pair"
            ),
            "similarity",
        )
        .selectExpr(
            "pair[0].text AS recipe_a",
            "pair[1].text AS recipe_b",
            "similarity",
            "pair[0].n AS n_products_a",
            "pair[1].n AS n_products_b",
        )
    )


def _materialize_recipes(silver: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and return the distinct non-empty recipes with weights, plus the number of products with a recipe."""
    recipes, metrics = materialize_with_metrics(
        build_weighted_baskets(silver, sorted_ingredient_set(F.col(TAGS))),
        n_products=total("weight"),
    )
    return recipes, metrics["n_products"]
