"""Nutrition by country, brand, food group, category and label. Silver's list columns are exploded here."""

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import exact_ratio, total
from larder.functions.text import distinct_items
from larder.layers.gold import average_name, grade_by_country
from larder.operators.columns import unpivot_columns
from larder.operators.dedupe import top_per_key
from larder.operators.quantiles import exact_quantiles, value_counts
from larder.operators.skew import Lookup
from larder.schema import (
    BRANDS,
    CATEGORIES,
    COUNTRIES,
    ENERGY,
    FOOD_GROUP,
    GRADE,
    GRADES,
    LABELS,
    NUTRIENTS,
    SALT,
    SUGARS,
)
from larder.sources.scratch import materialize

QUARTILES = {"p25": Fraction(1, 4), "p50": Fraction(1, 2), "p75": Fraction(3, 4)}

# Grain names for the cube over food group and grade, indexed by Spark's grouping id.
GRAINS = ("group_grade", "group", "grade", "total")


def compute_grade_distribution(silver: DataFrame) -> DataFrame:
    """Count products by grade for each country, with the share of graded products rated a or b."""
    n_products = F.col("n_products")
    grade_counts = {
        f"n_{grade}": total(F.when(F.col(GRADE) == grade, n_products))
        for grade in GRADES
    }
    n_graded = sum(map(F.col, grade_counts))
    # Pre-aggregate by country list so there are fewer rows to explode.
    return (
        grade_by_country(silver)
        .withColumn("country", _explode_distinct_items(F.col(COUNTRIES)))
        .groupBy("country")
        .agg(
            F.sum(n_products).alias("n_products"),
            *(count.alias(name) for name, count in grade_counts.items()),
        )
        .withColumn("n_ungraded", n_products - n_graded)
        .withColumn("share_ab", F.try_divide(F.col("n_a") + F.col("n_b"), n_graded))
    )


def rank_brands_by_grade(
    silver: DataFrame, n: int = 10, min_products: int = 3
) -> DataFrame:
    """Return the top ``n`` brands per country by mean grade, scored from 1 point (a, best) to 5 points (e)."""
    points = F.col("points")
    n_products = F.col("n_products")
    scores = (
        silver.where(F.col(GRADE).isin(*GRADES))
        .select(
            COUNTRIES,
            BRANDS,
            F.array_position(F.lit(list(GRADES)), F.col(GRADE)).alias("points"),
        )
        .withColumn("brand", _explode_distinct_items(F.lower(BRANDS)))
        .withColumn("country", _explode_distinct_items(F.col(COUNTRIES)))
        .groupBy("country", "brand")
        .agg(F.count("*").alias("n_products"), F.sum(points).alias("points"))
        .where(n_products >= min_products)
    )
    order_by = [exact_ratio(points, n_products), n_products.desc(), "brand"]
    return top_per_key(scores, ["country"], order_by, n).select(
        "country",
        "brand",
        n_products,
        (points / n_products).alias("avg_points"),
        "rank_no",
    )


def build_nutrition_cube(silver: DataFrame) -> DataFrame:
    """Cube product counts, brand counts and nutrient means by food group and grade, labelling each level in ``grain``.

    Rows are pre-aggregated by group, grade and brand, so the cube expands only the aggregated rows.
    """
    nutrients = (ENERGY, SUGARS, SALT)
    per_brand = silver.groupBy(FOOD_GROUP, GRADE, BRANDS).agg(*_partial_sums(nutrients))
    cube = per_brand.cube(FOOD_GROUP, GRADE).agg(
        F.get(F.lit(list(GRAINS)), F.grouping_id().cast("int")).alias("grain"),
        F.sum("n_rows").alias("n_products"),
        F.count_distinct(BRANDS).alias("n_brands"),
        *(
            F.try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(
                average_name(name)
            )
            for name in nutrients
        ),
    )
    return cube.select(
        "grain",
        FOOD_GROUP,
        GRADE,
        "n_products",
        "n_brands",
        *map(average_name, nutrients),
    )


def compute_category_benchmarks(
    silver: DataFrame, iqr_multiplier: int = 3
) -> DataFrame:
    """Compute exact quartiles per category and nutrient, and count outliers over ``iqr_multiplier`` IQRs beyond them."""
    keys = ["category", "nutrient"]
    exploded = silver.select(
        _explode_distinct_items(F.col(CATEGORIES)).alias("category"), *NUTRIENTS
    )
    counts = value_counts(
        unpivot_columns(exploded, NUTRIENTS, "nutrient", "amount", keep=["category"]),
        keys,
        "amount",
    )
    quartiles = Lookup.of(exact_quantiles(counts, keys, "amount", QUARTILES))
    q1, q3 = F.col("p25"), F.col("p75")
    margin = iqr_multiplier * (q3 - q1)
    is_inlier = F.round("amount", 6).between(
        F.round(q1 - margin, 6), F.round(q3 + margin, 6)
    )
    # Rounding is slow, so short-circuit for values between the quartiles, which are never outliers.
    is_outlier = ~F.col("amount").between(q1, q3) & ~is_inlier
    joined = quartiles.join_to(counts, keys)
    return joined.groupBy(*quartiles.rows.columns).agg(
        total(F.when(is_outlier, F.col("n_rows"))).alias("n_unusual")
    )


def compare_nutrients_by_label(silver: DataFrame) -> DataFrame:
    """Compare mean sugars and salt of products with and without each label, per food group.

    The "without" aggregates are the group totals minus the "with" aggregates, so products are never joined
    to labels they lack. Partial sums are added as decimals to keep that subtraction exact.
    """
    nutrients = (SUGARS, SALT)
    per_list = (
        silver.where(F.isnotnull(FOOD_GROUP))
        .groupBy(FOOD_GROUP, LABELS)
        .agg(*_partial_sums(nutrients))
    )
    per_list = materialize(per_list)
    sums = F.struct(
        F.sum("n_rows").alias("n_rows"),
        *(F.sum(f"n_{name}").alias(f"n_{name}") for name in nutrients),
        *(
            total(F.col(f"sum_{name}").cast("decimal(32, 17)")).alias(f"sum_{name}")
            for name in nutrients
        ),
    )
    group_totals = Lookup.of(per_list.groupBy(FOOD_GROUP).agg(sums.alias("whole")))
    labelled = per_list.withColumn("label_name", _explode_distinct_items(F.col(LABELS)))
    label_totals = labelled.groupBy(FOOD_GROUP, "label_name").agg(sums.alias("part"))

    def with_label(field: str) -> Column:
        return F.col("part")[field]

    def without_label(field: str) -> Column:
        return F.col("whole")[field] - with_label(field)

    cohorts = {"with": with_label, "without": without_label}
    counts = [
        cohort("n_rows").alias(f"n_{suffix}") for suffix, cohort in cohorts.items()
    ]
    means = [
        F.try_divide(cohort(f"sum_{name}").cast("double"), cohort(f"n_{name}")).alias(
            f"{average_name(name)}_{suffix}"
        )
        for name in nutrients
        for suffix, cohort in cohorts.items()
    ]
    return group_totals.join_to(label_totals, [FOOD_GROUP]).select(
        FOOD_GROUP, "label_name", *counts, *means
    )


def _explode_distinct_items(text: Column) -> Column:
    return F.explode(distinct_items(text))


def _partial_sums(nutrients: Iterable[str]) -> list[Column]:
    """Return partial aggregates for rolling up means to a coarser grain: ``n_rows``, ``sum_<name>`` and ``n_<name>``."""
    aggregates = [F.count("*").alias("n_rows")]
    for name in nutrients:
        aggregates += [
            F.sum(name).alias(f"sum_{name}"),
            F.count(name).alias(f"n_{name}"),
        ]
    return aggregates
