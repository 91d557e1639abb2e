"""Analytics on the seven nutrients: per-serving amounts, product clustering and nearest-neighbour search."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.quantities import parse_quantity
from larder.layers.cleaning import best_revision, is_valid, cast_raw_columns
from larder.operators.columns import filter_no_pushdown
from larder.operators.neighbours import nearest_neighbours
from larder.schema import (
    CODE,
    ENERGY,
    FAT,
    FOOD_GROUP,
    GRADE,
    GRADES,
    KCAL_PER_GRAM,
    MODIFIED,
    NUTRIENTS,
    PACK_SIZE,
    SERVING_SIZE,
)
from larder.sources.scratch import materialize, materialize_with_metrics

# Resolution of the grid used to bin products before clustering, in steps per RMS distance from the mean.
_GRID_STEPS = 8


def compute_serving_nutrition(dump: DataFrame) -> DataFrame:
    """Compute nutrients per serving and servings per pack for each valid revision with a parseable serving size."""
    serving = F.col("serving_amount")
    typed = cast_raw_columns(dump.where(F.isnotnull(SERVING_SIZE)))
    parsed = typed.withColumn("serving_amount", parse_quantity(F.col(SERVING_SIZE)))
    return filter_no_pushdown(parsed, is_valid() & (serving > 0)).select(
        CODE,
        MODIFIED,
        serving,
        (parse_quantity(F.col(PACK_SIZE)) / serving).alias("servings_per_pack"),
        *(
            (F.col(name) * serving / 100).alias(name.replace("_100g", "_serving"))
            for name in NUTRIENTS
        ),
    )


def nutrient_features() -> list[Column]:
    """Return the nutrient feature columns. Energy is scaled to equivalent grams of fat so all features range up to 100."""
    return [
        F.col(name) / KCAL_PER_GRAM[FAT] if name == ENERGY else F.col(name)
        for name in NUTRIENTS
    ]


def cluster_by_nutrients(silver: DataFrame, n_clusters: int = 8) -> DataFrame:
    """Assign a k-means ``cluster_no`` to each product that has all seven nutrients.

    Products are first binned into the cells of a fine grid. K-means then runs on the cell centroids,
    weighted by their counts, so the cost per iteration is bounded as the table grows.
    """
    products = silver.dropna(subset=NUTRIENTS).select(CODE, MODIFIED, *NUTRIENTS)
    features = nutrient_features()
    (variance,) = products.agg(sum(map(F.var_pop, features))).first()
    cell_size = math.sqrt(variance or 0) / _GRID_STEPS or 1
    cells = products.groupBy(
        *(F.floor(feature / cell_size) for feature in features)
    ).agg(F.array(*map(F.avg, features)).alias("mean"), F.count("*").alias("weight"))
    cells, metrics = materialize_with_metrics(cells.select("mean", "weight"))
    if metrics["n_rows"] < 2:
        return products.withColumn("cluster_no", F.lit(0))
    k = min(n_clusters, metrics["n_rows"])
    k_means = KMeans(
        k=k,
        weightCol="weight",
        maxIter=50,
        tol=cell_size / 50,
        seed=0,
        predictionCol="cluster_no",
    )
    model = k_means.fit(cells.withColumn("features", array_to_vector(F.col("mean"))))
    return model.transform(
        products.withColumn("features", array_to_vector(F.array(*features)))
    ).drop("features")


def find_healthier_alternatives(
    silver: DataFrame, approx_factor: float = 1.1
) -> DataFrame:
    """For each product, find an alternative in the same food group with a better grade and similar nutrients.

    Each match is at most ``approx_factor`` times as far away as the nearest eligible product.
    """
    grade = F.col(GRADE)
    complete = (
        best_revision(silver)
        .dropna(subset=[FOOD_GROUP, *NUTRIENTS])
        .where(grade.isin(*GRADES))
    )
    products = materialize(
        complete.select(
            FOOD_GROUP, CODE, GRADE, F.array(*nutrient_features()).alias("point")
        )
    )
    queries = products.where(grade != GRADES[0]).withColumn("seeker_grade", grade)
    candidates = products.withColumn(
        "seeker_grade", F.explode(F.lit(list(GRADES)))
    ).where(grade < F.col("seeker_grade"))
    # Queries with the same food group and grade share a search space containing that group's better-graded products.
    space_key = F.concat("seeker_grade", FOOD_GROUP).alias("space")
    product = F.struct(GRADE, CODE)
    matches = nearest_neighbours(
        queries.select(space_key, product.alias("query"), "point"),
        candidates.select(space_key, product.alias("neighbour"), "point"),
        len(NUTRIENTS),
        approx_factor,
    )
    return matches.select(
        f"query.{CODE}",
        f"query.{GRADE}",
        F.col("neighbour")[CODE].alias("alternative_code"),
        F.col("neighbour")[GRADE].alias("alternative_grade"),
        F.col("distance").alias("nutrient_distance"),
    )
