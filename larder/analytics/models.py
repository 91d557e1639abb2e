"""Models that impute missing product attributes.

Each model assigns rows to a split in ``split_name``: unlabelled if the label is null, test if the code
ends in 0 or 5, otherwise train. Splitting by code keeps a product's duplicate rows from leaking between
train and test. Only train rows are used for fitting, so the test rows measure prediction quality.

Classifiers are fitted on at most roughly ``max_train_rows`` train rows, sampled by hash and
deduplicated. Every row is scored.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.tags import ingredient_set
from larder.schema import (
    CODE,
    ENERGY,
    FOOD_GROUP,
    GRADE,
    KCAL_PER_GRAM,
    MODIFIED,
    NAME,
    NUTRIENT_BOUNDS,
    NUTRIENTS,
    TAGS,
)
from larder.sources.scratch import materialize_with_metrics

SPLIT_COLUMN = "split_name"

MAX_TRAIN_ROWS = 1_000_000
# Number of features that words and ingredients are hashed into.
N_TERMS = 1 << 16

# Naive Bayes stores one weight per class and feature. This limit corresponds to 256 MB.
_MAX_WEIGHTS = 1 << 25
# Every training task returns statistics as large as the model, so give each enough rows to amortize that cost.
_TRAIN_ROWS_PER_TASK = 10_000


def with_split(df: DataFrame, label_col: str) -> DataFrame:
    """Add ``split_name`` (train, test or unlabelled) for the target column ``label_col``."""
    is_held_out = F.right(CODE, F.lit(1)).isin("0", "5")
    return df.withColumn(
        SPLIT_COLUMN,
        F.when(F.isnull(label_col), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train"),
    )


def filter_train_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col(SPLIT_COLUMN) == "train")


def predict_grade(silver: DataFrame, max_train_rows: int = MAX_TRAIN_ROWS) -> DataFrame:
    """Predict a grade for products with all seven nutrients. Grades are threshold-based, which suits a decision tree."""
    df = silver.dropna(subset=NUTRIENTS).withColumn(
        "inputs", array_to_vector(F.array(*NUTRIENTS))
    )
    tree = DecisionTreeClassifier(
        featuresCol="inputs", maxDepth=7, maxBins=64, minInstancesPerNode=5, seed=0
    )
    return _classify(
        df, GRADE, "predicted_grade", lambda n_classes: tree, max_train_rows
    )


def predict_food_group(
    silver: DataFrame, max_train_rows: int = MAX_TRAIN_ROWS, n_terms: int = N_TERMS
) -> DataFrame:
    """Predict each product's food group with naive Bayes over its name tokens and ingredients."""
    # Uppercasing first also case-folds spellings such as "süß" and "SÜSS" to the same token.
    words = F.array_distinct(
        F.regexp_extract_all(F.lower(F.upper(NAME)), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    # Tags never contain commas, so a comma prefix distinguishes a word from an ingredient with the same spelling.
    prefixed_words = F.transform(words, lambda word: F.concat(F.lit(","), word))
    terms = F.sort_array(
        F.concat(prefixed_words, F.coalesce(ingredient_set(F.col(TAGS)), F.array()))
    )
    make_estimator = partial(naive_bayes, n_terms=n_terms)
    return _classify(
        silver.withColumn("inputs", terms),
        FOOD_GROUP,
        "predicted_group",
        make_estimator,
        max_train_rows,
    )


def naive_bayes(n_classes: int, n_terms: int = N_TERMS) -> Pipeline:
    """Build a naive Bayes pipeline for term arrays. Raises ``ValueError`` if the model is too large to send to tasks."""
    if n_classes * n_terms > _MAX_WEIGHTS:
        raise ValueError(
            f"{n_classes} classes with {n_terms} features are too many; merge classes or lower n_terms"
        )
    hashing_tf = HashingTF(inputCol="inputs", outputCol="features", numFeatures=n_terms)
    return Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=0.02)])


def impute_energy(silver: DataFrame) -> DataFrame:
    """Predict energy from fat, carbohydrates and proteins, and use the prediction to fill missing values."""
    df = with_split(silver.dropna(subset=list(KCAL_PER_GRAM)), ENERGY)
    features = [*map(F.col, KCAL_PER_GRAM), F.lit(1.0)]
    coefs = fit_lad_regression(
        filter_train_rows(df),
        features,
        F.col(ENERGY),
        start=[*KCAL_PER_GRAM.values(), 0],
    )
    low, high = map(F.lit, NUTRIENT_BOUNDS[ENERGY])
    estimate = (
        F.least(F.greatest(_linear_combination(features, coefs), low), high)
        if coefs
        else F.lit(None).cast("double")
    )
    predictions = df.select(
        CODE, MODIFIED, SPLIT_COLUMN, ENERGY, estimate.alias("predicted_kcal")
    )
    return predictions.withColumn("filled_kcal", F.coalesce(ENERGY, "predicted_kcal"))


def fit_lad_regression(
    df: DataFrame,
    features: Sequence[Column],
    target: Column,
    start: Sequence[float],
    n_iterations: int = 3,
) -> list[float] | None:
    """Return least absolute deviations coefficients for ``target`` on ``features``, or None if ``df`` is empty.

    Contributors enter kilojoules instead of kilocalories often enough to bias ordinary least squares,
    so each iteration weights a row by the inverse of its absolute residual (iteratively reweighted least
    squares). Spark aggregates the normal equations, and the small system is solved on the driver.
    """
    residual = F.col("_error")
    weighted_features = [
        feature / F.greatest(F.abs(residual), F.lit(1.0)) for feature in features
    ]
    sums = [
        F.sum(left * right)
        for left in weighted_features
        for right in [*features, residual]
    ]
    coefs = np.array(start, dtype=float)
    for _ in range(n_iterations):
        equations = (
            df.withColumn("_error", target - _linear_combination(features, coefs))
            .agg(*sums)
            .first()
        )
        if equations[0] is None:
            return None
        system = np.reshape(equations, (len(features), -1))
        coefs += np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=None)[0]
    return coefs.tolist()


def _linear_combination(features: Sequence[Column], coefs: Sequence[float]) -> Column:
    return sum(feature * float(coef) for feature, coef in zip(features, coefs))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialize a hash-based sample of at most roughly ``max_rows`` distinct rows, in deterministic order."""
    hashed = df.withColumn("_draw", F.xxhash64(*df.columns))
    sampled = hashed.where(
        F.pmod("_draw", F.lit(max(df.count(), 1))) < max_rows
    ).dropDuplicates(["_draw"])
    materialized, metrics = materialize_with_metrics(sampled)
    n_partitions = max(math.ceil(metrics["n_rows"] / _TRAIN_ROWS_PER_TASK), 1)
    return (
        materialized.repartition(n_partitions, "_draw")
        .sortWithinPartitions("_draw")
        .drop("_draw")
    )


def _classify(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    make_estimator: Callable[[int], Estimator],
    max_train_rows: int,
) -> DataFrame:
    """Predict the string column ``label_col`` from ``inputs``; ``make_estimator`` takes the number of classes."""
    df = with_split(df, label_col)
    output_cols = [CODE, MODIFIED, SPLIT_COLUMN, label_col]
    train = bounded_sample(
        filter_train_rows(df).select(CODE, MODIFIED, label_col, "inputs"),
        max_train_rows,
    )
    indexer = StringIndexer(inputCol=label_col, outputCol="label").fit(train)
    classes = indexer.labels
    if len(classes) < 2:
        return df.select(
            *output_cols,
            F.lit(classes[0] if classes else None).cast("string").alias(prediction_col),
        )
    scored = make_estimator(len(classes)).fit(indexer.transform(train)).transform(df)
    decoded = IndexToString(
        inputCol="prediction", outputCol=prediction_col, labels=classes
    ).transform(scored)
    return decoded.select(*output_cols, prediction_col)
