"""Evaluate model outputs against held-out ground truth."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.analytics import models
from larder.analytics.nutrients import cluster_by_nutrients
from larder.analytics.repair import SHIFTABLE_COLUMNS, repair_shifted_rows
from larder.analytics.synonyms import learn_synonyms
from larder.schema import NUTRIENTS
from larder.sources.catalogue import bronze_products, product_dump, silver_products
from tests.conftest import get_test_data_dir
from tests.support import product, raw, make_raw_df, make_silver_df, collect_tuples

IS_TEST_CODE = "right(code, 1) IN ('0', '5')"


@pytest.fixture
def silver(spark, sample_dir):
    return silver_products(spark, sample_dir)


@pytest.mark.parametrize(
    ("learn", "margin"), [(models.predict_grade, 0.2), (models.predict_food_group, 0.5)]
)
def test_classifiers_beat_majority_class_baseline_on_test_set(silver, learn, margin):
    predictions = [row[2:] for row in collect_tuples(learn(silver))]
    ((majority_class, _),) = Counter(
        label for split, label, _ in predictions if split == "train"
    ).most_common(1)
    test_rows = [
        (label, predicted) for split, label, predicted in predictions if split == "test"
    ]
    accuracy_gain = sum(
        (label == predicted) - (label == majority_class)
        for label, predicted in test_rows
    ) / len(test_rows)
    assert accuracy_gain >= margin


def test_model_trains_on_bounded_deduplicated_sample_and_scores_all_rows(spark, silver):
    df = spark.range(9_000).selectExpr("if(id % 3 = 0, -1, id) AS n")
    assert 400 <= models.bounded_sample(df, 1_000).count() <= 1_000
    assert models.bounded_sample(df, 9_000).count() == 6_001
    predictions_df = models.predict_food_group(silver, max_train_rows=300)
    assert predictions_df.dropna(subset="predicted_group").count() == silver.count()


def test_naive_bayes_keeps_feature_count_fixed_and_rejects_too_many_classes(spark):
    assert {
        models.naive_bayes(n).getStages()[0].getNumFeatures() for n in (20, 300)
    } == {models.N_TERMS}
    with pytest.raises(ValueError, match="lower n_terms"):
        models.naive_bayes(5_000)


def test_energy_model_error_is_comparable_to_atwater_formula(silver):
    predictions_df = models.impute_energy(silver).where("split_name = 'test'")
    formula = "9 * fat_100g + 4 * carbohydrates_100g + 4 * proteins_100g"
    (model_mae,) = predictions_df.selectExpr(
        "avg(abs(energy_kcal_100g - predicted_kcal))"
    ).first()
    (formula_mae,) = (
        silver.where(IS_TEST_CODE)
        .selectExpr(f"avg(abs(energy_kcal_100g - ({formula})))")
        .first()
    )
    assert model_mae <= 1.1 * formula_mae


def test_lad_regression_recovers_energy_coefficients_despite_outliers(spark):
    features_df = spark.range(2_000).selectExpr("id", "id % 37 AS a", "id % 23 AS b")
    df = features_df.selectExpr(
        "*", "(6 * a + 2 * b + 10) * if(id % 25 = 0, 4.184D, 1) AS energy"
    )
    coefficients = models.fit_lad_regression(
        df, [df.a, df.b, F.lit(1)], df.energy, start=[9, 4, 0]
    )
    assert coefficients == pytest.approx([6, 2, 10], abs=0.2)


@pytest.mark.parametrize(
    ("learn", "label", "wrong", "prediction"),
    [
        (models.predict_grade, "nutriscore_grade", "'a'", "predicted_grade"),
        (models.predict_food_group, "food_groups_en", "'Nothing'", "predicted_group"),
        (models.impute_energy, "energy_kcal_100g", "900", "predicted_kcal"),
    ],
    ids=["grade", "food_group", "energy"],
)
def test_held_out_labels_do_not_leak_into_predictions(
    silver, learn, label, wrong, prediction
):
    mislabelled_df = silver.withColumn(
        label, F.expr(f"if({IS_TEST_CODE}, {wrong}, {label})")
    )
    assert collect_tuples(learn(mislabelled_df), "code", prediction) == collect_tuples(
        learn(silver), "code", prediction
    )


@pytest.mark.parametrize(
    "learn", [models.predict_grade, models.predict_food_group, models.impute_energy]
)
def test_predictions_are_null_without_training_rows(spark, learn):
    test_product = product(
        "10",
        nutriscore_grade="a",
        food_groups_en="Snacks",
        **dict.fromkeys(NUTRIENTS, 1.0),
    )
    (row,) = learn(make_silver_df(spark, test_product)).collect()
    assert [
        value for name, value in row.asDict().items() if name.startswith("predicted")
    ] == [None]


def test_clusters_are_compact_and_converged(silver):
    clustered_rows = np.array(
        collect_tuples(cluster_by_nutrients(silver), *NUTRIENTS, "cluster_no")
    )
    points = clustered_rows[:, :-1] / [9, 1, 1, 1, 1, 1, 1]
    labels = np.unique(clustered_rows[:, -1], return_inverse=True)[1]
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    nearest_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_labels == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("n_different", [1, 3])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, n_different):
    products = [
        product(str(n), **dict.fromkeys(NUTRIENTS, float(n % n_different)))
        for n in range(6)
    ]
    assert (
        len(
            set(
                collect_tuples(
                    cluster_by_nutrients(make_silver_df(spark, *products)), "cluster_no"
                )
            )
        )
        == n_different
    )


@pytest.mark.parametrize(
    ("is_translated", "food_group"),
    [
        ("pmod(hash(code), 5) = 0", "food_groups_en"),
        (
            "pmod(hash(code), 3) = 0 AND ingest_at_t > min(ingest_at_t) OVER (PARTITION BY code)",
            "food_groups_en",
        ),
        (
            "pmod(hash(code), 4) = 0",
            "if(pmod(hash(code), 2) = 0, 'unknown', food_groups_en)",
        ),
    ],
    ids=["whole products", "only later revisions", "only without a food group"],
)
def test_synonyms_recover_synthetic_translations(spark, is_translated, food_group):
    # Simulate a second language by adding a suffix to the English tags in a subset of rows.
    translated_expr = "regexp_replace(ingredients_tags, 'en:([^,]*[^, ])', 'xx:$1-ish')"
    overrides = {
        "ingredients_tags": f"if({is_translated}, {translated_expr}, ingredients_tags)",
        "food_groups_en": food_group,
    }
    bronze_df = bronze_products(spark, get_test_data_dir("sf0.1"))
    synonyms_df = learn_synonyms(
        bronze_df.withColumns(
            {name: F.expr(value) for name, value in overrides.items()}
        )
    )
    pairs = collect_tuples(
        synonyms_df.where("tag_language = 'xx'"), "ingredient", "main_ingredient"
    )
    assert len(pairs) >= 30
    assert sum(foreign == f"{english}-ish" for foreign, english in pairs) >= 0.95 * len(
        pairs
    )


def test_synonyms_match_tags_that_are_rare_in_every_context(spark):
    def make_products(language, suffix, n):
        tags = [
            f"{language}:{name}{suffix}"
            for name in ["saffron", *["rice"] * 249] * (n // 250)
        ]
        return [
            raw(f"{language}{code}", 1, ingredients_tags=tag)
            for code, tag in enumerate(tags)
        ]

    # "xx" is a synthetic language. Pad later tag positions with salt so the first position is a distinctive context.
    rows = [*make_products("en", "", 3_000), *make_products("xx", "-ish", 2_000)]
    padded_tags = F.expr(
        "concat(ingredients_tags, repeat(concat(',', left(ingredients_tags, 3), 'salt'), 6))"
    )
    synonyms_df = learn_synonyms(
        make_raw_df(spark, *rows).withColumn("ingredients_tags", padded_tags)
    )
    assert collect_tuples(synonyms_df, "ingredient", "main_ingredient") == [
        ("rice-ish", "rice"),
        ("saffron-ish", "saffron"),
    ]


def make_single_tag_products(spark, counts):
    """Build a raw DataFrame of single-tag products from a mapping of ``(tag, food group)`` to row count."""
    occurrences = enumerate(Counter(counts).elements())
    return make_raw_df(
        spark,
        *(
            raw(str(n), 1, ingredients_tags=tag, food_groups_en=group)
            for n, (tag, group) in occurrences
        ),
    )


def test_synonyms_are_learned_for_language_with_one_food_group(spark):
    # "xx" is a synthetic language whose tags have 20 times the relative frequency of their English equivalents.
    english_counts = {
        ("en:milk", "Cheese"): 80,
        ("en:rennet", "Cheese"): 20,
        ("en:water", "Drinks"): 1_900,
    }
    foreign_counts = {("xx:milk-ish", "Cheese"): 160, ("xx:rennet-ish", "Cheese"): 40}
    padded_tags = F.expr(
        "concat(ingredients_tags, ',', left(ingredients_tags, 3), 'salt')"
    )
    synonyms_df = learn_synonyms(
        make_single_tag_products(spark, english_counts | foreign_counts).withColumn(
            "ingredients_tags", padded_tags
        )
    )
    assert collect_tuples(synonyms_df, "ingredient", "main_ingredient") == [
        ("milk-ish", "milk"),
        ("rennet-ish", "rennet"),
    ]


def test_competing_candidate_lowers_confidence_even_if_more_frequent_in_other_groups(
    spark, as_if_large
):
    # "xx" is a synthetic language that covers only Cheese, where whey and water have identical distributions.
    english_counts = {
        ("en:whey", "Cheese"): 100,
        ("en:water", "Cheese"): 100,
        ("en:water", "Drinks"): 1_800,
    }
    foreign_counts = {("xx:whey-ish", "Cheese"): 100, ("xx:water", "Cheese"): 100}
    padded_tags = F.expr(
        "concat(ingredients_tags, ',', left(ingredients_tags, 3), 'salt')"
    )
    products_df = make_single_tag_products(
        spark, english_counts | foreign_counts
    ).withColumn("ingredients_tags", padded_tags)
    (match,) = learn_synonyms(products_df, min_confidence=0).collect()
    assert match.confidence == pytest.approx(0.5, abs=0.1)


@pytest.mark.parametrize("doubled", ["brands", "countries_en"])
def test_repair_reverses_injected_column_shift_and_preserves_valid_rows(
    spark, sample_dir, doubled
):
    # Corrupt about 2% of the valid rows by duplicating one field, which shifts the remaining fields right.
    is_valid = "length(nutriscore_grade) = 1 AND length(countries_en) > 7 AND ingredients_tags LIKE 'en:%'"
    valid_df = product_dump(spark, sample_dir).where(is_valid)
    restorable_columns = SHIFTABLE_COLUMNS[:-1]
    flagged_df = valid_df.withColumns(
        {
            "slid": F.expr("pmod(hash(*), 50) = 0"),
            "truth": F.struct(*restorable_columns),
        }
    )
    tail = SHIFTABLE_COLUMNS[SHIFTABLE_COLUMNS.index(doubled) :]
    corrupted_df = flagged_df.withColumns(
        {
            name: F.expr(f"if(slid, {left}, {name})")
            for left, name in zip(tail, tail[1:])
        }
    )
    rows = repair_shifted_rows(corrupted_df).collect()
    outcomes = Counter(
        (row.slid, tuple(row[name] for name in restorable_columns) == tuple(row.truth))
        for row in rows
    )
    assert outcomes[False, False] == 0
    assert (
        outcomes[True, True]
        >= 0.9 * (outcomes[True, True] + outcomes[True, False])
        > 10
    )


def test_repair_ignores_invalid_values_shared_across_columns_and_shifts_fewest_fields(
    spark,
):
    # Synthetic data: valid rows, rows with non-numeric nutrient values, and one row with shifted columns.
    valid_rows = [
        raw(str(n), 1, countries_en="North", nutriscore_grade="a") for n in range(50)
    ]
    invalid_rows = [
        raw("junk", 1, **{name: "traces"})
        for name in ["fat_100g"] * 10 + ["saturated_fat_100g"]
    ]
    shifted_row = raw(
        "slid",
        1,
        None,
        brands="Rare",
        categories_en="Rare",
        nutriscore_grade="North",
        ingredients_tags="a",
    )
    repaired_df = repair_shifted_rows(
        make_raw_df(spark, *valid_rows, *invalid_rows, shifted_row)
    ).where("repaired_from IS NOT NULL")
    columns = (
        "code",
        "product_name",
        "brands",
        "categories_en",
        "countries_en",
        "nutriscore_grade",
    )
    assert collect_tuples(repaired_df, *columns) == [
        ("slid", None, "Rare", None, "North", "a")
    ]
