"""Check sampled, approximate, nondeterministic and timestamped job outputs against exact reference results."""

import math
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest

from larder.plans import (
    bronze,
    bronze_sql,
    cleaning_sql,
    explore,
    explore_sql,
    files_sql,
    history,
    history_sql,
    ingredients,
    ingredients_sql,
    lakehouse,
    lakehouse_sql,
    models,
    quality,
    streams,
    streams_sql,
)
from larder.schema import NUTRIENTS
from tests.support import assert_same_table, run_sql, collect_tuples


def test_initial_load_keeps_all_rows_with_one_ingest_timestamp(spark, data_dir):
    start_time = datetime.now(UTC)
    bronze_df = bronze.bronze_initial_load(spark, data_dir)
    assert_same_table(
        bronze_df.drop("ingest_at_t"), run_sql(data_dir, bronze_sql.FIRST_LOAD_ROWS_SQL)
    )
    timestamps = set(collect_tuples(bronze_df, "ingest_at_t"))
    assert len(timestamps) <= 1 and all(
        start_time <= ts <= datetime.now(UTC) for (ts,) in timestamps
    )


def test_incremental_load_timestamps_only_new_rows(spark, data_dir):
    start_time = datetime.now(UTC)
    bronze_df = bronze.bronze_incremental_load(spark, data_dir)
    assert_same_table(
        bronze_df.drop("ingest_at_t"),
        run_sql(data_dir, bronze_sql.GROWN_BRONZE_ROWS_SQL),
    )
    assert_same_table(
        bronze_df.where("NOT is_new").drop("is_new"),
        run_sql(data_dir, "FROM bronze_products"),
    )
    timestamps = set(collect_tuples(bronze_df.where("is_new"), "ingest_at_t"))
    assert len(timestamps) <= 1 and all(ts >= start_time for (ts,) in timestamps)


def test_table_history_has_version_counts_and_monotonic_commit_times(spark, data_dir):
    versions_df = lakehouse.table_history(spark, data_dir)
    assert_same_table(
        versions_df.drop("committed_at"),
        run_sql(data_dir, lakehouse_sql.MONTHLY_VERSIONS_SQL),
    )
    commit_times = [
        ts
        for _, _, ts in collect_tuples(
            versions_df, "version_no", "layer", "committed_at"
        )
    ]
    assert commit_times == sorted(commit_times)


def test_sample_is_reproducible_one_percent_subset(spark, data_dir):
    all_rows = collect_tuples(run_sql(data_dir, bronze_sql.FIRST_LOAD_ROWS_SQL))
    sample = collect_tuples(explore.sample_dump(spark, data_dir))
    assert Counter(sample) <= Counter(all_rows)
    assert (
        abs(len(sample) - len(all_rows) / 100) <= 5 * math.sqrt(len(all_rows) / 100) + 1
    )
    assert sample == collect_tuples(explore.sample_dump(spark, data_dir))


def test_sampled_null_rates_approximate_exact_rates(spark, data_dir):
    exact_rates = dict(
        collect_tuples(
            run_sql(data_dir, explore_sql.PROFILE_NULL_RATES_SQL),
            "col_name",
            "null_rate",
        )
    )
    estimates = collect_tuples(explore.explore_sample_null_rates(spark, data_dir))
    assert [name for name, _, _ in estimates] == list(exact_rates)
    assert {n for _, n, _ in estimates} == {
        explore.sample_dump(spark, data_dir).count()
    }
    for name, n, rate in estimates:
        assert (
            abs(rate - exact_rates[name]) <= 2.5 / math.sqrt(n) if n else rate is None
        )


def test_approximate_quantile_rank_error_is_within_one_percent(spark, data_dir):
    named_products = run_sql(data_dir, explore_sql.NAMED_DUMP_ROWS_SQL)
    quantiles = collect_tuples(explore.profile_nutrient_quantiles(spark, data_dir))
    assert [row[:2] for row in quantiles] == [
        (name, p) for name in sorted(NUTRIENTS) for p in (25, 50, 75, 95, 99)
    ]
    for name, percent, n, value in quantiles:
        values = sorted(
            v
            for v in named_products[name].to_pylist()
            if v is not None and not math.isnan(v)
        )
        assert n == len(values)
        assert value in (
            values[
                max(0, (percent - 1) * n // 100 - 1) : math.ceil(
                    (percent + 1) * n / 100
                )
            ]
            or [None]
        )


def test_approximate_distinct_counts_are_within_five_percent(spark, data_dir):
    dump = run_sql(data_dir, "FROM product_dump")
    estimates = collect_tuples(explore.approx_distinct_counts(spark, data_dir))
    assert [row[0] for row in estimates] == sorted(dump.column_names)
    for name, n_values, estimate in estimates:
        values = dump[name].drop_null().to_pylist()
        assert n_values == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05)


def test_growth_estimates_are_within_three_percent(spark, data_dir):
    exact = collect_tuples(run_sql(data_dir, history_sql.EXACT_CATALOGUE_GROWTH_SQL))
    for estimate, expected in zip(
        collect_tuples(history.approx_catalogue_growth(spark, data_dir)),
        exact,
        strict=True,
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(tuple(map(int, expected[2:])), rel=0.03)


def test_frequent_ingredients_include_all_heavy_hitters_and_exclude_rare_tags(
    spark, data_dir
):
    exact_counts = dict(
        collect_tuples(run_sql(data_dir, ingredients_sql.EXACT_TAG_COUNTS_SQL))
    )
    n_tags = sum(exact_counts.values())
    estimates = collect_tuples(ingredients.approx_frequent_ingredients(spark, data_dir))
    assert {name for name, _, _ in estimates} >= {
        name for name, n in exact_counts.items() if n * 200 >= n_tags
    }
    for name, estimate, total in estimates:
        assert (
            total == n_tags
            and exact_counts[name] * 250 >= n_tags
            and abs(estimate - exact_counts[name]) * 1000 <= n_tags
        )


def test_ingredient_preview_returns_source_rows_with_parsed_tags(spark, data_dir):
    parsed_expr = (
        f"array_to_string({cleaning_sql.parse_tags('ingredients_tags')}, ',') AS parsed"
    )
    cleaned_query = explore_sql.EXPLORE_CLEAN_DUMP_SQL
    sql = f"SELECT code, ingredients_tags, {parsed_expr} FROM ({cleaned_query}) WHERE parsed IS NOT NULL"
    tagged_rows = collect_tuples(run_sql(data_dir, sql))
    preview_rows = collect_tuples(explore.peek_ingredients(spark, data_dir))
    assert len(preview_rows) == min(10, len(tagged_rows)) and Counter(
        preview_rows
    ) <= Counter(tagged_rows)


def test_dedupe_any_keeps_one_intact_row_per_code(spark, data_dir):
    cleaned_rows = collect_tuples(run_sql(data_dir, explore_sql.EXPLORE_CLEAN_DUMP_SQL))
    deduplicated_rows = collect_tuples(explore.dedupe_any(spark, data_dir))
    assert set(deduplicated_rows) <= set(cleaned_rows)
    assert [row[0] for row in deduplicated_rows] == sorted(
        {row[0] for row in cleaned_rows}
    )


def test_stream_ingests_each_file_into_bronze_exactly_once(spark, data_dir):
    bronze_df = streams.stream_files_to_bronze(spark, data_dir)
    assert_same_table(
        bronze_df.drop("ingest_at_t"), run_sql(data_dir, files_sql.DUMP_TO_CACHE_SQL)
    )
    file_timestamps = set(collect_tuples(bronze_df, "file_id", "ingest_at_t"))
    assert (
        len(file_timestamps) == len(dict(file_timestamps))
        and None not in dict(file_timestamps).values()
    )


def test_stream_deduplicates_revisions(spark, data_dir):
    input_rows = collect_tuples(run_sql(data_dir, streams_sql.DATED_REVISION_ROWS_SQL))
    deduplicated_rows = collect_tuples(streams.stream_dedupe_revisions(spark, data_dir))
    assert set(deduplicated_rows) <= set(input_rows)
    assert [row[:2] for row in deduplicated_rows] == sorted(
        {row[:2] for row in input_rows}
    )


def test_repair_preserves_row_count_and_changes_only_flagged_rows(spark, data_dir):
    dump = run_sql(data_dir, "FROM product_dump")
    repaired_rows = collect_tuples(quality.repair_shifted_rows(spark, data_dir))
    assert len(repaired_rows) == dump.num_rows
    assert Counter(row[:-1] for row in repaired_rows if row[-1] is None) <= Counter(
        collect_tuples(dump)
    )


def test_synonyms_are_one_to_one_within_a_language(spark, data_dir):
    synonyms = collect_tuples(ingredients.ingredient_synonyms(spark, data_dir))
    assert (
        len({(row[0], row[1]) for row in synonyms})
        == len({(row[0], row[2]) for row in synonyms})
        == len(synonyms)
    )
    assert all(
        lang != "en" and evidence > 0 and 0 < confidence <= 1
        for lang, _, _, _, evidence, confidence in synonyms
    )


def test_alternatives_are_approximate_nearest_neighbours_with_better_grades(
    spark, data_dir
):
    deduplicated_pdf = run_sql(
        data_dir, f"FROM {cleaning_sql.deduplicate_by_keys(cleaning_sql.FLAT_SILVER)}"
    ).to_pandas()
    products_pdf = deduplicated_pdf.dropna(
        subset=["food_groups_en", "nutriscore_grade", *NUTRIENTS]
    )
    codes, groups, grades = (
        products_pdf[name].to_numpy()
        for name in ("code", "food_groups_en", "nutriscore_grade")
    )
    points = products_pdf[list(NUTRIENTS)].to_numpy() / [9, 1, 1, 1, 1, 1, 1]
    suggestions = collect_tuples(models.healthier_alternatives(spark, data_dir))
    candidates = {}
    for code, group, grade, point in zip(codes, groups, grades, points):
        if (is_better := (groups == group) & (grades < grade)).any():
            distances = np.linalg.norm(points[is_better] - point, axis=1)
            candidates[code, grade] = dict(
                zip(zip(codes[is_better], grades[is_better]), distances)
            )
    assert [row[:2] for row in suggestions] == sorted(candidates)
    for code, grade, alternative_code, alternative_grade, distance in suggestions:
        assert distance == pytest.approx(
            candidates[code, grade][alternative_code, alternative_grade]
        )
        assert distance <= 1.1 * min(candidates[code, grade].values()) + 1e-9


@pytest.mark.parametrize(
    ("job", "label", "inputs"),
    [
        (models.predict_grade, "nutriscore_grade", NUTRIENTS),
        (models.predict_food_group, "food_groups_en", ["code"]),
    ],
    ids=["grade", "food_group"],
)
def test_classifiers_score_every_row_with_a_class_seen_in_training(
    spark, data_dir, job, label, inputs
):
    split_expr = f"CASE WHEN {label} IS NULL THEN 'unlabelled' WHEN code[-1] IN ('0', '5') THEN 'test' ELSE 'train' END"
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in inputs)
    sql = f"SELECT code, last_modified_t, {split_expr}, {label} FROM silver_products WHERE {not_null_filter}"
    predictions = collect_tuples(job(spark, data_dir))
    assert [row[:4] for row in predictions] == collect_tuples(run_sql(data_dir, sql))
    assert {row[4] for row in predictions} <= {
        row[3] for row in predictions if row[2] == "train"
    }


def test_energy_is_imputed_only_where_null(spark, data_dir):
    sql = "FROM silver_products WHERE fat_100g + carbohydrates_100g + proteins_100g IS NOT NULL"
    imputed = models.impute_energy(spark, data_dir).toArrow()
    source_columns = ("code", "last_modified_t", "energy_kcal_100g")
    assert collect_tuples(imputed, *source_columns) == collect_tuples(
        run_sql(data_dir, sql), *source_columns
    )
    for original, predicted, result in collect_tuples(
        imputed, "energy_kcal_100g", "predicted_kcal", "filled_kcal"
    ):
        assert 0 <= predicted <= 900 and result == (
            predicted if original is None else original
        )


def test_clustering_covers_complete_products_and_groups_identical_nutrients(
    spark, data_dir
):
    not_null_filter = "COLUMNS('_100g') IS NOT NULL"
    sql = f"SELECT code, last_modified_t, {cleaning_sql.NUTRIENT_COLUMNS_SQL} FROM silver_products WHERE {not_null_filter}"
    clustered_rows = collect_tuples(models.nutrient_clusters(spark, data_dir))
    assert [row[:-1] for row in clustered_rows] == collect_tuples(
        run_sql(data_dir, sql)
    )
    assert {row[-1] for row in clustered_rows} <= set(range(8))
    assert len({row[2:] for row in clustered_rows}) == len(
        {row[2:-1] for row in clustered_rows}
    )
