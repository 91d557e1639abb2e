"""Regression tests for physical plan properties that keep jobs fast on large tables."""

import re

import pytest

from larder.layers import gold
from larder.layers.cleaning import newest_revisions
from larder.operators.merge import merge_rows
from larder.operators.skew import HOT_KEY_ROWS_SETTING
from larder.plans import cleaning, explore, quality, silver
from larder.plans.history import grade_transitions
from larder.sources.catalogue import bronze_products, silver_products
from tests.support import (
    get_physical_plan,
    product,
    settings,
    make_silver_df,
    collect_tuples,
)

# The JVM does not JIT-compile methods larger than this many bytes; it interprets them instead.
JIT_LIMIT = 8_000


@pytest.mark.parametrize(
    "job",
    [
        silver.silver_one_per_code,
        explore.explore_report,
        explore.profile_null_rates,
        quality.silver_stage_counts,
        quality.dump_schema_check,
        quality.repair_shifted_rows,
    ],
)
def test_codegen_method_size_is_below_jit_limit(spark, sample_dir, capsys, job):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        job(spark, sample_dir).explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    ]
    assert 0 < max(method_sizes) < JIT_LIMIT


def test_cleaning_uses_one_scan_one_shuffle_and_one_cast_per_numeric_column(
    spark, sample_dir
):
    plan = get_physical_plan(silver.silver_one_per_code(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("try_cast")) == (
        1,
        1,
        8,
    )
    assert "Python" not in plan


def test_gold_aggregation_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(gold.grade_by_country(silver_products(spark, sample_dir)))
    assert "ReadSchema: struct<countries_en:string,nutriscore_grade:string>" in plan


def test_small_merge_scans_target_once_without_shuffling_it(spark, sample_dir):
    target_df = silver_products(spark, sample_dir)
    source_df = make_silver_df(spark, product(target_df.first().code), product("new"))
    merged_df = merge_rows(target_df, source_df, "code", is_small=True, is_unique=True)
    target_plan = get_physical_plan(merged_df).split("BroadcastExchange")[0]
    assert "FileScan" in target_plan and "Exchange" not in target_plan
    assert (
        len(
            re.findall(r"ReadSchema: struct<code:string,", get_physical_plan(merged_df))
        )
        == 1
    )
    assert collect_tuples(merged_df) == collect_tuples(
        merge_rows(target_df, source_df, "code")
    )


@pytest.mark.parametrize(
    "job",
    [
        lambda spark, path: newest_revisions(bronze_products(spark, path)),
        cleaning.dedupe_latest,
        grade_transitions,
    ],
    ids=["newest_revisions", "dedupe_latest", "grade_transitions"],
)
def test_hot_key_filter_is_pushed_down(spark, sample_dir, job):
    with settings(
        spark, {HOT_KEY_ROWS_SETTING: 400, "spark.sql.maxMetadataStringLength": 1_000}
    ):
        assert re.search(
            r"PushedFilters: \[[^\]]*2000000000008",
            get_physical_plan(job(spark, sample_dir)),
        )
