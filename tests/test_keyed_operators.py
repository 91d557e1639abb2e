"""Compare grouping and join operators with plain equivalents on skewed data (one key holds a third of the rows)."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from larder.operators.columns import union_all
from larder.operators.dedupe import first_per_key, latest_per_key
from larder.operators.merge import merge_rows
from larder.operators.ordered import (
    BLOCK_COLUMN,
    Lead,
    Lag,
    RunningSum,
    TotalSum,
    assign_range_blocks,
    add_global_row_number,
    apply_window_functions,
    split_by_hot_keys,
)
from larder.operators.quantiles import exact_quantiles, value_counts
from larder.operators.skew import (
    BROADCAST_BYTES_SETTING,
    Lookup,
    find_missing_keys,
    find_hot_keys,
    salted_join,
    tiled_join,
    with_group_aggregates,
)
from larder.sources.scratch import materialize
from tests.support import (
    make_df,
    sort_rows,
    get_physical_plan,
    count_rows_per_task,
    settings,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    keys = ["hot"] * 200 + [None] * 60 + [f"k{rng.randrange(90)}" for _ in range(340)]
    rng.shuffle(keys)
    rows = [(key, rng.choice([None, *range(4)]), n) for n, key in enumerate(keys)]
    return materialize(make_df(spark, "key string, time int, id int", rows))


def count_matching_partitions(df, condition):
    return len(
        set(
            collect_tuples(
                df.selectExpr("*", "spark_partition_id() AS task").where(condition),
                "task",
            )
        )
    )


def test_finds_hot_keys_including_null(skewed):
    assert set(collect_tuples(skewed.where(find_hot_keys(skewed, ["key"])), "key")) == {
        ("hot",),
        (None,),
    }
    assert find_hot_keys(skewed, ["id"]) is None
    assert find_hot_keys(skewed, ["key"], n_rows=10) is None


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti", "full"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = make_df(
        spark,
        "key string, note int",
        [("hot", 1), ("hot", 2), ("k1", 3), ("new", 4), (None, 5)],
    )
    joined_df = salted_join(
        skewed, lookup_df, ["key"], how, find_hot_keys(skewed, ["key"])
    )
    assert collect_tuples(joined_df) == collect_tuples(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = make_df(spark, "key string, note int", [("hot", 1)])
    with settings(spark, {"spark.sql.shuffle.partitions": 8}):
        assert (
            count_matching_partitions(
                salted_join(skewed, lookup_df, ["key"], "left", None), "key = 'hot'"
            )
            == 1
        )
        is_hot = find_hot_keys(skewed, ["key"])
        assert (
            count_matching_partitions(
                salted_join(skewed, lookup_df, ["key"], "left", is_hot), "key = 'hot'"
            )
            > 2
        )


def test_salted_join_on_composite_key_matches_plain_join(spark, skewed):
    lookup_df = make_df(
        spark, "key string, time int, note int", [("hot", 1, 1), ("hot", None, 2)]
    )
    keys = ["key", "time"]
    is_hot = find_hot_keys(skewed, keys)
    assert is_hot is not None
    assert collect_tuples(
        salted_join(skewed, lookup_df, keys, "left", is_hot)
    ) == collect_tuples(skewed.join(lookup_df, keys, "left"))


@pytest.mark.parametrize("having", ["n_in_group > 5", "n_in_group < 100"])
def test_group_aggregates_match_plain_join_and_keep_hot_key_distributed(
    spark, skewed, having
):
    agg_df = (
        skewed.groupBy("key")
        .agg(F.count("*").alias("n_in_group"), F.min("id").alias("first"))
        .where(having)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 8}):
        joined_df = with_group_aggregates(
            skewed,
            ["key"],
            F.min("id").alias("first"),
            having=F.expr(having),
            how="left",
        )
        assert collect_tuples(joined_df) == collect_tuples(
            skewed.join(agg_df, "key", "left")
        )
        assert count_matching_partitions(joined_df, "key = 'hot'") > 2


def test_tiled_join_distributes_hot_key_pairs_across_tasks(spark):
    left_df = make_df(
        spark,
        "via string, source int",
        [*(("hub", n) for n in range(60)), ("a", 1), ("b", 2), (None, 3)],
    )
    right_df = make_df(
        spark,
        "via string, target int",
        [*(("hub", n) for n in range(50)), ("a", 1), ("a", 1), (None, 3)],
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        },
    ):
        joined_df = tiled_join(left_df, right_df, "via")
        assert collect_tuples(joined_df) == collect_tuples(
            left_df.join(right_df, "via")
        )
        assert max(count_rows_per_task(joined_df)) < 60 * 50 / 4


@pytest.mark.parametrize("n_keys", [0, 3, 300])
def test_lookup_returns_matching_rows_via_filter_or_join(spark, skewed, n_keys):
    with settings(spark, {BROADCAST_BYTES_SETTING: 1 << 20}):
        lookup = Lookup.of(
            make_df(spark, "id int", [(n,) for n in [*range(n_keys), None]])
        )
    assert collect_tuples(lookup.matches_in(skewed), "id") == [
        (n,) for n in range(n_keys)
    ]


def test_missing_keys_are_distinct_and_null_never_matches(spark, skewed):
    reference_df = skewed.where("key IS DISTINCT FROM 'hot'")
    assert collect_tuples(find_missing_keys(skewed, reference_df, ["key"]).rows) == [
        (None,),
        ("hot",),
    ]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2_000, True), (500, False)])
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, skewed, limit, is_broadcast
):
    with settings(spark, {BROADCAST_BYTES_SETTING: limit}):
        lookup = Lookup.of(
            make_df(spark, "key string, note string", [("hot", "x" * 1_000)])
        )
    joined_df = lookup.join_to(skewed, ["key"])
    assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 200


@pytest.mark.parametrize("split_hot_keys", [False, True])
def test_latest_per_key_matches_join_on_max_time(skewed, split_hot_keys):
    max_time_df = skewed.groupBy("key").max("time").toDF("key", "time")
    latest_df = latest_per_key(
        skewed,
        "key",
        "time",
        find_hot_keys(skewed, ["key"]) if split_hot_keys else None,
    )
    assert collect_tuples(latest_df) == collect_tuples(
        skewed.join(max_time_df, ["key", "time"])
    )
    assert (count_matching_partitions(latest_df, "key = 'hot'") > 1) == split_hot_keys


def test_first_per_key_applies_partial_limit_before_shuffle(skewed):
    first_df = first_per_key(skewed, ["key"], ["id"])
    assert collect_tuples(first_df, "key", "id") == collect_tuples(
        skewed.groupBy("key").min("id")
    )
    assert "row_number(), 1, Partial" in get_physical_plan(first_df)


def test_merge_updates_all_target_duplicates_and_never_matches_null_keys(spark):
    target_df = make_df(
        spark,
        "key int, v string",
        [(1, "a"), (2, "b"), (2, "c"), (4, "d"), (None, "e")],
    )
    source_df = make_df(
        spark,
        "key int, v string",
        [(2, "B"), (3, "C"), (3, "D"), (4, None), (None, "E")],
    )
    assert collect_tuples(merge_rows(target_df, source_df, "key")) == sort_rows(
        [
            *[(1, "a", "kept"), (None, "e", "kept")],
            *[(2, "B", "updated"), (2, "B", "updated"), (4, None, "updated")],
            *[(3, "C", "inserted"), (3, "D", "inserted"), (None, "E", "inserted")],
        ]
    )


def test_merge_distributes_hot_key_inserts_across_tasks(spark, skewed):
    with settings(spark, {"spark.sql.shuffle.partitions": 8}):
        merged_df = merge_rows(
            make_df(spark, skewed.schema, [{"key": "stored", "id": -1}]), skewed, "key"
        )
        assert collect_tuples(
            merged_df.where("merge_action = 'inserted'"), *skewed.columns
        ) == collect_tuples(skewed)
        assert max(count_rows_per_task(merged_df.where("key = 'hot'"))) < 150


def test_conditional_merge_evaluates_each_target_row_and_retains_previous_values(spark):
    target_df = make_df(spark, "key int, t int", [(1, 4), (1, 5), (1, 6)])
    source_df = make_df(spark, "key int, t int", [(1, 5)])
    merged_df = merge_rows(
        target_df,
        source_df,
        "key",
        replace_if=lambda old, new: new.t > old.t,
        remember=["t"],
    )
    result_df = merged_df.selectExpr("t", "merge_action", "previous.t AS old_t")
    assert collect_tuples(result_df) == [
        (5, "kept", None),
        (5, "updated", 4),
        (6, "kept", None),
    ]


def test_windows_over_range_blocks_match_plain_windows(skewed):
    time_col = F.col("time")

    def apply_windows(df):
        windowed_df = apply_window_functions(
            df, ["key"], ["id"], before=Lag(time_col), so_far=RunningSum(time_col)
        )
        changed_df = windowed_df.where("NOT time <=> before")
        return apply_window_functions(
            changed_df, ["key"], ["id"], after=Lead(time_col), n=TotalSum(F.lit(1))
        ).drop(BLOCK_COLUMN)

    keyed_df = skewed.where("key IS NOT NULL").selectExpr(
        "key", "id", "if(id BETWEEN 150 AND 450, NULL, time) AS time"
    )
    split_dfs = split_by_hot_keys(
        keyed_df, ["key"], ["id"], find_hot_keys(keyed_df, ["key"])
    )
    assert len(set(collect_tuples(split_dfs[1], "key", BLOCK_COLUMN))) == 3
    assert collect_tuples(union_all(map(apply_windows, split_dfs))) == collect_tuples(
        apply_windows(keyed_df)
    )
    assert collect_tuples(
        apply_windows(assign_range_blocks(keyed_df, ["key"], ["id"]))
    ) == collect_tuples(apply_windows(keyed_df))


def test_global_row_numbers_are_contiguous_across_blocks(skewed):
    assert collect_tuples(
        add_global_row_number(skewed, [-F.col("id")], "place"), "id", "place"
    ) == [(n, 600 - n) for n in range(600)]


def test_exact_quantiles_match_nearest_rank_values(skewed):
    values_df = skewed.selectExpr(
        "string(key <=> 'hot') AS key", "double(time * (id % 50)) AS amount"
    )
    levels = {"p1": Fraction(1, 100), "p50": Fraction(1, 2), "p99": Fraction(99, 100)}
    quantile_rows = collect_tuples(
        exact_quantiles(
            value_counts(values_df, ["key"], "amount"), ["key"], "amount", levels
        )
    )
    assert len(quantile_rows) == 2
    for key, n, *quantiles in quantile_rows:
        amounts = [
            amount
            for group, amount in collect_tuples(values_df)
            if group == key and amount is not None
        ]
        assert (n, quantiles) == (
            len(amounts),
            [amounts[math.ceil(level * n) - 1] for level in levels.values()],
        )
