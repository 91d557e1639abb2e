"""Frequent itemset mining over weighted baskets.

A basket table has one row per distinct basket: ``items``, a sorted array of distinct strings,
and ``weight``, the number of times it occurs. Collapsing duplicates into a weight means that a
frequently repeated basket costs no more to process than any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.columns import with_columns_no_inline, union_all
from larder.operators.skew import Lookup, get_shuffle_partitions
from larder.sources.scratch import materialize, temporary_scratch

# Pair generation is distributed across tasks for baskets larger than this.
_LARGE_BASKET_SIZE = 512


def build_weighted_baskets(
    df: DataFrame, items: Column, min_size: int = 1
) -> DataFrame:
    """Build a basket table from ``df``. ``items`` must evaluate to a sorted array without duplicates."""
    baskets = with_columns_no_inline(df, {"items": items}).where(
        F.size("items") >= min_size
    )
    return baskets.groupBy("items").agg(F.count("*").alias("weight"))


def frequent_items(baskets: DataFrame, min_count: int) -> Lookup:
    """Return each ``item`` found in at least ``min_count`` baskets, with its support count ``n_baskets``."""
    return Lookup.of(
        _filter_by_support(
            baskets.select(F.explode("items").alias("item"), "weight"), min_count
        )
    )


def frequent_pairs(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the pairs ``a`` < ``b`` found in at least ``min_count`` baskets, with ``n_both``, ``n_a`` and ``n_b``.

    Pairs are generated within each row and partially aggregated before the shuffle, avoiding a
    self-join. Large baskets are pruned of infrequent items, then repartitioned by each pair's first item.
    ``baskets`` is read several times and should be materialized.
    """
    item_counts = frequent_items(baskets, min_count)
    is_large = F.size("items") > _LARGE_BASKET_SIZE
    singletons = _build_singleton_itemsets(baskets.where(~is_large))
    if not baskets.where(is_large).isEmpty():
        large_basket_singletons = _build_singleton_itemsets(
            _filter_basket_items(baskets.where(is_large), item_counts)
        )
        singletons = singletons.unionByName(
            large_basket_singletons.repartition("itemset")
        )
    pair_counts = (
        singletons.select(
            F.col("itemset")[0].alias("a"), F.explode("rest").alias("b"), "weight"
        )
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("n_both"))
        .where(F.col("n_both") >= min_count)
    )
    with_a_counts = item_counts.renamed("a", "n_a").join_to(pair_counts, ["a"])
    return item_counts.renamed("b", "n_b").join_to(with_a_counts, ["b"])


def frequent_itemsets(baskets: DataFrame, min_count: int, max_size: int) -> DataFrame:
    """Return each sorted ``itemset`` of 2 to ``max_size`` items whose support ``n_baskets`` is at least ``min_count``.

    Itemsets grow by one item per iteration. MLlib's FP-growth has no size limit, so a single frequent
    basket of 30 items would make it enumerate 2^30 itemsets. Each intermediate row holds a prefix
    itemset and the suffix (``rest``) of a basket containing it, encoded as integer IDs. After counting,
    the suffix is pruned to the items that form a frequent extension, and duplicate rows are merged and
    materialized to avoid recomputation. ``baskets`` is read twice and should be materialized.
    """
    with temporary_scratch(baskets.sparkSession) as materialize_result:
        indexed_items = frequent_items(baskets, min_count).rows.select(
            "item", F.monotonically_increasing_id().alias("id")
        )
        item_ids = Lookup.of(indexed_items)
        prefixes, results = (
            _build_singleton_itemsets(
                _sum_duplicate_weights(
                    _filter_basket_items(baskets, item_ids, "id"), "items"
                )
            ),
            [],
        )
        for size in range(2, max_size + 1):
            candidates = prefixes.select(
                "itemset", F.explode("rest").alias("item"), "weight"
            )
            frequent = materialize(_filter_by_support(candidates, min_count))
            results.append(
                frequent.select(
                    F.array_append("itemset", F.col("item")).alias("ids"), "n_baskets"
                )
            )
            if size == max_size:
                break
            extensions = frequent.groupBy("itemset").agg(
                F.collect_list("item").alias("extensions")
            )
            extensions = Lookup.of(extensions.where(F.size("extensions") > 1))
            if not extensions.measured["n_rows"]:
                break
            extendable = extensions.join_to(
                prefixes.where(F.size("rest") > 1), ["itemset"]
            )
            pruned = with_columns_no_inline(
                extendable,
                {"rest": F.sort_array(F.array_intersect("extensions", "rest"))},
            )
            prefixes = _extend_itemsets(
                _sum_duplicate_weights(
                    pruned.where(F.size("rest") > 1), "itemset", "rest"
                )
            )

        members = item_ids.join_to(
            union_all(results).withColumn("id", F.explode("ids")), ["id"]
        )
        decoded = members.groupBy("ids", "n_baskets").agg(
            F.sort_array(F.collect_list("item")).alias("itemset")
        )
        return materialize_result(decoded.select("itemset", "n_baskets"))


def _filter_by_support(candidates: DataFrame, min_count: int) -> DataFrame:
    counts = candidates.groupBy(*candidates.drop("weight").columns).agg(
        F.sum("weight").alias("n_baskets")
    )
    return counts.where(F.col("n_baskets") >= min_count)


def _sum_duplicate_weights(df: DataFrame, *keys: str) -> DataFrame:
    """Sum ``weight`` by ``keys`` and materialize in many partitions, since small inputs fan out heavily downstream."""
    aggregated = df.groupBy(*keys).agg(F.sum("weight").alias("weight"))
    return materialize(
        aggregated.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    )


def _build_singleton_itemsets(baskets: DataFrame) -> DataFrame:
    """Explode each basket into single-item ``itemset`` rows, with the subsequent items in ``rest``."""
    empty_itemset = F.array().cast(baskets.schema["items"].dataType)
    return _extend_itemsets(
        baskets.select(
            empty_itemset.alias("itemset"), F.col("items").alias("rest"), "weight"
        )
    )


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Emit one row per item in ``rest``, appending it to ``itemset`` and keeping the subsequent items in ``rest``."""
    return prefixes.select("*", F.posexplode("rest").alias("place", "item")).select(
        F.concat("itemset", F.array("item")).alias("itemset"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
        "weight",
    )


def _filter_basket_items(
    baskets: DataFrame, allowed_items: Lookup, value_col: str = "item"
) -> DataFrame:
    """Filter each basket to ``allowed_items``, replacing each item with its ``value_col`` from that lookup."""
    keyed_baskets = baskets.withColumn(
        "basket", F.unhex(F.sha2(F.to_json("items"), 256))
    )
    basket_items = keyed_baskets.select(
        "basket", "weight", F.explode("items").alias("item")
    )
    return (
        allowed_items.join_to(basket_items, ["item"])
        .groupBy("basket", "weight")
        .agg(F.sort_array(F.collect_list(value_col)).alias("items"))
        .drop("basket")
    )
