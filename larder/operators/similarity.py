"""Exact Jaccard similarity self-join using prefix filtering.

Each set's tokens are sorted by global frequency, rarest first. Two sets that share at least s tokens
must then share k of them within their first ``size - s + k`` (Wang, Li and Feng, "Can we beat the
prefix filtering?", 2012). Sets are therefore joined on k-combinations of their prefix tokens, and
only the resulting candidate pairs are compared in full. There are no false negatives.
"""

import math
import sys
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.columns import with_columns_no_inline
from larder.operators.skew import Lookup, find_hot_keys, salted_join
from larder.sources.scratch import materialize

# Wider signatures produce fewer false positives, but the number of combinations grows quickly with set
# size. These are the maximum sizes of a pair's smaller set for three-token and two-token signatures.
_MAX_SIZE_FOR_TRIPLES = 48
_MAX_SIZE_FOR_PAIRS = 400

# A signature's join cost is the product of its row counts on both sides, so the hot-key threshold is low.
_HOT_SIGNATURE_ROWS = 2_000


class _SignatureWidth(NamedTuple):
    """The number of tokens per signature for pairs whose smaller set has a size in this range."""

    from_size: int
    to_size: int
    members: int


def find_similar_sets(baskets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs of baskets (see ``larder.operators.itemsets``) with Jaccard similarity of at least ``threshold``.

    Returns one row per pair, with the structs ``one`` and ``other`` (``items``, ``weight``) and their ``similarity``.
    """
    sets = Lookup.of(
        baskets.select(F.monotonically_increasing_id().alias("id"), "items", "weight")
    )
    pairs = _find_candidate_pairs(
        materialize(_sort_tokens_by_frequency(sets.rows)), threshold
    )
    baskets_by_id = sets.select("id", F.struct("items", "weight"))
    for side in ("one", "other"):
        pairs = baskets_by_id.renamed(f"{side}_id", side).join_to(pairs, [f"{side}_id"])
    intersection_size = F.col("n_shared").cast("long")
    union_size = F.size("one.items") + F.size("other.items") - intersection_size
    return (
        with_columns_no_inline(
            pairs, {"n_shared": F.size(F.array_intersect("one.items", "other.items"))}
        )
        .where(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
        .select("one", "other", (intersection_size / union_size).alias("similarity"))
    )


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each set's ``size`` and its hashed items as ``tokens``, sorted by ascending global frequency."""
    tokens = sets.select("id", F.explode("items").alias("item")).select(
        "id", F.xxhash64("item").alias("token")
    )
    token_counts = Lookup.of(tokens.groupBy("token").agg(F.count("*").alias("n_sets")))
    sorted_tokens = F.sort_array(F.collect_list(F.struct("n_sets", "token")))
    with_counts = token_counts.join_to(tokens, ["token"])
    return with_counts.groupBy("id").agg(
        F.count("*").alias("size"), sorted_tokens["token"].alias("tokens")
    )


def _find_candidate_pairs(sorted_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ID pairs that share a signature and pass the size filter. ``one_id`` is the smaller set."""
    # Minimum overlap with a similar set that is at least as large, or at most as large, respectively.
    min_overlap_larger = _ceil_size_fraction(2 * threshold / (1 + threshold))
    min_overlap_smaller = _ceil_size_fraction(threshold)
    widths = _get_signature_widths(threshold)
    smaller = _generate_signatures(
        sorted_sets, widths, min_overlap_larger, F.col("size")
    ).toDF("signature", "one_id", "one_size")
    larger = _generate_signatures(
        sorted_sets, widths, min_overlap_smaller, min_overlap_smaller
    ).toDF("signature", "other_id", "other_size")
    is_hot = find_hot_keys(larger, ["signature"], hot_rows=_HOT_SIGNATURE_ROWS)
    one_size = F.col("one_size")
    other_size = F.col("other_size")
    return (
        salted_join(larger, smaller, ["signature"], "inner", is_hot)
        .where(
            (one_size < other_size)
            | ((one_size == other_size) & (F.col("one_id") < F.col("other_id")))
        )
        .where(one_size * threshold.denominator >= other_size * threshold.numerator)
        .select("one_id", "other_id")
        .distinct()
    )


def _ceil_size_fraction(fraction: Fraction) -> Column:
    """Return a set's ``size`` multiplied by ``fraction``, rounded up."""
    return F.ceil(F.col("size") * fraction.numerator / fraction.denominator)


def _get_signature_widths(threshold: Fraction) -> list[_SignatureWidth]:
    """Return the signature width per size range. Sets that can match on fewer than three shared tokens use width 1."""
    small_set_limit = math.floor(1 + 1 / threshold)
    bounds = [
        0,
        small_set_limit,
        max(small_set_limit, _MAX_SIZE_FOR_TRIPLES),
        max(small_set_limit, _MAX_SIZE_FOR_PAIRS),
        sys.maxsize,
    ]
    return [
        _SignatureWidth(low + 1, high, n)
        for (low, high), n in zip(pairwise(bounds), (1, 3, 2, 1))
        if low < high
    ]


def _generate_signatures(
    sorted_sets: DataFrame,
    widths: list[_SignatureWidth],
    min_overlap: Column,
    min_size: Column,
) -> DataFrame:
    """Return ``signature``, ``id`` and ``size`` for each combination of prefix tokens.

    Each set gets signatures of every width that applies when the smaller set of a pair has a size
    between ``min_size`` and the set's own size.
    """
    size = F.col("size")
    width = F.col("width")
    zero = F.lit(0).cast("long")
    applicable_widths = [
        F.when((size >= w.from_size) & (min_size <= w.to_size), w.members).otherwise(0)
        for w in widths
    ]
    signatures = sorted_sets.withColumn(
        "width", F.explode(F.array_except(F.array(*applicable_widths), F.lit([0])))
    ).withColumns(
        {
            "signature": zero,
            "rest": F.slice("tokens", 1, (size - min_overlap + width).cast("int")),
        }
    )
    for step in range(max(w.members for w in widths)):
        next_tokens = F.when(width > step, F.col("rest")).otherwise(F.array(zero))
        signatures = signatures.select(
            "*", F.posexplode(next_tokens).alias("place", "token")
        ).select(
            "id",
            size,
            width,
            F.xxhash64("signature", "token").alias("signature"),
            F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
        )
    return signatures.select("signature", "id", size)
