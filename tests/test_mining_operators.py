"""Test graph, itemset, similarity and neighbour operators against brute-force results."""

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from larder.operators.graph import connected_components, shortest_paths
from larder.operators.itemsets import (
    frequent_itemsets,
    frequent_pairs,
    build_weighted_baskets,
)
from larder.operators.neighbours import nearest_neighbours
from larder.operators.similarity import find_similar_sets
from larder.operators.sketches import heavy_hitters
from larder.sources.scratch import materialize
from tests.support import make_df, collect_tuples


def compute_hop_distances(start, edges):
    distances, frontier = {start: 0}, {start}
    while frontier:
        depth = max(distances.values()) + 1
        frontier = {
            target
            for source, target in edges
            if source in frontier and target not in distances
        }
        distances |= dict.fromkeys(frontier, depth)
    return distances


def make_baskets(spark, transactions):
    return materialize(
        build_weighted_baskets(
            make_df(
                spark, "s array<string>", [(sorted(items),) for items in transactions]
            ),
            F.col("s"),
        )
    )


@pytest.mark.parametrize(
    "links",
    [
        [(n, n + 1) for n in range(140)],
        [(0, 1), (1, 2), (2, 0), (2, 3), (0, 3), (3, 3), (0, 1), (7, 8)],
    ],
    ids=["deep chain", "cycle with shortcut"],
)
def test_shortest_paths(spark, links):
    expected = [
        (a, b, n)
        for a in {a for a, _ in links}
        for b, n in compute_hop_distances(a, links).items()
        if n
    ]
    assert collect_tuples(
        shortest_paths(make_df(spark, "source int, target int", links))
    ) == sorted(expected)


def test_shortest_paths_through_high_degree_node(spark, as_if_large):
    edges = (
        [(n, 0) for n in range(1, 40)]
        + [(0, -n) for n in range(1, 30)]
        + [(-1, -100), (5, -100)]
    )
    expected = [
        (a, b, n)
        for a in {a for a, _ in edges}
        for b, n in compute_hop_distances(a, edges).items()
        if n
    ]
    assert collect_tuples(
        shortest_paths(make_df(spark, "source int, target int", edges))
    ) == sorted(expected)


@pytest.mark.parametrize(
    "last_links", [0, 1_000], ids=["contraction alone", "settled in one task"]
)
def test_connected_components_of_chain_star_and_pair(spark, last_links):
    edges = (
        [(n, n + 1) for n in range(30)]
        + [(150, n) for n in range(100, 140)]
        + [(201, 200), (200, 201), (300, 300)]
    )
    undirected_edges = edges + [(b, a) for a, b in edges]
    reachable_by_node = {
        node: compute_hop_distances(node, undirected_edges)
        for node, _ in undirected_edges
    }
    expected = sorted(
        (node, min(component), len(component))
        for node, component in reachable_by_node.items()
        if len(component) > 1
    )
    assert (
        collect_tuples(
            connected_components(make_df(spark, "a int, b int", edges), last_links)
        )
        == expected
    )


def test_frequent_itemsets_respect_max_size_for_frequent_large_basket(spark):
    rng = random.Random(5)
    transactions = [rng.sample("abcdefghij", rng.randint(1, 7)) for _ in range(80)]
    transactions += ["abcdefghijklmnopqrstuvwxyz0123"] * 40
    counts = Counter(
        subset
        for items in transactions
        for size in (2, 3)
        for subset in itertools.combinations(sorted(items), size)
    )
    expected = sorted((list(subset), n) for subset, n in counts.items() if n >= 40)
    assert (
        collect_tuples(
            frequent_itemsets(
                make_baskets(spark, transactions), min_count=40, max_size=3
            )
        )
        == expected
    )


def test_pruning_between_passes_preserves_frequent_itemsets_of_all_sizes(
    spark, as_if_large
):
    rng = random.Random(6)
    transactions = [rng.sample("abcdefghijk", rng.randint(1, 8)) for _ in range(150)]
    counts = Counter(
        subset
        for items in transactions
        for size in range(2, 7)
        for subset in itertools.combinations(sorted(items), size)
    )
    expected = sorted((list(subset), n) for subset, n in counts.items() if n >= 7)
    assert (
        collect_tuples(
            frequent_itemsets(
                make_baskets(spark, transactions), min_count=7, max_size=6
            )
        )
        == expected
    )


def test_frequent_pair_counts_are_exact_for_large_baskets(spark):
    transactions = [
        [f"i{n}" for n in range(start, start + 600)] for start in (0, 550)
    ] + [["i1", "i2", "i599"], ["i2", "x"]]
    item_counts = Counter(itertools.chain(*transactions))
    pair_counts = Counter(
        pair
        for items in transactions
        for pair in itertools.combinations(sorted(items), 2)
    )
    expected = sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 2
    )
    assert (
        collect_tuples(
            frequent_pairs(make_baskets(spark, transactions), 2),
            "a",
            "b",
            "n_both",
            "n_a",
            "n_b",
        )
        == expected
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similarity_join_finds_all_pairs_across_set_sizes(spark, threshold):
    rng, sets = random.Random(9), set()
    for size in (1, 2, 3, 4, 8, 10, 15, 45, 52, 390, 410):
        base = rng.sample(range(3 * size + 4), size + size // 3 + 1)
        sets |= {
            frozenset(map(str, rng.sample(base, rng.randint(size, len(base)))))
            for _ in range(10)
        }
    similarities = {
        frozenset([a, b]): Fraction(len(a & b), len(a | b))
        for a, b in itertools.combinations(sets, 2)
    }
    actual = find_similar_sets(make_baskets(spark, sets), threshold).collect()
    pairs = {
        frozenset(
            [frozenset(row.one["items"]), frozenset(row.other["items"])]
        ): row.similarity
        for row in actual
    }
    assert len(actual) == len(pairs)
    assert pairs == {
        pair: float(jaccard)
        for pair, jaccard in similarities.items()
        if jaccard >= threshold
    }


@pytest.mark.parametrize("slack", [1.0, 1.5])
def test_nearest_neighbours_across_multiple_cell_levels(spark, slack):
    rng = random.Random(11)

    def generate_points(n):
        scattered_points = [
            ("a", [rng.gauss(0, 5), rng.expovariate(0.2), 0.0]) for _ in range(n)
        ]
        boundary_points = [
            ("a", [0.0, 0.0, rng.choice([0.0, rng.random()])]) for _ in range(n // 2)
        ]
        all_points = [*scattered_points, *boundary_points, ("b", [n, 0, 0])]
        return [
            (space, point_id, point)
            for point_id, (space, point) in enumerate(all_points)
        ]

    query_rows = [
        *generate_points(150),
        ("nobody", -1, [0, 0, 0]),
        ("a", -2, [900, 900, 9]),
    ]
    candidate_rows = generate_points(200)
    queries_df = make_df(
        spark, "space string, query int, point array<double>", query_rows
    )
    candidates_df = make_df(
        spark, "space string, neighbour int, point array<double>", candidate_rows
    )
    actual = collect_tuples(
        nearest_neighbours(
            queries_df, candidates_df, 3, slack, cell_rows=25, chunk_rows=30
        )
    )
    assert [query for query, _, _ in actual] == sorted(
        query for space, query, _ in query_rows if space != "nobody"
    )
    for query, neighbour, distance in actual:
        space, point = next(
            (space, point) for space, point_id, point in query_rows if point_id == query
        )
        distances = {
            point_id: math.dist(point, candidate)
            for candidate_space, point_id, candidate in candidate_rows
            if candidate_space == space
        }
        assert (
            distance == pytest.approx(distances[neighbour])
            and distance <= slack * min(distances.values()) + 1e-9
        )


def test_heavy_hitters_are_found_when_long_tail_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 10 = 0 THEN 'big' WHEN id % 100 = 1 THEN 'small' WHEN id % 10 > 2 THEN string(id) END AS v"
    df = spark.range(0, 100_000, numPartitions=4).selectExpr(value_expr)
    (big, n_big, n_total), (small, n_small, _) = collect_tuples(
        heavy_hitters(df, "v", min_share=0.01, tracked=1_000)
    )
    assert (big, small, n_total) == ("big", "small", 81_000)
    assert (n_big, n_small) == pytest.approx((10_000, 1_000), abs=2.7 * n_total / 1_000)
