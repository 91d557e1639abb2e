import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from larder.llm.buckets import SLOT_SHINGLES_SETTING
from larder.llm.jaccard_join import (
    count_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from larder.llm.overlap import merge_skip, find_similar_pairs
from larder.operators.passes import PASS_ROWS_SETTING
from larder.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    replace_random_words,
    generate_words,
    find_connected_components,
    windows,
    words_of,
)
from tests.llm.disk import measure_peak_disk_usage
from tests.support import LARGE_SCALE_SETTINGS, settings, collect_tuples

SMALL_SLOT_SETTINGS = {**LARGE_SCALE_SETTINGS, SLOT_SHINGLES_SETTING: 2_500}


def corpus():
    """Build texts with near-threshold clusters, a transitive chain, shared boilerplate and many exact duplicates."""
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c",
        "A b\tc",
        "a b",
        "la la la la la la",
        "É",
        "é",
    ]
    for n_words, n_copies in ((120, 90), (40, 15), (600, 8)):
        words = generate_words(rng, n_words)
        texts += [
            replace_random_words(
                rng, words[rng.randrange(4) :], rng.randrange(2 + n_words // 50)
            )
            for _ in range(n_copies)
        ]
    chain = generate_words(rng, 400)
    boilerplate = generate_words(rng, 80)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        " ".join(boilerplate + generate_words(rng, rng.randint(5, 30)))
        for _ in range(60)
    ]
    texts += [texts[30]] * 100
    rng.shuffle(texts)
    return texts


def shingles(text, width):
    words = words_of(ascii_lower(text))
    return set(windows(words, min(width, len(words)))) if words else set()


def brute_force_links(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    return {
        (i, j, len(a & b))
        for (i, a), (j, b) in pairs
        if a and len(a & b) >= threshold * len(a | b)
    }


@pytest.mark.parametrize(
    ("width", "threshold", "conditions"),
    [(4, "0.85", SMALL_SLOT_SETTINGS), (5, "0.8", {}), (1, "1", {})],
)
def test_groups_match_brute_force(spark, width, threshold, conditions):
    texts = corpus()
    shingle_sets = [shingles(text, width) for text in texts]
    component_ids = find_connected_components(
        edge[:2] for edge in brute_force_links(shingle_sets, Fraction(threshold))
    )
    with settings(spark, conditions):
        groups = find_near_duplicate_groups(
            documents(spark, enumerate(texts)), width, float(threshold)
        )
    assert collect_tuples(groups) == [
        (i, len(shingle_set), component_ids.get(i, i))
        for i, shingle_set in enumerate(shingle_sets)
    ]


def test_edges_and_edge_counts_match_brute_force(spark):
    texts = corpus()
    with settings(spark, SMALL_SLOT_SETTINGS):
        edges, members = find_near_duplicate_edges(documents(spark, enumerate(texts)))
    node_ids = dict(collect_tuples(members, "doc_id", "node"))
    expected = brute_force_links([shingles(text, 5) for text in texts], Fraction(4, 5))
    assert collect_tuples(edges) == sorted(
        {
            (*sorted((node_ids[i], node_ids[j])), n)
            for i, j, n in expected
            if node_ids[i] != node_ids[j]
        }
    )
    expected_counts = Counter(
        doc_id for *endpoints, _ in expected for doc_id in endpoints
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        edge_counts = count_edges(edges, members)
    assert collect_tuples(edge_counts, "doc_id", "n_links") == [
        (i, expected_counts[i]) for i in range(len(texts))
    ]


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    words = [f"w{i}" for i in range(24)]
    full_text = " ".join(words)
    at_threshold = " ".join(words[:20])
    below_threshold = " ".join(words[5:])
    rows = [
        (5, full_text),
        (5, full_text),
        (6, at_threshold),
        (7, below_threshold),
        (None, full_text),
        (6, "other"),
        *[(None, "no id")] * 2,
    ]
    docs = documents(spark, [*rows, (8, None), (9, "")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_tuples(deduplicated, "doc_id", "text") == [
        (None, "no id"),
        (5, full_text),
        (6, "other"),
        (7, below_threshold),
        (8, None),
        (9, ""),
    ]


def test_multi_pass_matches_single_pass_with_lower_peak_disk_usage(spark):
    rng = random.Random(12)
    unrelated = [" ".join(generate_words(rng, 1_000)) for _ in range(400)]
    docs = materialize(documents(spark, enumerate(corpus() + unrelated)))

    def run(pass_rows):
        with settings(spark, {PASS_ROWS_SETTING: pass_rows}):
            return measure_peak_disk_usage(
                spark, lambda: find_near_duplicate_groups(docs)
            )

    (single_pass, single_pass_peak), (multi_pass, multi_pass_peak) = run(10**9), run(1)
    assert collect_tuples(multi_pass) == collect_tuples(single_pass)
    assert multi_pass_peak < 0.7 * single_pass_peak


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_merge_skip_matches_brute_force_counts():
    rng = random.Random(8)
    for _ in range(300):
        posting_lists = [
            sorted(rng.sample(range(30), rng.randrange(15)))
            for _ in range(rng.randint(1, 8))
        ]
        weights, min_count = [rng.randint(1, 3) for _ in posting_lists], rng.randint(
            1, 9
        )
        counts = Counter(
            value
            for values, weight in zip(posting_lists, weights)
            for value in values * weight
        )
        assert list(merge_skip(posting_lists, weights, min_count)) == sorted(
            pair for pair in counts.items() if pair[1] >= min_count
        )


@pytest.mark.parametrize("threshold", ["0.2", "0.6", "0.85"])
def test_similar_pairs_match_brute_force(threshold):
    rng = random.Random(9)
    for n_sets in (1, 2, 3, 10, 40, 120):
        sets = [
            set(rng.sample(range(18), rng.randint(1, 17)))
            | {100 + rng.randrange(n_sets)}
            for _ in range(n_sets)
        ]
        arrays, expected = [
            np.array(list(values)) for values in sets
        ], brute_force_links(sets, Fraction(threshold))
        assert {
            (*sorted(pair), n)
            for *pair, n in find_similar_pairs(arrays, Fraction(threshold))
        } == expected
        spanning_forest = [
            edge[:2]
            for edge in find_similar_pairs(
                arrays, Fraction(threshold), np.arange(n_sets)
            )
        ]
        assert len(spanning_forest) < n_sets and find_connected_components(
            spanning_forest
        ) == find_connected_components(edge[:2] for edge in expected)
