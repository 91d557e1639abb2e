import random
from itertools import batched, combinations

import numpy as np
import pytest

from larder.llm.arrays import RaggedArray
from larder.llm.buckets import SLOT_SHINGLES_SETTING
from larder.llm.minhash import LSHBanding
from larder.llm.substring_dedup import (
    DedupConfig,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from larder.operators.passes import PASS_ROWS_SETTING
from larder.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    get_covered_positions,
    documents,
    replace_random_words,
    generate_words,
    generate_prose,
    find_connected_components,
    windows,
    words_of,
)
from tests.llm.disk import measure_peak_disk_usage
from tests.support import LARGE_SCALE_SETTINGS, settings, collect_tuples


def corpus():
    """Build texts with near-duplicate lines, mid-line repeats of about 50 words, short boilerplate and full duplicates."""
    rng = random.Random(10)
    line = generate_words(rng, 150)
    texts = [
        f"{generate_prose(rng, 30)}\n{replace_random_words(rng, line, rng.choice([0, 1, 1, 2, 12]))}\n{generate_prose(rng, 9)}"
        for _ in range(50)
    ]
    for n_words in (49, 50, 51, 130):
        passage = generate_prose(rng, n_words)
        texts += [
            f"{generate_prose(rng, rng.randrange(40))} u{i} {passage} v{i} {generate_prose(rng, 60)}"
            for i in range(6)
        ]
    texts += [f"All rights reserved.\n{generate_prose(rng, 200)}" for _ in range(20)]
    texts += [*EDGE_CASE_TEXTS, "la " * 70 + "end", *[texts[-1].upper()] * 40]
    rng.shuffle(texts)
    return texts


def brute_force_removals(texts):
    removed_positions = [set() for _ in texts]
    first_doc_by_window = {}
    lines = []
    for doc_id, text in enumerate(map(ascii_lower, texts)):
        for start, window in enumerate(windows(words_of(text), 50)):
            if first_doc_by_window.setdefault(window, doc_id) < doc_id:
                removed_positions[doc_id].update(range(start, start + 50))
        start = 0
        for words in map(words_of, text.split("\n")):
            if len(words) >= 50:
                lines.append(
                    ((doc_id, start, start + len(words)), set(windows(words, 5)))
                )
            start += len(words)
    edges = (
        (span_a, span_b)
        for (span_a, a), (span_b, b) in combinations(lines, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    )
    for (doc_id, start, end), (canonical_doc_id, *_) in find_connected_components(
        edges
    ).items():
        removed_positions[doc_id].update(
            range(start, end) if canonical_doc_id < doc_id else ()
        )
    return removed_positions


@pytest.mark.parametrize(
    "conditions", [{}, {**LARGE_SCALE_SETTINGS, SLOT_SHINGLES_SETTING: 2_000}]
)
def test_duplicate_spans_match_brute_force(spark, conditions):
    texts = corpus()
    with settings(spark, conditions):
        results = sorted(
            find_duplicate_spans(documents(spark, enumerate(texts))).collect()
        )
    for row, text, removed_positions in zip(
        results, texts, brute_force_removals(texts), strict=True
    ):
        assert get_covered_positions(
            row.spans
        ) == removed_positions and row.n_removed_words == len(removed_positions)
        assert words_of(row.text) == [
            word
            for position, word in enumerate(words_of(text))
            if position not in removed_positions
        ]
        assert removed_positions or row.text == text


def test_removes_duplicate_spans_and_preserves_remaining_text(spark):
    rows = [
        (None, "a b c d"),
        (1, "a b c d and a b c d"),
        (1, "again a b c d"),
        (2, " x A b  c d y "),
        (2, " x A b  c d y "),
        (3, "p\na b c d\nq"),
        (4, "a b\nc d z"),
        (5, " a b c d "),
        (6, None),
        (7, ""),
    ]
    docs = documents(spark, rows)
    deduplicated = remove_duplicate_spans(
        docs, DedupConfig(min_words=4, shingle_words=2, threshold=0.9)
    )
    assert deduplicated.columns == docs.columns
    assert collect_tuples(deduplicated, "doc_id", "text") == [
        *rows[:3],
        (2, " x y "),
        (2, " x y "),
        (3, "p\nq"),
        (4, "z"),
        *rows[-2:],
    ]


def wrap_words(words, width=10):
    return "\n".join(" ".join(line) for line in batched(words, width))


def make_numbered_words(prefix, n, edited_positions=()):
    return [
        f"{prefix}{position}{'x' * (position in edited_positions)}"
        for position in range(n)
    ]


@pytest.mark.parametrize(
    "conditions", [{}, {**LARGE_SCALE_SETTINGS, SLOT_SHINGLES_SETTING: 400}]
)
def test_removes_multiline_near_duplicates_and_preserves_surrounding_text(
    spark, conditions
):
    texts_and_removals = [
        # Near duplicate surrounded by other short lines, with no exact 50-word match.
        (
            wrap_words(
                make_numbered_words("a", 30)
                + make_numbered_words("b", 180)
                + make_numbered_words("c", 30),
                30,
            ),
            (),
        ),
        (
            wrap_words(
                make_numbered_words("d", 60)
                + make_numbered_words("b", 60, [30])
                + make_numbered_words("e", 90),
                30,
            ),
            range(60, 120),
        ),
        # Only the full passage meets the similarity threshold.
        (wrap_words(make_numbered_words("f", 100)), ()),
        (wrap_words(make_numbered_words("f", 100, [45, 55])), range(100)),
        # Single-line original with a multiline near duplicate, and vice versa.
        (" ".join(make_numbered_words("g", 90)), ()),
        (wrap_words(make_numbered_words("g", 90, [45])), range(90)),
        (
            wrap_words(make_numbered_words("h", 90))
            + "\n\n"
            + wrap_words(make_numbered_words("i", 40)),
            (),
        ),
        (" ".join(make_numbered_words("h", 90, [45])), range(90)),
        # Not removed: a duplicate below the minimum word count, and a repeat within one document.
        *[(wrap_words(make_numbered_words("j", 49)), ())] * 2,
        (
            wrap_words(
                make_numbered_words("k", 60) + make_numbered_words("k", 60, [30])
            ),
            (),
        ),
    ]
    texts, expected_removals = zip(*texts_and_removals)
    with settings(spark, conditions):
        results = sorted(
            find_duplicate_spans(documents(spark, enumerate(texts))).collect()
        )
    assert [get_covered_positions(row.spans) for row in results] == list(
        map(set, expected_removals)
    )


def test_overlapping_blocks_do_not_propagate_matches_into_unique_text(spark):
    texts = [
        wrap_words(make_numbered_words("a", 60), 1),
        wrap_words(make_numbered_words("a", 60) + make_numbered_words("b", 200), 1),
    ]
    first, second = sorted(
        find_duplicate_spans(documents(spark, enumerate(texts))).collect()
    )
    # A block with more than five new words falls below the threshold.
    assert not first.spans and set(range(60)) <= get_covered_positions(
        second.spans
    ) <= set(range(65))


def test_multi_pass_matches_single_pass_with_lower_peak_disk_usage(spark):
    rng = random.Random(12)
    near_duplicates = [
        wrap_words(make_numbered_words(f"p{i}w", 100, edited_positions))
        for i in range(20)
        for edited_positions in ([], [45, 55])
    ]
    unrelated = [wrap_words(generate_words(rng, 1_000)) for _ in range(200)]
    docs = materialize(
        documents(spark, enumerate(corpus() + near_duplicates + unrelated))
    )

    def run(pass_rows):
        with settings(spark, {PASS_ROWS_SETTING: pass_rows}):
            return measure_peak_disk_usage(spark, lambda: find_duplicate_spans(docs))

    (single_pass, single_pass_peak), (multi_pass, multi_pass_peak) = run(10**9), run(1)
    assert sorted(multi_pass.collect()) == sorted(single_pass.collect())
    assert multi_pass_peak < 0.85 * single_pass_peak


def test_empty_input_returns_no_duplicate_spans(spark):
    assert find_duplicate_spans(documents(spark, [])).isEmpty()


def test_tuned_lsh_banding_meets_target_recall_with_few_false_positives():
    rng = np.random.default_rng(11)
    banding = LSHBanding.tuned(0.8, 0.99)
    n_pairs = 4_000

    def measure_collision_rate(n_shared, n_unique):
        values = rng.integers(0, 2**64, (n_pairs, n_shared + 2 * n_unique), np.uint64)
        offsets = np.arange(n_pairs + 1) * (n_shared + n_unique)
        left, right = (
            banding.bands(RaggedArray(side.ravel(), offsets))
            for side in (values[:, n_unique:], values[:, :-n_unique])
        )
        return (left.values == right.values).reshape(n_pairs, -1).any(axis=1).mean()

    assert measure_collision_rate(80, 10) >= 0.985
    assert measure_collision_rate(20, 40) <= 0.01
