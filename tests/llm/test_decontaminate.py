import random
import re

import pytest

from larder.llm.decontaminate import drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    get_covered_positions,
    documents,
    generate_words,
    windows,
)
from tests.support import make_df, sort_rows, collect_tuples

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def assert_matches_brute_force(spark, docs, items, window=10, gram=5):
    expected = []
    for doc_id, text in docs:
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for item_id, item in items:
            width = min(window, len(split_words(item)))
            item_ngrams = set(windows(split_words(item), width)) if width else set()
            for start, ngram in enumerate(windows(words, width)):
                if ngram in item_ngrams:
                    hit_positions.update(range(start, start + width))
                    item_ids.add(item_id)
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(hit_positions),
                sorted(item_ids - {None}),
            )
        )
    rows = find_contamination(
        documents(spark, docs), documents(spark, items, ITEMS_SCHEMA), window, gram
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            sorted(get_covered_positions(row.spans)),
            row.item_ids,
        )
        for row in rows
    ]
    assert sort_rows(actual) == sort_rows(expected)
    return expected


def test_detects_ten_word_overlap_at_any_offset_but_not_nine(spark):
    rng = random.Random(5)
    item = generate_words(rng, 40)
    excerpts = [item[start : start + n] for n in (9, 10, 25) for start in range(41 - n)]
    texts = [
        ", ".join([*["pad"] * rng.randrange(7), *excerpt, *["pad"] * rng.randrange(7)])
        for excerpt in excerpts
    ]
    expected = assert_matches_brute_force(
        spark, list(enumerate(texts)), [(7, " ".join(item))]
    )
    assert [n_hit for _, _, n_hit, *_ in expected] == [
        len(words) if len(words) > 9 else 0 for words in excerpts
    ]


def test_detects_overlap_at_any_offset_in_long_documents_and_items(spark):
    item = [f"w{n}" for n in range(600)]
    texts = [
        " ".join(["pad"] * n + item[510 - n : 520 - n] + ["pad"] * (n % 2))
        for n in range(270)
    ]
    expected = assert_matches_brute_force(
        spark, list(enumerate([*texts, " ".join(item * 200)])), [(1, " ".join(item))]
    )
    assert [n_hit for _, _, n_hit, *_ in expected] == [10] * 270 + [120_000]


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (7, 2), (6, 6)])
def test_handles_hash_ties_in_repetitive_text(spark, window, gram):
    rng = random.Random(6)
    docs = [(i, " ".join(rng.choices("aab", k=rng.randrange(60)))) for i in range(150)]
    items = [(i, " ".join(rng.choices("aab", k=rng.randint(7, 25)))) for i in range(8)]
    assert_matches_brute_force(spark, docs, items, window, gram)


def test_handles_edge_case_rows_and_short_items(spark, as_if_large):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "ONE_two-three"),
        (20, "äöü"),
        (20, "One"),
        *[(21, "x Two THREE")] * 40,
    ]
    items = [
        (1, "one"),
        (2, "two three"),
        (2, "two three"),
        (None, "ÄÖÜ"),
        (3, None),
        (4, "?!"),
        (10, "la " * 30),
    ]
    assert_matches_brute_force(spark, docs, items)


def test_drops_only_contaminated_rows(spark):
    docs = documents(
        spark, [(1, "a leaked answer"), (1, "same id, other text"), (None, None)]
    )
    clean_df = drop_contaminated(
        docs, make_df(spark, ITEMS_SCHEMA, [(1, "Leaked answer")])
    )
    assert clean_df.columns == docs.columns and collect_tuples(
        clean_df, "doc_id", "text"
    ) == [(None, None), (1, "same id, other text")]


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "one")])
    assert_matches_brute_force(spark, [(1, "one")], [])
