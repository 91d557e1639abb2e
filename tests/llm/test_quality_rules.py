import math
import random
import re
from collections import Counter, defaultdict

import pytest

from larder.llm import kneser_ney
from larder.llm.kneser_ney import (
    TEXT_END,
    TEXT_START,
    UNIFORM_PROBABILITY,
    fit_language_model,
    compute_log_probabilities,
)
from larder.llm.quality_rules import COUNT_COLUMNS, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_prose,
    windows,
    words_of,
)
from tests.support import sort_rows, collect_tuples

SCHEMA = "doc_id long, text string, lang string"


class ReferenceKneserNeyModel:
    """Recursive, dict-based implementation of interpolated modified Kneser-Ney with singleton n-grams pruned."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.n_seen = Counter(
            ngram[start:] for ngram in counts.elements() for start in range(order)
        )
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_of_counts = Counter(counts.values())
            self.discounts[length] = [
                0,
                *(self.discount(count_of_counts, k) for k in (1, 2, 3)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discount(count_of_counts, k):
        if count_of_counts[k] and count_of_counts[1] + count_of_counts[2]:
            estimate = (
                k
                - (k + 1)
                * count_of_counts[1]
                / (count_of_counts[1] + 2 * count_of_counts[2])
                * count_of_counts[k + 1]
                / count_of_counts[k]
            )
            if 0 < estimate < k:
                return estimate
        return kneser_ney.FALLBACK_DISCOUNTS[k - 1]

    def grams(self, text):
        sanitized = re.sub("[\0\2\3]", "�", text or "")
        return windows(TEXT_START * (self.order - 1) + sanitized + TEXT_END, self.order)

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else UNIFORM_PROBABILITY
        )
        if not (followers := self.followers.get(ngram[:-1])):
            return lower_order_prob
        char_discounts = {
            character: self.discounts[len(ngram)][min(count, 3)]
            for character, count in followers.items()
        }
        char_discounts |= {
            character: 1
            for character in followers
            if self.n_seen[(*ngram[:-1], character)] == 1
        }
        discounted_count = followers.get(ngram[-1], 0) - char_discounts.get(
            ngram[-1], 0
        )
        return (
            discounted_count + sum(char_discounts.values()) * lower_order_prob
        ) / sum(followers.values())

    def log_probability(self, text):
        return sum(
            count * math.log(self.probability(ngram))
            for ngram, count in Counter(self.grams(text)).items()
        )


def test_log_probabilities_match_reference_across_broadcast_limits(spark):
    rng = random.Random(12)
    training = [
        (generate_prose(rng, 60), rng.choice(["aa", "aa", None])) for _ in range(40)
    ] + [(text, "bb") for text in EDGE_CASE_TEXTS]
    held_out = [
        (generate_prose(rng, 40) + " Qwxz!", lang)
        for lang in ("aa", "bb", None, "never counted")
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(training + held_out)]
    reference_models = {
        lang: ReferenceKneserNeyModel(
            [text for text, text_lang in training if text_lang == lang], 4
        )
        for _, lang in held_out
    }
    expected = [reference_models[lang].log_probability(text) for _, text, lang in rows]
    model = fit_language_model(documents(spark, rows[: len(training)], SCHEMA), order=4)
    for broadcast_entries in (1_000_000, 800, 0):
        scored = compute_log_probabilities(
            documents(spark, rows, SCHEMA), model, broadcast_entries
        )
        assert [
            value for _, value in collect_tuples(scored, "doc_id", "log_probability")
        ] == pytest.approx(expected, rel=1e-9)

    alphabet = reference_models["aa"].followers[()]
    alphabet_mass = sum(
        reference_models["aa"].probability((*" ba", character))
        for character in alphabet
    )
    assert alphabet_mass + (1 / UNIFORM_PROBABILITY - len(alphabet)) * reference_models[
        "aa"
    ].probability(tuple(" ba€")) == pytest.approx(1)


def compute_base_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngram_counts = Counter(windows(words, 8))
    repeated_positions = {
        i + j
        for i, ngram in enumerate(windows(words, 8))
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_counts_match_brute_force_and_perplexity_outliers_are_rejected(
    spark, as_if_large
):
    rng = random.Random(13)
    vowel_translation = str.maketrans({vowel: vowel + "y" for vowel in "aeiou"})
    clean = [(generate_prose(rng, rng.randint(25, 400)), "aa") for _ in range(150)]
    clean += [
        (
            " ".join(map("".join, windows(generate_words(rng, 300), 2))).translate(
                vowel_translation
            ),
            None,
        )
        for _ in range(60)
    ]
    high_perplexity = (" ".join(f"{rng.getrandbits(40):x}" for _ in range(100)), "aa")
    low_perplexity = (
        " ".join(rng.choices(["ba", "de", "fi", "go", "hu"], k=300)),
        "aa",
    )
    repetitive_texts = [
        " ".join(rng.choices(["a", "a", "b\n", "<#>"], k=rng.randrange(90)))
        for _ in range(60)
    ]
    texts = [
        high_perplexity,
        low_perplexity,
        *clean,
        *((text, "odd") for text in [*EDGE_CASE_TEXTS, *repetitive_texts]),
        ("Too short", "alone"),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    rows += [rows[5], (None, *clean[0])]

    results = apply_quality_rules(documents(spark, rows, SCHEMA)).toArrow()
    expected = sort_rows(
        (doc_id, *compute_base_counts(text)) for doc_id, text, _ in rows
    )
    assert collect_tuples(results, "doc_id", *COUNT_COLUMNS, "base_failed") == expected
    by_id = {row["doc_id"]: row for row in results.to_pylist()}
    assert (
        by_id[0]["log_perplexity"] > by_id[0]["upper_band"]
        and by_id[1]["log_perplexity"] < by_id[1]["lower_band"]
    )
    assert [by_id[doc_id]["kept"] for doc_id in range(2 + len(clean))] == [
        False,
        False,
        *[True] * len(clean),
    ]
    assert all(row["kept"] is False for row in by_id.values() if row["base_failed"])


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [], SCHEMA)).isEmpty()
