import random
from collections import Counter

import numpy as np
import pytest

from larder.llm import jobs
from larder.llm.quality_classifier import estimate_prior, fit_quality_model
from larder.sources.catalogue import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, generate_prose
from tests.support import make_df, collect_tuples


def junk(rng):
    """Generate deliberately low-quality text."""
    words = generate_words(rng, rng.randint(40, 300))
    return rng.choice(
        [
            " / ".join(words),
            " ".join(words).upper(),
            " ".join(words[:5] * 30),
            "7 ".join(words),
        ]
    )


def collect_scores(model, docs):
    return [
        score
        for _, score in collect_tuples(
            docs.select("doc_id", model.score("text").alias("chance"))
        )
    ]


@pytest.mark.parametrize("good_share", [0.4, 0.85, 1.0])
def test_learns_classifier_and_prior_from_positive_labels_only(spark, good_share):
    rng = random.Random(16)
    n_good = int(1_500 * good_share)
    texts = [
        generate_prose(rng, rng.randint(40, 300)) if i < n_good else junk(rng)
        for i in range(1_500)
    ]
    docs = documents(spark, enumerate([*texts, *EDGE_CASE_TEXTS]))
    model = fit_quality_model(
        docs,
        documents(spark, zip([*range(0, n_good, 3), 0, None, 9_999]), "doc_id long"),
    )
    scores = np.array(collect_scores(model, docs))
    assert model.prior == pytest.approx(good_share, abs=0.05)
    assert np.mean((scores[:1_500] >= 0.5) == (np.arange(1_500) < n_good)) >= 0.99
    assert ((scores >= 0) & (scores <= 1)).all() and scores[1_500] == pytest.approx(
        scores[1_501]
    )


@pytest.mark.parametrize(
    ("rows", "scores"),
    [([], []), ([(None, None), (1, "text"), (1, "text")], [0.5] * 3)],
)
def test_scores_are_neutral_without_positive_examples(spark, rows, scores):
    docs = documents(spark, rows)
    assert (
        collect_scores(
            fit_quality_model(docs, make_df(spark, "doc_id long", [(7,)])), docs
        )
        == scores
    )


def test_prior_is_estimated_from_positive_only_score_bins():
    positive_hist = np.array([0, 10, 40, 50])
    negative_hist = np.array([70, 30, 0, 0])
    assert estimate_prior(
        1_000 * positive_hist, 3_000 * positive_hist + 7_000 * negative_hist
    ) == pytest.approx(0.3)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    scored = jobs.quality_scores(spark, sample_dir).where("held_out")
    confusion_matrix = Counter(
        collect_tuples(
            scored.join(read_table(spark, sample_dir, "labels"), "doc_id"),
            "quality",
            "predicted",
        )
    )
    assert (
        confusion_matrix[1, 1] >= 19 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 9 * confusion_matrix[0, 1]
    )
