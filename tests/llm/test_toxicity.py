import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from larder.llm import jobs
from larder.llm.arrays import RaggedArray, lengths_to_offsets, sigmoid
from larder.llm.block_max import BlockMaxIndex
from larder.llm.toxicity import fit_platt_scaling, fit_toxicity_model
from larder.sources.catalogue import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import make_df, collect_tuples

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up insults for the test.
INSULTS = ["zorkhead", "zorkface", "Blixter", "qwop", "snarglet"]


def assess(model, docs):
    return (
        docs.select("doc_id", model.assess("text").alias("it"))
        .select("doc_id", "it.*")
        .collect()
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(14)
    insults = (
        " ".join(rng.choices(INSULTS, k=rng.randint(2, 5))) if i % 4 == 0 else ""
        for i in range(400)
    )
    return [
        *(
            f"{generate_prose(rng, rng.randint(30, 120))} {insult}!"
            for insult in insults
        ),
        *EDGE_CASE_TEXTS,
    ]


def test_unlabelled_texts_are_scored_by_exact_nearest_neighbours(
    spark, as_if_large, texts
):
    docs = documents(spark, [*enumerate(texts), (None, texts[0])])
    labels = [
        *((i, int(i % 4 == 0)) for i in range(240)),
        (0, 1),
        (1, None),
        (None, 1),
        (9_999, 1),
    ]
    model = fit_toxicity_model(docs, documents(spark, labels, LABELS_SCHEMA))
    by_id = {row.doc_id: row for row in assess(model, docs)}
    assert [by_id[i].score >= 0.7 for i in range(240, 400)] == [
        i % 4 == 0 for i in range(240, 400)
    ]
    assert all(
        0 < by_id[i].score < 0.1 and not by_id[i].evidence
        for i in range(400, len(texts))
    )
    assert by_id[None][1:] == by_id[0][1:]

    words_by_doc = [
        re.findall(r"[^\W_]+", (text or "").lower()) for text in [*texts, texts[0]]
    ]
    terms_by_doc = [
        Counter(
            [
                *words,
                *(word[:n] + "-" for word in words for n in (4, 5) if len(word) > n),
            ]
        )
        for words in words_by_doc
    ]
    counts = np.array(
        [
            [term_counts[term] for term in model.vocabulary]
            for term_counts in terms_by_doc
        ]
    )
    idf = 1 + np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0)))
    vectors = np.column_stack(
        [counts * idf, [math.sqrt(len(words)) for words in words_by_doc]]
    )[:400]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    example_ids = np.flatnonzero(counts[:240].any(axis=1))
    for doc_id in range(240, 400, 4):
        expected_neighbours = sorted(
            zip(-(vectors[example_ids] @ vectors[doc_id]).round(9), example_ids)
        )[:10]
        assert [
            (-neighbour.cosine, neighbour.doc_id)
            for neighbour in by_id[doc_id].evidence
        ] == expected_neighbours


def test_duplicate_non_toxic_quotations_do_not_mask_toxic_term(spark, texts):
    # Synthetic examples: a non-toxic text that quotes an insult, and a toxic text that uses it.
    duplicates = [
        (i, "The moderators explained why qwop is a banned word.")
        for i in range(1_000, 1_600)
    ]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [*((i, int(i % 4 == 0)) for i in range(400)), *((i, 0) for i, _ in duplicates)],
    )
    model = fit_toxicity_model(
        documents(spark, [*enumerate(texts), *duplicates]), labels
    )
    (result,) = assess(model, documents(spark, [(1, f"{texts[1]} qwop qwop qwop!")]))
    assert "qwop" in result.terms and result.score >= 0.7


def test_lower_min_lift_includes_term_shared_with_non_toxic_texts(spark, texts):
    # A made-up mild insult that appears in every toxic text and a third of the non-toxic ones.
    docs = documents(
        spark, [(i, text + " fump" * (i % 4 < 2)) for i, text in enumerate(texts[:400])]
    )
    labels = make_df(spark, LABELS_SCHEMA, [(i, int(i % 4 == 0)) for i in range(400)])
    assert "fump" not in fit_toxicity_model(docs, labels).vocabulary
    assert "fump" in fit_toxicity_model(docs, labels, min_lift=2).vocabulary


def test_index_respects_max_examples_and_max_postings(spark, texts):
    labels = make_df(spark, LABELS_SCHEMA, [(i, int(i % 4 == 0)) for i in range(400)])
    model = fit_toxicity_model(
        documents(spark, enumerate(texts)), labels, max_examples=30, max_postings=100
    )
    assert (
        0 < len(model.examples.value["doc_id"]) <= 30
        and len(model.examples.value["index"]["posting_slots"]) <= 100
    )


@pytest.mark.parametrize(
    ("rows", "scores"), [([], []), ([(1, "some text"), (2, None)], [0.5, 0.5])]
)
def test_scores_are_neutral_without_labels(spark, rows, scores):
    docs = documents(spark, rows)
    assert [
        row.score
        for row in assess(
            fit_toxicity_model(docs, make_df(spark, LABELS_SCHEMA, [])), docs
        )
    ] == scores


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    scored = jobs.toxicity_scores(spark, sample_dir).where("held_out")
    confusion_matrix = Counter(
        collect_tuples(
            scored.join(read_table(spark, sample_dir, "labels"), "doc_id"),
            "toxic",
            "predicted",
        )
    )
    assert (
        confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 50 * confusion_matrix[0, 1]
    )


def test_block_max_search_matches_brute_force_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(15)
    vectors = rng.integers(1, 3, (6_000, 40)) * (rng.random((6_000, 40)) < 0.06)
    vectors = vectors[vectors.any(axis=1)]
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, terms = np.nonzero(vectors)
    index = BlockMaxIndex.build(
        RaggedArray(terms, lengths_to_offsets(np.bincount(rows))),
        vectors[rows, terms],
        40,
    )
    read_counts = []
    n_segments = 0
    original_products = BlockMaxIndex._products
    monkeypatch.setattr(
        BlockMaxIndex,
        "_products",
        lambda *args: read_counts.append(len(args[1])) or original_products(*args),
    )
    for query in vectors[:200]:
        terms = np.flatnonzero(query)
        cosines = (vectors @ query).round(9)
        assert list(index.nearest(terms, query[terms], 10)[0]) == list(
            np.argsort(-cosines, kind="stable")[:10]
        )
        n_segments += np.diff(index.term_offsets)[terms].sum()
    assert sum(read_counts) < 0.8 * n_segments


def test_platt_scaling_recovers_known_parameters():
    votes = np.linspace(0, 1, 11)
    n_toxic = 100_000 * sigmoid(-3 + 7 * votes)
    assert fit_platt_scaling(votes, n_toxic, 100_000 - n_toxic) == pytest.approx(
        (-3, 7), abs=0.01
    )
