"""Score toxicity with k-nearest neighbours, returning the labelled neighbours as evidence.

Texts are compared by the exact cosine similarity of their TF-IDF vectors. A few words can make a long
text toxic, so neighbours over the full vocabulary would merely share its topic. The vectors are
therefore limited to terms that discriminate between the labels. Votes are distance-weighted and
converted to probabilities by Platt scaling, which is fitted on leave-one-out votes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import RaggedArray, lengths_to_offsets, sigmoid
from larder.llm.block_max import BlockMaxIndex
from larder.llm.documents import Arrays, text_udf
from larder.llm.terms import (
    count_terms,
    compute_idf,
    select_discriminative_terms,
    term_counts,
    compute_normalized_tfidf,
)
from larder.operators.skew import Lookup, get_shuffle_partitions
from larder.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_scratch,
)

# Smoothing term in a neighbour's vote weight: cosine similarity / (cosine distance + _MIN_DISTANCE).
_MIN_DISTANCE = 0.25
# Prior vote weight for "not toxic", so that distant neighbours alone cannot flag a text as toxic.
_NON_TOXIC_PRIOR_WEIGHT = 1.0
_VOTE_DECIMAL_PLACES = 3
_CALIBRATION_STEPS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model: ``vocabulary``, indexed ``examples`` as arrays, and Platt ``curve`` (intercept, slope)."""

    vocabulary: list[str]
    examples: Broadcast
    k: int
    curve: tuple[float, float]

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the ``score`` of ``text``, its vocabulary ``terms`` and its neighbours as ``evidence``.

        Text with no vocabulary terms, including empty or null text, has no neighbours and is scored as a zero vote.
        """
        vocabulary = pa.array(self.vocabulary, pa.string())
        examples = self.examples
        k = self.k
        coefs = self.curve

        def score_batch(texts: pa.Array) -> Arrays:
            terms, counts = term_counts(texts, vocabulary)
            neighbours, similarities = _find_nearest_neighbours(
                examples.value, terms, counts, k
            )
            evidence = {
                name: examples.value[name][neighbours.values]
                for name in ("doc_id", "toxic")
            }
            evidence = pa.record_batch(
                evidence | {"cosine": similarities}
            ).to_struct_array()
            vocab_terms = terms.where(terms.values < len(vocabulary))
            return {
                "score": sigmoid(
                    coefs[0]
                    + coefs[1]
                    * _compute_toxic_vote_share(
                        examples.value, neighbours, similarities
                    )
                ),
                "terms": pa.ListArray.from_arrays(
                    vocab_terms.offsets, vocabulary.take(vocab_terms.values)
                ),
                "evidence": pa.ListArray.from_arrays(neighbours.offsets, evidence),
            }

        evidence_type = "array<struct<doc_id: long, toxic: double, cosine: double>>"
        return text_udf(
            score_batch, f"score double, terms array<string>, evidence {evidence_type}"
        )(text)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 10,
    max_terms: int = 20_000,
    max_examples: int = 200_000,
    max_postings: int = 2_000_000,
    min_lift: float = 5,
) -> ToxicityModel:
    """Fit a model on the ``docs`` with a 0 or 1 for ``toxic`` in ``labels``. Conflicting labels resolve to 1.

    The vocabulary is the ``max_terms`` most discriminative terms that are at least ``min_lift`` times
    as frequent in toxic texts as in non-toxic ones. A ``min_lift`` of 0 disables that filter; with many
    labels, common words then enter the vectors and the search becomes much slower.

    Term selection and calibration use all labelled texts, deduplicated by text and label.
    Document frequencies come from all documents. The index is broadcast, so its size is capped: labelled
    texts are added in hash order up to ``max_examples`` examples or ``max_postings`` postings.
    Duplicate texts are merged into one example with their mean label. If there are no labels,
    every text scores 0.5.
    """
    spark = docs.sparkSession
    with temporary_scratch(spark):
        doc_labels = (
            labels.dropna(subset=["doc_id", "toxic"])
            .groupBy("doc_id")
            .agg((F.max("toxic") > 0).alias("label"))
        )
        joined = Lookup.of(doc_labels).join_to(
            docs.select("doc_id", "text"), ["doc_id"], "left"
        )
        has_label = F.isnotnull("label")
        vocabulary = select_discriminative_terms(
            joined.where(has_label), max_terms, min_lift
        )

        vectorized = joined.withColumns(
            {"vector": count_terms("text", vocabulary), "text_hash": F.xxhash64("text")}
        )
        vectors, metrics = materialize_with_metrics(
            vectorized.select("doc_id", "label", "text_hash", "vector.*")
        )
        idf = compute_idf(vectors, metrics["n_rows"], vocabulary)
        examples = spark.sparkContext.broadcast(
            _build_index(vectors.where(has_label), idf, max_examples, max_postings)
        )
        return ToxicityModel(
            vocabulary, examples, k, _calibrate(vectors.where(has_label), examples, k)
        )


def _build_index(
    labelled: DataFrame, idf: np.ndarray, max_examples: int, max_postings: int
) -> dict:
    """Build the size-capped index and its example metadata as plain arrays."""
    candidates = materialize(
        labelled.where(F.size("terms") > 0)
        .groupBy("text_hash", "terms", "counts")
        .agg(
            F.min("doc_id").cast("long").alias("doc_id"),
            F.avg(F.col("label").cast("int")).alias("toxic"),
        )
    )
    sizes = (
        candidates.select("text_hash", F.size("terms").alias("size"))
        .orderBy("text_hash")
        .limit(max_examples)
    )
    sizes = sizes.toArrow()
    selected_hashes = sizes["text_hash"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_postings
    ]
    is_selected = (
        F.col("text_hash") <= int(selected_hashes[-1])
        if len(selected_hashes)
        else F.lit(False)
    )
    selected = (
        candidates.where(is_selected)
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    )
    terms, counts = (
        RaggedArray.from_arrow(selected[name].combine_chunks())
        for name in ("terms", "counts")
    )
    index = BlockMaxIndex.build(
        terms, compute_normalized_tfidf(terms, counts.values, idf), len(idf)
    )
    metadata = {
        name: selected[name].to_numpy() for name in ("doc_id", "toxic", "text_hash")
    }
    return metadata | {"idf": idf, "index": vars(index)}


def _find_nearest_neighbours(
    examples: dict,
    terms: RaggedArray,
    counts: np.ndarray,
    k: int,
    text_hashes: np.ndarray | None = None,
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's ``k`` nearest examples and cosine similarities. Pass ``text_hashes`` to skip self-matches."""
    index = BlockMaxIndex(**examples["index"])
    weights = terms.with_values(
        compute_normalized_tfidf(terms, counts, examples["idf"])
    )
    n_neighbours = np.zeros(len(terms), np.int64)
    neighbours = [np.empty(0, np.int64)]
    similarities = [np.empty(0)]
    for row in np.flatnonzero(terms.lengths):
        indices, scores = index.nearest(
            terms[row], weights[row], k + (text_hashes is not None)
        )
        if text_hashes is not None:
            non_self_positions = np.flatnonzero(
                examples["text_hash"][indices] != text_hashes[row]
            )[:k]
            indices = indices[non_self_positions]
            scores = scores[non_self_positions]
        n_neighbours[row] = len(indices)
        neighbours.append(indices)
        similarities.append(scores)
    return RaggedArray(
        np.concatenate(neighbours), lengths_to_offsets(n_neighbours)
    ), np.concatenate(similarities)


def _compute_toxic_vote_share(
    examples: dict, neighbours: RaggedArray, similarities: np.ndarray
) -> np.ndarray:
    """Return the toxic share of each text's distance-weighted neighbour vote."""
    weights = similarities / (1 - similarities + _MIN_DISTANCE)
    row_indices = neighbours.owners
    toxic_weights = np.bincount(
        row_indices, weights * examples["toxic"][neighbours.values], len(neighbours)
    )
    return toxic_weights / (
        np.bincount(row_indices, weights, len(neighbours)) + _NON_TOXIC_PRIOR_WEIGHT
    )


def _calibrate(labelled: DataFrame, examples: Broadcast, k: int) -> tuple[float, float]:
    """Fit Platt scaling to a histogram of the leave-one-out votes of the distinct labelled texts."""

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = RaggedArray.from_arrow(batch["terms"])
            counts = batch["counts"].flatten().to_numpy()
            knn_result = _find_nearest_neighbours(
                examples.value, terms, counts, k, batch["text_hash"].to_numpy()
            )
            yield pa.record_batch(
                {
                    "vote": _compute_toxic_vote_share(
                        examples.value, *knn_result
                    ).round(_VOTE_DECIMAL_PLACES),
                    "label": batch["label"],
                }
            )

    deduplicated = labelled.select("text_hash", "label", "terms", "counts").distinct()
    # Rows are small but expensive to search, so set the partition count explicitly rather than by data size.
    deduplicated = deduplicated.repartition(
        get_shuffle_partitions(labelled.sparkSession), "text_hash"
    )
    by_vote = deduplicated.mapInArrow(
        compute_votes, "vote double, label boolean"
    ).groupBy("vote")
    histogram = (
        by_vote.agg(F.count_if("label"), F.count_if(~F.col("label")))
        .toArrow()
        .sort_by("vote")
    )
    return fit_platt_scaling(*(column.to_numpy() for column in histogram.columns))


def fit_platt_scaling(
    votes: np.ndarray, n_toxic: np.ndarray, n_clean: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic curve to the counts and return its intercept and slope. Label smoothing keeps both finite."""
    smoothed_targets = n_toxic * (n_toxic.sum() + 1) / (n_toxic.sum() + 2) + n_clean / (
        n_clean.sum() + 2
    )
    features = np.column_stack([np.ones(len(votes)), votes])
    n = n_toxic + n_clean
    coefs = np.zeros(2)
    for _ in range(_CALIBRATION_STEPS):
        probabilities = sigmoid(features @ coefs)
        hessian = features.T * (
            n * probabilities * (1 - probabilities)
        ) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (smoothed_targets - n * probabilities)
        )
        coefs += step / max(1, np.abs(step).max())
    return float(coefs[0]), float(coefs[1])
