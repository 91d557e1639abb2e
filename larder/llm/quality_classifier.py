"""Document quality classifier trained with positive-unlabelled (PU) learning, using trusted documents as positives.

Given the class prior (the fraction of the corpus that is high quality), the negative-class risk is the
risk on the whole corpus minus the prior times the risk on the trusted documents. Training minimises this
unbiased risk estimate but clamps the difference at zero to prevent overfitting (Kiryo et al., 2017).
The model is additive in the :mod:`larder.llm.style` features, so with logistic loss the objective is
convex and converges in a few Newton steps. Each step is one full pass over the documents, with no sampling.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import RaggedArray, sigmoid
from larder.llm.documents import text_udf
from larder.llm.style import STYLE_FEATURES, extract_style_features
from larder.operators.skew import skew_join
from larder.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_scratch,
)

# Number of evenly spaced knots in each feature's linear spline.
_KNOTS = 9
_N_WEIGHTS = len(STYLE_FEATURES) * _KNOTS
_SCORE_BINS = 512
# The class prior is estimated from an initial model. That model only has to rank documents, so it can assume any prior.
_RANKING_PRIOR, _RANKING_STEPS = 0.5, 2
_RISK_TOLERANCE = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Fitted ``weights`` and the class ``prior``, the estimated fraction of high-quality documents in the training corpus."""

    weights: np.ndarray
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that ``text`` is high quality. Null is scored as an empty string."""
        weights = self.weights
        return text_udf(
            lambda texts: pa.array(
                sigmoid(
                    _expand_spline_features(extract_style_features(texts)) @ weights
                )
            ),
            "double",
        )(text)


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, l2_penalty: float = 0.05, max_steps: int = 12
) -> QualityModel:
    """Fit a model with all ``docs`` as unlabelled examples and those whose ``doc_id`` is in ``trusted`` as positives.

    The regularisation strength is ``l2_penalty`` divided by the square root of the number of trusted
    documents. Null and unknown IDs are ignored. If there are no trusted documents, every text scores 0.5.
    """
    style_udf = text_udf(
        lambda texts: _to_list_array(extract_style_features(texts)), "array<float>"
    )
    labels = trusted.select("doc_id", F.lit(True).alias("is_trusted")).distinct()
    weights = np.zeros(_N_WEIGHTS)
    with temporary_scratch(docs.sparkSession):
        style_features = materialize(
            docs.select("doc_id", style_udf("text").alias("style"))
        )
        labelled = (
            skew_join(style_features, labels, ["doc_id"], "left")
            .drop("doc_id")
            .fillna({"is_trusted": False})
        )
        examples, metrics = materialize_with_metrics(
            labelled, n_trusted=F.count_if("is_trusted")
        )
        if not metrics["n_trusted"]:
            return QualityModel(weights, _RANKING_PRIOR)
        reg_param = l2_penalty / math.sqrt(metrics["n_trusted"])
        ranking_fit = _minimise_risk(
            examples,
            _evaluate(examples, weights),
            _RANKING_PRIOR,
            reg_param,
            _RANKING_STEPS,
        )
        prior = estimate_prior(
            ranking_fit.trusted.histogram, ranking_fit.corpus.histogram
        )
        return QualityModel(
            _minimise_risk(examples, ranking_fit, prior, reg_param, max_steps).weights,
            prior,
        )


def estimate_prior(
    trusted_histogram: np.ndarray,
    corpus_histogram: np.ndarray,
    significance_level: float = 0.1,
) -> float:
    """Estimate the class prior from score histograms using best bin estimation (Garg et al., 2021).

    Above a score threshold that only positives reach, the ratio of corpus tail mass to trusted tail
    mass equals the prior. The threshold that minimises the ratio's upper confidence bound is used.
    """
    histograms = (trusted_histogram, corpus_histogram)
    trusted_tail, corpus_tail = (
        np.cumsum(counts[::-1]) / counts.sum() for counts in histograms
    )
    error_bound = sum(
        math.sqrt(math.log(4 / significance_level) / (2 * counts.sum()))
        for counts in histograms
    )
    trusted_tail, corpus_tail = (
        trusted_tail[trusted_tail > 0],
        corpus_tail[trusted_tail > 0],
    )
    best_bin = np.argmin((corpus_tail + error_bound) / trusted_tail)
    return float(min(corpus_tail[best_bin] / trusted_tail[best_bin], 1))


class _MeanStats(NamedTuple):
    """Mean negative-label loss, its gradient, mean features and score histogram for a set of documents."""

    loss: float
    gradient: np.ndarray
    features: np.ndarray
    histogram: np.ndarray


class _Evaluation(NamedTuple):
    """Statistics from evaluating ``weights`` in one pass over the data."""

    weights: np.ndarray
    trusted: _MeanStats
    corpus: _MeanStats
    curvature: np.ndarray

    def bad_risk(self, prior: float) -> float:
        return self.corpus.loss - prior * self.trusted.loss

    def objective(self, prior: float, reg_param: float) -> float:
        # The logistic loss for the positive label equals the loss for the negative label minus the margin.
        positive_risk = prior * (
            self.trusted.loss - self.trusted.features @ self.weights
        )
        return (
            positive_risk
            + max(self.bad_risk(prior), 0)
            + reg_param / 2 * self.weights @ self.weights
        )

    def newton_step(self, prior: float, reg_param: float) -> np.ndarray:
        """Compute the Newton step, scaling its negative-class component so that class's risk stays non-negative."""
        positive_gradient = (
            prior * (self.trusted.gradient - self.trusted.features)
            + reg_param * self.weights
        )
        negative_gradient = self.corpus.gradient - prior * self.trusted.gradient
        hessian = self.curvature + reg_param * np.eye(_N_WEIGHTS)
        positive_step, negative_step = -np.linalg.solve(
            hessian, np.column_stack([positive_gradient, negative_gradient])
        ).T
        scale = (self.bad_risk(prior) + negative_gradient @ positive_step) / max(
            -negative_gradient @ negative_step, 1e-12
        )
        return positive_step + np.clip(scale, 0, 1) * negative_step


def _minimise_risk(
    examples: DataFrame,
    best: _Evaluation,
    prior: float,
    reg_param: float,
    max_steps: int,
) -> _Evaluation:
    """Run Newton's method from ``best`` with backtracking, halving any step that increases the objective."""
    step = best.newton_step(prior, reg_param)
    for _ in range(max_steps):
        candidate = _evaluate(examples, best.weights + step)
        improvement = best.objective(prior, reg_param) - candidate.objective(
            prior, reg_param
        )
        best, step = (
            (candidate, candidate.newton_step(prior, reg_param))
            if improvement >= 0
            else (best, step / 2)
        )
        if abs(improvement) < _RISK_TOLERANCE:
            break
    return best


def _evaluate(examples: DataFrame, weights: np.ndarray) -> _Evaluation:
    """Evaluate ``weights`` in one pass, reducing each partition to a fixed-size vector and summing those vectors."""
    sizes = [1, _N_WEIGHTS, _N_WEIGHTS, _SCORE_BINS] * 2 + [_N_WEIGHTS**2]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (_compute_batch_sums(batch, weights) for batch in batches),
            np.zeros(sum(sizes)),
        )
        yield pa.record_batch({"sums": _to_list_array(total[None, :])})

    sums = examples.mapInArrow(sum_partition, "sums array<double>").agg(
        Summarizer.sum(array_to_vector(F.col("sums")))
    )
    parts = np.split(sums.first()[0].toArray(), np.cumsum(sizes)[:-1])
    trusted_stats, corpus_stats = (
        _MeanStats(
            loss[0] / counts.sum(),
            gradient / counts.sum(),
            features / counts.sum(),
            counts,
        )
        for loss, gradient, features, counts in (parts[:4], parts[4:8])
    )
    return _Evaluation(
        weights,
        trusted_stats,
        corpus_stats,
        parts[8].reshape(_N_WEIGHTS, -1) / corpus_stats.histogram.sum(),
    )


def _compute_batch_sums(batch: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    features = _expand_spline_features(
        batch["style"].flatten().to_numpy().reshape(-1, len(STYLE_FEATURES))
    )
    margins = features @ weights
    scores = sigmoid(margins)
    losses = np.logaddexp(0, margins)
    bins = np.minimum(scores * _SCORE_BINS, _SCORE_BINS - 1).astype(np.int64)
    parts = []
    for mask in (np.asarray(batch["is_trusted"], float), np.ones(len(margins))):
        histogram = np.bincount(bins, mask, _SCORE_BINS)
        parts += [
            [mask @ losses],
            (mask * scores) @ features,
            mask @ features,
            histogram,
        ]
    weighted_features = features * np.sqrt(scores * (1 - scores))[:, None]
    return np.concatenate([*parts, (weighted_features.T @ weighted_features).ravel()])


def _expand_spline_features(style_features: np.ndarray) -> np.ndarray:
    """Expand each feature into a linear spline basis by interpolating between its two nearest knots."""
    distances = np.abs(style_features[:, :, None] * (_KNOTS - 1) - np.arange(_KNOTS))
    return np.maximum(1 - distances, 0).reshape(-1, _N_WEIGHTS)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()
