"""TF-IDF vectors over terms that discriminate between two classes of documents.

A term is either a lowercase alphanumeric token or its stem (a short prefix followed by ``-``), which
groups inflected forms in any language. An extra pooled term, indexed after the vocabulary, represents
the rest of the text. Without it, a single offensive word would dominate a long document's normalised vector.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import RaggedArray, TokenizedTexts, lengths_to_offsets
from larder.llm.documents import Arrays, iter_text_chunks, text_udf
from larder.sources.scratch import materialize_with_metrics

_STEM_LENGTHS = (4, 5)
# Number of top-ranked terms to select even when there are too few labels to reach significance.
_MIN_TERMS = 8


def select_discriminative_terms(
    labelled: DataFrame, max_terms: int, min_lift: float
) -> list[str]:
    """Select the terms in ``text`` most associated with the boolean ``label``, using a likelihood-ratio test.

    The significance threshold is corrected for multiple testing, so hardly any term passes by chance.
    With many labels even common words are significant, so a term must also be at least ``min_lift`` times
    as frequent in the positive class. Texts are deduplicated per label so that copies cannot bias the selection.
    """
    texts, label_metrics = materialize_with_metrics(
        labelled.select("text", "label").distinct(), n_positive=F.count_if("label")
    )
    n_docs = label_metrics["n_rows"]
    n_positive = label_metrics["n_positive"]
    partial_counts = texts.mapInArrow(
        _count_document_frequencies, "term string, n long, n_positive long"
    )
    term_stats = partial_counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("n_positive").alias("n_positive")
    )
    doc_freq = F.col("n")
    positive_freq = F.col("n_positive")
    alt_log_likelihood = _log_likelihood(positive_freq, doc_freq) + _log_likelihood(
        n_positive - positive_freq, n_docs - doc_freq
    )
    log_likelihood_ratio = (
        alt_log_likelihood - _log_likelihood(F.lit(n_positive), F.lit(n_docs))
    ).alias("evidence")
    meets_min_lift = positive_freq * float(n_docs - n_positive) >= (
        doc_freq - positive_freq
    ) * float(min_lift * n_positive)
    scored_terms, term_metrics = materialize_with_metrics(
        term_stats.where(doc_freq > 1).select(
            "term", log_likelihood_ratio, meets_min_lift.alias("is_marked")
        )
    )
    top_terms = (
        scored_terms.where("is_marked")
        .orderBy(F.desc("evidence"), "term")
        .take(max_terms)
    )
    threshold = np.log1p(term_metrics["n_rows"])
    return [
        row.term
        for rank, row in enumerate(top_terms)
        if rank < _MIN_TERMS or row.evidence >= threshold
    ]


def _log_likelihood(n_positive: Column, n: Column) -> Column:
    """Return the log-likelihood of ``n_positive`` successes in ``n`` Bernoulli trials at the maximum-likelihood rate."""
    return sum(
        F.zeroifnull(count * F.log(F.try_divide(count, n)))
        for count in (n_positive, n - n_positive)
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for texts, batch in iter_text_chunks(batches):
        words = _tokenize_words(texts)
        labels = np.asarray(batch["label"])
        for form in _words_and_stems(words.vocabulary):
            terms = form.dictionary_encode()
            doc_terms = _map_to_term_ids(words, terms.indices).as_sets()
            doc_freq = np.bincount(doc_terms.values, minlength=len(terms.dictionary))
            positive_freq = np.bincount(
                doc_terms.values[labels[doc_terms.owners]], minlength=len(doc_freq)
            )
            yield pa.record_batch(
                {"term": terms.dictionary, "n": doc_freq, "n_positive": positive_freq}
            )


def count_terms(text: Column | str, vocabulary: Sequence[str]) -> Column:
    """Apply :func:`term_counts` to ``text``, returning a struct column of ``terms`` and ``counts``."""
    vocabulary_array = pa.array(vocabulary, pa.string())

    def count_batch(texts: pa.Array) -> Arrays:
        terms, counts = term_counts(texts, vocabulary_array)
        return {
            "terms": terms.to_arrow(),
            "counts": terms.with_values(counts).to_arrow(),
        }

    return text_udf(count_batch, "terms array<long>, counts array<double>")(text)


def term_counts(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's terms as sorted indices into ``vocabulary``, with a parallel array of counts.

    Texts with at least one vocabulary term also get the pooled term. Its count is the square root of
    the word count, which is the L2 norm the vector would have if every word had its own dimension.
    """
    words = _tokenize_words(texts)
    pooled_id = len(vocabulary)
    ids_by_form = [
        _map_to_term_ids(words, pc.index_in(form, vocabulary))
        for form in _words_and_stems(words.vocabulary)
    ]
    flat_indices = np.concatenate(
        [ids.owners * (pooled_id + 1) + ids.values for ids in ids_by_form]
    )
    matched_rows = np.flatnonzero(sum(ids.lengths for ids in ids_by_form))
    unique_indices, counts = np.unique(
        np.append(flat_indices, matched_rows * (pooled_id + 1) + pooled_id),
        return_counts=True,
    )
    row_indices, term_ids = np.divmod(unique_indices, pooled_id + 1)
    counts = np.where(
        term_ids == pooled_id, np.sqrt(words.lengths[row_indices]), counts
    )
    return (
        RaggedArray(
            term_ids, lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
        ),
        counts,
    )


def compute_idf(
    vectors: DataFrame, n_docs: int, vocabulary: Sequence[str]
) -> np.ndarray:
    """Compute each term's smoothed IDF from the ``terms`` column. The pooled term has an IDF of 1."""
    term_stats = (
        vectors.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freq = np.bincount(
        term_stats["term"].to_numpy(),
        term_stats["count"].to_numpy(),
        len(vocabulary) + 1,
    )
    doc_freq[-1] = n_docs
    return 1 + np.log((1 + n_docs) / (1 + doc_freq))


def compute_normalized_tfidf(
    terms: RaggedArray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Compute TF-IDF weights, L2-normalised per row."""
    weights = counts * idf[terms.values]
    row_indices = terms.owners
    return weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices]


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\pL\pM\pN ]+", " "))
    )


def _words_and_stems(words: pa.Array) -> list[pa.Array]:
    """Return ``words`` and one array of stems per stem length. Words no longer than the stem length have a null stem."""

    def extract_stems(length: int) -> pa.Array:
        longer_words = pc.if_else(
            pc.greater(pc.utf8_length(words), length), words, None
        )
        return pc.utf8_rpad(
            pc.utf8_slice_codeunits(longer_words, 0, length), length + 1, "-"
        )

    return [words, *map(extract_stems, _STEM_LENGTHS)]


def _map_to_term_ids(words: TokenizedTexts, term_ids: pa.Array) -> RaggedArray:
    """Map each text's words to ``term_ids`` (aligned with ``words.vocabulary``), dropping words with a null ID."""
    encoded = words.mapped(term_ids.fill_null(-1))
    return encoded.where(encoded.values >= 0)
