"""Quality filters for documents that are too short, repetitive, or perplexity outliers for their language.

Under a language model of the corpus, unusually high perplexity indicates noise or mislabelled text, and
unusually low perplexity indicates filler or boilerplate. Each language therefore has lower and upper bounds.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import RaggedArray, TokenizedTexts, split_lines
from larder.llm.documents import Arrays
from larder.llm.kneser_ney import (
    LanguageModel,
    fit_language_model,
    normalize_language,
    compute_log_probabilities,
)
from larder.operators.skew import Lookup
from larder.sources.scratch import temporary_scratch

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Round log perplexities to this many decimal places to bound the memory needed for exact medians.
_DECIMAL_PLACES = 3
# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_TO_STDDEV = 1.4826
# Two standard errors of a MAD over n values equal MAD * this factor / sqrt(n).
_MAD_UNCERTAINTY_FACTOR = 2.33
# Floor on the standard deviation, for languages whose texts are mostly identical.
_MIN_STDDEV = 0.15
# Word count at which sampling noise affects perplexity about as much as style and topic do.
_STABLE_WORD_COUNT = 400


def apply_quality_rules(
    docs: DataFrame,
    model: LanguageModel | None = None,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    n_stddevs: float = 4.0,
) -> DataFrame:
    """Evaluate the quality rules on documents with ``doc_id``, ``text`` and ``lang`` columns.

    If ``model`` is omitted, a language model is fitted on all of ``docs``. Returns ``doc_id`` and:

    * ``n_words`` (split on ASCII whitespace), ``word_chars`` (characters in those words), ``n_symbols``
      (symbols among those characters), ``n_dup_lines`` (non-blank lines that duplicate an earlier line)
      and ``n_repeat_words`` (words covered by an 8-gram that occurs more than once in the text);
    * ``base_failed``: the text has too few words or too many repeated words. Empty and null texts fail;
    * ``kept``: the text passed the base rules and ``log_perplexity`` is between ``lower_band`` and ``upper_band``.

    Perplexity is normalised by the number of words containing a letter or digit, plus one end-of-text
    token. The bounds are ``n_stddevs`` robust standard deviations either side of the median over the
    language's documents that passed the base rules. They widen for short texts and for languages with
    few passing documents, and are null for languages with none.
    """
    texts = docs.select("doc_id", "text", "lang")
    stat_columns = (*COUNT_COLUMNS, "n_proper_words")
    n_words = F.col("n_words")
    n_tokens = F.col("n_proper_words") + 1
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    with temporary_scratch(docs.sparkSession) as persist_result:
        scored = compute_log_probabilities(
            texts,
            model or fit_language_model(texts),
            measure=_compute_text_stats,
            measured=stat_columns,
        ).select(
            "doc_id",
            *COUNT_COLUMNS,
            normalize_language(),
            base_failed.alias("base_failed"),
            (-F.col("log_probability") / n_tokens).alias("log_perplexity"),
            F.sqrt(1 + _STABLE_WORD_COUNT / n_tokens).alias("leeway"),
        )
        scored = _with_language_aggregate(
            scored, _rounded_median(F.col("log_perplexity")).alias("median")
        )
        mad = _rounded_median(
            F.abs(F.col("log_perplexity") - F.col("median")) / F.col("leeway")
        )
        scored = _with_language_aggregate(
            scored,
            (mad * (1 + _MAD_UNCERTAINTY_FACTOR / F.sqrt(F.count("*")))).alias("mad"),
        )
        margin = (
            n_stddevs
            * F.greatest(_MAD_TO_STDDEV * F.col("mad"), F.lit(_MIN_STDDEV))
            * F.col("leeway")
        )
        lower = F.col("median") - margin
        upper = F.col("median") + margin
        passes_rules = ~F.col("base_failed") & F.col("log_perplexity").between(
            lower, upper
        )
        result_columns = (
            passes_rules.alias("kept"),
            "log_perplexity",
            lower.alias("lower_band"),
            upper.alias("upper_band"),
        )
        return persist_result(
            scored.select("doc_id", *COUNT_COLUMNS, "base_failed", *result_columns)
        )


def _rounded_median(value: Column) -> Column:
    return F.median(F.round(value, _DECIMAL_PLACES))


def _with_language_aggregate(df: DataFrame, aggregate: Column) -> DataFrame:
    """Add a per-language ``aggregate`` to ``df``, computed over the rows that passed the base rules."""
    language_stats = df.where(~F.col("base_failed")).groupBy("language").agg(aggregate)
    return Lookup.of(language_stats).join_to(df, ["language"], "left")


def _compute_text_stats(texts: pa.Array) -> Arrays:
    lines, line_offsets = split_lines(texts)
    line_words = TokenizedTexts.of(lines)
    words = line_words.regrouped(line_offsets)
    non_blank_lines = RaggedArray(
        lines.dictionary_encode().indices.to_numpy(), line_offsets
    ).where(line_words.lengths > 0)
    return {
        "n_words": words.lengths,
        "word_chars": words.mapped(pc.utf8_length(words.vocabulary)).sums(),
        "n_symbols": words.mapped(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ).sums(),
        "n_dup_lines": non_blank_lines.lengths - non_blank_lines.as_sets().lengths,
        "n_repeat_words": _count_repeated_words(words.local_hashes()),
        "n_proper_words": words.mapped(
            pc.match_substring_regex(words.vocabulary, r"[\pL\pN]")
        ).sums(),
    }


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text.

    To avoid double counting overlaps, each repeated n-gram contributes only its words before the next one starts.
    """
    ngrams = words.windows(REPEAT_WINDOW)
    starts = np.arange(len(ngrams.values)) + ngrams.owners * (REPEAT_WINDOW - 1)
    repeated_starts = ngrams.with_values(starts).where(ngrams.occurrences() > 1)
    gaps = np.diff(repeated_starts.values, append=np.iinfo(np.int64).max)
    return repeated_starts.with_values(np.minimum(gaps, REPEAT_WINDOW)).sums()
