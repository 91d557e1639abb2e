"""An interpolated modified Kneser-Ney model for each language of a corpus (Chen and Goodman, 1998).

The model is character-level, so it needs no tokenizer and supports scripts written without spaces.
Spark counts every n-gram of every text.

Entries are keyed by 64-bit hashes. The most frequent entries, up to a fixed limit, are broadcast as
sorted arrays and looked up by binary search. A log probability is a sum with one term per entry, so
rare entries are added through a join and the result does not depend on the broadcast limit.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.arrays import (
    RaggedArray,
    chain_hashes,
    hash_strings,
    factorize_hashes,
    lengths_to_offsets,
)
from larder.llm.documents import Arrays, iter_text_chunks, text_udf
from larder.operators.skew import Lookup, skew_join
from larder.sources.scratch import materialize, temporary_scratch

# Start and end sentinels. In the input text, these and NUL are replaced with U+FFFD.
TEXT_START, TEXT_END = "\x02", "\x03"
# Unigrams back off to a uniform distribution over all code points.
UNIFORM_PROBABILITY = 1 / (sys.maxunicode + 1)
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Each task pre-aggregates and flushes its counts once the buffer reaches this size.
_MAX_BUFFERED_COUNTS = 800_000
# Use smaller chunks because these arrays have one element per character rather than per word.
_CHUNK_BYTES = 768 << 10


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``entries`` has one row per n-gram and per context, and can be stored and queried like any table.

    ``key`` is the hash of ``language`` and ``gram``, bitwise inverted if ``is_context`` is true. ``value`` is
    the n-gram's log probability or the context's log backoff weight. ``gain`` is the correction to
    add to a score computed without the entry, and ``n_seen`` is the entry's corpus frequency.
    """

    entries: DataFrame
    order: int


def normalize_language(column_name: str = "lang") -> Column:
    """Coalesce null languages to the empty string, so null and empty values form one separate language."""
    return F.coalesce(column_name, F.lit("")).alias("language")


def fit_language_model(
    docs: DataFrame, order: int = 5, min_count: int = 2
) -> LanguageModel:
    """Count the n-grams of ``text`` for each ``lang`` and estimate the model.

    N-grams seen fewer than ``min_count`` times are pruned and their probability mass goes to lower
    orders. Otherwise the model would memorize noise in the corpus and score it as the most predictable text.
    """
    count_partition = partial(_count_ngrams, order=order)
    with temporary_scratch(docs.sparkSession) as materialize_result:
        partial_counts = docs.select(normalize_language(), "text").mapInArrow(
            count_partition, "language string, gram string, n_seen long"
        )
        top_order_ngrams = materialize(
            partial_counts.groupBy("language", "gram").agg(
                F.sum("n_seen").alias("n_seen")
            )
        )
        ngrams = top_order_ngrams.withColumn("n", F.col("n_seen")).union(
            _build_lower_order_ngrams(top_order_ngrams, order)
        )
        return LanguageModel(
            materialize_result(
                _interpolate(materialize(_apply_discounts(ngrams, min_count)), order)
            ),
            order,
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(buffer: list[tuple]) -> pa.RecordBatch:
        languages, *arrays = zip(*buffer)
        keys, ngrams, counts = map(np.concatenate, arrays)
        ngram_ids, unique_indices = factorize_hashes(keys)
        ngram_strings = pa.array(
            ngrams[unique_indices].view(f"<U{order}").ravel().tolist(), pa.string()
        )
        language = pa.concat_arrays(languages).take(unique_indices)
        n_seen = np.bincount(ngram_ids, counts).astype(np.int64)
        return pa.record_batch(
            {"language": language, "gram": ngram_strings, "n_seen": n_seen}
        )

    buffer = []
    for texts, rows in iter_text_chunks(batches, _CHUNK_BYTES):
        language_hashes = hash_strings(rows["language"])
        ngram_ids, ngrams, text_indices = _factorize_ngrams(
            texts, language_hashes, order
        )
        keys = _hash_ngrams(ngrams, language_hashes[text_indices])
        buffer.append(
            (
                rows["language"].take(text_indices),
                keys,
                ngrams,
                np.bincount(ngram_ids.values),
            )
        )
        if sum(len(counts) for *_, counts in buffer) >= _MAX_BUFFERED_COUNTS:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _suffix() -> Column:
    return F.substr("gram", F.lit(2))


def _context() -> Column:
    return F.left("gram", F.length("gram") - 1)


def _build_lower_order_ngrams(top_order_ngrams: DataFrame, order: int) -> DataFrame:
    """Derive the lower-order n-grams with their continuation count ``n``, the number of distinct preceding characters."""
    suffixes = F.array(
        *(F.right("gram", F.lit(length)) for length in range(2, order + 1))
    ).cast("array<string>")
    ngram_counts = (
        top_order_ngrams.withColumn("gram", F.explode(suffixes))
        .groupBy("language", "gram")
        .agg(F.sum("n_seen").alias("n"))
    )
    by_suffix = ngram_counts.groupBy("language", _suffix().alias("gram"))
    return materialize(
        by_suffix.agg(F.sum("n").alias("n_seen"), F.count("*").alias("n"))
    )


def _apply_discounts(ngrams: DataFrame, min_count: int) -> DataFrame:
    """Compute discounted probabilities (``own``) and context ``backoff`` weights, pruning n-grams below ``min_count``."""
    ngrams = ngrams.withColumn("order", F.length("gram"))
    n = F.col("n")
    counts_of_counts = {k: F.count_if(n == k) for k in (1, 2, 3, 4)}
    scale = F.try_divide(
        counts_of_counts[1], counts_of_counts[1] + 2 * counts_of_counts[2]
    )

    def estimate_discount(k: int) -> Column:
        estimate = k - (k + 1) * scale * F.try_divide(
            counts_of_counts[k + 1], counts_of_counts[k]
        )
        return F.when((estimate > 0) & (estimate < k), estimate).otherwise(
            FALLBACK_DISCOUNTS[k - 1]
        )

    discounts = ngrams.groupBy("language", "order").agg(
        F.array(*map(estimate_discount, (1, 2, 3))).alias("discounts")
    )
    meets_min_count = F.col("n_seen") >= min_count
    discount = F.when(
        meets_min_count, F.element_at("discounts", F.least(n, F.lit(3)).cast("int"))
    ).otherwise(n)
    # Window partitions are bounded: even a very frequent context has at most one row per character.
    context_window = Window.partitionBy("language", "context")
    return (
        Lookup.of(discounts)
        .join_to(ngrams, ["language", "order"])
        .select(
            "language",
            "gram",
            "order",
            "n",
            "n_seen",
            _context().alias("context"),
            discount.alias("taken"),
        )
        .withColumns(
            {
                "total": F.sum(n).over(context_window),
                "all_taken": F.sum("taken").over(context_window),
            }
        )
        .withColumns(
            {
                "own": (n - F.col("taken")) / F.col("total"),
                "backoff": F.col("all_taken") / F.col("total"),
            }
        )
        .where(meets_min_count)
        .select("language", "gram", "order", "n_seen", "own", "backoff")
    )


def _interpolate(discounted: DataFrame, order: int) -> DataFrame:
    """Build the model entries by interpolating each order's probabilities with those of the next lower order."""
    probability = F.col("own") + F.col("backoff") * F.col("shorter")
    ngrams_by_order = [
        discounted.where(F.col("order") == 1).withColumn(
            "shorter", F.lit(UNIFORM_PROBABILITY)
        )
    ]
    for length in range(2, order + 1):
        lower_order_ngrams = ngrams_by_order[-1].select(
            "language", F.col("gram").alias("suffix"), probability.alias("shorter")
        )
        current_ngrams = discounted.where(F.col("order") == length).withColumn(
            "suffix", _suffix()
        )
        ngrams_by_order.append(
            current_ngrams.join(lower_order_ngrams, ["language", "suffix"]).drop(
                "suffix"
            )
        )
    ngrams = reduce(DataFrame.unionByName, ngrams_by_order).select(
        "language",
        "gram",
        F.lit(False).alias("is_context"),
        F.log(probability).alias("value"),
        F.log(probability / (F.col("backoff") * F.col("shorter"))).alias("gain"),
        "n_seen",
    )
    log_backoff = F.log(F.max("backoff"))
    contexts = discounted.groupBy("language", _context()).agg(
        F.lit(True), log_backoff, log_backoff, F.sum("n_seen")
    )

    def compute_keys(
        ngram_strings: pa.Array, languages: pa.Array, is_context: pa.Array
    ) -> pa.Array:
        code_points = (
            ngram_strings.to_numpy(zero_copy_only=False)
            .astype(f"<U{order}")
            .view("<u4")
            .reshape(-1, order)
        )
        keys = _hash_ngrams(code_points, hash_strings(languages)).view(np.int64)
        return pa.array(np.where(is_context, ~keys, keys))

    return ngrams.union(contexts).withColumn(
        "key", text_udf(compute_keys, "long")("gram", "language", "is_context")
    )


def compute_log_probabilities(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_entries: int = 2_000_000,
    measure: Callable[[pa.Array], Arrays] = lambda texts: {},
    measured: Sequence[str] = (),
) -> DataFrame:
    """Return ``docs`` with ``text`` replaced by its ``log_probability`` (natural log, including the end sentinel).

    At most ``max_broadcast_entries`` entries of 16 bytes each are broadcast. Languages missing from the model
    fall back to a uniform distribution over code points. ``measure`` computes the extra integer columns named
    in ``measured`` within the same UDF, which avoids a second Python worker per task.
    """
    spark, order = docs.sparkSession, model.order
    is_frequent, has_rare = _split_by_frequency(model.entries, max_broadcast_entries)
    frequent_entries = (
        model.entries.where(is_frequent).select("key", "value").toArrow().sort_by("key")
    )
    broadcast_arrays = spark.sparkContext.broadcast(
        (frequent_entries["key"].to_numpy(), frequent_entries["value"].to_numpy())
    )

    def score_batch(texts: pa.Array, languages: pa.Array) -> Arrays:
        return {
            **_score_texts(
                texts, hash_strings(languages), *broadcast_arrays.value, order, has_rare
            ),
            **measure(texts),
        }

    fields = [
        "known double",
        "missed array<struct<key: long, times: long>>",
        *(f"{name} long" for name in measured),
    ]
    scores = text_udf(score_batch, ", ".join(fields), _CHUNK_BYTES)(
        "text", normalize_language()
    )
    scored = docs.select(
        F.struct("*").dropFields("text", "log_probability").alias("row"),
        scores.alias("scores"),
    )
    with temporary_scratch(spark) as materialize_result:
        rows = scored.select("row", "scores.*", F.lit(0.0).alias("gain"))
        if has_rare:
            rows = materialize(
                rows.drop("gain").withColumn(
                    "row_number", F.monotonically_increasing_id()
                )
            )
            lookup_misses = rows.select("row_number", F.inline("missed"))
            gains = skew_join(
                lookup_misses,
                model.entries.where(~is_frequent).select("key", "gain"),
                ["key"],
            )
            total_gains = gains.groupBy("row_number").agg(
                F.sum(F.col("times") * F.col("gain")).alias("gain")
            )
            rows = rows.join(total_gains, "row_number", "left")
        return materialize_result(
            rows.select(
                "row.*",
                *measured,
                (F.col("known") + F.zeroifnull("gain")).alias("log_probability"),
            )
        )


def _split_by_frequency(entries: DataFrame, limit: int) -> tuple[Column, bool]:
    """Return a predicate selecting at most ``limit`` of the most frequent entries, and whether it excludes any."""
    frequency_bucket = F.floor(F.log2("n_seen"))
    n_entries = 0
    for bucket, count in sorted(
        entries.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (n_entries := n_entries + count) > limit:
            return frequency_bucket > bucket, True
    return F.lit(True), False


def _hash_ngrams(ngrams: np.ndarray, language_hashes: np.ndarray) -> np.ndarray:
    """Hash each row of code points, seeded with its language hash. Trailing zero padding is ignored."""
    return reduce(
        lambda acc, code_points: np.where(
            code_points > 0, chain_hashes(acc, code_points), acc
        ),
        ngrams.T,
        language_hashes,
    )


def _factorize_ngrams(
    texts: pa.Array, language_hashes: np.ndarray, order: int
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return each text's n-gram ids and, for each id, its code points and the index of one text that contains it."""
    sanitized = pc.replace_substring_regex(
        texts, rf"[\x00{TEXT_START}{TEXT_END}]", "�"
    ).to_pylist()
    padded = [TEXT_START * (order - 1) + text + TEXT_END for text in sanitized]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    hashes = RaggedArray(
        code_points.astype(np.uint64),
        lengths_to_offsets(np.array(list(map(len, padded)))),
    ).windows(order)
    ngram_ids, unique_indices = factorize_hashes(
        hashes.values + np.repeat(language_hashes, hashes.lengths)
    )
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), hashes.lengths)[
        unique_indices
    ]
    return (
        hashes.with_values(ngram_ids),
        sliding_window_view(code_points, order)[
            unique_indices + text_indices * (order - 1)
        ],
        text_indices,
    )


def _score_texts(
    texts: pa.Array,
    language_hashes: np.ndarray,
    keys: np.ndarray,
    values: np.ndarray,
    order: int,
    track_misses: bool,
) -> Arrays:
    """Score texts by looking up each distinct n-gram in the sorted ``keys``, backing off to lower orders on a miss.

    If ``track_misses`` is set, ``missed`` lists the keys that were not found for each text.
    """
    ngram_ids, ngrams, text_indices = _factorize_ngrams(texts, language_hashes, order)
    log_probs = np.zeros(len(ngrams))
    missed_ids = []
    missed_keys = []

    def accumulate_scores(
        pending_ids: np.ndarray, code_points: np.ndarray, is_context: bool
    ) -> np.ndarray:
        lookup_keys = _hash_ngrams(
            code_points, language_hashes[text_indices[pending_ids]]
        ).view(np.int64)
        lookup_keys = ~lookup_keys if is_context else lookup_keys
        # Search in ascending key order for better CPU cache locality.
        sort_order = np.argsort(lookup_keys)
        positions = np.empty(len(lookup_keys), np.int64)
        positions[sort_order] = np.searchsorted(keys, lookup_keys[sort_order])
        is_found = positions < len(keys)
        is_found[is_found] = keys[positions[is_found]] == lookup_keys[is_found]
        log_probs[pending_ids[is_found]] += values[positions[is_found]]
        missed_ids.append(pending_ids[~is_found & track_misses])
        missed_keys.append(lookup_keys[~is_found & track_misses])
        return ~is_found

    pending_ids = np.arange(len(ngrams))
    for _ in range(order):
        is_missing = accumulate_scores(pending_ids, ngrams, is_context=False)
        pending_ids, ngrams = pending_ids[is_missing], ngrams[is_missing]
        accumulate_scores(pending_ids, ngrams[:, :-1], is_context=True)
        ngrams = ngrams[:, 1:]
    log_probs[pending_ids] += math.log(UNIFORM_PROBABILITY)

    all_missed_ids = np.concatenate(missed_ids)
    n_misses = np.bincount(all_missed_ids, minlength=len(log_probs))
    misses_by_ngram = RaggedArray(
        np.concatenate(missed_keys)[np.argsort(all_missed_ids, kind="stable")],
        lengths_to_offsets(n_misses),
    )
    ids_with_misses = ngram_ids.where((n_misses > 0)[ngram_ids.values])
    text_ngram_pairs, counts = np.unique(
        ids_with_misses.owners * len(log_probs) + ids_with_misses.values,
        return_counts=True,
    )
    misses = misses_by_ngram.take(text_ngram_pairs % len(log_probs))
    offsets = misses.offsets[
        lengths_to_offsets(
            np.bincount(text_ngram_pairs // len(log_probs), minlength=len(texts))
        )
    ]
    miss_structs = pa.record_batch(
        {"key": misses.values, "times": np.repeat(counts, misses.lengths)}
    ).to_struct_array()
    partial_scores = np.add.reduceat(
        log_probs[ngram_ids.values], ngram_ids.offsets[:-1]
    )
    return {
        "known": partial_scores,
        "missed": pa.ListArray.from_arrays(offsets, miss_structs),
    }
