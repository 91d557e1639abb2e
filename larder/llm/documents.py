"""Shared Spark helpers for passing document text to Python workers and joining results back to their rows."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.skew import Lookup

# Content-based join key that works even with null or duplicate ids. Neither column is ever null.
ROW_KEY = ["id_hash", "text_hash"]

Arrays = Mapping[str, pa.Array | np.ndarray]

# Target amount of text a Python worker processes at once. A longer text is never split.
CHUNK_BYTES = 2 << 20


def row_key() -> list[Column]:
    return [id_hash(), F.xxhash64("text").alias("text_hash")]


def id_hash() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long")).alias("id_hash")


def join_by_row_key(docs: DataFrame, lookup: Lookup, how: str = "left") -> DataFrame:
    """Join ``lookup`` on :data:`ROW_KEY`, nesting the ``docs`` columns in a ``row`` struct to avoid name collisions."""
    return lookup.join_to(
        docs.select(F.struct("*").alias("row"), *row_key()), ROW_KEY, how
    )


def text_udf(
    func: Callable[..., pa.Array | Arrays],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps non-null texts and any extra columns to one value per row.

    A mapping of arrays is returned as a struct. Each task has its own copy of ``func``, which may keep a cache.
    """

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_with_memory_release(batches):
            # Spark passes multiple columns as a tuple, and a single column as a plain array.
            texts, *extra_columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in _chunk_slices(texts, chunk_bytes):
                result = func(
                    texts[chunk].fill_null(""),
                    *(column[chunk] for column in extra_columns)
                )
                yield (
                    pa.record_batch(result).to_struct_array()
                    if isinstance(result, Mapping)
                    else result
                )

    # Mark as nondeterministic so the optimizer does not duplicate the call in filters and in each field access.
    return F.arrow_udf(apply_in_chunks, result_type).asNondeterministic()


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.Array, pa.RecordBatch]]:
    """Yield ``(texts, rows)`` chunks for use in ``mapInArrow``, replacing nulls in ``texts`` with empty strings."""
    for batch in iter_with_memory_release(batches):
        for chunk in _chunk_slices(batch["text"], chunk_bytes):
            yield batch["text"][chunk].fill_null(""), batch[chunk]


def iter_with_memory_release(batches: Iterator) -> Iterator:
    """Yield a task's ``batches``, releasing unused Arrow memory after each one.

    Otherwise the pool holds its peak allocation for the worker's lifetime, unavailable to NumPy or later tasks.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def _chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    chunk_starts = np.flatnonzero(np.diff(cumulative_bytes // chunk_bytes, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals into sorted, disjoint ``spans`` per :data:`ROW_KEY`."""
    span_window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(*ROW_KEY, "start", "end")
        .distinct()
        .withColumn("opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True)))
        .withColumn("island", F.count_if("opens").over(span_window))
        .groupBy(*ROW_KEY, "island")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def spans_or_empty() -> Column:
    """Return the ``spans`` column, defaulting to an empty array for rows unmatched by a left join."""
    return F.coalesce("spans", F.array().cast("array<struct<start: int, end: int>>"))


def covered_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
