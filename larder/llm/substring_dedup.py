"""Deduplicate paragraphs across documents using MinHash LSH.

Paragraphs with colliding bands are verified exactly and clustered by connected components. Each cluster
is kept in the document with the smallest ID and removed from all others. There are two kinds of paragraph:

* A *line* of at least ``min_words`` words. Lines match if the Jaccard similarity of their shingles
  meets the threshold, and the LSH bands are tuned for that threshold.
* A *sliding window* of ``min_words`` consecutive words, since copied passages can also start mid-line
  or span short lines. Windows must match exactly, so one band of one MinHash gives full recall.
  Adjacent windows usually share that MinHash, so they are shuffled together as a single *run*.

Shorter lines are banded and verified in *blocks* of consecutive lines totalling at least ``min_words``.
Blocks overlap, so connected components would transitively link a copied block to original text through
its neighbours. A block is therefore removed only if it directly matches a block or line in an earlier
document. A line that directly matches an earlier block is also removed.

Lines, runs and blocks are collectively called *units*. Words are split on ASCII whitespace, and only
ASCII letters are lowercased.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import total
from larder.llm.arrays import RaggedArray, TokenizedTexts, chain_hashes, split_lines
from larder.llm.buckets import (
    as_fraction,
    find_bucket_components,
    find_nodes_with_predecessor,
)
from larder.llm.documents import (
    ROW_KEY,
    covered_length,
    id_hash,
    join_by_row_key,
    merge_spans,
    row_key,
    spans_or_empty,
    iter_text_chunks,
    text_udf,
)
from larder.llm.minhash import LSHBanding
from larder.operators.passes import count_passes, compute_in_passes
from larder.operators.skew import (
    GROUP_SIZE_COLUMN,
    Lookup,
    skew_join,
    with_group_aggregates,
)
from larder.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_scratch,
)

# A line or run covering words [``start``, ``end``) of one row. Identical units have the same ``node``.
# A block is shingled as a single line, so ``is_line`` is also true for blocks.
_UNIT_SCHEMA = (
    "doc_id long, text_hash long, start int, end int, is_line boolean, node long"
)
_SPAN_KEY = ["doc_id", "text_hash", "start", "end"]
_UNIT_COLUMNS = [*_SPAN_KEY, "is_line", "node"]
# Overlapping blocks duplicate each word up to ``min_words`` times, so limit the number of units shingled per batch.
_UNITS_PER_BATCH = 4_096
_WORD_PATTERN = re.compile(r"[^ \t-\r]+")


@dataclass(frozen=True)
class DedupConfig:
    """Duplicate detection settings.

    ``recall`` is the minimum probability that two lines with similarity exactly at ``threshold`` are compared.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("shingle_words must be from 1 to min_words")


def find_duplicate_spans(
    docs: DataFrame, config: DedupConfig = DedupConfig()
) -> DataFrame:
    """Return ``doc_id``, the duplicate word ``spans``, their total ``n_removed_words`` and the deduplicated ``text``.

    Only cross-document duplicates count. Rows with the same ID are treated as one document. Rows with a null
    ID are left unchanged and never cause removals elsewhere. Texts without duplicates, including nulls, are unchanged.
    """
    spans = spans_or_empty()
    deduplicated = _deduplicate_texts(docs.select("doc_id", "text"), config)
    return deduplicated.select(
        "row.doc_id",
        covered_length(spans).alias("n_removed_words"),
        spans.alias("spans"),
        "text",
    )


def remove_duplicate_spans(
    docs: DataFrame, config: DedupConfig = DedupConfig()
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`find_duplicate_spans`, preserving all other columns of ``docs``.

    Rows that have all their words removed are dropped.
    """
    remaining = _deduplicate_texts(docs, config).where(
        F.isnull("spans") | (F.col("text") != "")
    )
    return remaining.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _deduplicate_texts(docs: DataFrame, config: DedupConfig) -> DataFrame:
    """Return each input ``row`` with its duplicate ``spans`` (null if none) and its deduplicated ``text``."""
    texts = docs.where(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), *row_key(), "text"
    )
    with temporary_scratch(docs.sparkSession) as persist_result:
        candidates, duplicate_blocks = _match_bands(texts, config)
        paragraphs = materialize(_cluster_units(candidates, texts, config))
        doc_id_bounds = (F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
        cross_doc_matches = with_group_aggregates(
            paragraphs,
            ["cluster"],
            *doc_id_bounds,
            having=F.col("keeper") < F.col("last"),
        )
        duplicates = (
            cross_doc_matches.where("doc_id > keeper")
            .select(duplicate_blocks.columns)
            .union(duplicate_blocks)
        )
        spans_to_remove = persist_result(merge_spans(duplicates.select("*", id_hash())))
    has_spans = F.isnotnull("spans")
    return (
        join_by_row_key(docs, Lookup.of(spans_to_remove))
        .withColumn(
            "cut",
            text_udf(_remove_spans_batch, "string")(
                F.when(has_spans, F.col("row.text")), "spans"
            ),
        )
        .select(
            "row",
            "spans",
            F.when(has_spans, F.col("cut")).otherwise(F.col("row.text")).alias("text"),
        )
    )


def _match_bands(texts: DataFrame, config: DedupConfig) -> tuple[DataFrame, DataFrame]:
    """Return the results of :func:`_find_colliding_units` and :func:`_find_duplicate_blocks`.

    The bands use nearly as much disk space as the texts, so they are shuffled in passes and released early.
    """
    spark = texts.sparkSession
    with temporary_scratch(spark) as persist_result:
        with temporary_scratch(spark) as persist_earliest:
            units, metrics = materialize_with_metrics(
                _build_unit_signatures(texts, config), n_bands=total(F.size("bands"))
            )
            n_passes = count_passes(spark, metrics["n_bands"])
            with temporary_scratch(spark):
                banded = units.where(~F.col("is_block")).select(
                    *_UNIT_COLUMNS, F.explode("bands").alias("band")
                )
                candidates = persist_result(
                    compute_in_passes(
                        banded, "band", _find_colliding_units, n_passes
                    ).distinct()
                )
            earliest_units = compute_in_passes(
                units.where("is_line"),
                "node",
                _get_earliest_units,
                n_passes,
                persist_earliest,
            )
        return candidates, persist_result(
            _find_duplicate_blocks(earliest_units, texts, config, n_passes)
        )


def _build_unit_signatures(texts: DataFrame, config: DedupConfig) -> DataFrame:
    """Extract all lines, blocks and runs, each with an ``is_block`` flag and its LSH ``bands``."""
    banding = LSHBanding.tuned(config.threshold, config.recall)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, batch in iter_text_chunks(batches):
            lines, line_offsets = split_lines(pc.ascii_lower(chunk))
            line_words = TokenizedTexts.of(lines).hashes()
            words = RaggedArray(line_words.values, line_words.offsets[line_offsets])
            yield from _build_line_and_block_units(
                batch, words, line_words, config, banding
            )
            yield _build_run_units(batch, words, config)

    return texts.mapInArrow(
        compute_signatures, f"{_UNIT_SCHEMA}, is_block boolean, bands array<long>"
    )


def _find_colliding_units(banded: DataFrame) -> DataFrame:
    """Return the units that share a band, once per ``bucket``. The bucket is null if all units in the band are identical."""
    bucket = F.nullif(F.min("node"), F.max("node")).alias("bucket")
    candidates = with_group_aggregates(
        banded, ["band"], bucket, having=F.col(GROUP_SIZE_COLUMN) > 1
    )
    return candidates.select(*_UNIT_COLUMNS, "bucket").distinct()


def _build_line_and_block_units(
    batch: pa.RecordBatch,
    words: RaggedArray,
    lines: RaggedArray,
    config: DedupConfig,
    banding: LSHBanding,
) -> Iterator[pa.RecordBatch]:
    line_row_indices = (
        np.searchsorted(words.offsets, lines.offsets[:-1], side="right") - 1
    )
    long_lines = np.flatnonzero(lines.lengths >= config.min_words)
    bounds = np.hstack(
        [
            [long_lines, long_lines],
            _find_block_bounds(lines, line_row_indices, config.min_words),
        ]
    )
    for offset in range(0, bounds.shape[1], _UNITS_PER_BATCH):
        first_lines, last_lines = bounds[:, offset : offset + _UNITS_PER_BATCH]
        row_indices = line_row_indices[first_lines]
        starts = lines.offsets[first_lines]
        ends = lines.offsets[last_lines + 1]
        shingles = words.slices(starts, ends).windows(config.shingle_words)
        starts = starts - words.offsets[row_indices]
        ends = ends - words.offsets[row_indices]
        yield _build_unit_batch(
            batch,
            row_indices,
            starts,
            ends,
            True,
            shingles,
            banding.bands(shingles),
            first_lines < last_lines,
        )


def _find_block_bounds(
    lines: RaggedArray, row_indices: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the first and last line index of every block as an array of shape ``(2, n_blocks)``.

    Each short line starts and ends a minimal block of at least ``min_words`` words, so a passage is
    found regardless of its context. Edits affect similarity less in longer texts, so each maximal
    segment of short lines is also a block, as is each part of a segment between blank lines.
    """
    short_lines = np.flatnonzero((lines.lengths > 0) & (lines.lengths < min_words))
    starts = lines.offsets[short_lines]
    ends = lines.offsets[short_lines + 1]
    indices = np.arange(len(short_lines))
    segment_ids = (row_indices + np.cumsum(lines.lengths >= min_words))[short_lines]
    bounds = [
        (indices, np.searchsorted(ends, starts + min_words)),
        (np.searchsorted(starts, ends - min_words, side="right") - 1, indices),
    ]
    for group_ids in (
        segment_ids,
        segment_ids + np.cumsum(lines.lengths == 0)[short_lines],
    ):
        _, first_lines, n_lines = np.unique(
            group_ids, return_index=True, return_counts=True
        )
        bounds.append((first_lines, first_lines + n_lines - 1))
    first_lines, last_lines = bounds = np.hstack(bounds).clip(0, len(short_lines) - 1)
    is_block = (segment_ids[first_lines] == segment_ids[last_lines]) & (
        ends[last_lines] - starts[first_lines] >= min_words
    )
    return short_lines[np.unique(bounds[:, is_block], axis=1)]


def _build_run_units(
    batch: pa.RecordBatch, words: RaggedArray, config: DedupConfig
) -> pa.RecordBatch:
    # Long shingles avoid collisions on common phrases; a third of the window size still produces long runs.
    shingle_words = max(config.shingle_words, config.min_words // 3)
    minhashes = words.windows(shingle_words).windows(
        config.min_words - shingle_words + 1, np.minimum
    )
    is_run_start = np.diff(minhashes.values, prepend=np.uint64(0)) != 0
    is_run_start[minhashes.offsets[:-1][minhashes.lengths > 0]] = True
    run_offsets = np.flatnonzero(is_run_start)
    window_hashes = RaggedArray(
        words.windows(config.min_words).values,
        np.append(run_offsets, len(is_run_start)),
    )
    row_indices = np.searchsorted(minhashes.offsets, run_offsets, side="right") - 1
    starts = run_offsets - minhashes.offsets[row_indices]
    bands = RaggedArray(minhashes.values[run_offsets], np.arange(len(run_offsets) + 1))
    return _build_unit_batch(
        batch,
        row_indices,
        starts,
        starts + window_hashes.lengths + config.min_words - 1,
        False,
        window_hashes,
        bands,
    )


def _build_unit_batch(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    is_line: bool,
    shingles: RaggedArray,
    bands: RaggedArray,
    is_block: np.ndarray | bool = False,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "text_hash": batch["text_hash"].take(row_indices),
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
            "is_line": np.full(len(row_indices), is_line),
            "node": shingles.with_values(
                chain_hashes(shingles.values, np.uint64(is_line))
            )
            .sums()
            .view(np.int64),
            "is_block": np.full(len(row_indices), is_block),
            "bands": bands.to_arrow(),
        }
    )


def _cluster_units(
    candidates: DataFrame, texts: DataFrame, config: DedupConfig
) -> DataFrame:
    """Return the span and ``cluster`` of each candidate unit, and of each sliding window in non-identical colliding runs.

    Identical units already form a cluster, so only their earliest document is re-read for verification.
    """
    is_line = F.col("is_line")
    unverified = candidates.where(F.isnotnull("bucket"))
    earliest_docs = unverified.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    unit_shingles = materialize(
        _read_shingles(
            unverified.join(earliest_docs, ["node", "doc_id"]), texts, config
        )
    )

    shingle_sets = unit_shingles.where(is_line).select(
        "node", F.array_distinct("shingles").alias("shingles")
    )
    shingle_sets = materialize(shingle_sets.dropDuplicates(["node"]))
    n_words = F.max(F.col("end") - F.col("start"))
    bucket_members = (
        unverified.where(is_line)
        .groupBy("bucket", "node")
        .agg(n_words.alias("n_shingles"))
    )
    components = find_bucket_components(
        bucket_members, shingle_sets, as_fraction(config.threshold)
    )

    units = skew_join(candidates, components, ["node"], "left")
    windows = unit_shingles.where(~is_line).select(
        "doc_id", "text_hash", "start", F.posexplode("shingles")
    )
    start = F.col("start") + F.col("pos")
    return units.select(
        "doc_id",
        "text_hash",
        "start",
        "end",
        F.ifnull("component", "node").alias("cluster"),
    ).union(
        windows.select("doc_id", "text_hash", start, start + config.min_words, "col")
    )


def _get_earliest_units(units: DataFrame) -> DataFrame:
    """Return the earliest unit for each ``node``, with ``is_block`` set if any of the node's units is a block."""
    earliest_units = units.groupBy("node", "is_line").agg(
        F.min(F.struct(*_SPAN_KEY, "bands")).alias("first"),
        F.max("is_block").alias("is_block"),
    )
    return earliest_units.select("node", "is_line", "is_block", "first.*")


def _build_block_buckets(banded: DataFrame) -> DataFrame:
    """Return (``bucket``, ``node``) rows for the bands that contain a block and span multiple documents."""
    aggregates = (
        F.min("doc_id").alias("keeper"),
        F.max("doc_id").alias("last"),
        F.max("is_block").alias("has_block"),
    )
    needs_verification = F.col("has_block") & (F.col("keeper") < F.col("last"))
    candidates = with_group_aggregates(
        banded,
        ["band"],
        F.min("node").alias("bucket"),
        *aggregates,
        having=needs_verification,
    )
    return candidates.select("bucket", "node")


def _find_duplicate_blocks(
    earliest_units: DataFrame, texts: DataFrame, config: DedupConfig, n_passes: int
) -> DataFrame:
    """Return the spans of blocks matching an earlier document's block or line, and of lines matching an earlier block.

    ``earliest_units`` holds one representative per group of identical units. The other copies are
    already removed by sliding-window matching.
    """
    banded = earliest_units.select(
        "node", "doc_id", "is_block", F.explode("bands").alias("band")
    )
    bucket_members = materialize(
        compute_in_passes(banded, "band", _build_block_buckets, n_passes).distinct()
    )

    unit_shingles = _read_shingles(
        materialize(
            earliest_units.select(*_UNIT_COLUMNS).join(bucket_members, "node", "semi")
        ),
        texts,
        config,
    )
    shingle_sets = unit_shingles.select(
        "node",
        F.col("doc_id").alias("rank"),
        F.array_distinct("shingles").alias("shingles"),
    )
    shingle_sets = materialize(
        shingle_sets.withColumn("n_shingles", F.size("shingles"))
    )
    bucket_members = bucket_members.join(
        shingle_sets.select("node", "n_shingles"), "node"
    )
    return earliest_units.join(
        find_nodes_with_predecessor(
            bucket_members, shingle_sets, as_fraction(config.threshold)
        ),
        "node",
        "semi",
    ).select(_SPAN_KEY)


def _read_shingles(
    units: DataFrame, texts: DataFrame, config: DedupConfig
) -> DataFrame:
    """Return ``units`` with their ``shingles`` in text order. The shingles of a run are its sliding windows."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, batch in iter_text_chunks(batches):
            words = TokenizedTexts.of(pc.ascii_lower(chunk)).hashes()
            unit_batch = pa.RecordBatch.from_struct_array(batch["units"].flatten())
            text_starts = np.repeat(
                words.offsets[:-1], batch["units"].value_lengths().to_numpy()
            )
            starts, ends = (
                text_starts + unit_batch[column].to_numpy()
                for column in ("start", "end")
            )
            for is_line, width in (
                (True, config.shingle_words),
                (False, config.min_words),
            ):
                mask = np.asarray(unit_batch["is_line"]) == is_line
                shingles = words.slices(starts[mask], ends[mask]).windows(width)
                yield unit_batch.filter(pa.array(mask)).append_column(
                    "shingles", shingles.to_arrow()
                )

    units_by_row = units.groupBy(id_hash(), "text_hash").agg(
        F.collect_set(F.struct(*_UNIT_COLUMNS)).alias("units")
    )
    source_texts = (
        Lookup.of(units_by_row.select(*ROW_KEY))
        .join_to(texts, ROW_KEY, "semi")
        .dropDuplicates(ROW_KEY)
    )
    texts_with_units = source_texts.join(units_by_row, ROW_KEY).select("text", "units")
    return texts_with_units.mapInArrow(
        extract_shingles, f"{_UNIT_SCHEMA}, shingles array<long>"
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [
            _remove_spans(text, text_spans) if text_spans else None
            for text, text_spans in rows
        ],
        pa.string(),
    )


def _remove_spans(text: str, spans: list[dict[str, int]]) -> str:
    """Remove word ``spans`` from ``text``, joining the remaining parts with a newline if the gap had one, else a space."""
    word_bounds = [match.span() for match in _WORD_PATTERN.finditer(text)]
    parts, cursor = [], 0
    for span in spans:
        gap_start = word_bounds[span["start"] - 1][1] if span["start"] else 0
        gap_end = (
            word_bounds[span["end"]][0] if span["end"] < len(word_bounds) else len(text)
        )
        parts.append(text[cursor:gap_start])
        if gap_start > 0 and gap_end < len(text):
            parts.append("\n" if "\n" in text[gap_start:gap_end] else " ")
        cursor = gap_end
    return "".join(parts) + text[cursor:]
