"""Exact Jaccard similarity self-join over document word shingles.

Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle
size produces a single shingle, and a text with no words matches nothing. Shingles and shingle sets
are identified by 64-bit hashes. Documents with identical sets collapse into one *node*, so exact
duplicates generate no pairs.

Any match for a set of n shingles must appear in at least T = threshold × n of its posting lists.
The join applies this bound in three stages, none of which introduces false negatives:

1. Sketch filtering: prune a set if too many of its shingles appear in no other set. A subset of
   its shingles is enough to establish this.
2. Prefix filtering: each remaining set skips its T - 1 longest posting lists, which include
   boilerplate, and is assigned to a bucket for each of the others.
3. Verification: DivideSkip computes exact overlaps per bucket (see :mod:`larder.llm.overlap`).
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.numbers import total
from larder.llm.arrays import RaggedArray, TokenizedTexts, chain_hashes, shingle_sets
from larder.llm.buckets import as_fraction, find_bucket_components, find_bucket_edges
from larder.llm.documents import ROW_KEY, Arrays, join_by_row_key, row_key, text_udf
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

# A sketch holds as many shingles as a match may be missing, plus 1 / _EXTRA_SHINGLES of the set.
_EXTRA_SHINGLES = 8


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Rows are matched on their own text, regardless of id. ``component_id`` is null if every id in the component is null.
    """
    with temporary_scratch(docs.sparkSession) as materialize_result:
        rows = _label_rows(docs, shingle_words, as_fraction(threshold))
        min_doc_id = F.min("doc_id").alias("smallest")
        labelled = with_group_aggregates(
            rows,
            ["component"],
            min_doc_id,
            having=F.col(GROUP_SIZE_COLUMN) > 1,
            how="left",
        )
        return materialize_result(
            labelled.select(
                "doc_id",
                "n_shingles",
                F.ifnull("smallest", "doc_id").alias("component_id"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row with the smallest id in each near-duplicate group.

    Null ids sort last, and ties on both id and text are broken arbitrarily. Rows with no words are always kept.
    """
    with temporary_scratch(docs.sparkSession) as materialize_result:
        rows = _label_rows(docs, shingle_words, as_fraction(threshold)).where(
            F.isnotnull("component")
        )
        sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
        grouped = with_group_aggregates(
            rows,
            ["component"],
            F.min(sort_key).alias("first"),
            having=F.col(GROUP_SIZE_COLUMN) > 1,
        )
        key_counts = grouped.groupBy(
            *ROW_KEY, (sort_key == F.col("first")).alias("stays")
        ).count()
        duplicate_keys = materialize_result(
            key_counts.where(~F.col("stays") | (F.col("count") > 1)).drop("count")
        )
    duplicate_keys = Lookup.of(duplicate_keys, n_repeated=F.count_if("stays"))
    deduplicated = join_by_row_key(docs, duplicate_keys, "anti")
    if duplicate_keys.measured["n_repeated"]:
        deduplicated = deduplicated.unionByName(
            join_by_row_key(
                docs, duplicate_keys.where(F.col("stays")), "semi"
            ).dropDuplicates(ROW_KEY)
        )
    return deduplicated.select("row.*")


def find_near_duplicate_edges(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return ``(edges, members)``: all similar pairs of distinct shingle sets and the document-to-node mapping.

    ``edges`` has columns ``a``, ``b`` and ``overlap``, and can be far larger than the grouped output. ``members``
    has ``doc_id``, ``n_shingles`` and the ``node`` that ``a`` and ``b`` reference (null for texts with no words).
    """
    threshold_fraction = as_fraction(threshold)
    with temporary_scratch(docs.sparkSession) as materialize_result:
        rows, candidate_sets = _find_candidates(docs, shingle_words, threshold_fraction)
        edges = find_bucket_edges(
            _assign_buckets(candidate_sets, threshold_fraction),
            candidate_sets,
            threshold_fraction,
        )
        return materialize_result(edges), materialize_result(
            rows.select("doc_id", "n_shingles", "node")
        )


def count_edges(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``n_links`` from the output of :func:`find_near_duplicate_edges`.

    ``n_links`` counts all other rows with an identical or similar shingle set, including duplicate rows and null
    ids. Counts are aggregated per set, so exact duplicates are never expanded into pairs. Rows with no words get 0.
    """
    with temporary_scratch(members.sparkSession) as materialize_result:
        node_sizes = materialize(
            members.where(F.isnotnull("node"))
            .groupBy("node")
            .agg(F.count("*").alias("n"))
        )
        directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, partner)")
        neighbour_sizes = skew_join(directed_edges, node_sizes, ["node"]).select(
            F.col("partner").alias("node"), "n"
        )
        edge_counts = (
            neighbour_sizes.union(node_sizes)
            .groupBy("node")
            .agg((F.sum("n") - 1).alias("n_links"))
        )
        members_with_counts = skew_join(members, edge_counts, ["node"], "left")
        return materialize_result(
            members_with_counts.select(
                "doc_id", "n_shingles", F.zeroifnull("n_links").alias("n_links")
            )
        )


def _label_rows(docs: DataFrame, shingle_words: int, threshold: Fraction) -> DataFrame:
    """Return each row's key, ``doc_id``, ``n_shingles`` and ``component`` (null for texts with no words)."""
    rows, candidate_sets = _find_candidates(docs, shingle_words, threshold)
    components = find_bucket_components(
        _assign_buckets(candidate_sets, threshold), candidate_sets, threshold
    )
    labelled = skew_join(rows, components, ["node"], "left")
    return materialize(
        labelled.withColumn("component", F.ifnull("component", "node")).drop("node")
    )


def _find_candidates(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``node`` and the full shingle sets of the nodes that may have a match."""
    shingles_udf = text_udf(
        lambda texts: _build_shingles(texts, shingle_words).to_arrow(), "array<long>"
    )
    texts = docs.select("doc_id", *row_key(), "text")
    with temporary_scratch(docs.sparkSession) as materialize_result:
        rows, candidate_keys = _filter_by_sketch(texts, shingle_words, threshold)
        candidate_sets = (
            Lookup.of(candidate_keys)
            .join_to(texts, ROW_KEY)
            .groupBy("node")
            .agg(F.first("text").alias("text"))
            .withColumn("shingles", shingles_udf("text"))
            .select(
                "node", F.size("shingles").cast("long").alias("n_shingles"), "shingles"
            )
        )
        return materialize_result(rows), materialize_result(candidate_sets)


def _filter_by_sketch(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``node`` and one representative row key per node that passes the sketch filter."""
    spark = texts.sparkSession
    sketch_udf = text_udf(
        partial(_build_sketches, shingle_words=shingle_words, threshold=threshold),
        "node long, n_shingles long, lowest array<long>, n_spare long",
    )
    with temporary_scratch(spark) as materialize_result:
        sketches = texts.withColumn("sketch", sketch_udf("text")).select(
            "doc_id", *ROW_KEY, "sketch.*"
        )
        rows, metrics = materialize_with_metrics(
            sketches, n_postings=total(F.size("lowest"))
        )
        postings = rows.select("node", F.explode("lowest").alias("shingle"))
        unshared_counts = compute_in_passes(
            postings,
            "shingle",
            _count_unshared_shingles,
            count_passes(spark, metrics["n_postings"]),
        )
        nodes = (
            rows.where(F.isnotnull("node"))
            .groupBy("node", "n_spare")
            .agg(F.min(F.struct(*ROW_KEY)).alias("key"))
        )
        nodes_with_counts = nodes.join(
            unshared_counts.groupBy("node").agg(F.sum("count").alias("n_private")),
            "node",
            "left",
        )
        candidate_keys = nodes_with_counts.where(
            F.zeroifnull("n_private") <= F.col("n_spare")
        ).select("node", "key.*")
        return materialize_result(rows.drop("lowest", "n_spare")), materialize_result(
            candidate_keys
        )


def _count_unshared_shingles(postings: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``count`` of shingles unique to it."""
    node_bounds = postings.groupBy("shingle").agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    )
    return node_bounds.where("node = last").groupBy("node").count()


def _build_shingles(texts: pa.Array, shingle_words: int) -> RaggedArray:
    return shingle_sets(
        TokenizedTexts.of(pc.ascii_lower(texts)).hashes(), shingle_words
    )


def _build_sketches(texts: pa.Array, shingle_words: int, threshold: Fraction) -> Arrays:
    """Build a bottom-k sketch (``lowest``) of each text's shingle set.

    If the set has a match, at most ``n_spare`` of these hashes appear in no other sketch: a sketch of
    n - T + e hashes contains the e smallest hashes shared with any match. A match has at least T
    shingles, so the value of e for a set of size T is a lower bound on the overlap of the two sketches.
    """

    def count_extra_shingles(sizes: np.ndarray) -> np.ndarray:
        return -(-sizes // _EXTRA_SHINGLES)

    sets = _build_shingles(texts, shingle_words)
    sizes, starts = sets.lengths, sets.offsets[:-1]
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    sketch_sizes = np.minimum(sizes - min_overlaps + count_extra_shingles(sizes), sizes)
    digests = sets.with_values(chain_hashes(sets.values, sets.values)).sums()
    return {
        "node": pa.array(digests.view(np.int64), mask=sizes == 0),
        "n_shingles": sizes,
        "lowest": sets.slices(starts, starts + sketch_sizes).to_arrow(),
        "n_spare": sketch_sizes - count_extra_shingles(min_overlaps),
    }


def _assign_buckets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each ``node`` to a ``bucket`` for each of its posting lists except the T - 1 longest.

    Two matching nodes both retain their shortest shared list. Buckets are keyed by the minimum node
    in the list, so the many lists of a near-duplicate cluster collapse into a few buckets.
    """
    min_overlap = F.expr(
        f"(n_shingles * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    )
    postings = sets.select("node", "n_shingles", F.explode("shingles").alias("shingle"))
    n_passes = count_passes(
        sets.sparkSession, sets.select(total(F.col("n_shingles"))).first()[0]
    )
    longest_first_window = Window.partitionBy("node").orderBy(
        F.desc(GROUP_SIZE_COLUMN), "bucket"
    )
    return (
        compute_in_passes(postings, "shingle", _count_shared_posting_lists, n_passes)
        .withColumn("n_as_long", F.sum("count").over(longest_first_window))
        .where(F.col("n_as_long") >= min_overlap)
        .select("bucket", "node", "n_shingles")
        .distinct()
    )


def _count_shared_posting_lists(postings: DataFrame) -> DataFrame:
    """Count the posting lists each ``node`` shares with other nodes, grouped by list length and ``bucket``."""
    shared = with_group_aggregates(
        postings,
        ["shingle"],
        F.min("node").alias("bucket"),
        having=F.col(GROUP_SIZE_COLUMN) > 1,
    )
    return shared.groupBy("node", "n_shingles", GROUP_SIZE_COLUMN, "bucket").count()
