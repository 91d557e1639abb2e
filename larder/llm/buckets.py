"""Exact Jaccard similarity search within buckets of any size.

``members`` has one row per ``bucket`` and ``node`` and must include ``n_shingles``. ``sets`` holds
each node's ``shingles``. Each bucket is hash-partitioned into *slots* of bounded size, and a task
searches one *tile* (a pair of slots) at a time. Candidate pairs are never materialized as rows.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import RaggedArray
from larder.llm.overlap import find_sets_with_predecessor, find_similar_pairs
from larder.operators.graph import connected_components
from larder.operators.skew import (
    GROUP_SIZE_COLUMN,
    Lookup,
    get_shuffle_partitions,
    with_group_aggregates,
)
from larder.sources.scratch import materialize, materialize_with_metrics

# Slot capacity in shingles. Each set adds a fixed overhead, which also bounds the number of sets per slot.
SLOT_SHINGLES_SETTING = "spark.larder.slotShingles"
DEFAULT_SLOT_SHINGLES = 500_000
_SHINGLES_PER_SET = 300
_LINKS_PER_BATCH = 50_000


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction of its intended decimal value, so comparisons are exact."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def find_bucket_components(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each ``node`` that has an edge, with its connected ``component``, identified by one of its nodes.

    The first pass searches only adjacent slots, which connects a cluster of near-duplicates at a cost
    linear in its size. The second pass compares unresolved nodes (``is_stray``), those outside their
    bucket's largest component, against all slots. Any pair skipped by both passes is already connected.
    """
    members, max_slots = _size_buckets(members)
    slot = _assign_slot(F.col("n_slots"))
    last_tile = F.greatest(F.col("n_slots") - 2, F.lit(0))
    tile_ids = F.sequence(F.greatest(slot - 1, F.lit(0)), F.least(slot, last_tile))
    adjacent_tiles = members.select(
        "bucket",
        "node",
        F.col("node").alias("component"),
        F.explode(tile_ids).alias("tile"),
    )
    edges = materialize(_find_tile_edges(adjacent_tiles, sets, threshold))
    components = _label_components(edges)
    if max_slots <= 2:
        return components

    labelled = members.where(F.col("n_slots") > 2).join(components, "node", "left")
    labelled = materialize(
        labelled.withColumn("component", F.ifnull("component", "node"))
    )
    sizes = labelled.groupBy("bucket", "component").count()
    largest = sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    is_unresolved = F.col("component") != F.col("largest")
    flagged = (
        Lookup.of(largest)
        .join_to(labelled, ["bucket"])
        .withColumn("is_stray", is_unresolved)
    )
    new_edges, metrics = materialize_with_metrics(
        _find_tile_edges(_build_unresolved_tiles(flagged), sets, threshold)
    )
    return (
        _label_components(edges.union(new_edges)) if metrics["n_rows"] else components
    )


def find_bucket_edges(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return every similarity edge as nodes ``a`` < ``b`` and their ``overlap``."""
    members, _ = _size_buckets(members)
    flagged = members.withColumns(
        {"is_stray": F.lit(True), "component": F.lit(None).cast("long")}
    )
    return _find_tile_edges(
        _build_unresolved_tiles(flagged), sets, threshold
    ).distinct()


def find_nodes_with_predecessor(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each ``node`` with a direct edge to a node of lower ``rank``, an additional column of ``sets``.

    Searching within each slot resolves most of a near-duplicate cluster. Only the unresolved nodes
    (``is_stray``), which have no predecessor there, are then compared against the other slots.
    """
    members, max_slots = _size_buckets(members)
    slot_tiles = members.select(
        "bucket",
        "node",
        F.lit(True).alias("is_stray"),
        _assign_slot(F.col("n_slots")).alias("tile"),
    )
    resolved = materialize(
        _find_tile_nodes_with_predecessor(slot_tiles, sets, threshold)
    )
    if max_slots <= 1:
        return resolved
    flagged = members.where(F.col("n_slots") > 1).join(
        resolved.withColumn("is_stray", F.lit(False)), "node", "left"
    )
    tiles = _build_unresolved_tiles(
        materialize(flagged.fillna(True, "is_stray")), "is_stray"
    )
    return resolved.union(
        materialize(_find_tile_nodes_with_predecessor(tiles, sets, threshold))
    )


def _size_buckets(members: DataFrame) -> tuple[DataFrame, int]:
    """Return members of non-singleton buckets with their slot ``share`` and ``n_slots``, and the maximum ``n_slots``."""
    slot_capacity = int(
        members.sparkSession.conf.get(SLOT_SHINGLES_SETTING, str(DEFAULT_SLOT_SHINGLES))
    )
    # Decimal sums are order-independent, so a retried task assigns the same slots.
    share = F.least(
        (F.col("n_shingles") + _SHINGLES_PER_SET) / slot_capacity, F.lit(1)
    ).cast("decimal(8, 7)")
    weighted = materialize(members.select("bucket", "node", share.alias("share")))
    sized = with_group_aggregates(
        weighted,
        ["bucket"],
        _count_slots(F.lit(True)).alias("n_slots"),
        having=F.col(GROUP_SIZE_COLUMN) > 1,
    )
    sized, metrics = materialize_with_metrics(
        sized.drop(GROUP_SIZE_COLUMN), most_slots=F.max("n_slots")
    )
    return sized, metrics["most_slots"] or 0


def _count_slots(condition: Column) -> Column:
    return F.ceil(F.sum(F.when(condition, F.col("share")).otherwise(0))).cast("long")


def _assign_slot(n_slots: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_slots)


def _build_unresolved_tiles(
    members: DataFrame, passthrough_col: str = "component"
) -> DataFrame:
    """Assign unresolved nodes to their bucket's first slots, and pair each of those with every other slot as a tile."""
    is_unresolved = F.col("is_stray")
    n_unresolved = F.col("n_stray")
    n_resolved = F.col("n_settled")
    slot_counts = members.groupBy("bucket").agg(
        _count_slots(is_unresolved).alias("n_stray"),
        _count_slots(~is_unresolved).alias("n_settled"),
    )
    n_slots = n_unresolved + n_resolved
    slot = F.col("slot")
    other_slot = F.col("other")
    return (
        Lookup.of(slot_counts.where(n_unresolved > 0))
        .join_to(members, ["bucket"])
        .withColumn(
            "slot",
            F.when(is_unresolved, _assign_slot(n_unresolved)).otherwise(
                n_unresolved + _assign_slot(n_resolved)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(is_unresolved, n_slots).otherwise(n_unresolved) - 1
                )
            ),
        )
        .where((slot != other_slot) | (n_slots == 1))
        .select(
            "bucket",
            "node",
            passthrough_col,
            (F.least(slot, other_slot) * n_slots + F.greatest(slot, other_slot)).alias(
                "tile"
            ),
        )
    )


def _find_tile_edges(
    tiles: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find enough edges in each tile to merge its ``component`` labels, or all edges if the labels are null."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in batched(_iter_edges(batches, threshold), _LINKS_PER_BATCH):
            yield pa.record_batch(
                list(np.array(edges, np.int64).T), names=["a", "b", "overlap"]
            )

    return _join_tile_sets(tiles, sets.select("node", "shingles")).mapInArrow(
        search_partition, "a long, b long, overlap long"
    )


def _find_tile_nodes_with_predecessor(
    tiles: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each unresolved ``node`` with an edge to a node of lower rank in the same tile."""

    def iter_matched_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[int]:
        for nodes, ranks, is_unresolved, shingles in _iter_tiles(
            batches, "node", "rank", "is_stray"
        ):
            yield from (
                nodes[index]
                for index in find_sets_with_predecessor(
                    shingles, ranks, is_unresolved, threshold
                )
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes in batched(iter_matched_nodes(batches), _LINKS_PER_BATCH):
            yield pa.record_batch({"node": np.array(nodes, np.int64)})

    return (
        _join_tile_sets(tiles, sets.select("node", "rank", "shingles"), "rank")
        .mapInArrow(search_partition, "node long")
        .distinct()
    )


def _join_tile_sets(
    tiles: DataFrame, sets: DataFrame, order: str = "node"
) -> DataFrame:
    """Join tile members to their sets, then repartition and sort so that each tile's rows are contiguous."""
    return (
        tiles.join(sets, "node")
        .repartition(get_shuffle_partitions(tiles.sparkSession), "bucket", "tile")
        .sortWithinPartitions("bucket", "tile", order)
    )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch], *column_names: str
) -> Iterator[list[tuple]]:
    """Yield each tile's requested columns, followed by its shingle sets."""

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        columns = (
            batch[name].to_pylist() for name in ("bucket", "tile", *column_names)
        )
        return zip(*columns, RaggedArray.from_arrow(batch["shingles"]))

    for _, tile in groupby(
        (row for batch in batches for row in iter_rows(batch)), itemgetter(0, 1)
    ):
        yield list(zip(*tile))[2:]


def _iter_edges(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[tuple[int, int, int]]:
    for nodes, components, sets in _iter_tiles(batches, "node", "component"):
        groups = None if components[0] is None else np.array(components)
        for first, second, overlap in find_similar_pairs(sets, threshold, groups):
            yield *sorted((nodes[first], nodes[second])), overlap


def _label_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).select(
        "node", F.col("smallest").alias("component")
    )
