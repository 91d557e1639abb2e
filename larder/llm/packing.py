"""Bin-pack document chunks into a small number of fixed-length sequences without splitting them further.

Items are partitioned into groups of bounded size, and each group is packed with best-fit decreasing.
Nearly full bins are closed. Each open bin becomes a single item in the next round, which combines
the open bins of many groups. This repeats hierarchically until all remaining items fit in one group.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.scratch import materialize_with_metrics, temporary_scratch

# Stop early when a round's ratio of open bins to input items exceeds this: the remaining items do not fit together.
_STALL_RATIO = 0.99


def pack_sequences(
    chunks: DataFrame, capacity: int, slack: int = 0, group_items: int = 100_000
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` based on its ``length``.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. A bin with at most
    ``slack`` unused tokens is considered full, and each task packs about ``group_items`` items at a time.
    Duplicate rows are treated as separate chunks. Existing ``sequence_id`` and ``offset`` columns are
    overwritten, and all other columns are preserved.

    Raises ``ValueError`` if any length is null, negative or greater than ``capacity``.
    """
    length = F.col("length").cast("long")
    with temporary_scratch(chunks.sparkSession) as persist_result:
        chunks_with_ids = chunks.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"),
            length,
            F.monotonically_increasing_id().alias("item"),
        )
        items, metrics = materialize_with_metrics(
            chunks_with_ids, n_fitting=F.count_if(length.between(0, capacity))
        )
        if metrics["n_fitting"] < metrics["n_rows"]:
            raise ValueError(f"every piece needs a length from 0 to {capacity}")

        rounds, open_items, n_items = (
            [],
            items.select("item", "length"),
            metrics["n_rows"],
        )
        is_open = F.col("filled") < capacity - slack
        while True:
            n_groups = max(1, math.ceil(n_items / group_items))
            packed = _pack_round(open_items, n_groups, len(rounds), capacity)
            placements, metrics = materialize_with_metrics(
                packed, n_open=F.count_if(is_open)
            )
            rounds.append(placements.drop("filled"))
            if n_groups == 1 or not 1 < metrics["n_open"] <= _STALL_RATIO * n_items:
                break
            open_items = placements.where(is_open).select(
                "item", F.col("filled").alias("length")
            )
            n_items = metrics["n_open"]

        final_placements = _resolve_final_placements(rounds)
        return persist_result(
            items.join(final_placements, "item").select(
                "piece.*", F.col("bin").alias("sequence_id"), "offset"
            )
        )


def _pack_round(items: DataFrame, n_groups: int, seed: int, capacity: int) -> DataFrame:
    """Run one packing round, assigning each ``item`` a ``bin`` and an ``offset``.

    A bin takes the ID of its first item. ``filled`` is the bin's used capacity on that row and null on the others.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        sorted_items = group.sort_by([("length", "descending"), ("item", "ascending")])
        item_ids = sorted_items["item"].to_numpy()
        lengths = sorted_items["length"].to_numpy()
        bins, offsets = pack_best_fit(lengths.tolist(), capacity)
        filled = np.bincount(bins, lengths, len(item_ids)).astype(np.int64)
        filled = pa.array(filled, mask=item_ids[bins] != item_ids)
        return pa.table(
            {
                "item": item_ids,
                "bin": item_ids[bins],
                "offset": offsets,
                "filled": filled,
            }
        )

    grouped = items.withColumn(
        "group", F.pmod(F.xxhash64("item", F.lit(seed)), F.lit(n_groups))
    )
    return grouped.groupBy("group").applyInArrow(
        pack_group, "item long, bin long, offset long, filled long"
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin that can hold it.

    Returns each item's bin, identified by the index of the bin's first item, and its offset within that bin.
    """
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    sorted_free_space: list[int] = []
    bins, offsets = [], []
    for item_idx, length in enumerate(lengths):
        bin_id, free_space = item_idx, capacity
        if (best_fit_idx := bisect_left(sorted_free_space, length)) < len(
            sorted_free_space
        ):
            free_space = sorted_free_space[best_fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del sorted_free_space[best_fit_idx]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if not bins_by_free_space[free_space - length]:
            insort(sorted_free_space, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return bins, offsets


def _resolve_final_placements(rounds: Sequence[DataFrame]) -> DataFrame:
    """Resolve the final bin and offset of each first-round item. Repacking a bin shifts the offsets of all its items."""
    resolved = rounds[-1]
    for previous_round in reversed(rounds[:-1]):
        bin_mapping = resolved.toDF("bin", "outer_bin", "shift")
        resolved = previous_round.join(bin_mapping, "bin", "left").select(
            "item",
            F.coalesce("outer_bin", "bin").alias("bin"),
            (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
        )
    return resolved


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into sequences with ``length``, token ``ids`` and ``pieces`` (attention boundaries)."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    ).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
        ).alias("ids"),
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )
