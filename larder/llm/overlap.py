"""Set similarity search over a bounded collection, using T-occurrence queries with DivideSkip.

Two sets meet a Jaccard threshold if and only if they share at least T elements, where T is derived
from their sizes. A set's matches are therefore the sets that appear in at least T of its posting
lists. DivideSkip (Li, Lu and Lu, 2008) splits the lists into long and short, merges the short lists
with a heap, and probes the long lists only for the resulting candidates.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np

from larder.llm.arrays import RaggedArray, chain_hashes, lengths_to_offsets

# Cost of a binary search relative to one merge step. It is low because the searches are vectorised.
_PROBE_COST = 0.002
_PROBES_PER_BATCH = 1 << 18


def find_similar_pairs(
    sets: Sequence[np.ndarray],
    threshold: Fraction,
    components: np.ndarray | None = None,
) -> Iterator[tuple[int, int, int]]:
    """Yield both indices and the overlap for each pair of ``sets`` with a Jaccard similarity of at least ``threshold``.

    ``components`` labels sets already known to be connected. If given, only pairs that merge two
    components are searched for, which avoids quadratic work on clusters of near duplicates.
    """
    index = InvertedIndex(sets)
    components = None if components is None else components.copy()
    is_pending = np.ones(len(sets), bool)
    # Start with the set that has the highest fraction of shared elements, as it is most likely to connect the rest.
    for probe_id in np.argsort(-index.n_shared / index.sizes, kind="stable")[
        :-1
    ].tolist():
        is_pending[probe_id] = False
        combined_sizes = index.sizes + index.sizes[probe_id]
        min_overlaps = -(
            -combined_sizes
            * threshold.numerator
            // (threshold.numerator + threshold.denominator)
        )
        is_candidate = is_pending & (
            np.minimum(index.n_shared, index.n_shared[probe_id]) >= min_overlaps
        )
        if components is not None:
            is_candidate &= components != components[probe_id]
        for match_id, overlap in index.search(probe_id, min_overlaps, is_candidate):
            yield probe_id, match_id, overlap
            if components is not None:
                merge_mask = components == components[match_id]
                components[merge_mask], is_candidate[merge_mask] = (
                    components[probe_id],
                    False,
                )


def find_sets_with_predecessor(
    sets: Sequence[np.ndarray],
    ranks: Sequence[int],
    is_probe: Sequence[bool],
    threshold: Fraction,
) -> Iterator[int]:
    """Yield the index of each probe set that matches a lower-ranked set at ``threshold``. ``ranks`` must be sorted."""
    sizes = np.array([len(elements) for elements in sets])
    offsets = lengths_to_offsets(sizes)
    unique_elements, element_ids = np.unique(np.concatenate(sets), return_inverse=True)
    for probe_id in np.flatnonzero(is_probe).tolist():
        if n_predecessors := bisect_left(ranks, ranks[probe_id]):
            in_probe_set = np.zeros(len(unique_elements), bool)
            in_probe_set[element_ids[offsets[probe_id] : offsets[probe_id + 1]]] = True
            overlaps = np.add.reduceat(
                in_probe_set[element_ids[: offsets[n_predecessors]]],
                offsets[:n_predecessors],
                dtype=np.int64,
            )
            union_sizes = sizes[:n_predecessors] + sizes[probe_id] - overlaps
            if (
                overlaps * threshold.denominator >= union_sizes * threshold.numerator
            ).any():
                yield probe_id


class InvertedIndex:
    """Sorted posting lists of set ids for the elements that appear in more than one set.

    Identical lists, such as those for shingles of the same passage, are deduplicated and weighted by their count.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(elements) for elements in sets])
        elements = np.concatenate(sets)
        sort_order = np.argsort(elements, kind="stable")
        starts = np.flatnonzero(np.diff(elements[sort_order])) + 1
        posting_lists = RaggedArray(
            np.repeat(np.arange(len(sets)), self.sizes)[sort_order],
            np.r_[0, starts, len(sort_order)],
        )

        shared_list_ids = np.flatnonzero(posting_lists.lengths > 1)
        seeds = np.arange(1, len(sets) + 1, dtype=np.uint64)
        set_hashes = chain_hashes(chain_hashes(seeds, seeds), seeds)
        digests = posting_lists.with_values(set_hashes[posting_lists.values]).sums()[
            shared_list_ids
        ]
        _, unique_indices, self._weights = np.unique(
            digests, return_index=True, return_counts=True
        )
        self._lists = posting_lists.take(shared_list_ids[unique_indices])
        self._lengths = self._lists.lengths

        set_ids = self._lists.values
        list_ids = self._lists.owners
        self._postings = list_ids * len(sets) + set_ids
        set_order = np.lexsort((-self._lengths[list_ids], set_ids))
        self._lists_of = RaggedArray(
            list_ids[set_order],
            lengths_to_offsets(np.bincount(set_ids, minlength=len(sets))),
        )
        self.n_shared = np.bincount(set_ids, self._weights[list_ids], len(sets))

    def search(
        self, probe_id: int, min_overlaps: np.ndarray, is_candidate: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for candidates sharing at least ``min_overlaps[set_id]`` elements with the probe set.

        The caller may clear entries of ``is_candidate`` during iteration to skip more sets.
        """
        if not is_candidate.any():
            return
        min_overlap = int(min_overlaps[is_candidate].min())
        list_ids = self._lists_of[probe_id]
        max_long_weight = min(
            min_overlap - 1,
            min_overlap / (_PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1),
        )
        n_long = np.searchsorted(
            np.cumsum(self._weights[list_ids]), max_long_weight, side="right"
        )
        long_ids = list_ids[:n_long]
        short_ids = list_ids[n_long:]

        short_lists = [
            set_ids[is_candidate[set_ids]].tolist()
            for set_ids in map(self._lists.__getitem__, short_ids)
        ]
        merged = merge_skip(
            short_lists,
            self._weights[short_ids].tolist(),
            min_overlap - int(self._weights[long_ids].sum()),
        )
        candidates = (candidate for candidate in merged if is_candidate[candidate[0]])
        batch_size = 4
        while is_candidate.any() and (batch := list(islice(candidates, batch_size))):
            candidate_ids, overlaps = np.array(batch).T
            overlaps += self._weights[long_ids] @ self._holds(long_ids, candidate_ids)
            for i in np.flatnonzero(overlaps >= min_overlaps[candidate_ids]):
                if is_candidate[candidate_ids[i]]:
                    yield int(candidate_ids[i]), int(overlaps[i])
            batch_size = min(
                4 * batch_size, 1 + _PROBES_PER_BATCH // (1 + len(long_ids))
            )

    def _holds(self, list_ids: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Return whether each posting list (row) contains each set (column), using binary search."""
        lookup_keys = list_ids[:, None] * len(self.sizes) + set_ids
        return (
            self._postings.take(
                np.searchsorted(self._postings, lookup_keys), mode="clip"
            )
            == lookup_keys
        )


def merge_skip(
    posting_lists: Sequence[Sequence[int]], weights: Sequence[int], min_weight: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, weight)`` for values with a total weight of at least ``min_weight`` in the sorted ``posting_lists``."""
    heap = [
        (values[0], list_id) for list_id, values in enumerate(posting_lists) if values
    ]
    heapify(heap)
    while heap:
        value, popped, weight = heap[0][0], [], 0
        while heap and heap[0][0] == value:
            popped.append(heappop(heap)[1])
            weight += weights[popped[-1]]
        if weight >= min_weight:
            yield value, weight
            next_value = value + 1
        else:
            # Lists with a combined weight below min_weight can skip to the smallest value left in the heap.
            while heap and weight + weights[heap[0][1]] < min_weight:
                popped.append(heappop(heap)[1])
                weight += weights[popped[-1]]
            if not heap:
                return
            next_value = heap[0][0]
        for list_id in popped:
            if (position := bisect_left(posting_lists[list_id], next_value)) < len(
                posting_lists[list_id]
            ):
                heappush(heap, (posting_lists[list_id][position], list_id))
