"""Exact nearest-neighbour search over sparse, non-negative vectors using a block-max inverted index.

Examples are grouped into blocks, and the index stores each term's maximum weight per block. This gives
an upper bound on a query's dot product with any example in a block, so blocks that cannot improve
the current top k are skipped (Ding and Suel, 2011).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from larder.llm.arrays import RaggedArray, concat_ranges

BLOCK_SIZE = 64
# Round dot products so that floating-point summation order does not affect ties.
_DECIMAL_PLACES = 9
_INITIAL_BLOCKS = 8


@dataclass(frozen=True)
class BlockMaxIndex:
    """An inverted index that splits each term's postings into *segments*, one per block containing the term."""

    term_offsets: np.ndarray
    segment_blocks: np.ndarray
    segment_maxima: np.ndarray
    segment_offsets: np.ndarray
    posting_slots: np.ndarray
    posting_weights: np.ndarray
    # The example index stored in each slot of each block.
    examples: np.ndarray

    @classmethod
    def build(cls, terms: RaggedArray, weights: np.ndarray, n_terms: int) -> Self:
        """Index one example per row of ``terms``. Rows must be non-empty, and ``weights`` aligned with the terms."""
        row_ids = terms.owners
        # Cluster examples by their most distinctive term, which keeps the upper bounds of other blocks low.
        salience = weights * (np.bincount(terms.values) < len(terms))[terms.values]
        top_term_indices = np.lexsort((-salience, row_ids))[terms.offsets[:-1]]
        examples = np.lexsort(
            (salience[top_term_indices], terms.values[top_term_indices])
        )
        positions = np.argsort(examples)[row_ids]
        order = np.lexsort((positions, terms.values))
        posting_terms, (blocks, slots) = terms.values[order], np.divmod(
            positions[order], BLOCK_SIZE
        )
        starts = np.flatnonzero(
            np.diff(posting_terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        return cls(
            term_offsets=np.searchsorted(posting_terms[starts], np.arange(n_terms + 1)),
            segment_blocks=blocks[starts],
            segment_maxima=np.maximum.reduceat(weights[order], starts),
            segment_offsets=np.append(starts, len(order)),
            posting_slots=slots.astype(np.uint8),
            posting_weights=weights[order],
            examples=examples,
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` examples by positive dot product, with their scores. Ties are broken by index."""
        starts = self.term_offsets[terms]
        ends = self.term_offsets[terms + 1]
        segments = concat_ranges(starts, ends)
        query_weights = np.repeat(weights, ends - starts)
        blocks, segment_to_block = np.unique(
            self.segment_blocks[segments], return_inverse=True
        )
        upper_bounds = np.bincount(
            segment_to_block, query_weights * self.segment_maxima[segments]
        )

        neighbours = np.empty(0, np.int64)
        scores = np.empty(0)
        pending = np.argsort(-upper_bounds)
        n_blocks = _INITIAL_BLOCKS
        while len(pending):
            batch = pending[:n_blocks]
            pending = pending[n_blocks:]
            block_to_row = np.full(len(blocks), -1)
            block_to_row[batch] = np.arange(len(batch))
            rows = block_to_row[segment_to_block]
            in_batch = rows >= 0
            batch_scores = self._products(
                segments[in_batch], query_weights[in_batch], rows[in_batch]
            )
            nonzero = np.flatnonzero(batch_scores)
            positions = (
                blocks[batch[nonzero // BLOCK_SIZE]] * BLOCK_SIZE + nonzero % BLOCK_SIZE
            )
            neighbours = np.append(neighbours, self.examples[positions])
            scores = np.append(scores, batch_scores[nonzero])
            top_k = np.lexsort((neighbours, -scores))[:k]
            neighbours = neighbours[top_k]
            scores = scores[top_k]
            if len(neighbours) == k:
                pending = pending[
                    upper_bounds[pending] >= scores[-1] - 10.0**-_DECIMAL_PLACES
                ]
            n_blocks *= 4
        return neighbours, scores

    def _products(
        self, segments: np.ndarray, query_weights: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Accumulate dot products over the segments' postings into a flattened (row, slot) matrix."""
        starts = self.segment_offsets[segments]
        ends = self.segment_offsets[segments + 1]
        postings = concat_ranges(starts, ends)
        cells = (
            np.repeat(rows * BLOCK_SIZE, ends - starts) + self.posting_slots[postings]
        )
        return np.bincount(
            cells,
            np.repeat(query_weights, ends - starts) * self.posting_weights[postings],
        ).round(_DECIMAL_PLACES)
