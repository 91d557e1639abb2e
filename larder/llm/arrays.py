"""Flat-array utilities for tokenizing, windowing and hashing a few megabytes of text at a time within a task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Any odd number with well-mixed bits works; this is 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def chain_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two uint64 arrays element-wise into order-sensitive hashes."""
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= _HASH_MULTIPLIER
    return mixed


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-based integer code for each hash, and the index of one occurrence of each code."""
    # sort is several times faster than argsort, so pack each hash's index into its low bits.
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        correction = np.argsort(sorted_hashes, kind="stable")
        order = order[correction]
        sorted_hashes = sorted_hashes[correction]
    run_starts = np.flatnonzero(
        np.append(len(hashes) > 0, sorted_hashes[1:] != sorted_hashes[:-1])
    )
    codes = np.empty(len(hashes), np.int32)
    codes[order] = np.repeat(
        np.arange(len(run_starts), dtype=np.int32),
        np.diff(run_starts, append=len(hashes)),
    )
    return codes, order[run_starts]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> Self:
        """Build from a numeric Arrow list array. Null lists become empty rows."""
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array, reinterpreting uint64 as int64 because Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        """Sum each row of integers or booleans. Sums of hashes wrap around on overflow."""
        return np.diff(np.insert(np.cumsum(self.values), 0, 0)[self.offsets])

    def with_values(self, values: np.ndarray) -> Self:
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        return RaggedArray(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> Self:
        """Build one row from each ``[start, end)`` slice of the flat values."""
        return RaggedArray(
            self.values[concat_ranges(starts, ends)], lengths_to_offsets(ends - starts)
        )

    def take(self, rows: np.ndarray) -> Self:
        return self.slices(self.offsets[rows], self.offsets[rows + 1])

    def windows(
        self,
        width: int,
        combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = chain_hashes,
    ) -> Self:
        """Compute each row's rolling hash over ``width`` values, or its rolling minimum with ``np.minimum``."""
        combined, covered = self.values, 1
        while covered < width:
            step = min(covered, width - covered)
            combined = combine(combined[:-step], combined[step:])
            covered = covered + step
        window_counts = np.maximum(self.lengths - width + 1, 0)
        is_within_row = np.ones(len(self.values), bool)
        is_within_row[
            concat_ranges(self.offsets[:-1] + window_counts, self.offsets[1:])
        ] = False
        return RaggedArray(
            combined[is_within_row[: len(combined)]], lengths_to_offsets(window_counts)
        )

    def as_sets(self) -> Self:
        """Sort and deduplicate the values in each row."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values), bool)
        is_first[1:] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_rows.where(is_first)

    def occurrences(self) -> np.ndarray:
        """Return the number of times each hash occurs in its row."""
        codes, _ = factorize_hashes(
            chain_hashes(self.values, self.owners.astype(np.uint64))
        )
        return np.bincount(codes)[codes]


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts encoded as indices into a shared ``vocabulary``, so each distinct word is processed only once."""

    vocabulary: pa.Array
    numbers: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize texts on ASCII whitespace, dropping empty tokens."""
        tokens = cls.from_lists(pc.ascii_split_whitespace(texts))
        is_word = tokens.mapped(pc.not_equal(tokens.vocabulary, "")).values
        return cls(tokens.vocabulary, tokens.numbers.where(is_word))

    @classmethod
    def from_lists(cls, lists: pa.Array) -> Self:
        """Dictionary-encode pre-tokenized texts."""
        encoded = lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            RaggedArray(
                encoded.indices.to_numpy(),
                lengths_to_offsets(lists.value_lengths().to_numpy()),
            ),
        )

    @property
    def lengths(self) -> np.ndarray:
        return self.numbers.lengths

    def regrouped(self, offsets: np.ndarray) -> Self:
        """Merge adjacent texts into the groups defined by ``offsets``, e.g. lines into documents."""
        return TokenizedTexts(
            self.vocabulary,
            RaggedArray(self.numbers.values, self.numbers.offsets[offsets]),
        )

    def mapped(self, lookup: pa.Array | np.ndarray) -> RaggedArray:
        """Replace each word with its entry in ``lookup``, which must be aligned with the vocabulary."""
        return self.numbers.with_values(np.asarray(lookup)[self.numbers.values])

    def hashes(self) -> RaggedArray:
        """Return a hash of each word that is stable across tasks."""
        return self.mapped(hash_strings(self.vocabulary))

    def local_hashes(self) -> RaggedArray:
        """Return a cheaper alternative to :meth:`hashes` that is only comparable within these texts."""
        return self.numbers.with_values(
            self.numbers.values.astype(np.uint64) + np.uint64(1)
        )


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all lines, and each text's offsets into it."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), lengths_to_offsets(lines.value_lengths().to_numpy())


def shingle_sets(words: RaggedArray, width: int) -> RaggedArray:
    """Return the sorted, distinct hashes of the ``width``-word shingles in each row of word hashes.

    A row shorter than ``width`` is padded to one shingle. An empty row has no shingles.
    """
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    return (
        RaggedArray(padded, lengths_to_offsets(words.lengths + pad_lengths))
        .windows(width)
        .as_sets()
    )
