"""MinHash signatures with banding for locality-sensitive hashing (LSH)."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from larder.llm.arrays import RaggedArray, chain_hashes


@dataclass(frozen=True)
class LSHBanding:
    """LSH banding parameters. Two sets collide if all ``n_rows`` MinHash values match in any of the ``n_bands`` bands."""

    n_bands: int
    n_rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int = 64) -> Self:
        """Return the banding with the lowest false positive rate among those that reach ``recall`` at ``threshold``."""
        candidates = (
            cls(b, r)
            for r in range(1, max_hashes + 1)
            for b in range(1, max_hashes // r + 1)
        )
        feasible = [
            banding
            for banding in candidates
            if banding.collision_chance(threshold) >= recall
        ]
        if not feasible:
            raise ValueError(
                f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
            )
        return min(
            feasible,
            key=lambda banding: banding.collision_chance(
                np.linspace(0, threshold, 101)
            ).mean(),
        )

    def collision_chance(self, similarity: float | np.ndarray) -> float | np.ndarray:
        return 1 - (1 - similarity**self.n_rows) ** self.n_bands

    def bands(self, shingles: RaggedArray) -> RaggedArray:
        """Compute one hash per band for each row of shingle hashes. Rows must be non-empty."""
        seeds = np.arange(1, self.n_bands * self.n_rows + 1, dtype=np.uint64)
        # Multiplying by an odd number permutes the 64-bit values.
        multipliers = chain_hashes(chain_hashes(seeds, seeds), seeds) | np.uint64(1)
        bands = np.zeros((self.n_bands, len(shingles)), np.uint64)
        for band, band_multipliers in zip(
            bands, multipliers.reshape(self.n_bands, self.n_rows)
        ):
            for multiplier in band_multipliers:
                band[:] = chain_hashes(
                    band,
                    np.minimum.reduceat(
                        shingles.values * multiplier, shingles.offsets[:-1]
                    ),
                )
        return RaggedArray(bands.T.ravel(), np.arange(len(shingles) + 1) * self.n_bands)
