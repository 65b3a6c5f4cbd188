"""MinHash signatures and LSH banding (Broder, 1997; Leskovec, Rajaraman and Ullman, chapter 3)."""

import math
from dataclasses import dataclass

import numpy as np

from placewords.llm.words import sequence_hashes


@dataclass(frozen=True)
class Banding:
    """LSH scheme with `bands` bands of `rows` MinHash values. Sets collide if any band matches."""

    bands: int
    rows: int
    seed: int = 0

    @classmethod
    def for_similarity(
        cls, similarity: float, rows: int, miss_probability: float
    ) -> "Banding":
        """Choose the fewest bands that keep false negatives within `miss_probability`."""
        if similarity >= 1:
            return cls(1, rows)
        return cls(
            math.ceil(math.log(miss_probability) / math.log1p(-(similarity**rows))),
            rows,
        )

    @property
    def n_hashes(self) -> int:
        return self.bands * self.rows

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no band."""
        return (1 - similarity**self.rows) ** self.bands

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one MinHash signature per list of shingle hashes. Empty lists get all zeros.

        The hash functions are `a * x + b` modulo 2**32 with odd `a`: permutations whose high bits,
        which determine the minimum, form a universal family (Dietzfelbinger et al., 1997).
        """
        coefficients = np.random.default_rng(self.seed).integers(
            2**32, size=(self.n_hashes, 2)
        )
        keys = (shingles >> 32).astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        minhashes = np.zeros((self.n_hashes, len(offsets) - 1), np.uint32)
        permuted = np.empty_like(keys)
        for row, (multiplier, increment) in zip(
            minhashes, coefficients.astype(np.uint32)
        ):
            np.multiply(keys, multiplier | 1, out=permuted)
            permuted += increment
            row[non_empty] = np.minimum.reduceat(permuted, starts)
        return minhashes.T

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each signature to a row of 64-bit bucket keys, one per band."""
        band_ids = np.broadcast_to(np.arange(self.bands), (len(signatures), self.bands))
        minhashes = (signatures[:, row :: self.rows] for row in range(self.rows))
        return sequence_hashes([band_ids, *minhashes]).view(np.int64)
