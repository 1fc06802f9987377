"""Hash functions for NumPy arrays. All are deterministic, so task retries produce the same result."""

import math
from typing import NamedTuple

import numpy as np

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_A
    values = (values ^ (values >> np.uint64(27))) * _MIX_B
    return values ^ (values >> np.uint64(31))


def high_32_bits(hashes: np.ndarray) -> np.ndarray:
    """Return the upper 32 bits of each 64-bit hash."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


def minhash_multipliers(count: int) -> np.ndarray:
    """Return `count` odd multipliers, each defining a pseudo-random permutation of 32-bit hashes for MinHash."""
    return high_32_bits(
        mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
    ) | np.uint32(1)


def bands_for_recall(similarity: float, rows: int, recall: float) -> int:
    """Return the minimum number of LSH bands, each with `rows` MinHash values, to reach `recall` at `similarity`."""
    if not (0 < similarity <= 1 and 0 < recall < 1):
        raise ValueError("The similarity must lie in (0, 1] and the recall in (0, 1).")
    collision_prob = similarity**rows
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    )


class HashSet(NamedTuple):
    """Sorted hashes with a prefilter on their low bits that rejects most non-members in a single lookup."""

    hashes: np.ndarray
    present: np.ndarray

    @classmethod
    def of(cls, sorted_hashes: np.ndarray) -> "HashSet":
        """Build a set from hashes sorted in ascending order. Duplicates are allowed."""
        present = np.zeros(1 << min(len(sorted_hashes).bit_length() + 6, 24), bool)
        present[sorted_hashes & (len(present) - 1)] = True
        return cls(sorted_hashes, present)

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of matching probes, their first positions in `hashes`, and their occurrence counts."""
        candidates = np.flatnonzero(
            self.present.take((probes & (len(self.present) - 1)).astype(np.intp))
        )
        starts = np.searchsorted(self.hashes, probes[candidates])
        counts = np.searchsorted(self.hashes, probes[candidates], "right") - starts
        return candidates[counts > 0], starts[counts > 0], counts[counts > 0]
