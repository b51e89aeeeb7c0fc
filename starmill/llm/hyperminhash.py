"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The first byte of a hash selects one of 256 buckets. Each bucket's register stores its minimum hash in 16 bits, like a
floating-point number: five bits for the leading-zero count and ten for the mantissa. Empty buckets are densified by
copying another bucket's register and setting the top bit, so LSH banding also works for short texts.
"""

import math
from functools import cache

import numpy as np

from starmill.llm.arrays import Ragged, mix64, mark_run_starts

NUM_BUCKETS = 256
REGISTER_BYTES = 2

_MANTISSA_BITS = 10
_LEVELS = 31
_DENSIFIED_FLAG = 2**15
# Rows are source buckets and columns are target buckets. The smallest entry is chosen, and its low byte is the source
# index. All sketches share this random order, so densified registers match as often as original ones.
_DENSIFICATION_PRIORITIES = (
    mix64(np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64))
    .astype(np.uint32)
    .reshape(NUM_BUCKETS, NUM_BUCKETS)
    << 8
) | np.arange(NUM_BUCKETS, dtype=np.uint32)[:, None]


def sketch(hash_sets: Ragged) -> np.ndarray:
    """Return one row of registers per sorted set of 64-bit hashes. An empty set produces all zeros."""
    flat_indices = hash_sets.owners() * NUM_BUCKETS + (hash_sets.values >> 56).view(
        np.int64
    )
    is_bucket_min = mark_run_starts(flat_indices)
    fraction, exponent = np.frexp(
        (hash_sets.values[is_bucket_min] << 8 >> 12 | 1).astype(np.float64)
    )
    level = np.minimum(52 - exponent + 1, _LEVELS)
    mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(np.int32)

    registers = np.zeros((len(hash_sets), NUM_BUCKETS), "<u2")
    registers.flat[flat_indices[is_bucket_min]] = level << _MANTISSA_BITS | mantissa
    for row in np.flatnonzero(registers.any(axis=1) & ~registers.all(axis=1)):
        sparse_row = registers[row]
        source_buckets = (
            _DENSIFICATION_PRIORITIES[sparse_row > 0].min(axis=0) % NUM_BUCKETS
        )
        registers[row] = np.where(
            sparse_row > 0, sparse_row, sparse_row[source_buckets] | _DENSIFIED_FLAG
        )
    return registers


@cache
def banding(similarity: float, miss_rate: float) -> tuple[int, int]:
    """Return the LSH band count and the number of registers per band.

    Chooses the largest band size whose false-negative rate at ``similarity`` is at most ``miss_rate``.
    """
    if similarity >= 1:
        return 1, NUM_BUCKETS
    for band_size in range(NUM_BUCKETS, 0, -1):
        if (1 - similarity**band_size) ** (NUM_BUCKETS // band_size) <= miss_rate:
            return (
                math.ceil(math.log(miss_rate) / math.log1p(-(similarity**band_size))),
                band_size,
            )
    return NUM_BUCKETS, 1


class JaccardEstimator:
    """Estimates Jaccard similarity from the sketches of sets with known cardinalities."""

    def __init__(self, registers: np.ndarray, cardinalities: np.ndarray):
        self._own = np.where(registers < _DENSIFIED_FLAG, registers, 0)
        # Probability that no hash falls below each level's upper bound. Differencing gives per-level probabilities.
        survival_probs = np.exp(
            cardinalities[:, None]
            * np.log1p(-(0.5 ** np.arange(_LEVELS + 1)) / NUM_BUCKETS)
        )
        self._level_chances = np.diff(survival_probs, axis=1)

    def jaccard(
        self, row: int, other_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return Jaccard estimates, corrected for random collisions, and the number of buckets used for each."""
        registers = self._own[row]
        other_registers = self._own[other_rows]
        num_matches = ((other_registers == registers) & (registers > 0)).sum(axis=1)
        num_occupied = np.maximum(((other_registers | registers) > 0).sum(axis=1), 1)
        expected_collisions = (
            NUM_BUCKETS
            * (self._level_chances[other_rows] * self._level_chances[row]).sum(axis=1)
            / 2**_MANTISSA_BITS
        )
        return (
            np.maximum(num_matches - expected_collisions, 0)
            / (num_occupied - expected_collisions),
            num_occupied,
        )
