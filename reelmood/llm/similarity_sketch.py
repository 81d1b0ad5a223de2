"""Fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding.

Two sketches match in a coordinate with probability equal to the Jaccard similarity of their sets, and
the match count is as concentrated as with independent MinHash functions. A sketch of t
coordinates takes about ``t log t + n`` hashes for n elements, instead of ``t n``.
"""

import math

import numpy as np

from reelmood.llm.chunks import expand_ranges
from reelmood.llm.shingles import mix64

EMPTY_SLOT = np.iinfo(np.uint64).max
# Hash bits per coordinate. The round number occupies the higher bits, so earlier rounds always compare smaller.
VALUE_BITS = 48


def compute_num_bands(threshold: float, rows_per_band: int, miss_rate: float) -> int:
    """Return the minimum band count with a false negative rate of at most ``miss_rate`` at similarity ``threshold``."""
    return (
        1
        if threshold == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-(threshold**rows_per_band)))
    )


def sketch_sets(elements: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Compute a sketch of ``size`` coordinates for each set of hashes delimited by ``offsets``, one row per set.

    In each of the first ``size`` rounds, every element is hashed to a bin and a value, and each bin keeps
    its minimum value. Round ``size + i`` assigns all elements to bin i, which guarantees that every bin of a
    non-empty set is filled. A set is skipped once all of its bins are filled.
    """
    if 2 * size >= 1 << 64 - VALUE_BITS:
        raise ValueError(
            f"A sketch of {size} coordinates is too large; use fewer rows per band"
        )
    lengths = np.diff(offsets)
    sketches = np.full((len(lengths), size), EMPTY_SLOT)
    seeds = mix64(np.arange(1, 2 * size + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15)
    active_sets = np.flatnonzero(lengths)
    next_round = 0
    while len(active_sets):
        # Process rounds in growing batches, since only small sets need many rounds.
        rounds = np.arange(
            next_round, min(next_round + next_round // 2 + 1, 2 * size), dtype=np.uint64
        )[:, None]
        hashes = mix64(
            elements[expand_ranges(offsets[active_sets], lengths[active_sets])]
            ^ seeds[rounds]
        )
        bins = np.where(
            rounds < size, (hashes & 0xFFFFFFFF) * size >> 32, rounds - size
        ).astype(np.int64)
        flat_indices = np.repeat(active_sets * size, lengths[active_sets]) + bins
        np.minimum.at(
            sketches.reshape(-1),
            flat_indices.ravel(),
            (rounds << VALUE_BITS | hashes >> 64 - VALUE_BITS).ravel(),
        )
        active_sets = active_sets[sketches[active_sets].max(axis=1) == EMPTY_SLOT]
        next_round = next_round + len(rounds)
    return sketches


def hash_bands(sketches: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Return a signed 64-bit hash per sketch and band, combining the band index and its ``rows_per_band`` coordinates."""
    hashes = np.arange(sketches.shape[1] // rows_per_band, dtype=np.uint64)
    for row in range(rows_per_band):
        hashes = mix64(hashes) + sketches[:, row::rows_per_band]
    return mix64(hashes).view(np.int64)
