"""Exact integer matrix multiplication at floating-point speed.

numpy has no fast integer matrix multiplication, and float64 loses precision once a sum exceeds 2**53. The integers
are therefore split into limbs small enough that every sum of limb products stays below that limit. BLAS multiplies
each pair of limbs exactly, regardless of summation order, and the results are shifted and summed as integers
(Ozaki, Ogita, Oishi and Rump, Numerical Algorithms 2012).
"""

import numpy as np

_EXACT_BITS = 53


def dot_products(
    left: np.ndarray, right: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Compute ``left @ right.T`` for int64 matrices: modulo 2**64 as int64, or exactly if ``dtype`` is ``object``."""
    limb_bits = (_EXACT_BITS - left.shape[1].bit_length()) // 2
    total = np.zeros((len(left), len(right)), dtype)
    right_limbs = split_into_limbs(right, limb_bits)
    for left_pos, left_limb in enumerate(split_into_limbs(left, limb_bits)):
        for pos, right_limb in enumerate(right_limbs, left_pos):
            if dtype is object or pos * limb_bits < 64:
                total += (left_limb @ right_limb.T).astype(np.int64).astype(
                    dtype, copy=False
                ) << pos * limb_bits
    return total


def split_into_limbs(values: np.ndarray, limb_bits: int) -> list[np.ndarray]:
    """Split values into the fewest float limbs in base 2**limb_bits, least significant first. The last is signed."""
    n_limbs = max(-(-max_abs(values).bit_length() // limb_bits), 1)
    lower_limbs = [
        values >> pos * limb_bits & (1 << limb_bits) - 1 for pos in range(n_limbs - 1)
    ]
    return [
        limb.astype(np.float64)
        for limb in (*lower_limbs, values >> (n_limbs - 1) * limb_bits)
    ]


def find_nearest_entries(
    points: np.ndarray, entries: np.ndarray, dtype: type = np.int64
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and squared distance of each point's nearest entry, breaking ties by lowest index.

    Norms and dot products may overflow int64, but the result is still correct as long as the distance itself fits.
    """
    point_norms, entry_norms = (
        (matrix.astype(dtype, copy=False) ** 2).sum(axis=1)
        for matrix in (points, entries)
    )
    distances = (
        point_norms[:, None] - 2 * dot_products(points, entries, dtype) + entry_norms
    )
    nearest_idx = distances.argmin(axis=1)
    return nearest_idx, distances[np.arange(len(points)), nearest_idx]


def max_abs(values: np.ndarray) -> int:
    """Return the maximum absolute value, or 0 for an empty array."""
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def dtype_for_bound(bound: int) -> type:
    """Return int64 if it can hold values up to ``bound``, otherwise ``object`` for arbitrary-precision integers."""
    return np.int64 if bound < 1 << 63 else object
