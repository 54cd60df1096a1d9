"""Exact integer matrix multiplication using floating-point BLAS (Ozaki et al., Numerical Algorithms 2012).

A float64 represents every integer below 2^53 exactly. Integers are split into *limbs* small enough that a dot product
of limbs stays below that limit, regardless of BLAS summation order. The pairwise limb products are then shifted and
summed in int64. If int64 could overflow, Python's arbitrary-precision integers are used, so results are always exact.
"""

from __future__ import annotations

import numpy as np

_EXACT_FLOAT_BITS = 53
_INT64_BITS = 63


def bit_length(values: np.ndarray) -> int:
    """Return the bit length of the largest absolute value."""
    return max(int(values.max(initial=0)), -int(values.min(initial=0))).bit_length()


def widen_to_bits(values: np.ndarray, bits: int) -> np.ndarray:
    """Cast integers to a dtype that can hold ``bits``-bit results without overflow."""
    return values.astype(np.int64 if bits <= _INT64_BITS else object, copy=False)


def floor_to_int(values: np.ndarray) -> np.ndarray:
    """Round finite floats down to integers."""
    floored = np.floor(values)
    return (
        floored.astype(np.int64)
        if bit_length(floored) <= _INT64_BITS
        else np.frompyfunc(int, 1, 1)(floored)
    )


def split_into_limbs(values: np.ndarray, limb_bits: int) -> list[np.ndarray]:
    """Split into base-2^``limb_bits`` limbs, lowest first. Only the last is signed, and no magnitude exceeds the base."""
    last_idx = max(bit_length(values) - 1, 0) // limb_bits
    limbs = [
        values >> limb_bits * i & (1 << limb_bits) - 1 for i in range(last_idx)
    ] + [values >> limb_bits * last_idx]
    return [limb.astype(np.int64) for limb in limbs]


def exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the exact product of two integer matrices."""
    sum_bits = len(right).bit_length()
    limb_bits = (_EXACT_FLOAT_BITS - sum_bits) // 2
    result_bits = bit_length(left) + bit_length(right) + sum_bits
    left_limbs, right_limbs = (
        [limb.astype(np.float64) for limb in split_into_limbs(m, limb_bits)]
        for m in (left, right)
    )
    return sum(
        widen_to_bits((a @ b).astype(np.int64), result_bits) << limb_bits * (i + j)
        for i, a in enumerate(left_limbs)
        for j, b in enumerate(right_limbs)
    )


def nearest_entries(
    points: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest entry (the first on ties) and the squared Euclidean distance to it."""
    result_bits = (
        2 * (max(bit_length(points), bit_length(entries)) + 1)
        + points.shape[1].bit_length()
    )
    points, entries, dots = (
        widen_to_bits(m, result_bits)
        for m in (points, entries, exact_matmul(points, entries.T))
    )
    partial_distances = (entries * entries).sum(axis=1) - 2 * dots
    nearest_idx = partial_distances.argmin(axis=1)
    return (
        nearest_idx,
        (points * points).sum(axis=1)
        + partial_distances[np.arange(len(points)), nearest_idx],
    )
