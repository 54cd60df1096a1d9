"""Choose packing patterns for a length histogram, following Krell et al., "Efficient Sequence Packing" (2021).

The cost depends only on the sequence capacity, not on the number of pieces in the histogram.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass

import numpy as np

FIT_STEPS = 60
ROUNDING_SHARES = (1.0, 0.9, 0.7, 0.5)
# To bound the fitting cost, the two shorter pieces of a three-piece pattern come from this many most common lengths.
MAX_COMPANION_LENGTHS = 1_024


@dataclass(frozen=True)
class Pattern:
    """A sequence layout used ``repeats`` times, with ``contents`` given as (length, piece count) pairs."""

    contents: tuple[tuple[int, int], ...]
    repeats: int


def choose_patterns(histogram: np.ndarray) -> list[Pattern]:
    """Return patterns that pack exactly ``histogram[n]`` pieces of each length n. The last index is the capacity.

    Repeat counts are fitted and rounded, and the residual pieces are packed by best fit. If the histogram cannot be
    packed without padding, the residuals need short pieces to fill their sequences, so the counts are also tried scaled
    down by each of ``ROUNDING_SHARES``.
    """
    lengths, piece_counts = enumerate_full_patterns(histogram)
    repeats = fit_repeats(lengths, piece_counts, histogram)
    plans = (
        _pack_with_residuals(
            lengths, piece_counts, _round_cumulative(scale * repeats), histogram
        )
        for scale in ROUNDING_SHARES
    )
    return min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))


def enumerate_full_patterns(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Enumerate the patterns that fill a sequence exactly, using lengths present in the histogram.

    A pattern has up to three pieces, or one piece plus any number of equal-length pieces. Returns three lengths per
    pattern (0 means unused) and the piece count for each. Lengths are never rounded, so no space is wasted at any
    capacity; pieces that fit no pattern are left to the residual packing.
    """
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    present = np.flatnonzero(is_present)
    up_to_half = present[present <= capacity // 2]
    most_common = np.sort(
        up_to_half[1:][
            np.argsort(-histogram[up_to_half[1:]], kind="stable")[
                :MAX_COMPANION_LENGTHS
            ]
        ]
    )
    middle, shortest = map(
        np.ravel, np.meshgrid(most_common, most_common[most_common <= capacity // 3])
    )
    middle = np.append(up_to_half, middle)
    shortest = np.append(0 * up_to_half, shortest)
    triples = np.stack([capacity - middle - shortest, middle, shortest])
    triples = triples[:, (np.diff(triples, axis=0) <= 0).all(axis=0)]
    repeated = [
        (length, count)
        for length in present[1:].tolist()
        for count in range(3, capacity // length + 1)
    ]
    length, count = np.array(repeated, np.int64).reshape(-1, 2).T

    lengths = np.hstack([triples, [capacity - length * count, length, 0 * length]])
    piece_counts = np.ones_like(lengths)
    piece_counts[1, triples.shape[1] :] = count
    order = np.argsort(-lengths[0], kind="stable")
    order = order[is_present[lengths[0, order]]]
    return lengths.take(order, axis=1), piece_counts.take(order, axis=1)


def fit_repeats(
    lengths: np.ndarray, piece_counts: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Fit each pattern's repeat count to the histogram using non-negative least squares.

    Each length's squared error is divided by its count. The multiplicative update of Daube-Witherspoon and Muehllehner
    (1986) reduces this loss at every step and keeps the repeat counts non-negative.
    """
    weights = np.append(0.0, 1 / np.maximum(histogram[1:], 1))
    target = ((weights * histogram)[lengths] * piece_counts).sum(axis=0)
    repeats = np.ones(lengths.shape[1])
    for _ in range(FIT_STEPS):
        predicted = np.bincount(
            lengths.ravel(), (piece_counts * repeats).ravel(), len(histogram)
        )
        repeats *= target / ((weights * predicted)[lengths] * piece_counts).sum(axis=0)
    return repeats


def pack_best_fit(histogram: list[int]) -> list[Pattern]:
    """Pack with best-fit decreasing, assigning pieces of one length to all sequences of a pattern in bulk."""
    capacity = len(histogram) - 1
    bins: list[tuple[int, tuple, int]] = [(capacity, (), sum(histogram))]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, contents, repeats = bins.pop(bisect_left(bins, (length,)))
            piece_count = min(free_space // length, remaining)
            num_filled = min(repeats, remaining // piece_count)
            insort(
                bins,
                (
                    free_space - piece_count * length,
                    (*contents, (length, piece_count)),
                    num_filled,
                ),
            )
            if num_filled < repeats:
                insort(bins, (free_space, contents, repeats - num_filled))
            remaining -= piece_count * num_filled
    return [Pattern(contents, repeats) for _, contents, repeats in bins if contents]


def _pack_with_residuals(
    lengths: np.ndarray,
    piece_counts: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
) -> list[Pattern]:
    """Apply each pattern, capping its repeats at the available pieces, then pack the residuals by best fit."""
    remaining, patterns = histogram.tolist(), []
    for index in np.flatnonzero(repeats):
        contents = Counter()
        for length, count in zip(
            lengths[:, index].tolist(), piece_counts[:, index].tolist(), strict=True
        ):
            contents[length] += count
        del contents[0]
        if num_repeats := min(
            int(repeats[index]),
            *(remaining[length] // count for length, count in contents.items()),
        ):
            patterns.append(Pattern(tuple(contents.items()), num_repeats))
            for length, count in contents.items():
                remaining[length] -= count * num_repeats
    return patterns + pack_best_fit(remaining)


def _round_cumulative(repeats: np.ndarray) -> np.ndarray:
    """Round the cumulative sum so that fractional repeats carry over between patterns with the same longest piece."""
    return np.diff(np.rint(np.cumsum(repeats)), prepend=0).astype(np.int64)
