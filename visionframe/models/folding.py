"""Compute network gradients on images at their original resolution by folding the resize into the filters.

Nearest-neighbor upsampling maps several filter taps to the same source pixel, so their weights can be summed before
they are applied. Output positions with the same tap pattern share these smaller filters, as do all images of the same
size. The result matches running on the resized images in double precision, apart from the order of summation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched, product
from typing import NamedTuple

import numpy as np

from visionframe.functions import pixels
from visionframe.models.convnet import (
    KERNEL_SIZE,
    PADDING,
    STRIDE,
    ConvNetwork,
    prepare_network_input,
)
from visionframe.models.linear import logit_gradients

_PICTURE_BATCH_SIZE = 16
# Folding has a fixed cost per image size, which needs at least this many images to amortize.
_MIN_PICTURES = 3


class _Fold(NamedTuple):
    """A group of output positions that share a tap pattern.

    ``sources`` holds the input indices that each position reads, and ``taps`` maps filter weights to those inputs.
    """

    sources: np.ndarray
    taps: np.ndarray


def logits_and_gradient(
    network: ConvNetwork, images: Sequence[np.ndarray], targets: np.ndarray, side: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``network.logits_and_gradient`` as if images were nearest-neighbor resized to ``side`` and normalised."""
    indices_by_size = defaultdict(list)
    for index, image in enumerate(images):
        indices_by_size[image.shape[:2]].append(index)
    logits, gradient, fallback_indices = (
        np.empty_like(targets),
        np.zeros_like(network.parameters),
        [],
    )
    for size, indices in indices_by_size.items():
        if network.frozen or len(indices) < _MIN_PICTURES or 2 * max(size) > side:
            fallback_indices += indices
            continue
        for batch in map(list, batched(indices, _PICTURE_BATCH_SIZE)):
            logits[batch], batch_gradient = _run_folded_network(
                network,
                [images[i] for i in batch],
                targets[batch],
                _build_folds(*size, side),
            )
            gradient += batch_gradient
    if fallback_indices:
        inputs = (
            prepare_network_input(pixels.to_square(images[index], side))
            for index in fallback_indices
        )
        logits[fallback_indices], batch_gradient = network.logits_and_gradient(
            inputs, targets[fallback_indices]
        )
        gradient += batch_gradient
    return logits, gradient


def _run_folded_network(
    network: ConvNetwork,
    images: Sequence[np.ndarray],
    targets: np.ndarray,
    folds: Sequence[_Fold],
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward and backward passes. Each image is a column of ``inputs``, with a trailing 1 for the bias."""
    n_images = len(images)
    n_positions = sum(fold.sources.shape[1] for fold in folds)
    inputs = np.ones((images[0].size + 1, n_images))
    inputs[:-1] = pixels.normalize(np.concatenate(images)).reshape(n_images, -1).T
    filters = np.column_stack([network.conv.weight, network.conv.bias])

    activation_sums = np.zeros((len(filters), n_images))
    forward_cache = []
    for sources, taps in folds:
        patches = inputs.take(sources, axis=0).reshape(len(sources), -1)
        maps = filters @ taps @ patches
        maps = np.maximum(maps, np.zeros(maps.shape[1]), out=maps).reshape(
            len(filters), -1, n_images
        )
        activation_sums += np.ones(maps.shape[1]) @ maps
        forward_cache.append((patches, maps > 0))
    logits, head_gradient = network.head.logits_and_gradient(
        activation_sums.T / n_positions, targets
    )

    errors = np.ascontiguousarray(
        (logit_gradients(logits, targets) @ network.head.weight / n_positions).T
    )
    gradient = np.zeros_like(filters)
    for fold, (patches, relu_mask) in zip(folds, forward_cache, strict=True):
        map_gradients = errors[:, None].repeat(relu_mask.shape[1], axis=1)
        map_gradients *= relu_mask.view(np.uint8)
        gradient += map_gradients.reshape(len(filters), -1) @ patches.T @ fold.taps.T
    return logits, np.concatenate(
        [head_gradient, gradient[:, :-1].ravel(), gradient[:, -1]]
    )


@lru_cache(maxsize=32)
def _build_folds(height: int, width: int, side: int) -> list[_Fold]:
    folds = []
    for (rows, row_taps), (columns, column_taps) in product(
        _build_axis_folds(height, side), _build_axis_folds(width, side)
    ):
        pixel_indices = (
            rows[:, None, None, :, None] * width + columns[None, :, None, None, :]
        )
        sources = (3 * pixel_indices + np.arange(3)[:, None, None]).reshape(
            -1, rows.shape[1] * columns.shape[1]
        )
        taps = np.zeros((3 * KERNEL_SIZE**2 + 1, len(sources) + 1))
        taps[:-1, :-1] = np.einsum(
            "ai,bj,ck->abcijk", row_taps, column_taps, np.eye(3)
        ).reshape(-1, len(sources))
        taps[-1, -1] = 1
        folds.append(
            _Fold(
                np.vstack([sources, np.full(sources.shape[1], 3 * height * width)]),
                taps,
            )
        )
    return folds


@lru_cache(maxsize=512)
def _build_axis_folds(length: int, side: int) -> list[_Fold]:
    """Build the folds along one axis. Taps that fall in the padding map to no source pixel."""
    source_indices = np.pad(
        pixels.nearest_sources(length, side), PADDING, constant_values=-1
    )
    sources_by_pattern = defaultdict(list)
    for start in range(0, side, STRIDE):
        window = source_indices[start : start + KERNEL_SIZE]
        unique_sources = np.unique(window[window >= 0])
        sources_by_pattern[tuple(map(tuple, window[:, None] == unique_sources))].append(
            unique_sources
        )
    return [
        _Fold(np.array(sources).T, np.array(taps, np.float64))
        for taps, sources in sources_by_pattern.items()
    ]
