"""Transformations on tables of normalised tensors (``shape``, ``vals``). Invalid tensors are filtered out."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from visionframe.defaults import CHANNEL_MEANS, CHANNEL_STDS
from visionframe.functions.pictures import IMAGE_SCHEMA, is_valid_tensor
from visionframe.operators.images import to_picture_row
from visionframe.operators.stages import RowStep, map_rows

DISPLAY_MODES = ("plain", "rescale", "clamp_rescale")


class MaxPool(NamedTuple):
    """Max pooling without padding."""

    height: int
    width: int
    stride: int

    def fits(self, height: int, width: int) -> bool:
        """Return whether the pooling windows end exactly at the edges of an input of this size."""
        return all(
            margin >= 0 and margin % self.stride == 0
            for margin in (height - self.height, width - self.width)
        )

    def apply(self, tensor: np.ndarray) -> np.ndarray:
        """Max-pool each channel, one spatial axis at a time."""
        for window_size in (self.height, self.width):
            num_positions = tensor.shape[1] - window_size + 1
            shifted_views = (
                tensor[:, offset : offset + num_positions : self.stride]
                for offset in range(window_size)
            )
            tensor = reduce(np.maximum, shifted_views).swapaxes(1, 2)
        return tensor


def map_tensors(tensors_df: DataFrame, func: RowStep, output_schema: str) -> DataFrame:
    """Apply ``func`` to each valid tensor, passed as a 3 x height x width array."""
    tensor_cols = ["shape", "vals"]
    valid_df = tensors_df.filter(is_valid_tensor())
    return map_rows(
        valid_df,
        lambda shape, vals: func(vals.reshape(shape)),
        tensor_cols,
        output_schema,
        tensor_cols,
    )


def denormalize(
    tensors_df: DataFrame, modes: Sequence[str] = DISPLAY_MODES
) -> DataFrame:
    """Return one denormalised image per tensor and ``mode``: unscaled, min-max rescaled, or clamped then rescaled."""
    if not set(modes) <= set(DISPLAY_MODES):
        raise ValueError(f"Unknown mode among {modes}; choose from {DISPLAY_MODES}.")
    return map_tensors(
        tensors_df,
        lambda tensor: (
            (mode, *to_picture_row(to_display_image(np.moveaxis(tensor, 0, -1), mode)))
            for mode in modes
        ),
        f"mode string, {IMAGE_SCHEMA}",
    )


def max_pool(tensors_df: DataFrame, pools: Mapping[str, MaxPool]) -> DataFrame:
    """Return one row per tensor and named ``pool``. If the windows do not fit, ``fits`` is false and results are null."""

    def apply_pools(tensor: np.ndarray) -> Iterator[tuple]:
        for name, pool in pools.items():
            if pool.fits(*tensor.shape[1:]):
                pooled = pool.apply(tensor)
                yield name, True, *pooled.shape[1:], pooled.ravel()
            else:
                yield name, False, None, None, None

    return map_tensors(
        tensors_df,
        apply_pools,
        "pool string, fits boolean, out_height int, out_width int, vals array<float>",
    )


def to_display_image(tensor: np.ndarray, mode: str) -> np.ndarray:
    """Denormalise a height x width x 3 tensor and truncate it to uint8. Rescaling a constant image makes it black."""
    intensities = tensor.astype(np.float64) * CHANNEL_STDS + CHANNEL_MEANS
    if mode == "clamp_rescale":
        intensities = intensities.clip(0, 1)
    if mode != "plain":
        intensities = (intensities - intensities.min()) / (np.ptp(intensities) or 1)
    return (255 * intensities).clip(0, 255).astype(np.uint8)
