"""Example augmentation for 224 x 224 images that combines two custom steps with a built-in one."""

from __future__ import annotations

import numpy as np

from visionframe.functions.pixels import apply_lookup_table, to_pixel_values
from visionframe.functions.steps import (
    HFLIP,
    Augmentation,
    Uniform,
    RandomStep,
    UniformInt,
)


def zoom(picture: np.ndarray, crop_top: int, crop_left: int) -> np.ndarray:
    """Crop to three quarters of each side from the given top-left corner, then upscale to the original size."""
    row_indices, column_indices = (
        3 * np.arange(size) // 4 for size in picture.shape[:2]
    )
    return picture[crop_top + row_indices].take(crop_left + column_indices, axis=1)


def adjust_gamma(picture: np.ndarray, gamma: float) -> np.ndarray:
    return apply_lookup_table(
        picture, to_pixel_values(255 * (np.arange(256) / 255) ** gamma)
    )


ZOOM = RandomStep(zoom, crop_top=UniformInt(0, 56), crop_left=UniformInt(0, 56))
GAMMA = RandomStep(adjust_gamma, gamma=Uniform(0.7, 1.4))

AUGMENTATION = Augmentation(train=[ZOOM, HFLIP, GAMMA], valid=[], test=[ZOOM, HFLIP])
