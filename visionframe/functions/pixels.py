"""NumPy preprocessing transforms for a single height x width x 3 image, chained inside Spark tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache
from typing import Any

import numpy as np

from visionframe.defaults import CHANNEL_MEANS, CHANNEL_STDS, INPUT_SIZE

Step = Callable[[np.ndarray], np.ndarray]

INPUT_SHAPE = (INPUT_SIZE, INPUT_SIZE)

# Luma weights for RGB-to-greyscale conversion (ITU-R BT.601).
GREY_WEIGHTS = (0.299, 0.587, 0.114)

_LEVELS = np.arange(256.0)

# Resampling kernels as functions of distance: a triangle filter, and the Keys (1981) cubic with a = -0.5.
_KERNELS = {
    "bilinear": lambda d: np.maximum(1 - d, 0),
    "bicubic": lambda d: np.select(
        [d < 1, d < 2], [(1.5 * d - 2.5) * d * d + 1, ((2.5 - 0.5 * d) * d - 4) * d + 2]
    ),
}
RESIZE_METHODS = ("nearest", *_KERNELS)

# The C allocator returns image-sized buffers to the OS after every use until it has freed a larger one.
# Freeing one up front avoids the per-image page faults, which otherwise take as long as all the arithmetic.
np.empty(24 << 20, np.uint8)


def to_pixel_values(values: np.ndarray) -> np.ndarray:
    """Round and clip to uint8 values in 0..255."""
    return np.clip(values + 0.5, 0, 255).astype(np.uint8)


def channels_first(picture: np.ndarray) -> np.ndarray:
    return picture.transpose(2, 0, 1)


def nearest_sources(old: int, new: int) -> np.ndarray:
    """Return the nearest-neighbour source indices for resizing an axis from length ``old`` to ``new``."""
    return (2 * np.arange(new) + 1) * old // (2 * new)


def resize(
    picture: np.ndarray, size: tuple[int, int] = INPUT_SHAPE, method: str = "nearest"
) -> np.ndarray:
    """Resize to (height, width) with integer pixel values. Bicubic overshoots, so it is clipped after each axis."""
    height, width = size
    if picture.shape[:2] == size:
        return picture
    if method == "nearest":
        rows, columns = map(nearest_sources, picture.shape[:2], size)
        return (
            picture[rows].take(columns, axis=1)
            if height < len(picture)
            else picture.take(columns, axis=1)[rows]
        )
    if method == "bicubic":
        picture = to_pixel_values(resample(picture, (len(picture), width), method))
    return to_pixel_values(resample(picture, (height, width), method))


def to_square(picture: np.ndarray, side: int) -> np.ndarray:
    """Resize to a model's square input size using nearest-neighbour interpolation."""
    return resize(picture, (side, side))


def shrunk(
    picture: np.ndarray, side: int = INPUT_SIZE, method: str = "nearest"
) -> np.ndarray:
    """Resize to a square with ``method``, unless deferring to :func:`to_square` is equivalent and saves space."""
    can_defer = method == "nearest" and picture.size <= 3 * side**2
    return picture if can_defer else resize(picture, (side, side), method)


def resample(
    picture: np.ndarray, size: tuple[int, int], method: str = "bilinear"
) -> np.ndarray:
    """Resample to (height, width) without rounding. The kernel widens when downsampling to prevent aliasing."""
    for new_length in reversed(size):
        picture = picture.swapaxes(0, 1)
        if new_length != len(picture):
            rows = picture.reshape(len(picture), -1)
            bands = [
                weights @ rows[span]
                for span, weights in _banded_resample_weights(
                    len(rows), new_length, method
                )
            ]
            picture = np.concatenate(bands).reshape(new_length, -1, 3)
    return picture


def size_with_shorter_side(
    picture: np.ndarray, side: int = INPUT_SIZE
) -> tuple[int, int]:
    """Return the (height, width) that scales the shorter side to ``side`` and preserves the aspect ratio."""
    height, width = picture.shape[:2]
    return side * height // min(height, width), side * width // min(height, width)


def normalize(picture: np.ndarray, dtype: type = np.float64) -> np.ndarray:
    """Standardise pixel values with the per-channel mean and standard deviation the networks were trained with."""
    scale, offset = _row_scale_and_offset(picture.shape[1], dtype)
    tensor = picture.astype(dtype)
    tensor *= scale
    tensor -= offset
    return tensor


def normalize_channels_first(picture: np.ndarray) -> np.ndarray:
    """Like :func:`normalize`, but in float32 and with the channels-first memory layout that ONNX graphs expect."""
    scale, offset = _row_scale_and_offset(1, np.float32).reshape(2, 3, 1, 1)
    planes = np.ascontiguousarray(channels_first(picture)).astype(np.float32)
    planes *= scale
    planes -= offset
    return planes.transpose(1, 2, 0)


def exact_tensor(picture: np.ndarray, draw: Mapping[str, Any]) -> np.ndarray:
    """Apply the standard training augmentation for ``draw`` and normalise, in float64 and without rounding."""
    values = turn_and_flip(picture, draw["angle"], draw["hflip"], draw["vflip"]).astype(
        np.float64
    )
    for is_brightness_step in (draw["brightness_first"], not draw["brightness_first"]):
        factor = draw["brightness"] if is_brightness_step else draw["contrast"]
        pivot = (
            0.0 if is_brightness_step else (values.reshape(-1, 3) @ GREY_WEIGHTS).mean()
        )
        values = (pivot + factor * (values - pivot)).clip(0, 255)
    return normalize(values)


def zero_pad(picture: np.ndarray, padding: int) -> np.ndarray:
    """Pad the image with zeros on all four sides."""
    height, width, channels = picture.shape
    padded = np.zeros(
        (height + 2 * padding, width + 2 * padding, channels), picture.dtype
    )
    padded[padding : padding + height, padding : padding + width] = picture
    return padded


def gather_pixels(
    picture: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the pixels at the given integer coordinates. Out-of-bounds pixels are black."""
    height, width = picture.shape[:2]
    flat_indices = (
        rows.clip(-1, height) * (width + 2) + columns.clip(-1, width) + (width + 3)
    )
    return (
        zero_pad(picture, 1).reshape(-1, 3).take(flat_indices.astype(np.intp), axis=0)
    )


def flipped(
    picture: np.ndarray, hflip: bool = False, vflip: bool = False
) -> np.ndarray:
    """Flip the image. Horizontal flips are copied because later steps are many times slower on the reversed view."""
    view = picture[:: -1 if vflip else 1, :: -1 if hflip else 1]
    return to_contiguous(view) if hflip and picture.ndim == 3 else view


def to_contiguous(view: np.ndarray) -> np.ndarray:
    """Make a C-contiguous copy one channel at a time; NumPy is several times slower along an axis of length 3."""
    copy = np.empty(view.shape, view.dtype)
    for channel in range(view.shape[2]):
        copy[:, :, channel] = view[:, :, channel]
    return copy


def apply_lookup_table(picture: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Map each pixel value through a 256-entry lookup table."""
    return np.frombuffer(
        bytearray(np.ascontiguousarray(picture)).translate(table), np.uint8
    ).reshape(picture.shape)


def turn_and_flip(
    picture: np.ndarray, angle: float, hflip: bool = False, vflip: bool = False
) -> np.ndarray:
    """Rotate ``angle`` degrees counter-clockwise about the centre (nearest neighbour), then flip the output axes."""
    height, width = size = picture.shape[:2]
    return gather_pixels(
        picture,
        *rotation_source_coords(
            size, np.arange(height)[:, None], np.arange(width), angle, hflip, vflip
        ),
    )


def rotation_source_coords(
    size: tuple[int, int],
    rows: np.ndarray,
    columns: np.ndarray,
    angle: float,
    hflip: bool,
    vflip: bool,
    out: Sequence[np.ndarray | None] = (None, None),
) -> tuple[np.ndarray, np.ndarray]:
    """Map output coordinates of :func:`turn_and_flip` to their source rows and columns."""
    height, width = size
    x = (columns + 0.5 - width / 2) * (-1 if hflip else 1)
    y = (rows + 0.5 - height / 2) * (-1 if vflip else 1)
    cos = math.cos(math.radians(angle))
    sin = math.sin(math.radians(angle))
    source_rows = np.add(height / 2 + x * sin, y * cos, out=out[0])
    source_columns = np.subtract(width / 2 + x * cos, y * sin, out=out[1])
    return np.floor(source_rows, out=source_rows), np.floor(
        source_columns, out=source_columns
    )


def recolour(
    picture: np.ndarray, brightness: float, contrast: float, brightness_first: bool
) -> np.ndarray:
    """Adjust brightness and contrast. Both are pointwise, so they are combined into a single 256-entry lookup table."""

    def mean_grey(max_value: int) -> float:
        clipped = (
            picture
            if max_value == 255
            else np.minimum(picture, np.full_like(picture[0], max_value))
        )
        return (clipped.sum(axis=0, dtype=np.uint32) @ GREY_WEIGHTS).mean() / len(
            picture
        )

    return apply_lookup_table(
        picture, color_jitter_table(mean_grey, brightness, contrast, brightness_first)
    )


def color_jitter_table(
    mean_grey: Callable[[int], float],
    brightness: float,
    contrast: float,
    brightness_first: bool,
) -> np.ndarray:
    """Build the 256-entry lookup table. ``mean_grey(n)`` is the image's mean grey level with values capped at ``n``."""
    pre_scale, post_scale = (brightness, 1.0) if brightness_first else (1.0, brightness)
    grey = pre_scale * mean_grey(round(255 / max(pre_scale, 1)))
    contrasted = grey + contrast * ((pre_scale * _LEVELS).clip(0, 255) - grey)
    return to_pixel_values(post_scale * contrasted.clip(0, 255))


@lru_cache(maxsize=512)
def _banded_resample_weights(
    old: int, new: int, method: str
) -> list[tuple[slice, np.ndarray]]:
    """Return the resampling matrix as (source slice, weights) blocks, since it is zero away from the diagonal."""
    ratio = old / new
    distances = np.arange(old) + 0.5 - (np.arange(new)[:, None] + 0.5) * ratio
    weights = _KERNELS[method](np.abs(distances) / max(ratio, 1))
    bands = []
    for block in np.array_split(
        weights / weights.sum(axis=1, keepdims=True), math.ceil(min(old, new) / 12)
    ):
        first, last = np.flatnonzero(block.any(axis=0))[[0, -1]]
        bands.append((slice(first, last + 1), block[:, first : last + 1].copy()))
    return bands


@lru_cache(maxsize=512)
def _row_scale_and_offset(width: int, dtype: type) -> np.ndarray:
    """Return the scale and offset tiled across a pixel row; NumPy is several times slower along an axis of length 3."""
    stds = np.tile(CHANNEL_STDS, (width, 1))
    return np.array([1 / (255 * stds), CHANNEL_MEANS / stds], dtype)
