"""Image transformations on DataFrames: resizing, normalization, deterministic augmentation and smoothing.

Each accepts pictures or frames (see :mod:`visionframe.functions.pictures`), drops invalid frames, and passes all other
columns through.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame

from visionframe.defaults import INPUT_SIZE
from visionframe.functions import pixels
from visionframe.functions.pictures import IMAGE_SCHEMA
from visionframe.functions.pixels import Step
from visionframe.operators.stages import map_pictures

# A very light blur for regularization, and a box filter that also scales brightness by 36/25.
LIGHT_BLUR_KERNEL = np.array([[1, 2, 1], [2, 188, 2], [1, 2, 1]]) / 200
BOX_SIDE = 6
BOX_DIVISOR = 25

_PLANES_SCHEMA = "height int, width int, vals array<float>"
_STATS_SCHEMA = (
    "level_sum bigint, mean_r double, mean_g double, mean_b double, diagonal array<int>"
)


def apply_steps(picture: np.ndarray, steps: Sequence[Step]) -> np.ndarray:
    return reduce(lambda current, step: step(current), steps, picture)


def to_picture_row(picture: np.ndarray) -> tuple[int, int, bytes]:
    """Serialize an RGB array to the ``height``, ``width`` and ``rgb`` column values."""
    if picture.dtype != np.uint8 or picture.shape[2:] != (3,):
        raise ValueError(
            f"A picture is height x width x 3 bytes, not {picture.shape} of {picture.dtype}."
        )
    return (
        *picture.shape[:2],
        (
            picture if picture.flags.c_contiguous else pixels.to_contiguous(picture)
        ).tobytes(),
    )


def transform_pictures(
    images: DataFrame, *steps: Step, keep_all: bool = False
) -> DataFrame:
    """Apply built-in or custom steps to every picture, in order and in a single stage.

    With no steps, this just converts frames to pictures. With ``keep_all``, rows without a valid picture are kept with
    null image columns.
    """
    fallback_rows = [(None, None, None)] if keep_all else []
    return map_pictures(
        images,
        lambda picture: [to_picture_row(apply_steps(picture, steps))],
        IMAGE_SCHEMA,
        otherwise=fallback_rows,
    )


def resize(
    images: DataFrame,
    size: tuple[int, int] | int = pixels.INPUT_SHAPE,
    method: str = "nearest",
) -> DataFrame:
    """Resize every picture to (height, width) or, given an int, to that shorter side while preserving aspect ratio.

    The output includes the statistics from :func:`compute_picture_stats`, so a stored table can be validated without
    reading its pixels.
    """
    check_resize_method(method)

    def resize_picture(picture: np.ndarray) -> Iterator[tuple]:
        shape = (
            pixels.size_with_shorter_side(picture, size)
            if isinstance(size, int)
            else size
        )
        result = pixels.resize(picture, shape, method)
        yield *to_picture_row(result), *_compute_stats_row(result)

    return map_pictures(images, resize_picture, f"{IMAGE_SCHEMA}, {_STATS_SCHEMA}")


def shrink_to_input(images: DataFrame, method: str = "nearest") -> DataFrame:
    """Reduce each picture to the smallest size that gives the same network input, ahead of a shuffle or cache.

    Downstream stages use nearest-neighbor resizing, so with that method small pictures are left unchanged. All rows
    are kept.
    """
    check_resize_method(method)
    return transform_pictures(
        images, partial(pixels.shrunk, method=method), keep_all=True
    )


def normalize(images: DataFrame) -> DataFrame:
    """Replace the pixels with ``vals``, the standardized R, G and B planes."""
    return map_pictures(
        images,
        lambda picture: [_to_planes_row(pixels.normalize(picture))],
        _PLANES_SCHEMA,
    )


def compute_picture_stats(images: DataFrame) -> DataFrame:
    """Replace the pixels with summary statistics: pixel sum, channel means and evenly spaced diagonal samples."""
    output_schema = f"height int, width int, {_STATS_SCHEMA}"
    return map_pictures(
        images,
        lambda picture: [(*picture.shape[:2], *_compute_stats_row(picture))],
        output_schema,
    )


def generate_variants(images: DataFrame, steps: Mapping[str, Step]) -> DataFrame:
    """Return one row per picture and named ``variant``. Pixels are transferred to Python once for all variants."""
    return map_pictures(
        images,
        lambda picture: (
            (name, *to_picture_row(step(picture))) for name, step in steps.items()
        ),
        f"variant string, {IMAGE_SCHEMA}",
    )


def standard_variants(*names: str) -> dict[str, Step]:
    """Look up built-in variants by name: ``original``, ``hflip``, ``vflip``, ``shift``, ``rotated`` or ``box``."""
    steps = {
        "original": np.asarray,
        "hflip": np.fliplr,
        "vflip": np.flipud,
        "shift": shifted,
        "rotated": rotated,
    }
    return {name: {**steps, "box": box_filtered}[name] for name in names}


def smooth_gaussian(images: DataFrame, sigmas: Sequence[float] = (1.0,)) -> DataFrame:
    """Apply a Gaussian blur with symmetric padding, returning one row of unrounded planes per picture and ``sigma``."""
    if min(sigmas) <= 0:
        raise ValueError(f"Every sigma must be positive, but they are {sigmas}.")

    def blur(picture: np.ndarray) -> Iterator[tuple]:
        for sigma in sigmas:
            radius = int(4 * sigma + 0.5)
            kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
            yield sigma, *_to_planes_row(
                _apply_separable_kernel(picture, kernel / kernel.sum(), "symmetric")
            )

    return map_pictures(images, blur, f"sigma double, {_PLANES_SCHEMA}")


def smooth(
    images: DataFrame,
    kernel: np.ndarray = LIGHT_BLUR_KERNEL,
    pad_mode: str = "constant",
) -> DataFrame:
    """Filter each channel with a kernel and return unrounded planes. ``pad_mode`` is passed to ``numpy.pad``."""
    return map_pictures(
        images,
        lambda picture: [_to_planes_row(_apply_kernel(picture, kernel, pad_mode))],
        _PLANES_SCHEMA,
    )


def shifted(picture: np.ndarray, right: int = 16, down: int = 16) -> np.ndarray:
    """Translate the picture, wrapping around at the edges."""
    return np.roll(picture, (down, right), axis=(0, 1))


def rotated(picture: np.ndarray, degrees: float = 25) -> np.ndarray:
    """Rotate counter-clockwise about the center pixel with bilinear interpolation, same output size and black fill."""
    height, width = picture.shape[:2]
    x = np.arange(width) - width // 2
    y = np.arange(height)[:, None] - height // 2
    cos = math.cos(math.radians(degrees))
    sin = math.sin(math.radians(degrees))
    top, y_frac = np.divmod(height // 2 + x * sin + y * cos, 1)
    left, x_frac = np.divmod(width // 2 + x * cos - y * sin, 1)
    weighted_neighbors = (
        pixels.gather_pixels(picture, top + row, left + column)
        * (row_weight * column_weight)[:, :, None]
        for row, row_weight in enumerate((1 - y_frac, y_frac))
        for column, column_weight in enumerate((1 - x_frac, x_frac))
    )
    return pixels.to_pixel_values(sum(weighted_neighbors))


def box_filtered(picture: np.ndarray) -> np.ndarray:
    """Blur and brighten the picture with the box filter, using reflect padding (the edge pixel is not repeated)."""
    return pixels.to_pixel_values(
        _apply_separable_kernel(picture, np.ones(BOX_SIDE), "reflect") / BOX_DIVISOR
    )


def check_resize_method(method: str) -> None:
    if method not in pixels.RESIZE_METHODS:
        raise ValueError(
            f"Unknown resize method {method!r}; choose from {pixels.RESIZE_METHODS}."
        )


def _apply_kernel(picture: np.ndarray, kernel: np.ndarray, pad_mode: str) -> np.ndarray:
    height, width = picture.shape[:2]
    padded = np.pad(
        picture,
        [*((side // 2, (side - 1) // 2) for side in kernel.shape), (0, 0)],
        mode=pad_mode,
    )
    return sum(
        weight * padded[top : top + height, left : left + width]
        for (top, left), weight in np.ndenumerate(kernel)
    )


def _apply_separable_kernel(
    picture: np.ndarray, kernel_1d: np.ndarray, pad_mode: str
) -> np.ndarray:
    return _apply_kernel(
        _apply_kernel(picture, kernel_1d[:, None], pad_mode),
        kernel_1d[None, :],
        pad_mode,
    )


def _to_planes_row(values: np.ndarray) -> tuple[int, int, np.ndarray]:
    return (
        *values.shape[:2],
        pixels.channels_first(values).astype(np.float32, order="C").ravel(),
    )


def _compute_stats_row(picture: np.ndarray) -> tuple:
    height, width = picture.shape[:2]
    channel_sums = picture.sum(axis=0, dtype=np.uint32).sum(axis=0, dtype=np.int64)
    indices = np.arange(INPUT_SIZE)
    diagonal = picture[indices * height // INPUT_SIZE, indices * width // INPUT_SIZE]
    return (
        channel_sums.sum(),
        *(channel_sums / (height * width)),
        diagonal.ravel().astype(np.int32),
    )
