"""Column layouts for image data, and row-level validation against them.

A *frame* is raw decoder output: greyscale, BGR or BGRA bytes. An *image* has three RGB bytes per pixel. Both are
row-major, starting at the top left. A *stored* image is a file and offset from which a task reads the RGB bytes.
A *tensor* holds the normalised R, G and B planes as floats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visionframe.functions.vectors import elements, is_finite_vector

FRAME_COLUMNS = ("height", "width", "n_channels", "pixels")
IMAGE_COLUMNS = ("height", "width", "rgb")
IMAGE_SCHEMA = "height int, width int, rgb binary"
STORED_COLUMNS = ("height", "width", "rgb_offset", "rgb_file")


def is_valid_frame() -> Column:
    """Check that a frame's dimensions are valid and match its byte length. Never returns null."""
    height, width, channels, pixels = map(F.col, FRAME_COLUMNS)
    length_matches = F.length(pixels) == height.cast("double") * width * channels
    return F.coalesce(
        (height > 0) & (width > 0) & channels.isin(1, 3, 4) & length_matches,
        F.lit(False),
    )


def is_valid_tensor() -> Column:
    """Check that ``shape`` is [3, height, width] and ``vals`` is finite and of matching length. Never returns null."""
    channels, height, width = elements(F.col("shape"), 3)
    has_valid_shape = (
        (F.size("shape") == 3) & (channels == 3) & (height > 0) & (width > 0)
    )
    return F.coalesce(
        has_valid_shape & is_finite_vector(F.col("vals"), height * 3.0 * width),
        F.lit(False),
    )
