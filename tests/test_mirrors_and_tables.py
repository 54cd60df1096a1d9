"""Tests for image flips and pixel lookup tables."""

import numpy as np
import pytest
from numpy.testing import assert_array_equal

from visionframe.functions import pixels

SAMPLE_IMAGE = np.random.default_rng(0).integers(0, 256, (9, 14, 3), np.uint8)


@pytest.mark.parametrize("vflip", [False, True])
def test_flipped_image_is_c_contiguous(vflip):
    flipped = pixels.flipped(SAMPLE_IMAGE, hflip=True, vflip=vflip)
    assert flipped.flags.c_contiguous
    assert_array_equal(
        flipped, np.flip(SAMPLE_IMAGE, (0, 1) if vflip else 1), strict=True
    )


@pytest.mark.parametrize(
    "picture", [SAMPLE_IMAGE, SAMPLE_IMAGE[::2, ::-1]], ids=["whole", "view"]
)
def test_lookup_table_maps_every_pixel_value(picture):
    lookup_table = np.random.default_rng(1).permutation(256).astype(np.uint8)
    assert_array_equal(
        pixels.apply_lookup_table(picture, lookup_table),
        lookup_table[picture],
        strict=True,
    )
