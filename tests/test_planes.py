"""Tests for normalising an image directly into the channels-first layout that ONNX models expect."""

import numpy as np
from numpy.testing import assert_array_equal

from visionframe.functions import pixels


def test_normalize_channels_first_changes_only_memory_layout():
    image = np.random.default_rng(0).integers(0, 256, (9, 14, 3), np.uint8)
    tensor = pixels.normalize_channels_first(image)
    assert pixels.channels_first(tensor).flags.c_contiguous
    assert_array_equal(tensor, pixels.normalize(image, np.float32), strict=True)
