"""Tests for occlusion maps computed with a reused batch buffer."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from visionframe.functions import pixels
from visionframe.models.onnx import OnnxModel
from visionframe.operators.saliency import occlusion_maps


def test_channels_first_batch_is_passed_to_onnx_without_copy(monkeypatch):
    nchw_batch = np.zeros((2, 3, 4, 4), np.float32)
    monkeypatch.setattr(
        OnnxModel,
        "__call__",
        lambda self: lambda batch: np.array([np.shares_memory(batch, nchw_batch)]),
    )
    assert OnnxModel("unused", 0, 4).batch_outputs(np.moveaxis(nchw_batch, 1, -1)).all()


@pytest.mark.parametrize("batch_size", [3, 16])
def test_masks_are_reset_even_if_model_mutates_input(spark, batch_size):
    class MutatingSumModel:
        input_size = 4

        def batch_outputs(self, tensors):
            sums = [[tensor.sum(dtype=np.float64)] for tensor in tensors]
            for tensor in tensors:
                tensor[:] = 99
            return np.array(sums)

    images = np.random.default_rng(0).integers(0, 256, (5, 4, 4, 3), np.uint8)
    rows = [(index, 4, 4, image.tobytes()) for index, image in enumerate(images)]
    images_df = spark.createDataFrame(
        rows, "number int, height int, width int, rgb binary"
    ).coalesce(1)
    for row, image in zip(
        sorted(occlusion_maps(images_df, MutatingSumModel(), 2, batch_size).collect()),
        images,
        strict=True,
    ):
        expected = pixels.normalize(image).reshape(2, 2, 2, 6).sum(axis=(1, 3)).ravel()
        assert_allclose(row.drops[0], expected, atol=1e-5)
