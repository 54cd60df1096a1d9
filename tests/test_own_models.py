"""Tests for user-supplied models with model-specific input sizes."""

import numpy as np
import pytest
from tests.support.onnx_files import channel_mean_model
from visionframe.jobs.predict import predict
from visionframe.models.classifier import BackboneClassifier, load_picture_model
from visionframe.models.linear import LinearHead
from visionframe.operators.scoring import apply_models, score_views
from visionframe.runtime import create_small_dataframe
from visionframe.sources.tables import read_table


def test_models_receive_full_batches_regardless_of_arrow_batch_size(spark, scattered):
    class BatchSizeModel:
        input_size = 2

        def batch_outputs(self, tensors):
            return [
                np.array([len(tensors), tensor[:, :, 0].max()]) for tensor in tensors
            ]

    rows = [
        (intensity, 1, 1, bytes([intensity] * 3) if intensity != 4 else None)
        for intensity in range(12)
    ]
    images_df = create_small_dataframe(
        spark, rows, "line_no long, height int, width int, rgb binary"
    ).coalesce(1)
    outputs = dict(
        apply_models(images_df, {"own": BatchSizeModel()}, batch_size=4)
        .select("line_no", "outputs")
        .collect()
    )
    assert (
        outputs.pop(4) is None
        and [size for size, _ in outputs.values()] == [4] * 8 + [3] * 3
    )
    assert [red for _, red in outputs.values()] == pytest.approx(
        [(intensity / 255 - 0.485) / 0.229 for intensity in outputs]
    )
    view_scores = score_views(
        images_df, {"own": BatchSizeModel()}, views=3, batch_size=16
    ).collect()
    assert [row.logits[0] for row in view_scores] == [16] * 32 + [1]


@pytest.mark.parametrize("exported_for", [None, 1, 3])
def test_onnx_model_with_fixed_batch_size_accepts_any_number_of_images(
    spark, tmp_path, exported_for
):
    pytest.importorskip("onnxruntime")
    (tmp_path / "means.onnx").write_bytes(channel_mean_model(exported_for))
    tensors = np.random.default_rng(0).normal(size=(5, 4, 4, 3))
    outputs = load_picture_model(spark, f"{tmp_path}/means.onnx", 4).batch_outputs(
        list(tensors)
    )
    np.testing.assert_allclose(outputs, tensors.mean(axis=(1, 2)), atol=1e-6)


def test_saved_classifier_is_self_contained(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "means.onnx").write_bytes(channel_mean_model())
    head = LinearHead(np.arange(12.0).reshape(4, 3), np.ones(4))
    BackboneClassifier(
        load_picture_model(spark, f"{tmp_path}/means.onnx", 7), head
    ).save(spark, f"{tmp_path}/saved")
    (tmp_path / "means.onnx").write_bytes(b"spoilt on purpose")
    loaded_model = load_picture_model(spark, f"{tmp_path}/saved")
    assert loaded_model.input_size == 7 and loaded_model.outputs(
        np.ones((7, 7, 3))
    ) == pytest.approx([4, 13, 22, 31])
