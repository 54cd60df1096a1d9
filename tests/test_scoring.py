"""Test scoring, validation and saliency against a naive reference implementation of the network."""

from functools import cache, partial

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests.support import naive
from tests.support.onnx_files import channel_mean_model
from visionframe.defaults import FEATURE_WIDTHS
from visionframe.functions import pixels
from visionframe.models.convnet import ConvNetwork
from visionframe.models.onnx import OnnxModel
from visionframe.operators import scoring as operators
from visionframe.operators.scoring import score_with_model
from visionframe.plans import scoring
from visionframe.sources.tables import read_frames


@pytest.fixture(scope="module")
def pictures(awkward):
    return naive.pictures(awkward)


@pytest.fixture(scope="module")
def inputs(pictures):
    return {
        image_id: naive.normalize_image(naive.nearest(image))
        for image_id, image in pictures.items()
    }


@pytest.fixture(scope="module")
def weights(awkward):
    return {model: naive.load_params(awkward, model, 29) for model in FEATURE_WIDTHS}


@pytest.fixture(scope="module")
def logits(weights, inputs):
    return {
        (model, image_id): naive.logits(weights[model], inputs[image_id])
        for model in weights
        for image_id in inputs
    }


@pytest.fixture(scope="module")
def examples(awkward, pictures):
    return [line for line in naive.lines(awkward) if line[1] in pictures]


def test_every_frame_is_scored_by_every_model(spark, awkward, logits, scattered):
    rows = scoring.batch_score(spark, awkward).collect()
    assert (
        len({row[:2] for row in rows})
        == len(rows)
        == 6 * len(naive.table(awkward, "leaf_images"))
    )
    for row in rows:
        expected = logits.get(row[:2])
        if expected is None:
            assert row[2:] == (None,) * 5
        else:
            assert row[2:] == pytest.approx((*expected, expected.argmax()), abs=1e-10)


def test_validation_counts_duplicate_manifest_rows(spark, awkward, logits, examples):
    labels = np.array([label for *_, label in examples])
    rows = scoring.validate_checkpoint(spark, awkward).collect()
    assert {row.model for row in rows} == set(FEATURE_WIDTHS)
    for row in rows:
        scores = np.array([logits[row.model, image_id] for _, image_id, _ in examples])
        aucs = [naive.auc(scores[:, k], labels == k) for k in range(4)]
        loss_and_accuracy = naive.cross_entropy_losses(
            scores, labels, 0.1
        ).mean(), np.mean(scores.argmax(axis=1) == labels)
        assert row[1:-1] == pytest.approx(
            (len(labels), *loss_and_accuracy, *aucs, np.mean(aucs))
        )
        assert (
            row.confusion
            == np.bincount(4 * labels + scores.argmax(axis=1), minlength=16).tolist()
        )


def test_validation_scores_only_labelled_frames(spark, sample, monkeypatch):
    captured_dfs = []
    original_score = operators.score_pictures
    monkeypatch.setattr(
        operators,
        "score_pictures",
        lambda df, networks: captured_dfs.append(df) or original_score(df, networks),
    )
    scoring.validate_checkpoint(spark, sample)
    tables = (naive.table(sample, name) for name in ("leaf_images", "train_manifest"))
    stored_ids, labelled_ids = ({row["image_id"] for row in table} for table in tables)
    assert (
        {row.image_id for row in captured_dfs[0].select("image_id").collect()}
        == stored_ids & labelled_ids
        < stored_ids
    )


def test_pooled_features_match_reference(spark, awkward, weights, inputs):
    features = dict(scoring.image_features(spark, awkward).collect())
    assert features.keys() == inputs.keys()
    for image_id, tensor in inputs.items():
        expected = (
            naive.maps(weights["densenet"], tensor)
            .reshape(-1, 7, 8, 7, 8)
            .max(axis=(2, 4))
        )
        assert_allclose(features[image_id], expected.ravel(), rtol=1e-6)


def test_input_gradient_matches_finite_differences(weights):
    tensor = np.random.default_rng(0).normal(size=(3, 7, 10))
    expected = np.zeros(tensor.shape)
    for index in np.ndindex(tensor.shape):
        perturbation = np.zeros(tensor.shape)
        perturbation[index] = 1e-6
        logit_delta = naive.logits(
            weights["vgg"], tensor + perturbation
        ) - naive.logits(weights["vgg"], tensor)
        expected[index] = logit_delta[2] / 1e-6
    gradient = ConvNetwork.from_params(weights["vgg"]).input_gradient(
        tensor.transpose(1, 2, 0), 2
    )
    assert_allclose(gradient.transpose(2, 0, 1), expected, atol=1e-8)
    assert_allclose(
        naive.saliency(weights["vgg"], tensor, 2),
        np.abs(expected).max(axis=0),
        atol=1e-8,
    )


def test_saliency_maps_are_stored_and_summarised(
    spark, awkward, weights, pictures, examples, tmp_path
):
    @cache
    def compute_expected_map(image_id, label):
        return naive.saliency(
            weights["densenet"],
            naive.normalize_image(naive.resize_shorter_side(pictures[image_id])),
            label,
        )

    rows = sorted(scoring.saliency_maps(spark, awkward, str(tmp_path)).collect())
    assert [row[:3] for row in rows] == examples
    stored_maps = (
        spark.read.parquet(f"{tmp_path}/000001-full")
        .select("line_no", "saliency")
        .toArrow()
        .sort_by("line_no")
    )
    for row, stored_map in zip(rows, stored_maps["saliency"], strict=True):
        expected = compute_expected_map(row.image_id, row.label)
        r, c = np.indices(expected.shape)
        block_sums = np.bincount(
            (4 * (4 * r // row.height) + 4 * c // row.width).ravel(), expected.ravel()
        )
        assert row[3:7] == pytest.approx(
            (*expected.shape, expected.mean(), expected.max()), rel=1e-9
        )
        assert_allclose(row.block_sums, block_sums, rtol=1e-9)
        assert_allclose(stored_map.values.to_numpy(), expected.ravel(), rtol=1e-6)


def test_class_saliency_matches_reference(spark, awkward, weights, inputs, examples):
    saliency_pdf = (
        scoring.class_saliency(spark, awkward)
        .toPandas()
        .sort_values(["cell_row", "cell_col"])
    )
    assert len(saliency_pdf) == 4 * 196
    for label, cells in saliency_pdf.groupby("label"):
        class_maps = [
            naive.saliency(weights["densenet"], inputs[i], label)
            for _, i, k in examples
            if k == label
        ]
        assert set(cells.n) == {len(class_maps)}
        assert_allclose(
            cells.saliency,
            np.reshape(class_maps, (-1, 14, 16, 14, 16)).mean(axis=(0, 2, 4)).ravel(),
            rtol=1e-9,
        )


def test_custom_model_is_scored_in_batches_with_custom_preprocessing(
    spark, awkward, pictures
):
    def load_model():
        return lambda batch: np.column_stack([batch, np.full(len(batch), len(batch))])

    steps = [np.flipud, lambda image: image[0, 0] / 2]
    scores = dict(
        score_with_model(
            read_frames(spark, awkward).coalesce(1), load_model, steps, batch_size=4
        ).collect()
    )
    assert len(scores) == len(naive.table(awkward, "leaf_images")) > len(pictures)
    scores = {key: value for key, value in scores.items() if value is not None}
    assert {key: value[:3] for key, value in scores.items()} == {
        key: list(image[-1, 0] / 2) for key, image in pictures.items()
    }
    assert max(value[3] for value in scores.values()) == 4


def test_onnx_model(spark, awkward, pictures, tmp_path):
    pytest.importorskip("onnxruntime")
    path = tmp_path / "channel means.onnx"
    with pytest.raises(FileNotFoundError):
        OnnxModel.at(spark, str(path))
    path.write_bytes(channel_mean_model())
    steps = [partial(pixels.resize, size=(1, 1)), pixels.channels_first]
    scores = dict(
        score_with_model(
            read_frames(spark, awkward), OnnxModel.at(spark, str(path)), steps
        ).collect()
    )
    centre_pixels = {
        key: list(image[image.shape[0] // 2, image.shape[1] // 2])
        for key, image in pictures.items()
    }
    assert scores == dict.fromkeys(scores) | centre_pixels
