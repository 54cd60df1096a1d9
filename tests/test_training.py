"""Tests that compare distributed training with single-machine NumPy reference implementations."""

import math

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from tests.support import awkward as made_up
from tests.support import naive
from visionframe.defaults import FEATURE_WIDTHS
from visionframe.models.convnet import ConvNetwork, patches_of
from visionframe.models.linear import smoothed_targets
from visionframe.operators.heads import compare_backbones
from visionframe.operators.manifests import get_labelled_lines
from visionframe.operators.sampling import assign_shuffled_batches
from visionframe.plans import training
from visionframe.runtime import create_small_dataframe
from visionframe.sources.checkpoints import read_checkpoints, restore_networks
from visionframe.sources.tables import SCHEMAS, read_table

FEATURES_SCHEMA = SCHEMAS["leaf_features"]


def build_design_matrix(tables_dir, lines, model="densenet"):
    """Return the feature matrix, with a trailing bias column, and the labels. Lines without features are skipped."""
    vectors = naive.vectors(tables_dir, model, FEATURE_WIDTHS[model])
    matched = [
        (vectors[image_id] + [1.0], label)
        for _, image_id, label in lines
        if image_id in vectors
    ]
    return tuple(map(np.array, zip(*matched, strict=True)))


@pytest.fixture(scope="module")
def examples(awkward):
    return build_design_matrix(awkward, naive.lines(awkward))


@pytest.fixture
def example_rows(spark, examples):
    rows = [
        (int(label), 1, features[:-1].tolist())
        for features, label in zip(*examples, strict=True)
    ]
    return spark.createDataFrame(rows, "label int, copies int, features array<float>")


def reference_momentum_sgd(examples, learning_rates):
    """Yield the loss before each SGD step and the weights after it."""
    inputs, labels = examples
    weights = velocity = np.zeros((4, inputs.shape[1]))
    for lr in learning_rates:
        loss = naive.cross_entropy_losses(inputs @ weights.T, labels, 0.1).mean()
        velocity = (
            0.8 * velocity
            + naive.head_gradient(weights, inputs, labels, 0.1)
            + 1e-4 * weights
        )
        weights = weights - lr * velocity
        yield loss, weights


def assert_weights(result_df, expected, num_examples):
    rows = sorted(result_df.collect())
    assert [row[:3] for row in rows] == [
        (*index, num_examples) for index in np.ndindex(4, 49)
    ]
    assert_allclose([row.weight for row in rows], expected.ravel(), atol=1e-12)


def test_head_with_momentum_and_one_cycle(spark, awkward, examples, scattered):
    learning_rates = [
        0.004 / 6 + (0.004 - 0.004 / 6) * max(0, 1 - abs(t - 7.5) / 7.5)
        for t in range(30)
    ]
    *_, (_, weights) = reference_momentum_sgd(examples, learning_rates)
    assert_weights(training.train_head_sgd(spark, awkward), weights, len(examples[1]))


def test_head_with_adam_and_cosine(spark, awkward, examples):
    weights = m = v = np.zeros((4, 49))
    for t in range(30):
        g = naive.head_gradient(weights, *examples, 0.0) + 0.001 * weights
        m = 0.9 * m + 0.1 * g
        v = 0.999 * v + 0.001 * g * g
        lr = 0.0008 * (t / 5 if t < 5 else (1 + math.cos(math.pi * (t - 5) / 25)) / 2)
        weights = weights - lr * m / (1 - 0.9 ** (t + 1)) / (
            np.sqrt(v / (1 - 0.999 ** (t + 1))) + 1e-8
        )
    assert_weights(training.train_head_adam(spark, awkward), weights, len(examples[1]))


def test_lr_range_test_stops_on_divergence(spark, awkward, examples):
    learning_rates = [0.0008 * 125000 ** (t / 99) for t in range(100)]
    expected = []
    for step, (loss, _) in enumerate(reference_momentum_sgd(examples, learning_rates)):
        expected.append(
            (
                step,
                learning_rates[step],
                loss,
                0.05 * loss + 0.95 * expected[-1][3] if step else loss,
            )
        )
        if expected[-1][3] > 5 * min(row[3] for row in expected):
            break
    assert len(expected) < 100
    assert_allclose(
        sorted(training.lr_range_test(spark, awkward).collect()), expected, rtol=1e-7
    )


def test_resumed_run_matches_uninterrupted_run(spark, awkward, examples):
    steps = enumerate(reference_momentum_sgd(examples, [0.004] * 30))
    expected = [
        (t, 1 if t < 10 else 2, len(examples[1]), loss, np.linalg.norm(w))
        for t, (loss, w) in steps
    ]
    assert_allclose(
        sorted(training.train_resume(spark, awkward).collect()), expected, rtol=1e-12
    )


@pytest.mark.parametrize("folder", ["awkward", "sample"])
def test_backbone_heads_converge_and_are_evaluated_on_holdout(
    spark, request, folder, scattered
):
    tables_dir = request.getfixturevalue(folder)
    lines = [line for line in naive.lines(tables_dir) if line[1] is not None]
    holdout = [
        line
        for label in range(4)
        for line in [entry for entry in lines if entry[2] == label][4::5]
    ]
    rows = training.backbone_comparison(spark, tables_dir).collect()
    assert {row.model for row in rows} == set(FEATURE_WIDTHS)
    for row in rows:
        weights = np.column_stack(
            [np.reshape(row.weights[:-4], (4, -1)), row.weights[-4:]]
        )
        inputs, labels = build_design_matrix(
            tables_dir, [line for line in lines if line not in holdout], row.model
        )
        objective = naive.cross_entropy_losses(
            inputs @ weights.T, labels
        ).mean() + 0.0005 * np.sum(weights**2)
        gradient = naive.head_gradient(weights, inputs, labels, 0.0) + 0.001 * weights
        assert np.sum(gradient**2) / (2 * 0.001) <= 0.001
        x_valid, y_valid = build_design_matrix(tables_dir, holdout, row.model)
        metrics = naive.cross_entropy_losses(
            x_valid @ weights.T, y_valid
        ).mean(), np.mean((x_valid @ weights.T).argmax(axis=1) == y_valid)
        assert row[1:-1] == pytest.approx(
            (len(labels), len(y_valid), objective, *metrics)
        )


def numeric_gradient(loss_fn, weights):
    def central_difference(name, index):
        delta = np.zeros(weights[name].shape)
        delta[index] = 1e-7
        return (
            loss_fn(weights | {name: weights[name] + delta})
            - loss_fn(weights | {name: weights[name] - delta})
        ) / 2e-7

    return {
        name: np.reshape(
            [central_difference(name, i) for i in np.ndindex(w.shape)], w.shape
        )
        for name, w in weights.items()
    }


def test_network_gradient_matches_finite_differences(awkward):
    network = ConvNetwork.from_params(naive.load_params(awkward, "vgg", 9))
    batch = np.random.default_rng(0).normal(size=(3, 3, 9, 6))
    labels = np.array([0, 3, 3])
    expected = numeric_gradient(
        lambda w: naive.cross_entropy_losses(
            np.array([naive.logits(w, tensor) for tensor in batch]), labels, 0.1
        ).sum(),
        network.to_params(),
    )
    inputs = (patches_of(tensor.transpose(1, 2, 0)) for tensor in batch)
    _, gradient = network.logits_and_gradient(inputs, smoothed_targets(labels, 4, 0.1))
    for name, values in network.with_parameters(gradient).to_params().items():
        assert_allclose(values, expected[name], atol=1e-6)


def test_finetuning_matches_numeric_gradient_and_checkpoints_every_tenth_epoch(
    spark, tmp_path
):
    made_up.write_tables(tmp_path)
    manifest = [
        (1, "flat", 0, 1, 0, 0),
        (2, "flat", 0, 1, 0, 0),
        (3, "_DSC1", 0, 0, 0, 1),
        (4, "short", 1, 0, 0, 0),
    ]
    made_up.write_table(tmp_path, "train_manifest", manifest)
    images = naive.pictures(str(tmp_path))
    inputs = [
        naive.normalize_image(naive.nearest(images[image_id]))
        for image_id in ("flat", "_DSC1")
    ]

    def compute_loss(weights):
        logits = np.array([naive.logits(weights, tensor) for tensor in inputs])
        return naive.cross_entropy_losses(logits, np.array([1, 3]), 0.1) @ [
            2 / 3,
            1 / 3,
        ]

    def layer_norms(params):
        return [
            math.hypot(*params[f"{layer}.weight"].ravel(), *params[f"{layer}.bias"])
            for layer in ("conv", "fc")
        ]

    rows = sorted(
        training.finetune_network(spark, str(tmp_path), f"{tmp_path}/out").collect()
    )
    initial_params = ConvNetwork.from_params(
        naive.load_params(str(tmp_path), "resnet", 9)
    ).to_params()
    first_update = {
        name: 0.004 * (grad + 1e-4 * initial_params[name])
        for name, grad in numeric_gradient(compute_loss, initial_params).items()
    }
    assert [row[:2] for row in rows] == [(epoch, 3) for epoch in range(30)]
    assert rows[0][2:] == pytest.approx(
        (compute_loss(initial_params), *layer_norms(first_update)), rel=1e-5
    )

    checkpoints = restore_networks(read_checkpoints(spark, f"{tmp_path}/out"))
    assert list(checkpoints) == [("resnet", 9), ("resnet", 19), ("resnet", 29)]
    epoch_19_params = checkpoints["resnet", 19].to_params()
    assert rows[20].loss == pytest.approx(compute_loss(epoch_19_params), rel=1e-10)
    assert rows[19][3:] == pytest.approx(
        layer_norms(
            {
                name: epoch_19_params[name] - initial_params[name]
                for name in initial_params
            }
        )
    )


def reference_training_run(inputs, labels, batches, learning_rates, is_adam):
    """Yield the weights before each batch, then the final weights."""
    weights = m = v = np.zeros((4, inputs.shape[1]))
    for t, (batch, lr) in enumerate(zip(batches, learning_rates, strict=True)):
        yield weights
        g = (
            naive.head_gradient(weights, inputs[batch], labels[batch], 0.1)
            + (1e-3 if is_adam else 1e-4) * weights
        )
        m, v = (
            (0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g)
            if is_adam
            else (0.8 * m + g, v)
        )
        update = (
            m / (1 - 0.9 ** (t + 1)) / (np.sqrt(v / (1 - 0.999 ** (t + 1))) + 1e-8)
            if is_adam
            else m
        )
        weights = weights - lr * update
    yield weights


def test_head_converges_within_tolerance_on_high_dimensional_features(spark):
    rng = np.random.default_rng(0)
    labels = np.arange(200) % 4
    inputs = np.maximum(
        rng.normal(size=(200, 2_208)) + 0.1 * rng.normal(size=(4, 2_208))[labels], 0
    )
    features_df = create_small_dataframe(
        spark,
        [(str(i), "wide", row) for i, row in enumerate(inputs.astype("f4"))],
        FEATURES_SCHEMA,
    )
    lines_df = spark.range(200).selectExpr(
        "string(id) image_id", "int(id % 4) label", "'train' split"
    )
    [row] = compare_backbones(features_df, lines_df, {"wide": 2_208}).collect()
    weights = np.column_stack([np.reshape(row.weights[:-4], (4, -1)), row.weights[-4:]])
    gradient = (
        naive.head_gradient(
            weights, np.column_stack([inputs, np.ones(200)]), labels, 0.0
        )
        + 0.001 * weights
    )
    assert np.sum(gradient**2) / (2 * 0.001) <= 0.001


def test_mini_batch_head_generalizes_to_validation_split(spark, large_sample):
    history_df = training.fit_history(spark, large_sample)
    first, *_, last = (
        history_df.filter(F.col("split") == "valid").orderBy("epoch").collect()
    )
    assert history_df.count() == 60
    assert last.loss < first.loss and last.accuracy > 0.6 and last.combined_auc > 0.8
