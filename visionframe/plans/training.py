"""Queries that train on the stored features and frames. Unless stated otherwise, an epoch is one full-batch update."""

from __future__ import annotations

from collections import deque

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from visionframe.defaults import (
    CLASSES,
    EPOCHS,
    FEATURE_WIDTHS,
    FINAL_EPOCH,
    LABEL_SMOOTHING,
    MAIN_MODEL,
    SAVE_EVERY,
    SECOND_MODEL,
)
from visionframe.jobs.cross_validation import cross_validate
from visionframe.jobs.rate_sweep import run_lr_sweep
from visionframe.jobs.recipes import KEEP_BEST
from visionframe.jobs.resumable_head import train_with_checkpoints
from visionframe.models.convnet import FilterBank
from visionframe.models.linear import LinearHead
from visionframe.models.schedules import ConstantRate, OneCycle, Schedule, WarmupCosine
from visionframe.models.updates import Adam, Learner, Momentum, Optimizer
from visionframe.operators.descent import descend, sweep_rates, working_set
from visionframe.operators.heads import (
    compare_backbones,
    join_features_to_labels,
    train_head_with_history,
    filter_valid_vectors,
)
from visionframe.operators.images import shrink_to_input
from visionframe.operators.manifests import (
    label_counts,
    join_label_counts,
    get_labelled_lines,
    narrowed_to,
    drop_null_ids,
)
from visionframe.operators.minibatch import Regimen
from visionframe.operators.sampling import systematic_split
from visionframe.runtime import create_small_dataframe, new_scratch_path
from visionframe.sources.checkpoints import (
    networks_to_dataframe,
    open_checkpoint_store,
    restore_network,
)
from visionframe.sources.tables import read_frames, read_table


def train_head_sgd(spark: SparkSession, tables: str) -> DataFrame:
    """Train a head for the main backbone with label smoothing, momentum and a one-cycle learning rate schedule."""
    return _train_head_weights(spark, tables, Momentum(), OneCycle(), LABEL_SMOOTHING)


def train_head_adam(spark: SparkSession, tables: str) -> DataFrame:
    """Train a head for the main backbone with unsmoothed cross-entropy, Adam and a cosine schedule with warmup."""
    return _train_head_weights(spark, tables, Adam(), WarmupCosine(), smoothing=0.0)


def lr_range_test(spark: SparkSession, tables: str) -> DataFrame:
    """Record a temporary head's loss as the learning rate increases until divergence, to help choose a rate."""
    with working_set(_read_main_model_examples(spark, tables)) as examples:
        sweep = sweep_rates(
            examples,
            _create_head_learner(Momentum()),
            low=8e-4,
            high=100,
            steps=100,
            smoothing=LABEL_SMOOTHING,
        )
        rows = [
            (step.number, step.rate, step.loss, running_loss)
            for step, running_loss in sweep
        ]
    return create_small_dataframe(
        spark, rows, "step int, lr double, loss double, running_loss double"
    )


def network_rate_sweep(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    model: str = SECOND_MODEL,
) -> DataFrame:
    """Run an LR range test for fine-tuning all layers of a stored network with a new head on augmented mini-batches."""
    pretrained = restore_network(
        read_table(spark, tables, "checkpoints"), model, FINAL_EPOCH
    )
    learner = Learner.start(
        pretrained.with_new_head(len(CLASSES), frozen=False), Momentum()
    )
    lines = get_labelled_lines(read_table(spark, tables, "train_manifest"))
    return run_lr_sweep(
        lines,
        read_frames(spark, tables),
        learner,
        output or new_scratch_path(spark, "rate-sweep"),
    )


def train_resume(
    spark: SparkSession, tables: str, output: str | None = None, stop_after: int = 14
) -> DataFrame:
    """Test recovery: stop training between two checkpoints, resume from ``output`` alone and return the history."""
    output = output or new_scratch_path(spark, "resumed")
    learning_rates = ConstantRate().rates(EPOCHS)[:-1]

    def run_training(stop_epoch: int | None) -> DataFrame:
        examples = _read_main_model_examples(spark, tables)
        learner = _create_head_learner(Momentum())
        return train_with_checkpoints(
            examples,
            learner,
            learning_rates,
            output,
            smoothing=LABEL_SMOOTHING,
            stop_after=stop_epoch,
        )

    run_training(stop_after)
    return run_training(None)


def fit_history(
    spark: SparkSession, tables: str, regimen: Regimen = KEEP_BEST
) -> DataFrame:
    """Train a head on the main backbone's stored features in mini-batches and return per-epoch metrics.

    This evaluates a training configuration on a stratified split without reading any pixel data.
    """
    widths = {MAIN_MODEL: FEATURE_WIDTHS[MAIN_MODEL]}
    vectors = filter_valid_vectors(
        read_table(spark, tables, "leaf_features"), widths
    ).drop("model")
    lines = get_labelled_lines(read_table(spark, tables, "train_manifest"))
    return train_head_with_history(
        vectors, lines, _create_head_learner(regimen.optimizer), regimen
    )


def backbone_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Select the best regularised head for each backbone and evaluate them all on the same holdout set."""
    lines = systematic_split(
        drop_null_ids(get_labelled_lines(read_table(spark, tables, "train_manifest")))
    )
    return compare_backbones(
        read_table(spark, tables, "leaf_features"), lines, FEATURE_WIDTHS
    )


def cross_validate_heads(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run five-fold cross-validation per backbone: out-of-fold probabilities for labelled lines, means for the rest."""
    inputs = (
        read_table(spark, tables, name)
        for name in ("train_manifest", "test_manifest", "leaf_features")
    )
    return cross_validate(
        *inputs, output or new_scratch_path(spark, "cross-validation")
    )


def finetune_network(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    model: str = SECOND_MODEL,
    start_epoch: int = 9,
) -> DataFrame:
    """Fine-tune all layers of a stored network on the labelled frames, saving every tenth epoch to ``output``.

    Returns each epoch's loss and each layer's L2 distance from its initial parameters.
    """
    initial_network = restore_network(
        read_table(spark, tables, "checkpoints"), model, start_epoch
    )
    store = open_checkpoint_store(
        spark, output or new_scratch_path(spark, "checkpoints")
    )
    learning_rates = ConstantRate().rates(EPOCHS)[:-1]
    manifest = read_table(spark, tables, "train_manifest")
    images = shrink_to_input(narrowed_to(read_frames(spark, tables), manifest)).dropna(
        subset="rgb"
    )
    rows = []
    with working_set(join_label_counts(images, manifest)) as examples:
        for step in descend(
            examples,
            Learner.start(initial_network, Momentum()),
            learning_rates,
            LABEL_SMOOTHING,
        ):
            network = step.learner.model
            distances = _compute_l2_distance(
                network.conv, initial_network.conv
            ), _compute_l2_distance(network.head, initial_network.head)
            rows.append((step.number, step.n, step.loss, *distances))
            if (step.number + 1) % SAVE_EVERY == 0:
                store.upsert(
                    networks_to_dataframe(spark, {(model, step.number): network})
                )
    return create_small_dataframe(
        spark,
        rows,
        "epoch int, n bigint, loss double, conv_change double, fc_change double",
    )


def _train_head_weights(
    spark: SparkSession,
    tables: str,
    optimizer: Optimizer,
    schedule: Schedule,
    smoothing: float,
) -> DataFrame:
    """Train a head and return one row per class and feature. The index after the last feature holds the bias."""
    with working_set(_read_main_model_examples(spark, tables)) as examples:
        last_step = deque(
            descend(
                examples,
                _create_head_learner(optimizer),
                schedule.rates(EPOCHS)[:-1],
                smoothing,
            ),
            maxlen=1,
        )
    rows = [
        (*indices, step.n, weight)
        for step in last_step
        for indices, weight in np.ndenumerate(
            np.column_stack([step.learner.model.weight, step.learner.model.bias])
        )
    ]
    return create_small_dataframe(
        spark, rows, "class_index int, feature_index int, n bigint, weight double"
    )


def _read_main_model_examples(spark: SparkSession, tables: str) -> DataFrame:
    labels = label_counts(read_table(spark, tables, "train_manifest"))
    widths = {MAIN_MODEL: FEATURE_WIDTHS[MAIN_MODEL]}
    examples = join_features_to_labels(
        read_table(spark, tables, "leaf_features"), labels, widths
    )
    return examples.select("label", "copies", "features")


def _create_head_learner(optimizer: Optimizer) -> Learner:
    return Learner.start(
        LinearHead.zeros(len(CLASSES), FEATURE_WIDTHS[MAIN_MODEL]), optimizer
    )


def _compute_l2_distance(
    layer: FilterBank | LinearHead, start: FilterBank | LinearHead
) -> float:
    return np.linalg.norm(
        np.append(layer.weight - start.weight, layer.bias - start.bias)
    )
