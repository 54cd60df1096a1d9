"""Queries that apply stored checkpoints to images and features for scoring, validation and explainability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.defaults import FINAL_EPOCH, LOGIT_COLUMNS, MAIN_MODEL
from visionframe.functions.scores import smoothed_cross_entropy
from visionframe.functions.vectors import argmax, as_columns
from visionframe.models.convnet import ConvNetwork
from visionframe.operators import saliency, scoring
from visionframe.operators.auc import roc_aucs
from visionframe.operators.evaluation import evaluate, flag_best
from visionframe.operators.frame_join import join_frames
from visionframe.operators.heads import deduplicate_vectors
from visionframe.operators.images import shrink_to_input
from visionframe.operators.keys import parallelize_scan
from visionframe.operators.manifests import (
    join_label_counts,
    get_labelled_lines,
    narrowed_to,
)
from visionframe.operators.metrics import accuracy, confusion
from visionframe.runtime import materialize, new_scratch_path
from visionframe.sources import checkpoints
from visionframe.sources.pictures import use_legacy_array_format, publish_wide
from visionframe.sources.sharded_checkpoints import (
    ShardedCheckpoints,
    split_into_shards,
)
from visionframe.sources.tables import read_frames, read_table, write_and_read
from visionframe.sources.versions import VersionedFolder


def batch_score(spark: SparkSession, tables: str) -> DataFrame:
    """Return the logits and predicted class of every frame, using each model's final image network."""
    frames = read_frames(spark, tables)
    return _with_logit_columns(
        scoring.score_pictures(
            frames, checkpoints.restore_networks(_read_final_checkpoints(spark, tables))
        )
    )


def batch_score_sharded(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score like :func:`batch_score`, with workers loading weights directly from a sharded store in ``output``."""
    store = ShardedCheckpoints(spark, output or new_scratch_path(spark, "shards"))
    store.save(split_into_shards(read_table(spark, tables, "checkpoints")))
    networks = {
        key: network
        for key, network in store.restore().items()
        if key[1] == FINAL_EPOCH
    }
    return _with_logit_columns(
        scoring.score_pictures(read_frames(spark, tables), networks)
    )


def batch_score_features(spark: SparkSession, tables: str) -> DataFrame:
    """Score each stored feature vector with its model's final head, without reading any pixel data."""
    vectors = deduplicate_vectors(read_table(spark, tables, "leaf_features"))
    return _with_logit_columns(
        scoring.score_features(
            vectors, checkpoints.restore_heads(_read_final_checkpoints(spark, tables))
        )
    )


def validate_checkpoint(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model's label-smoothed loss, accuracy, ROC AUCs and confusion matrix on the labelled images.

    Only labelled frames are scored, once each, and only their logits are joined to the labels.
    """
    networks = checkpoints.restore_networks(_read_final_checkpoints(spark, tables))
    manifest = read_table(spark, tables, "train_manifest")
    logits = scoring.score_pictures(
        narrowed_to(read_frames(spark, tables), manifest), networks
    )
    scores = materialize(join_label_counts(logits, manifest))
    return evaluate(
        scores,
        ["model"],
        loss=smoothed_cross_entropy,
        metrics=[accuracy(), roc_aucs, confusion()],
    )


def checkpoint_selection(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate every saved head on the labelled feature vectors and flag each model's best epoch."""
    vectors = deduplicate_vectors(read_table(spark, tables, "leaf_features"))
    examples = join_label_counts(vectors, read_table(spark, tables, "train_manifest"))
    heads = checkpoints.restore_heads(read_table(spark, tables, "checkpoints"))
    scores = materialize(scoring.score_features(examples, heads))
    report = evaluate(scores, ["model", "epoch"], metrics=[accuracy(), roc_aucs])
    return flag_best(
        report.select("model", "epoch", "n", "loss", "accuracy", "combined_auc"),
        ["model"],
        "epoch",
    )


def checkpoint_io(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert all checkpoints into the store in ``output``, then restore and validate each model's latest one."""
    store = checkpoints.open_checkpoint_store(
        spark, output or new_scratch_path(spark, "checkpoints")
    )
    store.upsert(read_table(spark, tables, "checkpoints"))
    restored = checkpoints.restore_latest(store.read())
    return restored.select(
        "model", "param", "epoch", "shape", F.size("vals").alias("n_values"), "vals"
    )


def image_features(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the main model's pooled convolutional features for every image to ``output`` as a training table."""
    features = scoring.extract_pooled_features(
        read_frames(spark, tables), _load_main_network(spark, tables).conv
    )
    with VersionedFolder(
        spark, output or new_scratch_path(spark, "features")
    ).publish() as path:
        return write_and_read(features, path)


def saliency_maps(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the main model's saliency map for every labelled line to ``output`` and return a summary of each map."""
    lines = get_labelled_lines(read_table(spark, tables, "train_manifest"))
    examples = join_frames(
        lines,
        parallelize_scan(
            read_table(spark, tables, "leaf_images").drop("taken_at"), "image_id"
        ),
    )
    maps = saliency.saliency_maps(examples, _load_main_network(spark, tables))
    with use_legacy_array_format(spark):
        return publish_wide(maps, output or new_scratch_path(spark, "saliency")).drop(
            "saliency"
        )


def class_saliency(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the main model's saliency for each class, averaged over all labelled images."""
    manifest = read_table(spark, tables, "train_manifest")
    examples = join_label_counts(
        shrink_to_input(narrowed_to(read_frames(spark, tables), manifest)), manifest
    )
    return saliency.class_saliency(examples, _load_main_network(spark, tables))


def _read_final_checkpoints(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "checkpoints").filter(
        F.col("epoch") == FINAL_EPOCH
    )


def _load_main_network(spark: SparkSession, tables: str) -> ConvNetwork:
    return checkpoints.restore_network(
        read_table(spark, tables, "checkpoints"), MAIN_MODEL, FINAL_EPOCH
    )


def _with_logit_columns(scores: DataFrame) -> DataFrame:
    logits = F.col("logits")
    return scores.select(
        "model",
        "image_id",
        *as_columns(logits, LOGIT_COLUMNS),
        argmax(logits).alias("prediction"),
    )
