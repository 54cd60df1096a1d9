"""Queries on the manifests: label encoding, data quality checks, train/validation splitting and batching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.functions.labels import class_name, one_hot
from visionframe.operators import manifests, sampling
from visionframe.operators.manifests import (
    union_manifests,
    get_labelled_lines,
    drop_null_ids,
)
from visionframe.sources.tables import read_table


def label_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Return the class index and class name of each labelled row."""
    labelled_df = get_labelled_lines(read_table(spark, tables, "train_manifest"))
    return labelled_df.withColumn("class_name", class_name(F.col("label")))


def label_one_hot(spark: SparkSession, tables: str) -> DataFrame:
    """One-hot encode each labelled row, including rows whose source indicators are all zero or multi-hot."""
    labelled_df = get_labelled_lines(read_table(spark, tables, "train_manifest"))
    return labelled_df.select("line_no", "label", *one_hot(F.col("label")))


def class_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Count the labelled rows per class to show class imbalance."""
    return manifests.class_distribution(read_table(spark, tables, "train_manifest"))


def image_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Return the image path for each row of both manifests, and whether the file exists."""
    manifest_df = union_manifests(
        _read_manifest_lines(spark, tables, "train_manifest"),
        _read_manifest_lines(spark, tables, "test_manifest"),
    )
    return manifests.locate_photos(
        manifest_df, read_table(spark, tables, "image_files")
    )


def dataset_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report the manifest data quality issues to fix before training, one row per issue."""
    files_df = read_table(spark, tables, "image_files").withColumn(
        "n_bytes", F.length("content")
    )
    train_df = read_table(spark, tables, "train_manifest")
    test_df = read_table(spark, tables, "test_manifest")
    return manifests.audit(train_df, test_df, files_df)


def class_exemplars(spark: SparkSession, tables: str) -> DataFrame:
    """Select one sample image per class for previews and model explanations."""
    manifest = read_table(spark, tables, "train_manifest")
    return manifests.find_class_exemplars(
        manifest, read_table(spark, tables, "leaf_images")
    )


def stratified_split(spark: SparkSession, tables: str) -> DataFrame:
    """Create a reproducible random 80/20 split of the labelled rows that preserves class proportions exactly."""
    return sampling.stratified_split(
        drop_null_ids(get_labelled_lines(read_table(spark, tables, "train_manifest")))
    )


def split_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the row and batch counts of each split, and the total and warm-up steps of a training run."""
    train_df = _read_manifest_lines(spark, tables, "train_manifest")
    test_df = _read_manifest_lines(spark, tables, "test_manifest")
    return sampling.split_sizes(drop_null_ids(train_df), drop_null_ids(test_df))


def epoch_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each labelled row to a batch, reshuffling for every epoch."""
    return sampling.assign_shuffled_batches(
        drop_null_ids(_read_manifest_lines(spark, tables, "train_manifest"))
    )


def ordered_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each unlabelled row a position and an inference batch, so that outputs can be matched by position."""
    return sampling.assign_ordered_batches(
        drop_null_ids(_read_manifest_lines(spark, tables, "test_manifest"))
    )


def _read_manifest_lines(spark: SparkSession, tables: str, manifest: str) -> DataFrame:
    return read_table(spark, tables, manifest).select("line_no", "image_id")
