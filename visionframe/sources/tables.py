"""Schemas and Parquet I/O helpers for the standard tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from visionframe.defaults import CLASSES
from visionframe.runtime import repartition_small_scan

SCHEMAS = {
    "train_manifest": "line_no bigint, image_id string, "
    + ", ".join(f"{name} int" for name in CLASSES),
    "test_manifest": "line_no bigint, image_id string",
    "image_files": "path string, modified_at timestamp, content binary",
    "csv_files": "path string, modified_at timestamp, content string",
    "leaf_images": "image_id string, taken_at timestamp, height int, width int, n_channels int, pixels binary",
    "leaf_tensors": "image_id string, shape array<int>, vals array<float>",
    "leaf_features": "image_id string, model string, features array<float>",
    "checkpoints": "model string, epoch int, param string, shape array<int>, vals array<double>",
    "epoch_scores": (
        "run string, split string, epoch int, image_id string, label int, logits array<double>, scored_at timestamp"
    ),
    "view_scores": "model string, image_id string, view_no int, logits array<double>, scored_at timestamp",
    "run_history": "run string, split string, epoch int, metric string, value double, logged_at timestamp",
    "train_steps": "run string, step bigint, epoch int, batch_rows int, loss double, lr double, logged_at timestamp",
}


def get_table_path(tables_dir: str, name: str) -> str:
    """Return the path of ``<name>.parquet``, which may be a single Parquet file or a directory of them."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(tables_dir, name))


def read_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read decoded images, repartitioning small scans since pixel processing costs far more than scan size suggests."""
    return repartition_small_scan(
        read_table(spark, tables_dir, "leaf_images").drop("taken_at")
    )


def write_and_read(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    df.write.options(**options or {}).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
