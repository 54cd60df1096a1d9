"""Submission CSV I/O. Each row has the class probabilities and ID of an unlabelled image, in manifest order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from visionframe.defaults import CLASSES
from visionframe.sources.ordered_csv import (
    read_csv,
    with_line_position,
    write_ordered_csv,
)


def write_submission(
    predictions_df: DataFrame, folder: str, classes: Sequence[str] = CLASSES
) -> None:
    """Write one column per class and ``image_id``, ordered by ``line_no``. Null probabilities become empty cells."""
    write_ordered_csv(predictions_df, folder, "line_no", [*classes, "image_id"])


def read_submission(
    spark: SparkSession, folder: str, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Read a submission and add each row's zero-based ``position``."""
    schema = ", ".join([*(f"`{name}` double" for name in classes), "image_id string"])
    return with_line_position(read_csv(spark, folder, schema)).select(
        "position", *classes, "image_id"
    )
