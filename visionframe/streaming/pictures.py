"""Streaming image decoding and diagnosis. Both jobs are append-only and write each image exactly once."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visionframe.defaults import CLASSES
from visionframe.functions.paths import PHOTO_FOLDER, is_photo_path, photo_path
from visionframe.jobs.ingest import read_ingested_photos, write_photos
from visionframe.operators.keys import union_by_name
from visionframe.operators.scoring import Networks, decode_predictions, score_pictures
from visionframe.runtime import limit_listing_tasks, materialize
from visionframe.sources.folders import FileFolder, coalesce_small_file_scan
from visionframe.sources.photos import (
    validate_photos,
    configure_image_reader,
    list_photo_files,
    read_photos,
)
from visionframe.sources.versions import VersionedFolder
from visionframe.streaming.runner import (
    FILES_PER_BATCH,
    create_file_stream_reader,
    start,
)

_SWEEP_NAME = "sweep"
_HIDDEN_PATH_PATTERN = r"(?<![^/])(\.|_[^/=]*+(?!=))"


def start_photo_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    sweep_seconds: float = 3600,
) -> StreamingQuery:
    """Watch ``data_dir`` and append its photos to ``output``. Read the results with ``read_ingested_photos``.

    Each micro-batch opens only its own files. Its frames and quarantined files are committed together under its batch
    ID, so a batch replayed after a restart is skipped. As with any file stream, files must appear atomically.

    File streams skip empty files and names that start with ``.`` or ``_``. A directory sweep ingests those at every
    startup, and after a micro-batch if the last sweep was more than ``sweep_seconds`` ago.
    """
    folder, versioned_output = FileFolder(spark, data_dir), VersionedFolder(
        spark, output
    )
    last_batch_tag = next(
        (
            version.tag
            for version in reversed(versioned_output.versions())
            if version.tag != _SWEEP_NAME
        ),
        None,
    )

    def ingest_skipped_files() -> float:
        is_skipped = (F.col("n_bytes") == 0) | folder.name_of(F.col("path")).rlike(
            _HIDDEN_PATH_PATTERN
        )
        ingested_df = union_by_name(
            read_ingested_photos(spark, output, _SWEEP_NAME)
        ).select(photo_path(F.col("image_id")).alias("path"))
        pending_df = materialize(
            list_photo_files(folder)
            .filter(is_skipped)
            .join(ingested_df, "path", "left_anti")
        )
        if pending_df.count():
            with versioned_output.publish(_SWEEP_NAME) as path:
                write_photos(read_photos(folder, pending_df), path)
        return time.monotonic()

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_sweep_time
        if f"batch{batch_id}" != last_batch_tag:
            with versioned_output.publish(f"batch{batch_id}") as path:
                write_photos(
                    [validate_photos(coalesce_small_file_scan(batch_df))], path
                )
        if time.monotonic() - last_sweep_time > sweep_seconds:
            last_sweep_time = ingest_skipped_files()

    last_sweep_time = ingest_skipped_files()
    limit_listing_tasks(spark)
    reader = configure_image_reader(
        create_file_stream_reader(spark, files_per_batch)
    ).option("recursiveFileLookup", True)
    photos_df = folder.with_file_columns(
        reader.load(f"{folder.uri}/{PHOTO_FOLDER}")
    ).filter(is_photo_path(F.col("path")))
    return start(photos_df.writeStream.foreachBatch(append_batch), output, interval)


def start_diagnosis(
    frames_df: DataFrame,
    networks: Networks,
    output: str,
    classes: Sequence[str] = CLASSES,
    interval: str | None = None,
) -> StreamingQuery:
    """Score a stream of frames and append the class probabilities to ``output`` with Spark's exactly-once file sink."""
    diagnoses_df = decode_predictions(
        score_pictures(frames_df, networks), classes
    ).select(*_get_diagnosis_column_types(classes))
    return start(
        diagnoses_df.writeStream.format("parquet").option("path", f"{output}/table"),
        output,
        interval,
    )


def read_diagnoses(
    spark: SparkSession, output: str, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Read the diagnoses so far, one row per frame and network. Invalid frames have a null class and probabilities."""
    schema = ", ".join(
        f"`{name}` {dtype}"
        for name, dtype in _get_diagnosis_column_types(classes).items()
    )
    return spark.read.schema(schema).parquet(f"{output}/table")


def _get_diagnosis_column_types(classes: Sequence[str]) -> dict[str, str]:
    key_types = {"image_id": "string", "model": "string", "epoch": "int"}
    return {**key_types, "class_name": "string", **dict.fromkeys(classes, "double")}
