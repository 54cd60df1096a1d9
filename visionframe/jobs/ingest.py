"""Ingestion of raw files into typed tables. Unreadable records are quarantined with the failure reason.

Each job reads its input once and commits valid and invalid rows together.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.defaults import CLASSES
from visionframe.functions.pictures import FRAME_COLUMNS
from visionframe.runtime import cached
from visionframe.sources.csv_lines import read_lines_from_folder
from visionframe.sources.folders import FILES_PER_SCAN, FileFolder
from visionframe.sources.manifests import validate_manifest_lines, is_delivered_manifest
from visionframe.sources.photo_table import PhotoTable
from visionframe.sources.pictures import write_wide_rows
from visionframe.sources.results import (
    check_result_lines,
    is_result_file,
    result_values,
)
from visionframe.sources.tables import write_and_read
from visionframe.sources.versions import VersionedFolder

_PHOTO_SCHEMA = (
    "image_id string, n_bytes bigint, modified_at timestamp, reason string, "
    "height int, width int, n_channels int, pixels binary"
)


class Ingested(NamedTuple):
    """The accepted and quarantined rows of an ingest job, read back from storage."""

    accepted: DataFrame
    quarantined: DataFrame


def ingest_photos(
    spark: SparkSession,
    data_path: str,
    output: str,
    photos_per_chunk: int = FILES_PER_SCAN,
) -> Ingested:
    """Sync the table in ``output`` with a data folder, storing each photo's decoded frame or failure reason.

    Each chunk is committed separately, so an interrupted job resumes where it stopped. Reruns are incremental and read
    only new or modified files; see :mod:`visionframe.sources.photo_table`.
    """
    table = PhotoTable(spark, output)
    table.sync(data_path, photos_per_chunk)
    return _split_by_decode_status(table.read(), F.col("decoded"))


def write_photos(chunks: Iterable[DataFrame], path: str) -> None:
    for index, chunk_df in enumerate(chunks):
        write_wide_rows(chunk_df, f"{path}/{index}", partition_by=["decoded"])


def read_ingested_photos(
    spark: SparkSession, output: str, tag: str | None = None
) -> Ingested:
    """Read the output of :func:`ingest_photos` or the streaming ingest, optionally filtered to one ``tag``."""
    if tag is None and (table := PhotoTable(spark, output)).exists():
        return _split_by_decode_status(table.read(), F.col("decoded"))
    paths = [
        version.path
        for version in VersionedFolder(spark, output).live()
        if tag in (None, version.tag)
    ]
    photos_df = (
        spark.read.schema(_PHOTO_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(*paths)
    )
    # Partition discovery does not work across multiple versions, but Spark can still prune files by path.
    return _split_by_decode_status(
        photos_df, F.col("_metadata.file_path").rlike("/decoded=true/[^/]+$")
    )


def ingest_manifests(
    spark: SparkSession, folder: str, output: str, classes: Sequence[str] = CLASSES
) -> Ingested:
    """Validate and ingest every ``train.csv`` and ``test.csv`` in the subfolders of ``folder``.

    Valid lines are written as typed rows to the ``status=ok`` partition. Invalid lines keep their raw ``text`` and are
    partitioned by error status.
    """
    validated_df = validate_manifest_lines(
        read_lines_from_folder(FileFolder(spark, folder), is_delivered_manifest()),
        classes,
    )
    with VersionedFolder(spark, output).publish() as path:
        stored_df = write_and_read(validated_df, path, partition_by=["status"])
    return Ingested(
        stored_df.filter(F.col("status") == "ok").drop("text"),
        _select_invalid_lines(stored_df, "labelled"),
    )


def ingest_results(spark: SparkSession, folder: str, output: str) -> Ingested:
    """Ingest the result files under ``results/`` in ``folder`` into a long-format table of metric values."""
    validated_df = check_result_lines(
        read_lines_from_folder(FileFolder(spark, folder), is_result_file())
    )
    with cached(validated_df), VersionedFolder(spark, output).publish() as path:
        values_df = write_and_read(result_values(validated_df), f"{path}/values")
        return Ingested(
            values_df,
            write_and_read(_select_invalid_lines(validated_df), f"{path}/quarantine"),
        )


def _split_by_decode_status(photos_df: DataFrame, is_decoded: Column) -> Ingested:
    file_cols = "image_id", "n_bytes", "modified_at"
    return Ingested(
        photos_df.filter(is_decoded).select(*file_cols, *FRAME_COLUMNS),
        photos_df.filter(~is_decoded).select(*file_cols, "reason"),
    )


def _select_invalid_lines(validated_df: DataFrame, *extra_cols: str) -> DataFrame:
    return validated_df.filter(F.col("status") != "ok").select(
        "path", "line_no", *extra_cols, "status", "text"
    )
