"""Decode a data folder's photos, ``images/<image_id>.jpg``, in the same tasks that read them.

Each photo produces one row: ``image_id``, ``n_bytes``, ``modified_at``, a ``decoded`` flag, and either its frame or the
failure ``reason``. JPEG or PNG is detected from the content, not the extension. Corrupt files never fail the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from visionframe.functions.decoding import decode_frame
from visionframe.functions.paths import (
    PHOTO_FOLDER,
    is_photo_path,
    photo_id,
    photo_path,
)
from visionframe.functions.pictures import FRAME_COLUMNS
from visionframe.runtime import materialize, get_target_partitions
from visionframe.sources.filesystem import Location
from visionframe.sources.folders import FileFolder

# Downscales a DataFrame of frames to smaller frames or pictures, preserving all rows and all other columns.
ShrinkFn = Callable[[DataFrame], DataFrame]

# Change detection: a file is considered unchanged while these columns stay the same.
FILE_STATE_COLUMNS = ("n_bytes", "modified_at")

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def list_photo_files(folder: FileFolder, ids: DataFrame | None = None) -> DataFrame:
    """Return the file table of the photos whose ``image_id`` is in ``ids``, or of all photos if ``ids`` is None."""
    if ids is None:
        return folder.listing(PHOTO_FOLDER).filter(is_photo_path(F.col("path")))
    return folder.look_up(ids.select(photo_path(F.col("image_id")).alias("path")))


def read_photos(
    folder: FileFolder, files: DataFrame, shrink: ShrinkFn | None = None
) -> Iterator[DataFrame]:
    """Yield the decoded photos of a file table in one or more chunks. Write out each before requesting the next.

    Only the listed files are opened. ``shrink`` is applied to the frames immediately after decoding.
    """
    yield validate_photos(folder.contents(materialize(files)), shrink)


def decode_file_table(files: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`read_photos`, for photos stored in a DataFrame as ``path``, ``modified_at`` and ``content``."""
    photos = files.filter(is_photo_path(F.col("path"))).select(
        "path", "modified_at", "content"
    )
    # Decoding is far more expensive than the input size suggests, so set the partition count explicitly.
    deduplicated = photos.repartition(
        get_target_partitions(files.sparkSession), "path"
    ).dropDuplicates(["path", "modified_at"])
    yield validate_photos(
        deduplicated.withColumn("n_bytes", F.length("content").cast("bigint"))
    )


def configure_image_reader(
    reader: DataFrameReader | DataStreamReader,
) -> DataFrameReader | DataStreamReader:
    """Configure ``reader`` to load the binary ``content`` of photos."""
    return reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)


def validate_photos(files: DataFrame, shrink: ShrinkFn | None = None) -> DataFrame:
    """Decode and validate a file table or micro-batch that includes ``content``, returning one row per photo."""
    frame = F.col("frame")
    reason = (
        F.when(F.col("n_bytes") == 0, "empty_file")
        .when(frame.isNull(), "not_a_picture")
        .when(frame["cut_off"], "cut_off")
    )
    frames = files.withColumn(
        "frame", decode_frame(files.sparkSession, F.col("content"))
    ).select(
        photo_id(F.col("path")).alias("image_id"),
        *FILE_STATE_COLUMNS,
        reason.isNull().alias("decoded"),
        reason.alias("reason"),
        *(F.when(reason.isNull(), frame[name]).alias(name) for name in FRAME_COLUMNS),
    )
    return shrink(frames) if shrink else frames


def create_photo_folder(files: DataFrame, root: str) -> FileFolder:
    """Write the photos in ``files`` (``path``, ``content``) to a data folder at ``root``."""
    folder = FileFolder.create(files.sparkSession, root)
    Location(folder.spark, f"{folder.uri}/{PHOTO_FOLDER}").make_folder()
    folder.write(files.filter(is_photo_path(F.col("path"))))
    return folder
