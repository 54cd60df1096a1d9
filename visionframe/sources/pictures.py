"""Store pictures as Parquet tables for scans, or as raw files for random access from tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from visionframe.defaults import INPUT_SIZE
from visionframe.functions.pixels import shrunk
from visionframe.operators.images import check_resize_method, to_picture_row
from visionframe.operators.stages import (
    detect_picture_layout,
    iter_pictures,
    nullify_invalid_pictures,
)
from visionframe.runtime import session_setting, ship_package
from visionframe.sources.filesystem import TaskFolder
from visionframe.sources.tables import write_and_read
from visionframe.sources.versions import VersionedFolder

_ADDRESS_SCHEMA = pa.schema(
    {
        "input_size": pa.int32(),
        "height": pa.int32(),
        "width": pa.int32(),
        "rgb_offset": pa.int64(),
        "rgb_file": pa.string(),
    }
)
_LARGE_COLUMNS = ("pixels", "rgb", "saliency.list.element", "saliency.array")

# Spark reads up to 4096 rows of a row group per batch, which is gigabytes for pictures. Small row groups bound every
# reader's memory without a session setting. Dictionary encoding and min/max statistics are pure overhead for pixels.
WIDE_ROW_OPTIONS = {
    "parquet.block.row.count.limit": "256",
    "parquet.page.size.row.check.min": "4",
    "parquet.size.statistics.enabled#saliency.array": "false",
    **{f"parquet.enable.dictionary#{column}": "false" for column in _LARGE_COLUMNS},
    **{
        f"parquet.column.statistics.enabled#{column}": "false"
        for column in _LARGE_COLUMNS
    },
}
# Interpolated pictures have few of the repeated byte sequences that Snappy, Spark's default codec, relies on.
COMPACT_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "6"}
# For tables with many views per picture, where both write speed and output size matter.
VIEW_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def write_wide_rows(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write rows with large image columns to a new folder, with any extra Parquet ``options``, and read them back."""
    # Concurrent writers keep one file open per partition, so tasks avoid sorting pixel data by partition and spilling.
    with session_setting(
        df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", 8
    ):
        return write_and_read(
            df, path, partition_by, {**WIDE_ROW_OPTIONS, **(options or {})}
        )


def publish_wide(
    df: DataFrame, output: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Publish rows with large image columns as the current version of ``output``, and return the written table."""
    with VersionedFolder(df.sparkSession, output).publish() as path:
        return write_wide_rows(df, path, options=options)


def use_legacy_array_format(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which arrays without nulls are written as plain Parquet repeated fields.

    Spark's default layout wraps every element in its own group, which is slow for long arrays such as saliency maps.
    """
    return session_setting(spark, "spark.sql.parquet.writeLegacyFormat", "true")


def store_pictures(
    images: DataFrame,
    folder: str,
    input_sizes: Sequence[int] = (INPUT_SIZE,),
    method: str = "nearest",
) -> DataFrame:
    """Downscale each picture to each ``input_size``, write it to a shared folder, and return its file and offset.

    All rows and all other columns are preserved; the address is null for an invalid frame. Materialize the result: a
    task's file only appears when the task ends, and every evaluation writes new files. ``folder`` is a ``Location.uri``.
    """
    check_resize_method(method)
    passthrough_fields = [
        field
        for field in images.schema
        if field.name not in detect_picture_layout(images.columns)[0]
    ]
    passthrough_columns = [field.name for field in passthrough_fields]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"{uuid.uuid4().hex}.rgb"
        with TaskFolder(folder).writing(file_name) as file:

            def write_picture(picture: np.ndarray | None, size: int) -> tuple:
                if picture is None:
                    return size, None, None, None, None
                offset, (height, width, rgb) = file.tell(), to_picture_row(
                    shrunk(picture, size, method)
                )
                file.write(rgb)
                return size, height, width, offset, f"{folder}/{file_name}"

            for batch in filter(len, batches):
                addresses = [
                    write_picture(picture, size)
                    for picture in iter_pictures(batch)
                    for size in input_sizes
                ]
                address_batch = pa.record_batch(
                    list(map(list, zip(*addresses, strict=True))), _ADDRESS_SCHEMA
                )
                passthrough_batch = batch.select(passthrough_columns).take(
                    np.arange(len(batch)).repeat(len(input_sizes))
                )
                yield pa.record_batch(
                    passthrough_batch.columns + address_batch.columns,
                    passthrough_columns + _ADDRESS_SCHEMA.names,
                )

    ship_package(images.sparkSession)
    return nullify_invalid_pictures(images).mapInArrow(
        write_partition,
        StructType([*passthrough_fields, *from_arrow_schema(_ADDRESS_SCHEMA)]),
    )
