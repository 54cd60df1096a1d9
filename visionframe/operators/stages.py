"""``mapInArrow`` helpers for image processing. They need no shuffle and support batch and streaming DataFrames.

Spark cannot push filters or column pruning through ``mapInArrow``, so filter and project the input first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visionframe.functions.pictures import (
    FRAME_COLUMNS,
    IMAGE_COLUMNS,
    STORED_COLUMNS,
    is_valid_frame,
)
from visionframe.models.batching import DeferredResult
from visionframe.runtime import ship_package
from visionframe.sources.filesystem import read_file

# Takes the values of one input row and yields one tuple of new values per output row.
RowStep = Callable[..., Iterable[tuple]]

# A row can grow a thousandfold, so output is flushed by size rather than once per input batch.
OUTPUT_BATCH_BYTES = 4 << 20


def map_rows(
    df: DataFrame,
    func: RowStep,
    input_cols: Sequence[str],
    output_schema: str | StructType,
    drop_cols: Sequence[str] = (),
) -> DataFrame:
    """Flat-map ``func`` over the ``input_cols`` of each row; it yields rows matching ``output_schema``.

    Input columns are passed through to each output row, except ``drop_cols`` and those replaced by ``output_schema``.
    Float arrays are passed to ``func`` as NumPy arrays, and it may return NumPy arrays. It may also return a model's
    ``DeferredResult`` values, so that inference batches fill up across rows regardless of Spark's Arrow batch size.
    """
    output_struct = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    passthrough_cols = [
        name for name in df.columns if name not in (*drop_cols, *output_struct.names)
    ]
    arrow_schema = to_arrow_schema(output_struct)

    def build_batch(
        passthrough_chunks: list[list[pa.Array]], rows: list[tuple]
    ) -> pa.RecordBatch:
        columns = (
            [cell.get() if isinstance(cell, DeferredResult) else cell for cell in cells]
            for cells in zip(*rows)
        )
        output_arrays = [
            pa.array(values, field.type)
            for values, field in zip(columns, arrow_schema, strict=True)
        ]
        passthrough_arrays = [
            pa.concat_arrays(chunks) for chunks in zip(*passthrough_chunks, strict=True)
        ]
        return pa.RecordBatch.from_arrays(
            passthrough_arrays + output_arrays, passthrough_cols + arrow_schema.names
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        passthrough_chunks = []
        rows = []
        buffered_bytes = 0
        for batch in batches:
            source_indices = []
            for index, cells in enumerate(
                zip(*(batch[name] for name in input_cols), strict=True)
            ):
                for row in func(*map(_value, cells)):
                    source_indices.append(index)
                    rows.append(row)
                    buffered_bytes += sum(map(_estimate_bytes, row))
                    if buffered_bytes >= OUTPUT_BATCH_BYTES:
                        yield build_batch(
                            [
                                *passthrough_chunks,
                                [
                                    batch[name].take(source_indices)
                                    for name in passthrough_cols
                                ],
                            ],
                            rows,
                        )
                        passthrough_chunks, source_indices, rows, buffered_bytes = (
                            [],
                            [],
                            [],
                            0,
                        )
            if source_indices:
                passthrough_chunks.append(
                    [batch[name].take(source_indices) for name in passthrough_cols]
                )
                buffered_bytes += sum(map(_estimate_bytes, passthrough_chunks[-1]))
        if rows:
            yield build_batch(passthrough_chunks, rows)

    ship_package(df.sparkSession)
    projected_df = df.select(*dict.fromkeys([*passthrough_cols, *input_cols]))
    return projected_df.mapInArrow(
        process_partition,
        StructType(
            [*(projected_df.schema[name] for name in passthrough_cols), *output_struct]
        ),
    )


def map_pictures(
    df: DataFrame,
    func: RowStep,
    output_schema: str | StructType,
    input_cols: Sequence[str] = (),
    drop_cols: Sequence[str] = (),
    otherwise: Sequence[tuple] = (),
) -> DataFrame:
    """Like :func:`map_rows`, but pass the decoded RGB array as ``func``'s first argument and drop the image columns.

    ``df`` contains either images or frames. A row with a missing or invalid image yields the fallback rows ``otherwise``.
    """
    image_cols, decode = detect_picture_layout(df.columns)

    def process_row(*values: Any) -> Iterable[tuple]:
        image_values = values[: len(image_cols)]
        extra_args = values[len(image_cols) :]
        return (
            otherwise
            if image_values[-1] is None
            else func(decode(*image_values), *extra_args)
        )

    input_df = (
        nullify_invalid_pictures(df) if otherwise else df.where(has_valid_picture(df))
    )
    return map_rows(
        input_df,
        process_row,
        [*image_cols, *input_cols],
        output_schema,
        [*image_cols, *drop_cols],
    )


def has_valid_picture(df: DataFrame) -> Column:
    """Return a predicate that is true for rows with a valid image or frame."""
    image_cols, _ = detect_picture_layout(df.columns)
    return (
        is_valid_frame()
        if image_cols == FRAME_COLUMNS
        else F.col(image_cols[-1]).isNotNull()
    )


def nullify_invalid_pictures(df: DataFrame) -> DataFrame:
    """Set invalid pixel data to null, keeping all rows."""
    data_col = detect_picture_layout(df.columns)[0][-1]
    return df.withColumn(data_col, F.when(has_valid_picture(df), F.col(data_col)))


def detect_picture_layout(
    columns: Sequence[str],
) -> tuple[Sequence[str], Callable[..., np.ndarray]]:
    """Return a table's image or frame columns and the function that decodes them into an RGB array."""
    if "rgb_file" in columns:
        return STORED_COLUMNS, _read_stored_picture
    return (
        (IMAGE_COLUMNS, _decode_picture)
        if "rgb" in columns
        else (FRAME_COLUMNS, _decode_frame)
    )


def iter_pictures(batch: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray | None]:
    """Yield each row's RGB array, or None if its pixel data is null."""
    image_cols, decode = detect_picture_layout(batch.column_names)
    for cells in zip(*(batch[name] for name in image_cols), strict=True):
        yield decode(*map(_value, cells)) if cells[-1].is_valid else None


def vectors_to_matrix(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a float64 matrix with one row per array."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield ``(key, batches)`` for each group in batches sorted by ``key_cols``, without buffering whole groups."""

    def iter_runs() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            is_run_start = np.arange(len(batch)) == 0
            for name in key_cols:
                is_run_start[1:] |= (
                    np.diff(batch[name].dictionary_encode("encode").indices.to_numpy())
                    != 0
                )
            starts = np.flatnonzero(is_run_start)
            key_values = [batch[name].take(starts).to_pylist() for name in key_cols]
            for run_index, (start, end) in enumerate(pairwise([*starts, len(batch)])):
                yield tuple(column[run_index] for column in key_values), batch.slice(
                    start, end - start
                )

    return (
        (key, map(itemgetter(1), runs))
        for key, runs in groupby(iter_runs(), key=itemgetter(0))
    )


def _decode_frame(
    height: int, width: int, n_channels: int, pixels: bytes
) -> np.ndarray:
    """Decode a frame to an RGB array: reverse BGR, expand greyscale to three channels and drop alpha."""
    frame = np.frombuffer(pixels, np.uint8).reshape(height, width, n_channels)
    return frame.repeat(3, axis=2) if n_channels == 1 else frame[:, :, 2::-1]


def _decode_picture(height: int, width: int, rgb: bytes) -> np.ndarray:
    return np.frombuffer(rgb, np.uint8).reshape(height, width, 3)


def _read_stored_picture(height: int, width: int, offset: int, file: str) -> np.ndarray:
    return _decode_picture(height, width, read_file(file, offset, 3 * height * width))


def _value(cell: pa.Scalar) -> Any:
    if (
        cell.is_valid
        and pa.types.is_list(cell.type)
        and pa.types.is_floating(cell.type.value_type)
    ):
        return cell.values.to_numpy()
    return cell.as_py()


def _estimate_bytes(value: Any) -> int:
    return len(value) if isinstance(value, bytes) else getattr(value, "nbytes", 64)
