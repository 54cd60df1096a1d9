"""Read and write CSV manifests, and validate delivered manifests line by line."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.defaults import CLASSES
from visionframe.functions.csv import get_field_by_name
from visionframe.runtime import materialize
from visionframe.sources.ordered_csv import (
    read_csv,
    with_line_position,
    write_ordered_csv,
)

TRAIN_FILE = "train.csv"
TEST_FILE = "test.csv"

_RAW_LINE_COLUMN = "_raw_line"


def read_manifest(
    spark: SparkSession, path: str, classes: Sequence[str] = ()
) -> DataFrame:
    """Read a manifest with the indicator columns ``classes``, which is empty for an unlabelled manifest.

    Columns are matched by name and cast to their declared types; a missing column raises an error. Lines are numbered
    from 1 unless the file has its own ``line_no`` column. ``fault`` is ``bad_line`` for a line with the wrong number of
    fields, and ``bad_value`` for one with a value that cannot be cast, which becomes null.
    """
    column_types = {
        "line_no": "bigint",
        "image_id": "string",
        **dict.fromkeys(classes, "int"),
    }
    header = read_csv(spark, path, None).columns
    missing_columns = [name for name in ("image_id", *classes) if name not in header]
    if missing_columns:
        raise ValueError(f"The manifest {path} lacks the columns {missing_columns}.")
    schema = ", ".join(f"`{name}` string" for name in (*header, _RAW_LINE_COLUMN))
    raw_df = read_csv(
        spark,
        path,
        schema,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=_RAW_LINE_COLUMN,
    )
    if "line_no" not in header:
        raw_df = with_line_position(raw_df).withColumn(
            "line_no", (F.col("position") + 1).cast("string")
        )
    typed_columns = {
        name: F.col(name).try_cast(data_type)
        for name, data_type in column_types.items()
    }
    has_cast_error = reduce(
        operator.or_,
        ((F.col(name) != "") & value.isNull() for name, value in typed_columns.items()),
    )
    fault = F.when(F.col(_RAW_LINE_COLUMN).isNotNull(), "bad_line").when(
        has_cast_error, "bad_value"
    )
    # Spark only detects a wrong field count when it parses every column, so materialize before column pruning.
    return materialize(raw_df).select(
        *(value.alias(name) for name, value in typed_columns.items()),
        fault.alias("fault"),
    )


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Write a manifest, including line numbers, so that it round-trips through :func:`read_manifest`."""
    write_ordered_csv(manifest, path, "line_no", manifest.columns)


def is_delivered_manifest() -> Column:
    """Return whether ``path`` is the labelled or unlabelled manifest in a delivery's subfolder."""
    return F.col("path").endswith(f"/{TRAIN_FILE}") | F.col("path").endswith(
        f"/{TEST_FILE}"
    )


def validate_manifest_lines(
    lines: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Add a ``status`` to each line from :mod:`visionframe.sources.csv_lines`, with typed values if it is ``ok``.

    An invalid line's status is the first check it fails: ``bad_header``, ``bad_line``, ``no_id`` or ``bad_value``.
    """
    header = F.col("header")
    fields = F.col("fields")
    is_labelled = F.col("labelled")
    field_columns = {
        name: get_field_by_name(header, fields, name) for name in ("image_id", *classes)
    }
    parsed_df = lines.withColumns(
        {"labelled": F.col("path").endswith(f"/{TRAIN_FILE}"), **field_columns}
    )

    required_columns = F.when(is_labelled, F.lit(["image_id", *classes])).otherwise(
        F.lit(["image_id"])
    )
    all_binary = reduce(operator.and_, (F.col(name).isin("0", "1") for name in classes))
    status = (
        F.when(
            header.isNull() | (F.size(F.array_except(required_columns, header)) > 0),
            "bad_header",
        )
        .when(fields.isNull() | (F.size(fields) != F.size(header)), "bad_line")
        .when(F.col("image_id") == "", "no_id")
        .when(is_labelled & ~all_binary, "bad_value")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    return parsed_df.withColumn("status", status).select(
        "path",
        "line_no",
        "labelled",
        "status",
        F.when(is_valid, F.col("image_id")).alias("image_id"),
        *(
            F.when(is_valid & is_labelled, F.col(name).try_cast("int")).alias(name)
            for name in classes
        ),
        F.when(~is_valid, F.col("text")).alias("text"),
    )
