"""Read CSV files as numbered lines, each paired with its file's header, for line-level validation.

Both readers return ``path``, ``modified_at``, ``line_no`` (the header is line 1), the raw ``text``, its ``fields``
and the ``header``; the last two are null where quoting is malformed. Header lines and empty lines are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visionframe.functions.csv import parse_csv_line
from visionframe.operators.keys import union_by_name
from visionframe.operators.ordering import preceding_rows_window
from visionframe.runtime import materialize, create_small_dataframe
from visionframe.sources.folders import FileFolder

_RAW_LINES_SCHEMA = (
    "path string, block_start bigint, modified_at timestamp, value string, row bigint"
)


def read_lines_from_folder(folder: FileFolder, path_filter: Column) -> DataFrame:
    """Read the lines of files whose ``path`` matches ``path_filter``. Large files are read and numbered per block."""
    reader = folder.spark.read.format("text").option("lineSep", "\n")
    chunks = folder.read(reader, materialize(folder.listing().filter(path_filter)))
    block_keys = ["path", "block_start"]
    row_id = F.monotonically_increasing_id().alias("row")
    indexed_chunks = [
        materialize(chunk.select(*block_keys, "modified_at", "value", row_id))
        for chunk in chunks
    ]
    raw_lines = (
        union_by_name(indexed_chunks)
        if indexed_chunks
        else create_small_dataframe(folder.spark, [], _RAW_LINES_SCHEMA)
    )
    first_line = F.first("first_line").over(
        Window.partitionBy("path").orderBy("block_start")
    )
    line_offset = F.coalesce(
        F.sum("lines").over(preceding_rows_window(["path"], ["block_start"])), F.lit(0)
    )
    blocks = (
        raw_lines.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.min_by("value", "row").alias("first_line"))
        .select(
            *block_keys,
            line_offset.alias("lines_before"),
            first_line.alias("first_line"),
        )
        .select(
            *block_keys,
            "lines_before",
            parse_csv_line(_strip_carriage_return(F.col("first_line"))).alias("header"),
        )
    )
    line_no = F.col("lines_before") + F.row_number().over(
        Window.partitionBy(*block_keys).orderBy("row")
    )
    return _parse_data_lines(
        raw_lines.join(blocks, block_keys).withColumn("line_no", line_no)
    )


def read_lines_from_table(files: DataFrame) -> DataFrame:
    """Read the lines from a table that stores whole files as ``path``, ``modified_at`` and ``content``."""
    header = parse_csv_line(
        _strip_carriage_return(F.substring_index("content", "\n", 1))
    )
    lines = files.withColumn("header", header).select(
        "path",
        "modified_at",
        "header",
        F.posexplode(F.split("content", "\n")).alias("index", "value"),
    )
    return _parse_data_lines(
        lines.withColumn("line_no", F.col("index").cast("bigint") + 1)
    )


def _parse_data_lines(lines: DataFrame) -> DataFrame:
    trimmed = lines.withColumn("text", _strip_carriage_return(F.col("value")))
    return trimmed.filter((F.col("line_no") > 1) & (F.col("text") != "")).select(
        "path",
        "modified_at",
        "line_no",
        "text",
        parse_csv_line(F.col("text")).alias("fields"),
        "header",
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
