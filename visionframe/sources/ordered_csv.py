"""Read and write CSV in parallel while preserving line order.

Regardless of size, the output is a folder of one or more part files whose names sort in line order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.functions.vectors import floor_div
from visionframe.operators.keys import salted_join
from visionframe.operators.ordering import SLICE_COLUMN, number_sliced_rows
from visionframe.operators.stages import iter_sorted_groups
from visionframe.runtime import limit_listing_tasks, ship_package, get_target_partitions
from visionframe.sources.filesystem import Location, TaskFolder

# Part file boundaries fall on multiples of this value in the order column.
LINES_PER_PART = 100_000

# Directory names are limited to 255 bytes, and escaping can triple the size of a value.
_MAX_PARTITION_VALUE_BYTES = 80
_LONG_NAMES_DIR = "_long_names"
# The characters escaped in Hive-style partition directories, and the placeholder for null or empty values.
_ESCAPE_CHARS_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# RFC 4180 quoting, with whitespace preserved. Null is written as an empty field and an empty string as "".
_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# By default the reader would also parse "" as null, and treat NUL as an escape character.
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "nullValue": "\x00null",
    "charToEscapeQuoteEscaping": '"',
    "mode": "FAILFAST",
}


def write_ordered_csv(
    df: DataFrame,
    folder: str,
    order_by: str,
    columns: Sequence[str],
    *,
    partition_by: Sequence[str] = (),
    header: bool = True,
) -> None:
    """Write ``columns`` sorted by the integer column ``order_by``, with one subfolder per ``partition_by`` value.

    Partition values too long for a directory name are shortened; :func:`restore_partition_values` recovers them.
    """
    bucket = floor_div(F.col(order_by), LINES_PER_PART)
    normalized_df = df.withColumns(
        {
            name: _fill_default_partition(_shorten_partition_value(F.col(name)))
            for name in partition_by
        }
    )
    # Small files are disproportionately slow to write, so fix the partition count to stop Spark coalescing by size.
    num_partitions_arg = (
        [get_target_partitions(df.sparkSession)] if partition_by else []
    )
    sorted_df = normalized_df.repartitionByRange(
        *num_partitions_arg, *partition_by, bucket
    ).sortWithinPartitions(*partition_by, order_by)
    if not partition_by:
        sorted_df.select(*columns).write.csv(folder, header=header, **_CSV_DIALECT)
    else:
        _write_partition_dirs(sorted_df, folder, columns, partition_by, header)
        partition_values = df.select(F.explode(F.array(*partition_by)).alias("full"))
        long_values = partition_values.filter(
            F.octet_length("full") > _MAX_PARTITION_VALUE_BYTES
        )
        if long_values.count():
            long_values.distinct().write.parquet(f"{folder}/{_LONG_NAMES_DIR}/names")


def restore_partition_values(
    df: DataFrame, folder: str, partition_by: Sequence[str]
) -> DataFrame:
    """Restore the original partition values: expand shortened ones and convert nulls back to empty strings."""
    spark = df.sparkSession
    columns = df.columns
    lookup_path = f"{folder}/{_LONG_NAMES_DIR}/names"
    for name in partition_by if Location(spark, lookup_path).exists() else ():
        lookup_df = spark.read.parquet(lookup_path).withColumn(
            name, _shorten_partition_value(F.col("full"))
        )
        joined_df = salted_join(df, lookup_df, [name], "left", columns)
        df = joined_df.withColumn(name, F.coalesce("full", name)).select(*columns)
    return df.fillna("", subset=list(partition_by))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None,
    *,
    header: bool = True,
    **options: str,
) -> DataFrame:
    """Read a CSV file or a folder of part files. Malformed lines raise an error unless ``options`` override the mode.

    A single file is split across tasks at line breaks, so multiline quoted fields are only supported in a folder.
    """
    limit_listing_tasks(spark)
    is_folder = Location(spark, path).is_folder()
    reader = spark.read.options(
        header=header,
        enforceSchema=not header,
        multiLine=is_folder,
        **_CSV_READ_OPTIONS | options,
    )
    return reader.csv(path, schema)


def with_line_position(scan: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a zero-based ``position`` to a file scan, numbering each group's rows across its files in name order."""
    file_name = F.col("_metadata.file_name")
    split_key = F.struct(
        F.length(file_name).alias("name_length"),
        file_name,
        F.col("_metadata.file_block_start"),
    )
    keyed_df = scan.withColumns(
        {SLICE_COLUMN: split_key, "_row": F.monotonically_increasing_id()}
    )
    return number_sliced_rows(keyed_df, ["_row"], by).select(*scan.columns, "position")


def _write_partition_dirs(
    sorted_df: DataFrame,
    folder: str,
    columns: Sequence[str],
    by: Sequence[str],
    header: bool,
) -> None:
    """Write the same output as ``write.partitionBy(*by).csv``. Rows must be sorted by ``by`` within each partition.

    Spark's writer sets permissions on every file and directory, then moves them into place sequentially on the
    driver. Here each task commits its own files, and a retried task overwrites its earlier output.
    """
    spark = sorted_df.sparkSession
    target = Location(sorted_df.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} already exists.")
    target.make_folder()
    uri = target.uri
    dialect = {name: str(value).lower() for name, value in _CSV_DIALECT.items()}
    header_expr = F.to_csv(F.struct(*map(F.lit, columns)), dialect)
    header_line = (
        f"{spark.range(1, numPartitions=1).select(header_expr).first()[0]}\n"
        if header
        else ""
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = TaskFolder(uri)
        partition_id = TaskContext.get().partitionId()
        for partition_values, group_batches in iter_sorted_groups(batches, by):
            with root.writing(
                "/".join(
                    [
                        *map(_format_partition_dir, by, partition_values),
                        f"part-{partition_id:05d}.csv",
                    ]
                )
            ) as file:
                file.write(header_line.encode())
                for batch in group_batches:
                    file.write(
                        "".join(
                            f"{line}\n" for line in batch["_line"].to_pylist() if line
                        ).encode()
                    )
        yield pa.record_batch({"part": [partition_id]})

    ship_package(spark)
    line = F.to_csv(F.struct(*columns), dialect)
    if len(columns) == 1:
        # A row consisting of a single null produces no line, and ``to_csv`` fails on it.
        line = F.when(F.col(*columns).isNotNull(), line)
    sorted_df.select(*by, line.alias("_line")).mapInArrow(
        write_partition, "part long"
    ).collect()
    Location(spark, f"{uri}/_SUCCESS").write(b"")


def _fill_default_partition(name: Column) -> Column:
    return F.coalesce(
        F.nullif(name.cast("string"), F.lit("")), F.lit(_HIVE_DEFAULT_PARTITION)
    )


def _format_partition_dir(name: str, value: str) -> str:
    return "=".join(
        _ESCAPE_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)
        for text in (name, value)
    )


def _shorten_partition_value(value: Column) -> Column:
    """Replace a long value with a prefix and hash, one byte over the limit so it cannot collide with unchanged ones."""
    prefix = F.rpad(
        F.regexp_replace(value, r"[^\w-]", ""), _MAX_PARTITION_VALUE_BYTES - 64, "-"
    )
    shortened = F.concat(prefix, F.lit("~"), F.sha2(value, 256))
    return F.when(
        F.octet_length(value) > _MAX_PARTITION_VALUE_BYTES, shortened
    ).otherwise(value)
