"""Read directories of raw files, such as photos or delivered CSV files, as DataFrames.

A *file table* is a DataFrame of file metadata: ``path``, ``n_bytes`` and ``modified_at``. It is built on the executors
by listing the folder or looking up given paths. :meth:`FileFolder.read` or ``contents`` then opens only those files.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from visionframe.functions.paths import (
    decode_file_name,
    percent_decode,
    encode_file_name,
    split_timestamp_prefix,
    add_timestamp_prefix,
)
from visionframe.operators.keys import union_by_name
from visionframe.operators.stages import map_rows
from visionframe.runtime import (
    limit_listing_tasks,
    materialize,
    scratch_folder,
    ship_package,
    get_target_partitions,
)
from visionframe.sources.filesystem import (
    URI_PREFIX_PATTERN,
    Location,
    TaskFolder,
    read_file,
)

# Marker file indicating that the folder's other file names are encoded with ``encode_file_name``.
SAFE_NAMES_MARKER = "_SAFE_NAMES"

# Spark keeps an in-memory entry for every file in a scan, so files are read in chunks of at most this many.
FILES_PER_SCAN = 200_000

_FILE_LISTING_SCHEMA = pa.schema(
    {"name": pa.string(), "n_bytes": pa.int64(), "millis": pa.int64()}
)
_LISTING_BATCH_SIZE = 10_000
_FILES_PER_TASK, _BYTES_PER_TASK = 5_000, 64 << 20
_LOADING_THREADS, _PATHS_WORTH_A_THREAD = 8, 4_000

# Spark's readers skip names that start with a dot or an underscore, and cannot open names that contain a colon.
_UNREADABLE_NAME_PATTERN = r"(?<![^/])[._]|:"

# Spark packs at most 32 small files into a task, which would limit each output file to as few rows.
_SCAN_COALESCE_FACTOR = 8


class FileFolder:
    """A folder whose files are identified by their relative ``path``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.uri = Location(spark, root).uri
        self.safe_names = Location(spark, f"{self.uri}/{SAFE_NAMES_MARKER}").exists()

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> FileFolder:
        """Open a folder for writing. Names are encoded, so untrusted ones cannot escape it or create hidden files."""
        existing_names = Location(spark, root).names()
        if not existing_names:
            Location(spark, f"{root}/{SAFE_NAMES_MARKER}").write(b"")
        elif SAFE_NAMES_MARKER not in existing_names:
            raise FileExistsError(
                f"{root} already holds files that this library did not write."
            )
        return cls(spark, root)

    def name_of(self, path: Column) -> Column:
        """Return the file name under which ``path`` is stored in this folder."""
        return encode_file_name(path) if self.safe_names else path

    def path_of(self, name: Column) -> Column:
        """Return the path for a stored file name; the inverse of :meth:`name_of`."""
        return decode_file_name(name) if self.safe_names else name

    def listing(self, subfolder: str = "") -> DataFrame:
        """List ``subfolder`` recursively and return its file table, without opening any file.

        A single task streams the top-level names; fetching metadata and recursing into them runs in parallel.
        """
        if not Location(self.spark, f"{self.uri}/{subfolder}").is_folder():
            raise FileNotFoundError(f"There is no folder {self.uri}/{subfolder}.")
        ship_package(self.spark)
        top_level_names = self.spark.range(1, numPartitions=1).mapInArrow(
            partial(_list_top_level_names, self.uri, subfolder), "name string"
        )
        return self._file_table(top_level_names, TaskFolder.walk)

    def look_up(self, paths: DataFrame) -> DataFrame:
        """Return the file table of the ``paths`` that exist as files, without listing. Path traversal is blocked."""
        names = paths.select(self.name_of(F.col("path")).alias("name"))
        return self._file_table(
            names.where(~F.col("name").rlike(r"(?<![^/])\.{0,2}(?![^/])|\x00")),
            TaskFolder.find,
        )

    def contents(self, files: DataFrame) -> DataFrame:
        """Add each file's ``content`` to a materialized file table, without collecting file names to the driver."""
        num_files, total_bytes = files.agg(F.count("*"), F.sum("n_bytes")).first()
        num_cores = self.spark.sparkContext.defaultParallelism
        tasks_per_core = math.ceil(
            max(num_files / _FILES_PER_TASK, (total_bytes or 0) / _BYTES_PER_TASK)
            / num_cores
        )
        uri = F.when(
            F.col("n_bytes") > 0,
            F.concat(F.lit(f"{self.uri}/"), self.name_of(F.col("path"))),
        )
        repartitioned = files.repartition(
            min(tasks_per_core * num_cores, num_files) or 1, "path"
        ).withColumn("uri", uri)
        return map_rows(
            repartitioned,
            lambda uri: [(read_file(uri) if uri else b"",)],
            ["uri"],
            "content binary",
            ["uri"],
        )

    def read(self, reader: DataFrameReader, files: DataFrame) -> Iterator[DataFrame]:
        """Read a materialized file table in chunks, adding :meth:`with_file_columns`. Empty files yield no rows.

        Write out each chunk before requesting the next: files with names Spark cannot read come from temporary copies.
        """
        limit_listing_tasks(self.spark)
        named_files = files.where(F.col("n_bytes") > 0).withColumn(
            "name", self.name_of(F.col("path"))
        )
        is_unreadable = F.col("name").rlike(_UNREADABLE_NAME_PATTERN)
        num_readable, num_unreadable = named_files.agg(
            F.count_if(~is_unreadable), F.count_if(is_unreadable)
        ).first()
        readable_names = (
            named_files.where(~is_unreadable)
            .select("name")
            .coalesce(num_readable // FILES_PER_SCAN + 1)
        )
        for chunk in _iter_chunks(readable_names.toLocalIterator(), FILES_PER_SCAN):
            no_glob_reader = reader.options(
                recursiveFileLookup=True, __globPaths__=False
            )
            yield coalesce_small_file_scan(
                self._scan(no_glob_reader, [f"{self.uri}/{name}" for (name,) in chunk])
            )
        if num_unreadable:
            yield from self._read_copies(reader, named_files.where(is_unreadable))

    def with_file_columns(self, scan: DataFrame) -> DataFrame:
        """Add the file table columns, the full ``uri`` and each row's ``block_start`` to a scan of this folder."""
        uri = percent_decode(F.col("_metadata.file_path"))
        absolute_path = F.regexp_replace(uri, URI_PREFIX_PATTERN, "")
        name = F.substr(
            absolute_path,
            F.length(F.regexp_replace(F.lit(self.uri), URI_PREFIX_PATTERN, "")) + 2,
        )
        return scan.withColumns(
            {
                "path": self.path_of(name),
                "n_bytes": F.col("_metadata.file_size"),
                "modified_at": F.col("_metadata.file_modification_time"),
                "uri": uri,
                "block_start": F.col("_metadata.file_block_start"),
            }
        )

    def write(self, files: DataFrame) -> DataFrame:
        """Write each row's ``content`` to its ``path`` on the executors. Return materialized paths and ``n_bytes``."""
        if not self.safe_names:
            raise PermissionError(f"{self.uri} was not opened with FileFolder.create.")
        ship_package(self.spark)
        named_files = files.select(
            "path",
            encode_file_name(F.col("path")).alias("name"),
            F.col("content").cast("binary"),
        )
        sized_files = named_files.withColumn(
            "n_bytes", F.length("content").cast("bigint")
        )
        return materialize(
            sized_files.mapInArrow(
                partial(_write_files, self.uri), "path string, n_bytes bigint"
            )
        )

    def _scan(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        """Load ``paths`` on several threads, because Spark resolves them sequentially while the executors sit idle."""

        @inheritable_thread_target(self.spark)
        def load_chunk(chunk: list[str]) -> DataFrame:
            # Passing a list would cost one Py4J call per path. NUL is a safe delimiter: file names cannot contain it.
            java_paths = self.spark._jvm.java.util.regex.Pattern.compile("\0").split(
                "\0".join(chunk)
            )
            return DataFrame(reader._jreader.load(java_paths), self.spark)

        chunks = _iter_chunks(
            paths, max(math.ceil(len(paths) / _LOADING_THREADS), _PATHS_WORTH_A_THREAD)
        )
        with ThreadPoolExecutor(_LOADING_THREADS) as pool:
            return union_by_name(
                [self.with_file_columns(scan) for scan in pool.map(load_chunk, chunks)]
            )

    def _file_table(self, names: DataFrame, files_at: Callable) -> DataFrame:
        ship_package(self.spark)
        distinct_names = names.repartition(
            get_target_partitions(self.spark), "name"
        ).distinct()
        metadata_df = distinct_names.mapInArrow(
            partial(_describe_files, self.uri, files_at),
            from_arrow_schema(_FILE_LISTING_SCHEMA),
        )
        if self.safe_names:
            # Encoded names are always readable, so this only drops the marker, checksums and partially written files.
            metadata_df = metadata_df.where(
                ~F.col("name").rlike(_UNREADABLE_NAME_PATTERN)
            )
        modified_at = F.timestamp_millis("millis").alias("modified_at")
        return metadata_df.select(
            self.path_of(F.col("name")).alias("path"), "n_bytes", modified_at
        )

    def _read_copies(
        self, reader: DataFrameReader, named_files: DataFrame
    ) -> Iterator[DataFrame]:
        files_to_copy = named_files.select("path", "modified_at", "name")
        contents = files_to_copy.mapInArrow(
            partial(_read_files, self.uri),
            f"{files_to_copy.schema.toDDL()}, content binary",
        )
        return read_contents(reader, contents)


def read_contents(reader: DataFrameReader, files: DataFrame) -> Iterator[DataFrame]:
    """Like :meth:`FileFolder.read`, for files stored in a DataFrame as ``path``, ``modified_at`` and ``content``.

    The files are staged in a scratch folder with their timestamps encoded in their names, which avoids a join.
    """
    with scratch_folder(files.sparkSession) as staging_path:
        staging_folder = FileFolder.create(files.sparkSession, staging_path)
        staged_files = staging_folder.write(
            files.withColumn(
                "path", add_timestamp_prefix(F.col("modified_at"), F.col("path"))
            )
        )
        modified_at, path = split_timestamp_prefix(F.col("path"))
        for chunk in staging_folder.read(reader, staged_files):
            yield chunk.withColumns({"modified_at": modified_at, "path": path})


def coalesce_small_file_scan(scan: DataFrame) -> DataFrame:
    """Coalesce the partitions of a small-file scan, without shuffling or leaving cores idle."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.coalesce(
        max(num_cores, scan.rdd.getNumPartitions() // _SCAN_COALESCE_FACTOR)
    )


def _iter_chunks(items: Iterable, size: int) -> Iterator[list]:
    iterator = iter(items)
    return iter(lambda: list(islice(iterator, size)), [])


def _list_top_level_names(
    uri: str, subfolder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _ in batches:
        for names in _iter_chunks(
            TaskFolder(uri).names(subfolder), _LISTING_BATCH_SIZE
        ):
            yield pa.record_batch({"name": names})


def _describe_files(
    uri: str, files_at: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    root = TaskFolder(uri)
    files = (
        file
        for batch in batches
        for name in batch["name"].to_pylist()
        for file in files_at(root, name)
    )
    for chunk in _iter_chunks(files, _LISTING_BATCH_SIZE):
        yield pa.record_batch(
            list(map(list, zip(*chunk, strict=True))), _FILE_LISTING_SCHEMA
        )


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    root = TaskFolder(uri)
    for batch in batches:
        for index, name in enumerate(batch["name"].to_pylist()):
            yield batch.take([index]).append_column(
                "content", pa.array([root.read(name)], pa.binary())
            )


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    root = TaskFolder(uri)
    for batch in batches:
        for name, content in zip(batch["name"], batch["content"], strict=True):
            with root.writing(name.as_py()) as file:
                file.write(content.as_py())
        yield batch.select(["path", "n_bytes"])
