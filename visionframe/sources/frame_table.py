"""A copy-on-write Parquet table of frames keyed by id, with a file index. Changes rewrite only the affected files.

Each version adds data files under ``frames`` and one ``index`` row per file. Versions commit atomically, so an
interrupted write leaves the table unchanged. Files are numbered, and the version's ``retired`` bitmap marks those that
are logically deleted. A read is therefore a single scan with one filter, which Spark uses to prune files before
opening them; no join or list of file names is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visionframe.functions.bitmaps import PAGE_BITS, has_bit
from visionframe.functions.pictures import is_valid_frame
from visionframe.functions.vectors import floor_div
from visionframe.operators.keys import build_key_filter, union_by_name
from visionframe.operators.ordering import with_preceding_max
from visionframe.runtime import create_small_dataframe
from visionframe.sources.filesystem import Location, read_file
from visionframe.sources.pictures import write_wide_rows
from visionframe.sources.versions import FULL_TAG, VersionedFolder

TARGET_FILE_BYTES = 256 << 20

_INDEX_SCHEMA = "file long, min_id string, max_id string, n_frames long, n_sound long, pixel_bytes long"
_FRAME_STATS_SCHEMA = "sound boolean, pixel_bytes long"
# A file's number is the ``first`` offset in its directory name plus the partition id of the task that wrote it.
_FILE_NUMBER_PATTERN = r"/first=(\d+)/part-(\d+)[^/]*$"


class FrameTable:
    """A versioned table whose ``schema`` has a unique ``image_id``, the frame columns, and any extra columns."""

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def exists(self) -> bool:
        return bool(self._paths())

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.with_facts().select(*self.columns)

    def with_facts(self, file_bitmap: int | None = None) -> DataFrame:
        """Return the current rows with their ``file`` number and precomputed ``sound`` flag (validity without pixels).

        ``file_bitmap`` restricts the scan to the given files; see :meth:`files_near`.
        """
        current_df = self._scan(self._paths("frames")).filter(
            ~_is_file_in_bitmap(self._retired())
        )
        return (
            current_df
            if file_bitmap is None
            else current_df.filter(_is_file_in_bitmap(file_bitmap))
        )

    def index(self) -> DataFrame:
        """Return statistics for each active ``file``: id range, frame count, valid frame count and pixel bytes."""
        return self._read(self._paths("index"), _INDEX_SCHEMA).filter(
            ~_is_file_in_bitmap(self._retired())
        )

    def files_near(self, ids: DataFrame) -> int:
        """Return a bitmap of the files whose id range contains any ``image_id`` in the materialized ``ids``.

        The ids are sorted together with the ranges' upper bounds, so each range only checks the closest preceding id.
        """
        lookup_ids = ids.select(
            F.col("image_id").alias("place"), F.lit(-1).alias("file"), "image_id"
        )
        upper_bounds = self.index().select(
            F.col("max_id").alias("place"), "file", "min_id"
        )
        merged = with_preceding_max(
            union_by_name([lookup_ids, upper_bounds]),
            "image_id",
            ["place", "file"],
            by=[],
        )
        return _build_file_bitmap(
            merged.filter(F.col("earlier_max") >= F.col("min_id"))
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, writing one file per partition."""
        with self.change(FULL_TAG) as transaction:
            transaction.add(df)

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Rewrite the table into files of about ``file_bytes`` of pixel data, with non-overlapping id ranges.

        Afterwards each id maps to at most one file, and all earlier versions can be deleted.
        """
        [(total_bytes,)] = self.index().agg(F.sum("pixel_bytes")).collect()
        self.replace(
            self.read().repartitionByRange(
                math.ceil((total_bytes or 1) / file_bytes), "image_id"
            )
        )

    @contextmanager
    def change(self, tag: str = "changes") -> Iterator[FrameTransaction]:
        """Open a transaction that commits all inserts and deletes in the block as one version."""
        index_paths, retired = (
            ([], 0) if tag == FULL_TAG else (self._paths("index"), self._retired())
        )
        with VersionedFolder(self.spark, self.root).publish(tag) as path:
            for subfolder in ("frames", "index"):
                Location(self.spark, f"{path}/{subfolder}").make_folder()
            transaction = FrameTransaction(self, path, index_paths, retired)
            yield transaction
            Location(self.spark, f"{path}/retired").write(
                _bitmap_to_bytes(transaction.retired)
            )

    def _paths(self, subpath: str = "") -> list[str]:
        return [
            f"{version.path}/{subpath}"
            for version in VersionedFolder(self.spark, self.root).live()
        ]

    def _retired(self) -> int:
        content = b"".join(
            read_file(Location(self.spark, path).uri)
            for path in self._paths("retired")[-1:]
        )
        return int.from_bytes(content, "little")

    def _read(self, folders: Sequence[str], schema: str) -> DataFrame:
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return (
            reader.parquet(*folders)
            if folders
            else create_small_dataframe(self.spark, [], schema)
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        offset, partition_id = (
            F.regexp_extract("_metadata.file_path", _FILE_NUMBER_PATTERN, group).cast(
                "long"
            )
            for group in (1, 2)
        )
        file_number = offset + partition_id if folders else F.lit(0).cast("long")
        return self._read(folders, f"{self.schema}, {_FRAME_STATS_SCHEMA}").withColumn(
            "file", file_number
        )


class FrameTransaction:
    """An uncommitted table version; see :meth:`FrameTable.change`."""

    def __init__(
        self, table: FrameTable, path: str, index_paths: list[str], retired: int
    ) -> None:
        self.retired = retired
        self._table = table
        self._path = path
        self._indexes = index_paths

    def add(self, df: DataFrame, kind: str = "new") -> None:
        """Append rows. Their ids must either be new to the table or be removed in this transaction."""
        table, first_file_number = self._table, 0
        if self._indexes:
            first_file_number = (
                table._read(self._indexes, _INDEX_SCHEMA)
                .agg(F.max("file") + 1)
                .first()[0]
                or 0
            )
        frame_stats = is_valid_frame().alias("sound"), F.length("pixels").cast(
            "long"
        ).alias("pixel_bytes")
        folder = f"{self._path}/frames/{kind}/turn={len(self._indexes)}/first={first_file_number}"
        write_wide_rows(df.select(*table.columns, *frame_stats), folder)

        file_stats = (
            F.min("image_id"),
            F.max("image_id"),
            F.count("*"),
            F.count_if("sound"),
            F.sum("pixel_bytes"),
        )
        index_df = (
            table._scan([folder])
            .groupBy("file")
            .agg(*file_stats)
            .toDF(*StructType.fromDDL(_INDEX_SCHEMA).names)
        )
        self._indexes.append(f"{self._path}/index/{len(self._indexes)}")
        index_df.write.parquet(self._indexes[-1])

    def added(self) -> DataFrame:
        """Return the rows written so far in this transaction."""
        return self._table._scan([f"{self._path}/frames"])

    def remove(self, df: DataFrame) -> None:
        """Delete rows by ``image_id`` and ``file``, reading only those files. Pass all deletes in a single call."""
        if affected_files := _build_file_bitmap(df):
            self.add(
                build_key_filter(df.select("image_id"), "left_anti")(
                    self._table.with_facts(affected_files)
                ),
                "kept",
            )
            self.retired |= affected_files


def _build_file_bitmap(df: DataFrame) -> int:
    """Return a bitmap of the ``file`` numbers in ``df``. At one bit per file, a million files take 125 kB."""
    file_number = F.col("file")
    pages = df.groupBy(floor_div(file_number, PAGE_BITS)).agg(
        F.bitmap_construct_agg(file_number % PAGE_BITS)
    )
    return sum(
        int.from_bytes(bits, "little") << page * PAGE_BITS
        for page, bits in pages.collect()
    )


def _bitmap_to_bytes(bitmap: int) -> bytes:
    return bitmap.to_bytes(bitmap.bit_length() // 8 + 1, "little")


def _is_file_in_bitmap(bitmap: int) -> Column:
    return (
        has_bit(F.lit(_bitmap_to_bytes(bitmap)), F.col("file")).eqNullSafe(True)
        if bitmap
        else F.lit(False)
    )
