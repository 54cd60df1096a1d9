"""Frames bucketed by ``image_id``, so that manifests of any size can be joined to them without shuffling pixel data.

Writing shuffles the frames once. Later joins shuffle only the manifest lines into matching buckets, and stream the
frames through the join in the tasks that scan them.

Updates are written as additional *layers* with the same bucketing and are merged on read. The task that reads a bucket
skips frames whose ids appear in a later layer, so an incrementally updated store still joins without a shuffle.
"""

from __future__ import annotations

import json
import math
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.operators.keys import union_by_name
from visionframe.runtime import get_target_partitions
from visionframe.sources.filesystem import Location, read_file
from visionframe.sources.pictures import WIDE_ROW_OPTIONS
from visionframe.sources.versions import FULL_TAG, Version, VersionedFolder

BUCKET_BYTES = 1 << 30
MAX_CHANGE_LAYERS = 16

_LAYOUT_FILE = "layout.json"
_CHANGES_TAG = "changes"
_REMOVED_COLUMN = "_removed"


class BucketedFrames(NamedTuple):
    """A scan that Spark knows is bucketed by ``image_id``, along with its number of ``buckets``."""

    frames: DataFrame
    buckets: int


def write_bucketed_frames(
    frames: DataFrame, output: str, bucket_bytes: int = BUCKET_BYTES
) -> BucketedFrames:
    """Write ``frames`` as the current version of ``output``, one file per bucket, and return the stored frames.

    Each bucket holds about ``bucket_bytes`` of pixel data, but there is at least one bucket per target partition.
    """
    spark = frames.sparkSession
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    buckets = min(
        max(_estimate_bucket_count(frames, bucket_bytes), get_target_partitions(spark)),
        max_buckets,
    )
    _write_layer(frames, output, buckets, FULL_TAG)
    return read_bucketed_frames(spark, output)


def update_bucketed_frames(
    frames: DataFrame,
    output: str,
    removed: DataFrame | None = None,
    bucket_bytes: int = BUCKET_BYTES,
) -> BucketedFrames:
    """Delete the ``image_id`` values in ``removed`` from a store and upsert ``frames`` by ``image_id``.

    ``frames`` must have one row per id and all stored columns. Only the changes are shuffled and written, and they are
    committed atomically. After ``MAX_CHANGE_LAYERS`` updates, or if one update alone exceeds the buckets' capacity, the
    store is then compacted and rebucketed for its new size. The changes are measured from the written files, so
    ``frames``, which may be expensive to decode, is computed only once.
    """
    spark = frames.sparkSession
    existing = read_bucketed_frames(spark, output)
    upserts = frames.select(
        *(F.col(field.name).cast(field.dataType) for field in existing.frames.schema)
    )
    tombstones = (upserts.limit(0) if removed is None else removed).select(
        "image_id", F.lit(True).alias(_REMOVED_COLUMN)
    )
    _write_layer(
        union_by_name([upserts, tombstones.distinct()]),
        output,
        existing.buckets,
        _CHANGES_TAG,
    )
    updated, (*previous_layers, new_layer) = (
        read_bucketed_frames(spark, output),
        _get_versioned_folder(spark, output).live(),
    )
    required_buckets = _estimate_bucket_count(
        _scan(spark, [new_layer]).frames, bucket_bytes
    )
    if len(previous_layers) > MAX_CHANGE_LAYERS or required_buckets > existing.buckets:
        return write_bucketed_frames(updated.frames, output, bucket_bytes)
    return updated


def read_bucketed_frames(spark: SparkSession, output: str) -> BucketedFrames:
    """Read the current frames of a store. Its schema and bucketing are saved with it, so any session can read it."""
    if not (versions := _get_versioned_folder(spark, output).live()):
        raise FileNotFoundError(f"There are no bucketed frames in {output}.")
    stored = _scan(spark, versions)
    change_layers = versions[1:]
    if not change_layers:
        return stored
    layer_number = F.regexp_extract(
        "_metadata.file_path", r"/(\d+)-\w+/frames/[^/]+$", 1
    ).cast("bigint")
    changed_ids = _scan(spark, change_layers).frames.select(
        F.col("image_id").alias("_changed_id"), layer_number.alias("_changed_in")
    )
    is_superseded = (F.col("image_id") == F.col("_changed_id")) & (
        F.col("_layer") < F.col("_changed_in")
    )
    latest = stored.frames.withColumn("_layer", layer_number).join(
        changed_ids.hint("shuffle_hash"), is_superseded, "left_anti"
    )
    return BucketedFrames(
        latest.filter(F.col(_REMOVED_COLUMN).isNull()).drop(_REMOVED_COLUMN, "_layer"),
        stored.buckets,
    )


def _estimate_bucket_count(frames: DataFrame, bucket_bytes: int) -> int:
    return math.ceil(
        (frames.agg(F.sum(F.length("pixels"))).first()[0] or 0) / bucket_bytes
    )


def _get_versioned_folder(spark: SparkSession, output: str) -> VersionedFolder:
    return VersionedFolder(spark, Location(spark, output).uri)


def _write_layer(rows: DataFrame, output: str, buckets: int, tag: str) -> None:
    spark = rows.sparkSession
    # Repartitioning and bucketing use the same hash function, so each task writes exactly one bucket.
    writer = (
        rows.repartition(buckets, "image_id")
        .write.bucketBy(buckets, "image_id")
        .options(**WIDE_ROW_OPTIONS)
    )
    with _get_versioned_folder(spark, output).publish(
        tag
    ) as path, _temp_external_table(spark) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=f"{path}/frames")
        layout = {"buckets": buckets, "schema": spark.table(table_name).schema.toDDL()}
        Location(spark, f"{path}/{_LAYOUT_FILE}").write(json.dumps(layout).encode())


def _scan(spark: SparkSession, layers: Sequence[Version]) -> BucketedFrames:
    """Read several layers as a single table, because a union of tables would lose the bucketing information."""
    layout = json.loads(read_file(f"{layers[-1].path}/{_LAYOUT_FILE}"))
    layer_names = ",".join(posixpath.basename(layer.path) for layer in layers)
    location = f"{posixpath.dirname(layers[0].path)}/{{{layer_names}}}/frames".replace(
        "\\", "\\\\"
    ).replace("'", "\\'")
    with _temp_external_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({layout['schema']}) USING parquet "
            f"CLUSTERED BY (image_id) INTO {layout['buckets']} BUCKETS LOCATION '{location}'"
        )
        return BucketedFrames(spark.table(table_name), layout["buckets"])


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, as bucketing requires the catalog. Dropping the table keeps its files."""
    table_name = f"bucketed_frames_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
