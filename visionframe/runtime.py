"""Spark session utilities: shared scratch space, reliable checkpointing and shipping this package to workers."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visionframe.sources.filesystem import Location

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Unix domain sockets nearly halve the fixed overhead of a Python task, but need a short temp path on every node.
SINGLE_MACHINE_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}
# Defaults only: values configured by the cluster or the caller take precedence.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A decoded camera image is about 10 MB, and a task holds several copies of each batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def build_session(
    name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    local_settings = (
        SINGLE_MACHINE_SETTINGS
        if master and master.startswith("local[") and os.name == "posix"
        else {}
    )
    builder = SparkSession.builder.appName(name).config(
        map={**STARTUP_SETTINGS, **local_settings, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        _set_if_unset(spark, key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="visionframe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory for large intermediate data and delete it on exit."""
    scratch_dir = Location(spark, new_scratch_path(spark, "scratch"))
    scratch_dir.make_folder()
    try:
        yield scratch_dir.uri
    finally:
        scratch_dir.filesystem.delete(scratch_dir.path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so that all readers see the same rows even if executors are lost."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` in executor memory and on disk, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_target_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages that Spark must not coalesce: shuffle partitions, at least one per core.

    In local mode with shuffle partitions unset, this is one per core rather than Spark's default of 200.
    """
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        return sc.defaultParallelism
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), sc.defaultParallelism)


def get_task_slots(spark: SparkSession) -> int:
    """Return how many tasks the current executors can run concurrently, regardless of ``spark.default.parallelism``."""
    jvm_sc = spark._jsc.sc()
    return jvm_sc.maxNumConcurrentTasks(
        jvm_sc.resourceProfileManager().defaultResourceProfile()
    )


def limit_listing_tasks(spark: SparkSession) -> None:
    """Cap parallel file listing at :func:`get_target_partitions` tasks, not one per path, unless already configured."""
    _set_if_unset(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        get_target_partitions(spark),
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan that is too small to keep every core busy. Larger scans are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() <= num_cores else df


def repartition_for_compute(lines: DataFrame) -> DataFrame:
    """Repartition manifest lines into :func:`get_target_partitions` partitions for compute-heavy work on small rows."""
    return lines.repartition(get_target_partitions(lines.sparkSession), "line_no")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small amount of driver-side data, such as model weights or per-step metrics."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark application."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, module in _iter_module_files(
            resources.files(__package__), __package__
        ):
            archive.writestr(name, module.read_bytes())
    zip_location = Location(spark, f"{new_scratch_path(spark, __package__)}.zip")
    zip_location.write(buffer.getvalue())
    sc.addPyFile(zip_location.url)
    _contexts_with_package.add(sc)


def _set_if_unset(spark: SparkSession, name: str, value: str | int) -> None:
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, value)


def _iter_module_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
