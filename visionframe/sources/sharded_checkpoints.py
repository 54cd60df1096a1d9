"""Sharded storage for checkpoints of any size. Tensors are split into bounded-size rows that workers load on demand.

Restoring returns lightweight handles, so weights are never collected to the driver or serialized in a task closure. A
save writes new files under ``shards`` and then upserts their locations into ``index``. It therefore replaces only the
checkpoints it contains, and a failed or interrupted save replaces nothing.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visionframe.defaults import CLASSES, INPUT_SIZE
from visionframe.functions.vectors import is_finite_vector
from visionframe.models.batching import Batcher
from visionframe.models.convnet import ConvNetwork, patches_of
from visionframe.models.linear import LinearHead
from visionframe.runtime import materialize
from visionframe.sources.checkpoints import (
    NETWORK_LAYOUT,
    CheckpointError,
    filter_checkpoints,
    select_checkpoint_entries,
    validate_checkpoint_metadata,
)
from visionframe.sources.filesystem import Location, TaskFolder
from visionframe.sources.keyed_table import KeyedTable
from visionframe.sources.versions import VersionedFolder

# Maximum number of values per shard. A shard's ``offset`` into the flattened parameter is a multiple of this.
SHARD_VALUES = 1 << 16
SHARD_SCHEMA = "model string, epoch int, param string, shape array<int>, offset bigint, vals array<double>"

_INDEX_SCHEMA = "model string, epoch int, param string, shape array<int>, size bigint, is_full boolean, folder string"
_SHARDS_PER_ROW_GROUP = 16


@dataclass(frozen=True)
class ShardedNetwork:
    """An image network that lazily loads its weights from ``folder``, once per Python worker."""

    folder: str
    n_classes: int
    input_size: int = INPUT_SIZE

    @cached_property
    def network(self) -> ConvNetwork:
        return _load_network(self.folder)

    @property
    def head(self) -> LinearHead:
        return self.network.head

    def features(self, tensor: np.ndarray) -> np.ndarray:
        return self.network.features(tensor)

    def outputs(self, tensor: np.ndarray) -> np.ndarray:
        return self.network.outputs(tensor)

    @staticmethod
    def together(networks: Sequence[ShardedNetwork]) -> Batcher:
        """Return a batcher that extracts each network's features from an image."""

        def extract_features(tensor: np.ndarray) -> list[np.ndarray]:
            patches = patches_of(tensor)
            return [handle.network.conv.embed(patches) for handle in networks]

        return Batcher.one_by_one(extract_features)

    def __reduce__(self) -> tuple:
        return ShardedNetwork, (self.folder, self.n_classes, self.input_size)


class ShardedCheckpoints:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root).uri
        self._index = KeyedTable(
            spark, f"{self.root}/index", _INDEX_SCHEMA, keys=["model", "epoch"]
        )

    def exists(self) -> bool:
        return self._index.exists()

    def save(self, shards_df: DataFrame) -> None:
        """Save ``SHARD_SCHEMA`` rows, such as those from :func:`split_into_shards`. Each task writes its own rows."""
        checkpoint_hash = F.sha2(F.concat_ws("@", "model", "epoch"), 256)
        options = {
            "parquet.block.row.count.limit": str(_SHARDS_PER_ROW_GROUP),
            "parquet.enable.dictionary": "false",
        }
        with VersionedFolder(self.spark, f"{self.root}/shards").publish(
            "saved"
        ) as path:
            shards_df.withColumn("name", checkpoint_hash).write.options(
                **options
            ).partitionBy("name").parquet(path)
        self._register(path)

    def save_arrays(
        self, model: str, epoch: int, params: Mapping[str, np.ndarray]
    ) -> None:
        """Save in-memory or memory-mapped weights from this process, one shard at a time."""
        checkpoint_hash = hashlib.sha256(f"{model}@{epoch}".encode()).hexdigest()
        schema = to_arrow_schema(StructType.fromDDL(SHARD_SCHEMA))
        with (
            VersionedFolder(self.spark, f"{self.root}/shards").publish("saved") as path,
            TaskFolder(path).writing(f"name={checkpoint_hash}/weights.parquet") as file,
            pq.ParquetWriter(file, schema, use_dictionary=False) as writer,
        ):
            for param, values in params.items():
                for offset in range(0, values.size, SHARD_VALUES):
                    shard = values.flat[offset : offset + SHARD_VALUES].astype(
                        np.float64
                    )
                    row = model, epoch, param, values.shape, offset, shard
                    writer.write(pa.table([[cell] for cell in row], schema))
        self._register(path)

    def restore(
        self,
        checkpoint_keys: Sequence[tuple[str, int]] | None = None,
        n_classes: int = len(CLASSES),
    ) -> dict[tuple[str, int], ShardedNetwork]:
        """Validate the indexed shapes and return networks for the given (model, epoch) pairs, or all by default."""
        metadata_df = filter_checkpoints(self._index.read(), checkpoint_keys)
        validate_checkpoint_metadata(metadata_df, NETWORK_LAYOUT, n_classes)
        locations = metadata_df.select("model", "epoch", "folder").distinct().collect()
        networks = {
            (model, epoch): ShardedNetwork(self.root + folder, n_classes)
            for model, epoch, folder in locations
        }
        return select_checkpoint_entries(networks, checkpoint_keys)

    def _register(self, path: str) -> None:
        """Validate that the written shards cover each parameter exactly once with finite values, then index them."""
        size = F.aggregate("shape", F.lit(1.0), lambda acc, dim: acc * dim)
        offset = F.col("offset")
        expected_length = F.when(
            (offset >= 0) & (offset % SHARD_VALUES == 0),
            F.least(size - offset, F.lit(SHARD_VALUES)),
        )
        written_df = self.spark.read.schema(f"{SHARD_SCHEMA}, name string").parquet(
            path
        )
        shards_df = written_df.withColumns(
            {
                "size": size.cast("long"),
                "fits": is_finite_vector(F.col("vals"), expected_length),
            }
        )
        n_shards = F.ceil(F.max("size") / SHARD_VALUES)
        has_all_shards = (
            (F.count("*") == n_shards)
            & (F.count_distinct("offset") == n_shards)
            & (F.min("shape") == F.max("shape"))
        )
        folder = F.concat(
            F.lit(f"{path.removeprefix(self.root)}/name="), F.max("name")
        ).alias("folder")
        size_aggs = (F.max(name).alias(name) for name in ("shape", "size"))
        is_full = (F.every("fits") & has_all_shards).alias("is_full")
        metadata_df = materialize(
            shards_df.groupBy("model", "epoch", "param").agg(
                *size_aggs, is_full, folder
            )
        )
        if invalid_row := metadata_df.where(~F.col("is_full")).first():
            reason = f"{invalid_row.param} does not fill its shape with finite values"
            raise CheckpointError(
                f"Checkpoint {invalid_row.model, invalid_row.epoch} is damaged: {reason}."
            )
        self._index.upsert(metadata_df)


def split_into_shards(checkpoints: DataFrame) -> DataFrame:
    """Split each row of a checkpoints table into ``SHARD_SCHEMA`` rows."""
    offsets = F.sequence(
        F.lit(0), F.greatest(F.size("vals") - 1, F.lit(0)), F.lit(SHARD_VALUES)
    )
    shard = F.slice("vals", F.col("offset") + 1, SHARD_VALUES).alias("vals")
    exploded_df = checkpoints.withColumn("offset", F.explode(offsets))
    return exploded_df.select(
        "model", "epoch", "param", "shape", F.col("offset").cast("long"), shard
    )


@lru_cache(maxsize=8)
def _load_network(folder: str) -> ConvNetwork:
    task_folder = TaskFolder(folder)
    params = {}
    loaded_counts = Counter()
    for name in filter(lambda name: name.endswith(".parquet"), task_folder.names("")):
        with task_folder.filesystem.open_input_file(
            f"{task_folder.root}/{name}"
        ) as file:
            for shard in pq.ParquetFile(file).iter_batches(1, use_threads=False):
                param, shape, offset = (
                    shard[column][0].as_py() for column in ("param", "shape", "offset")
                )
                if param not in params:
                    params[param] = np.empty(shape)
                values = shard["vals"].flatten().to_numpy()
                params[param].reshape(-1)[offset : offset + len(values)] = values
                loaded_counts[param] += len(values)
    if incomplete_params := [
        name
        for name in NETWORK_LAYOUT
        if loaded_counts[name] < math.prod(np.shape(params.get(name)))
    ]:
        raise CheckpointError(
            f"Shards of {incomplete_params} are missing from {folder}."
        )
    return ConvNetwork.from_params(params)
