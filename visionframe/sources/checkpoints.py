"""Save and restore model weights. A checkpoint has one row per ``param`` for a given ``model`` and ``epoch``."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.defaults import CLASSES
from visionframe.functions.vectors import is_finite_vector
from visionframe.models.convnet import KERNEL_SIZE, ConvNetwork
from visionframe.operators.scoring import Networks
from visionframe.runtime import create_small_dataframe
from visionframe.sources.keyed_table import KeyedTable
from visionframe.sources.tables import SCHEMAS

# The expected shape of each param. A string is a named dimension whose size must be consistent within a checkpoint.
Layout = Mapping[str, tuple[int | str, ...]]
NETWORK_LAYOUT: Layout = {
    "conv.weight": ("filters", 3, KERNEL_SIZE, KERNEL_SIZE),
    "conv.bias": ("filters",),
    "fc.weight": ("classes", "filters"),
    "fc.bias": ("classes",),
}
HEAD_LAYOUT: Layout = {
    "head.weight": ("classes", "features"),
    "head.bias": ("classes",),
}
FULL_LAYOUT: Layout = {**NETWORK_LAYOUT, **HEAD_LAYOUT}

# Restored weights are shipped with every task, so they are counted first and rejected if they exceed this limit.
MAX_VALUES = 32_000_000


class CheckpointError(ValueError):
    """Raised when a checkpoint is missing, incomplete or has an invalid shape."""


def open_checkpoint_store(spark: SparkSession, root: str) -> KeyedTable:
    """Open a store partitioned by model and epoch. ``upsert`` replaces only the checkpoints passed to it."""
    key_columns = ("model", "epoch")
    return KeyedTable(
        spark, root, SCHEMAS["checkpoints"], keys=key_columns, partition_by=key_columns
    )


def read_checkpoints(spark: SparkSession, path: str) -> DataFrame:
    """Read checkpoints from a store, or from a plain Parquet table with the same schema."""
    store = open_checkpoint_store(spark, path)
    return (
        store.read()
        if store.exists()
        else spark.read.schema(store.schema).parquet(path)
    )


def networks_to_dataframe(spark: SparkSession, networks: Networks) -> DataFrame:
    """Convert networks to a DataFrame with the checkpoint store's schema."""
    rows = (
        (model, epoch, param, values.shape, values.ravel())
        for (model, epoch), network in networks.items()
        for param, values in network.to_params().items()
    )
    return create_small_dataframe(spark, rows, SCHEMAS["checkpoints"]).coalesce(1)


def restore_latest(
    checkpoints: DataFrame, layout: Layout = FULL_LAYOUT, n_classes: int = len(CLASSES)
) -> DataFrame:
    """Return the rows of each model's latest epoch after checking them with :func:`validate_checkpoints`."""
    latest_epochs = checkpoints.groupBy("model").agg(F.max("epoch").alias("epoch"))
    restored = checkpoints.join(latest_epochs, ["model", "epoch"], "left_semi")
    validate_checkpoints(restored, layout, n_classes)
    return restored


def restore_networks(
    checkpoints: DataFrame,
    keys: Sequence[tuple[str, int]] | None = None,
    n_classes: int | None = len(CLASSES),
) -> dict[tuple[str, int], ConvNetwork]:
    """Restore the image networks for the (model, epoch) ``keys`` in the given order, or for all checkpoints if None."""
    params_by_key = restore_params(
        filter_checkpoints(checkpoints, keys), NETWORK_LAYOUT, n_classes
    )
    return {
        key: ConvNetwork.from_params(params)
        for key, params in select_checkpoint_entries(params_by_key, keys).items()
    }


def filter_checkpoints(
    checkpoints: DataFrame, keys: Sequence[tuple[str, int]] | None
) -> DataFrame:
    """Return the rows that match the (model, epoch) ``keys``, or all rows if None."""
    if keys is None:
        return checkpoints
    key_matches = F.array(
        *(
            (F.col("model") == model) & (F.col("epoch") == epoch)
            for model, epoch in keys
        )
    )
    return checkpoints.filter(F.array_contains(key_matches, True))


def select_checkpoint_entries(
    entries: Mapping, keys: Sequence[tuple[str, int]] | None
) -> dict:
    """Return the entries for ``keys`` in order, raising if any is missing, or all entries if no keys are given."""
    if missing_keys := [key for key in keys or () if key not in entries]:
        raise CheckpointError(
            f"There is no checkpoint for the model and epoch {missing_keys}."
        )
    return {key: entries[key] for key in keys or sorted(entries)}


def restore_params(
    checkpoints: DataFrame, layout: Layout, n_classes: int | None
) -> dict[tuple[str, int], dict[str, np.ndarray]]:
    """Run :func:`validate_checkpoints`, then collect the layout's params as arrays keyed by model and epoch."""
    if validate_checkpoints(checkpoints, layout, n_classes) > MAX_VALUES:
        hint = "restore fewer at a time, or keep them in ShardedCheckpoints"
        raise CheckpointError(
            f"These networks have more than {MAX_VALUES} weights together; {hint}."
        )
    params_by_key = defaultdict(dict)
    for row in checkpoints.filter(F.col("param").isin(*layout)).collect():
        params_by_key[row.model, row.epoch][row.param] = np.reshape(row.vals, row.shape)
    return dict(params_by_key)


def restore_network(
    checkpoints: DataFrame, model: str, epoch: int, n_classes: int | None = len(CLASSES)
) -> ConvNetwork:
    return restore_networks(checkpoints, [(model, epoch)], n_classes)[model, epoch]


def restore_heads(checkpoints: DataFrame, n_classes: int = len(CLASSES)) -> DataFrame:
    """Return one row per checkpoint with its feature head, for ``score_features``. Small results are broadcast."""

    def get_param_field(param: str, column: str) -> Column:
        return F.first(F.when(F.col("param") == param, F.col(column)), ignorenulls=True)

    total_values = validate_checkpoints(checkpoints, HEAD_LAYOUT, n_classes)
    heads = (
        checkpoints.filter(F.col("param").isin(*HEAD_LAYOUT))
        .groupBy("model", "epoch")
        .agg(
            get_param_field("head.weight", "vals").alias("weight"),
            get_param_field("head.bias", "vals").alias("bias"),
            F.get(get_param_field("head.weight", "shape"), 1).alias("width"),
        )
    )
    return F.broadcast(heads) if total_values <= MAX_VALUES else heads


def validate_checkpoints(
    checkpoints: DataFrame, layout: Layout, n_classes: int | None
) -> int:
    """Check that every checkpoint has each layout param exactly once, with the right shape and all its values finite.

    Returns the total number of those values across all checkpoints. Only that count and one error are collected.
    """
    expected_size = F.aggregate("shape", F.lit(1.0), lambda acc, dim: acc * dim)
    metadata = checkpoints.withColumns(
        {
            "size": F.size("vals"),
            "is_full": is_finite_vector(F.col("vals"), expected_size),
        }
    )
    return validate_checkpoint_metadata(metadata, layout, n_classes)


def validate_checkpoint_metadata(
    metadata: DataFrame, layout: Layout, n_classes: int | None
) -> int:
    """Like :func:`validate_checkpoints`, but uses each param's ``size`` and ``is_full`` flag instead of its values."""
    named_dims = {} if n_classes is None else {"classes": F.lit(n_classes)}
    param_errors = []
    for param, shape_spec in layout.items():
        is_param = F.col("param") == param
        shape = F.max(F.when(is_param, F.col("shape")))
        expected_dims = (
            (
                named_dims.setdefault(dim, F.get(shape, axis))
                if isinstance(dim, str)
                else F.lit(dim)
            )
            for axis, dim in enumerate(shape_spec)
        )
        expected_shape = F.array(*expected_dims)
        shape_error = F.format_string(
            f"{param} has shape %s, not %s",
            shape.cast("string"),
            expected_shape.cast("string"),
        )
        param_errors.append(
            F.when(F.count_if(is_param) == 0, f"it lacks {param}")
            .when(F.count_if(is_param) > 1, f"it has {param} twice")
            .when(~shape.eqNullSafe(expected_shape), shape_error)
            .when(
                F.count_if(is_param & F.col("is_full")) == 0,
                f"{param} does not fill its shape with finite values",
            )
        )
    value_count = F.sum(F.when(F.col("param").isin(*layout), F.col("size"))).alias(
        "values"
    )
    results = metadata.groupBy("model", "epoch").agg(
        F.coalesce(*param_errors).alias("complaint"), value_count
    )
    error_struct = F.when(
        F.col("complaint").isNotNull(), F.struct("model", "epoch", "complaint")
    )
    first_error, total_values = results.agg(
        F.min(error_struct), F.sum("values")
    ).first()
    if first_error:
        raise CheckpointError(
            f"Checkpoint {first_error.model, first_error.epoch} is damaged: {first_error.complaint}."
        )
    return total_values or 0
