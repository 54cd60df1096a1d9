"""Tests for sharded checkpoints, which are loaded directly on the executors."""

import pickle

import numpy as np
import pytest
from numpy.testing import assert_array_equal
from pyspark.sql import functions as F

from tests.support import naive
from tests.support.compare import assert_same_rows
from visionframe.operators.scoring import score_pictures
from visionframe.plans import scoring
from visionframe.runtime import create_small_dataframe
from visionframe.sources import sharded_checkpoints
from visionframe.sources.checkpoints import MAX_VALUES, CheckpointError
from visionframe.sources.sharded_checkpoints import (
    SHARD_VALUES,
    ShardedCheckpoints,
    ShardedNetwork,
    split_into_shards,
)
from visionframe.sources.tables import read_table


@pytest.fixture
def tiny_shards(monkeypatch):
    monkeypatch.setattr(sharded_checkpoints, "SHARD_VALUES", 100)


def test_sharded_and_collected_networks_produce_same_scores(
    spark, awkward, tiny_shards
):
    assert_same_rows(
        scoring.batch_score_sharded(spark, awkward), scoring.batch_score(spark, awkward)
    )


def test_save_overwrites_only_target_checkpoint_and_rejects_corrupt_shards(
    spark, awkward, tmp_path, tiny_shards
):
    store = ShardedCheckpoints(spark, str(tmp_path))
    shards_df = split_into_shards(
        read_table(spark, awkward, "checkpoints").filter("model = 'vgg'")
    )
    store.save(shards_df.repartition(3))
    store.save_arrays("vgg", 19, naive.load_params(awkward, "resnet", 9))
    is_second_shard = F.col("offset") == 100
    for corrupt_df in (
        shards_df.filter(~is_second_shard),
        shards_df.union(shards_df.filter(is_second_shard)),
    ):
        with pytest.raises(CheckpointError, match="does not fill"):
            store.save(corrupt_df)
    for key, source_key in {("vgg", 9): ("vgg", 9), ("vgg", 19): ("resnet", 9)}.items():
        for param, values in store.restore([key])[key].network.to_params().items():
            assert_array_equal(values, naive.load_params(awkward, *source_key)[param])
    with pytest.raises(CheckpointError, match="no checkpoint"):
        store.restore([("vgg", 10)])
    with pytest.raises(CheckpointError, match="has shape"):
        store.restore(n_classes=3)


def test_checkpoint_above_collect_limit_is_saved_restored_and_scored(spark, tmp_path):
    n_filters = MAX_VALUES // 80 + 1
    shapes = {
        "conv.weight": [n_filters, 3, 5, 5],
        "conv.bias": [n_filters],
        "fc.weight": [4, n_filters],
        "fc.bias": [4],
    }
    sizes = {param: int(np.prod(shape)) for param, shape in shapes.items()}
    shard_specs = [
        ("huge", 0, param, shapes[param], offset, min(size - offset, SHARD_VALUES))
        for param, size in sizes.items()
        for offset in range(0, size, SHARD_VALUES)
    ]
    specs_df = create_small_dataframe(
        spark,
        shard_specs,
        "model string, epoch int, param string, shape array<int>, offset long, n int",
    )
    store = ShardedCheckpoints(spark, str(tmp_path))
    store.save(
        specs_df.repartition(4)
        .withColumn("vals", F.array_repeat(F.lit(0.5), "n"))
        .drop("n")
    )

    [network] = store.restore().values()
    assert sum(sizes.values()) > MAX_VALUES and len(pickle.dumps(network)) < 1_000
    white_pixel_df = create_small_dataframe(
        spark, [(1, 1, b"\xff" * 3)], "height int, width int, rgb binary"
    ).coalesce(1)
    [row] = score_pictures(
        white_pixel_df, {("huge", 0): ShardedNetwork(network.folder, 4, input_size=1)}
    ).collect()
    feature = 0.5 * naive.normalize_image(np.full((1, 1, 3), 255)).sum() + 0.5
    assert row.logits == pytest.approx([0.5 * n_filters * feature + 0.5] * 4)
