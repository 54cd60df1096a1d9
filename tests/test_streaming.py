"""Test that streaming results converge to the batch results regardless of arrival order and restarts."""

import os
import shutil
from contextlib import ExitStack

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import awkward as made_up
from tests.support.compare import assert_same_rows
from visionframe.jobs.ingest import ingest_photos, read_ingested_photos
from visionframe.operators.scoring import decode_predictions, score_pictures
from visionframe.plans import ensembles, evaluation, histories
from visionframe.runtime import create_small_dataframe
from visionframe.sources.checkpoints import restore_networks
from visionframe.sources.folders import FileFolder
from visionframe.sources.photos import create_photo_folder
from visionframe.sources.tables import SCHEMAS, read_table, get_table_path
from visionframe.sources.versions import VersionedFolder
from visionframe.streaming import live_tables, pictures
from visionframe.streaming.runner import read_table_stream

BATCH_EQUIVALENTS = {
    live_tables.PassMetrics: evaluation.evaluation_report,
    live_tables.EpochLosses: histories.epoch_loss,
    live_tables.Blends: lambda *args: ensembles.ensemble_blend(*args).filter(
        "blend = 'equal'"
    ),
    live_tables.BestEpochs: lambda *args: (
        histories.best_epoch(*args)
        .filter("metric = 'Combined ROC_AUC'")
        .toDF("run", "_", "best_epoch", "best_auc")
    ),
}


def simulate_file_arrivals(tables_dir, table_name, input_dir):
    """Write a table's rows in random order to files with decreasing modification times, yielding every two files."""
    table = pq.read_table(get_table_path(tables_dir, table_name))
    input_dir.mkdir()
    for index, row_indices in enumerate(
        np.array_split(np.random.default_rng(0).permutation(len(table)), 4)
    ):
        pq.write_table(table.take(row_indices), input_dir / f"{index}.parquet")
        os.utime(
            input_dir / f"{index}.parquet",
            (0, made_up.at(-100_000 * index).timestamp()),
        )
        if index % 2:
            yield


def drop_last_commit(output_dir):
    """Delete the latest commit log entry to simulate a crash after a micro-batch is written but before it commits."""
    last_commit = max(
        (output_dir / "stream/commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("kind", BATCH_EQUIVALENTS, ids=lambda kind: kind.__name__)
def test_live_table_converges_to_batch_result(spark, awkward, tmp_path, kind):
    for _ in simulate_file_arrivals(awkward, kind.source, tmp_path / "in"):
        live_table = kind(spark, f"{tmp_path}/out")
        live_table.follow(
            read_table_stream(spark, f"{tmp_path}/in", kind.source, files_per_batch=1)
        ).awaitTermination()
        drop_last_commit(tmp_path / "out")
    live_df = live_table.table.read()
    batch_df = BATCH_EQUIVALENTS[kind](spark, awkward)
    common_columns = [name for name in live_df.columns if name in batch_df.columns]
    assert len(common_columns) >= len(live_df.columns) - 2
    assert_same_rows(live_df.select(*common_columns), batch_df.select(*common_columns))


def append_and_refresh(live_table, input_dir, rows):
    """Append the rows as one input file, process all available data and return the live table's rows."""
    create_small_dataframe(live_table.spark, rows, SCHEMAS[live_table.source]).coalesce(
        1
    ).write.mode("append").parquet(str(input_dir))
    live_table.follow(
        read_table_stream(live_table.spark, str(input_dir), live_table.source),
        state_partitions=2,
    ).awaitTermination()
    return live_table.read().collect()


def test_corrections_can_lower_and_remove_best_epoch(spark, tmp_path):
    best_epochs = live_tables.BestEpochs(spark, f"{tmp_path}/out")

    def log_and_refresh(*entries):
        rows = [
            ("r", "valid", epoch, "Combined ROC_AUC", auc, made_up.at(time))
            for epoch, auc, time in entries
        ]
        return append_and_refresh(best_epochs, tmp_path / "in", rows)

    assert log_and_refresh((0, 0.6, 1), (1, 0.9, 1)) == [("r", 2, 1, 0.9)]
    assert log_and_refresh((1, 0.5, 3)) == [("r", 2, 0, 0.6)]
    assert log_and_refresh((1, 1.0, 2)) == [("r", 2, 0, 0.6)]
    assert log_and_refresh((0, None, 4), (1, float("nan"), 4)) == []


def test_step_relogged_under_new_epoch_is_removed_from_old_epoch(spark, tmp_path):
    losses = live_tables.EpochLosses(spark, f"{tmp_path}/out")
    append_and_refresh(
        losses, tmp_path / "in", [("r", 5, 0, 16, 1.0, 0.1, made_up.at(0))]
    )
    assert append_and_refresh(
        losses, tmp_path / "in", [("r", 5, 1, 8, 2.0, None, made_up.at(1))]
    ) == [("r", 1, 8, 2.0, 5, None)]


def test_running_stream_upserts_final_rows_for_changed_keys_only(spark, tmp_path):
    def append_and_assert_upserted(steps, expected):
        create_small_dataframe(spark, steps, SCHEMAS["train_steps"]).coalesce(
            1
        ).write.mode("append").parquet(f"{tmp_path}/in")
        # Wait twice per query: a source poll that started just before the files landed can end the first wait early.
        for query in (pipeline.first, pipeline.first, pipeline.second, pipeline.second):
            query.processAllAvailable()
        upserted_df = spark.read.parquet(
            VersionedFolder(spark, f"{tmp_path}/out/table").current()
        )
        assert sorted(upserted_df.select(*losses.table.columns).collect()) == expected

    (tmp_path / "in").mkdir()
    losses = live_tables.EpochLosses(spark, f"{tmp_path}/out")
    pipeline = losses.follow(
        read_table_stream(spark, f"{tmp_path}/in", "train_steps"),
        "0 seconds",
        state_partitions=2,
    )
    with ExitStack() as stack:
        stack.callback(pipeline.stop)
        steps = [
            ("r", step, step // 100, 1, 1.0, 0.5, made_up.at(0)) for step in range(200)
        ]
        append_and_assert_upserted(
            steps, [("r", 0, 100, 1.0, 99, 0.5), ("r", 1, 100, 1.0, 199, 0.5)]
        )
        append_and_assert_upserted(
            [("r", 3, 0, 1, 101.0, 0.5, made_up.at(1))], [("r", 0, 100, 2.0, 99, 0.5)]
        )


def test_every_frame_is_diagnosed_exactly_once(spark, awkward, tmp_path):
    networks = restore_networks(
        read_table(spark, awkward, "checkpoints"), [("densenet", 29)]
    )
    for _ in simulate_file_arrivals(awkward, "leaf_images", tmp_path / "in"):
        frames_df = read_table_stream(
            spark, f"{tmp_path}/in", "leaf_images", files_per_batch=1
        )
        pictures.start_diagnosis(
            frames_df, networks, f"{tmp_path}/out"
        ).awaitTermination()
        drop_last_commit(tmp_path / "out")
    expected = decode_predictions(
        score_pictures(
            read_table(spark, awkward, "leaf_images").drop("taken_at"), networks
        )
    )
    assert_same_rows(pictures.read_diagnoses(spark, f"{tmp_path}/out"), expected)


def test_every_photo_is_ingested_exactly_once(spark, tmp_path):
    files = made_up.build_rows("image_files")
    for new_files in (
        files[::2],
        files[1::2],
        [("images/alone and empty.jpg", made_up.at(0), b"")],
    ):
        create_photo_folder(
            create_small_dataframe(spark, new_files, SCHEMAS["image_files"]),
            f"{tmp_path}/in",
        )
        pictures.start_photo_ingest(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", files_per_batch=10
        ).awaitTermination()
        drop_last_commit(tmp_path / "out")
    expected = ingest_photos(spark, f"{tmp_path}/in", f"{tmp_path}/batch")
    assert expected.quarantined.count() == 4
    for streamed_df, batch_df in zip(
        read_ingested_photos(spark, f"{tmp_path}/out"), expected, strict=True
    ):
        assert_same_rows(streamed_df, batch_df)


def test_hidden_photos_are_ingested_once_without_listing_per_micro_batch(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "in/images").mkdir(parents=True)
    for image_id in ("a", "b", "c", "_DSC0001"):
        (tmp_path / f"in/images/{image_id}.jpg").write_bytes(
            made_up.encode_png(np.zeros((2, 2, 3), np.uint8))
        )
    listed_dirs = []
    original_listing = FileFolder.listing
    monkeypatch.setattr(
        FileFolder,
        "listing",
        lambda folder, *args: listed_dirs.extend(args)
        or original_listing(folder, *args),
    )
    for _ in range(2):
        query = pictures.start_photo_ingest(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", 1, interval="0 seconds"
        )
        query.processAllAvailable()
        query.stop()
    accepted_df = read_ingested_photos(spark, f"{tmp_path}/out").accepted
    assert (
        sorted(row.image_id for row in accepted_df.collect())
        == ["_DSC0001", "a", "b", "c"]
        and listed_dirs == ["images"] * 2
    )
