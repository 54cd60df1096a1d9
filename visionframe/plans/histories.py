"""Queries on the per-epoch metrics and the per-step logs of training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.operators import history
from visionframe.runtime import new_scratch_path
from visionframe.sources import histories
from visionframe.sources.csv_lines import read_lines_from_table
from visionframe.sources.results import (
    check_result_lines,
    is_result_file,
    result_values,
)
from visionframe.sources.tables import read_table
from visionframe.sources.versions import VersionedFolder


def epoch_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean training loss per run and epoch, weighted by batch size to account for a partial last batch."""
    return history.summarize_epochs(_read_current_steps(spark, tables)).drop(
        "last_step", "last_lr"
    )


def learning_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Compare training and validation values for each metric and epoch. A widening gap indicates overfitting."""
    return history.learning_curves(_read_current_history(spark, tables))


def running_best(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each run's cumulative maximum validation AUC and flag the epochs that produce a new best model."""
    return history.running_best(_read_current_history(spark, tables))


def best_epoch(spark: SparkSession, tables: str) -> DataFrame:
    """Return the best epoch for each run and validation metric."""
    return history.best_epochs(_read_current_history(spark, tables)).drop("n_epochs")


def run_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Rank runs by validation accuracy and loss, overall and within each architecture."""
    return history.leaderboard(_read_current_history(spark, tables))


def checkpoint_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Return the checkpoints to retain for each run: every tenth epoch and the best epoch."""
    return history.checkpoints_to_keep(_read_current_history(spark, tables))


def history_export(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Overwrite the export in ``output`` with one CSV per run and split, and read the files back."""
    output = output or new_scratch_path(spark, "histories")
    histories.export_histories(_read_current_history(spark, tables), output)
    return histories.read_exported_histories(spark, output)


def history_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert the result files into the history store in ``output``, initializing it from the logged history if missing."""
    store = histories.history_store(
        spark, output or new_scratch_path(spark, "history-store")
    )
    if not store.exists():
        store.replace(
            _read_current_history(spark, tables).withColumn(
                "source_path", F.lit(None).cast("string")
            )
        )
    result_files_df = read_table(spark, tables, "csv_files").filter(is_result_file())
    histories.merge_results(
        store, result_values(check_result_lines(read_lines_from_table(result_files_df)))
    )
    return store.read()


def lr_trace_sink(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Overwrite the learning-rate traces in ``output``, then read them back and join them to their training steps."""
    traces_df = history.rate_traces(_read_current_steps(spark, tables))
    with VersionedFolder(
        spark, output or new_scratch_path(spark, "rate-traces")
    ).publish() as version_dir:
        histories.write_rate_traces(traces_df, version_dir)
    return traces_df.drop("lr").join(
        histories.read_rate_traces(spark, version_dir), ["run", "line_no"]
    )


def _read_current_history(spark: SparkSession, tables: str) -> DataFrame:
    return history.get_latest_history(read_table(spark, tables, "run_history"))


def _read_current_steps(spark: SparkSession, tables: str) -> DataFrame:
    return history.get_latest_steps(read_table(spark, tables, "train_steps"))
