"""Reports built from training run logs.

A *history* table has one ``value`` per ``run``, ``split``, ``epoch`` and ``metric``; a *steps* table has one row per
``run`` and ``step``. Restarted runs log the same keys again, so deduplicate raw logs with :func:`get_latest_history`
or :func:`get_latest_steps` first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visionframe.defaults import SAVE_EVERY
from visionframe.functions.vectors import finite_or_null, is_finite
from visionframe.operators.keys import get_latest_records
from visionframe.operators.ordering import (
    SLICE_COLUMN,
    number_rows,
    number_sliced_rows,
    assign_range_slices,
    with_preceding_max,
)
from visionframe.runtime import materialize

HISTORY_KEY = ("run", "split", "epoch", "metric")
STEP_KEY = ("run", "step")

ACCURACY = "Accuracy"
LOSS = "Loss"
SELECTION_METRIC = "Combined ROC_AUC"


def get_latest_history(log: DataFrame) -> DataFrame:
    """Return the latest value per key. A non-finite value becomes null instead of falling back to an earlier one."""
    return get_latest_records(log, HISTORY_KEY, "logged_at").select(
        *HISTORY_KEY, finite_or_null(F.col("value")).alias("value")
    )


def get_latest_steps(log: DataFrame) -> DataFrame:
    """Return the latest record for each run and step."""
    return get_latest_records(log, STEP_KEY, "logged_at")


def is_validation_metric(*metrics: str) -> Column:
    """Return a predicate matching history rows for the given metrics on the validation split."""
    return (F.col("split") == "valid") & F.col("metric").isin(*metrics)


def summarize_epochs(
    steps: DataFrame, group_cols: Sequence[str] = ("run", "epoch")
) -> DataFrame:
    """Aggregate steps per run and epoch: mean ``loss`` weighted by batch size, last step and its learning rate.

    Steps with an empty batch or without a finite loss are counted in ``n_skipped`` and excluded from the mean.
    """
    is_valid = F.coalesce(
        (F.col("batch_rows") > 0) & is_finite(F.col("loss")), F.lit(False)
    )
    batch_size = F.when(is_valid, F.col("batch_rows"))
    return steps.groupBy(*group_cols).agg(
        F.count_if(is_valid).alias("n_batches"),
        F.count_if(~is_valid).alias("n_skipped"),
        F.coalesce(F.sum(batch_size), F.lit(0)).alias("n_rows"),
        (F.sum(batch_size * F.col("loss")) / F.sum(batch_size)).alias("loss"),
        F.max("step").alias("last_step"),
        F.max_by("lr", "step").alias("last_lr"),
    )


def rate_traces(steps: DataFrame) -> DataFrame:
    """Return each run's finite learning rates, with a 1-based ``line_no`` in step order."""
    rates = steps.filter(is_finite(F.col("lr"))).select("run", "step", "lr")
    numbered = number_rows(rates, ["step"], by=["run"])
    return numbered.select(
        "run", (F.col("position") + 1).alias("line_no"), "step", "lr"
    )


def learning_curves(history: DataFrame) -> DataFrame:
    """Pivot training and validation values into columns per run, epoch and metric, and add the ``gap`` between them."""
    splits = ("train", "valid")
    value_cols = [
        F.max(F.when(F.col("split") == split, F.col("value"))).alias(f"{split}_value")
        for split in splits
    ]
    curves = (
        history.filter(F.col("split").isin(*splits))
        .groupBy("run", "epoch", "metric")
        .agg(*value_cols)
    )
    return curves.withColumn("gap", F.col("valid_value") - F.col("train_value"))


def running_best(history: DataFrame, metric: str = SELECTION_METRIC) -> DataFrame:
    """Return each epoch's validation ``value``, the running maximum ``best_so_far``, and if it strictly ``improved``."""
    metric_df = history.filter(is_validation_metric(metric)).select(
        "run", "epoch", "value"
    )
    value = F.col("value")
    previous_best = F.col("earlier_max")
    return with_preceding_max(metric_df, "value", ["epoch"], ["run"]).select(
        *metric_df.columns,
        F.greatest(value, previous_best).alias("best_so_far"),
        F.coalesce(value > previous_best, value.isNotNull()).alias("improved"),
    )


def best_epochs(
    history: DataFrame, lower_is_better: Sequence[str] = (LOSS,)
) -> DataFrame:
    """Return the best ``value``, its earliest ``epoch`` and ``n_epochs`` for each run and validation metric."""
    value = F.col("value")
    sort_key = F.when(F.col("metric").isin(*lower_is_better), value).otherwise(-value)
    return (
        history.filter((F.col("split") == "valid") & value.isNotNull())
        .groupBy("run", "metric")
        .agg(
            F.min(F.struct(sort_key, "epoch", "value")).alias("best"),
            F.count("*").alias("n_epochs"),
        )
        .select("run", "metric", "best.epoch", "best.value", "n_epochs")
    )


def checkpoints_to_keep(
    history: DataFrame, interval: int = SAVE_EVERY, metric: str = SELECTION_METRIC
) -> DataFrame:
    """Return the epochs whose checkpoints each run must retain, flagged as ``periodic``, ``best`` or both."""
    score = F.when(is_validation_metric(metric), F.col("value"))
    is_periodic = F.pmod("epoch", F.lit(interval)) == interval - 1
    periodic_df = history.filter(is_periodic).select(
        "run", "epoch", score.alias("value"), F.lit(False).alias("best")
    )
    best_df = best_epochs(history.filter(is_validation_metric(metric))).select(
        "run", "epoch", "value", F.lit(True).alias("best")
    )
    return (
        periodic_df.unionByName(best_df)
        .groupBy("run", "epoch")
        .agg(
            is_periodic.alias("periodic"),
            F.max("best").alias("best"),
            F.max("value").alias("valid_auc"),
        )
    )


def leaderboard(history: DataFrame) -> DataFrame:
    """Rank runs by best validation accuracy, then by lowest loss, both overall and within each model."""
    value = F.col("value")
    is_accuracy = F.col("metric") == ACCURACY
    runs = (
        history.filter(is_validation_metric(ACCURACY, LOSS) & value.isNotNull())
        .groupBy("run")
        .agg(
            F.substring_index("run", "_", 1).alias("model"),
            F.max(F.when(is_accuracy, value)).alias("best_accuracy"),
            F.min_by("epoch", F.when(is_accuracy, F.struct(-value, "epoch"))).alias(
                "best_epoch"
            ),
            F.max_by(value, F.when(is_accuracy, F.col("epoch"))).alias(
                "final_accuracy"
            ),
            F.min(F.when(~is_accuracy, value)).alias("lowest_loss"),
        )
        .filter(F.col("best_accuracy").isNotNull())
    )
    order = [F.desc("best_accuracy"), F.asc_nulls_last("lowest_loss"), F.asc("run")]
    # Range slices of the global sort order also hold within each model, so both rankings reuse them.
    ranked = materialize(assign_range_slices(runs, order))
    for rank_col, partition_cols in (("place", []), ("model_place", ["model"])):
        numbered = number_sliced_rows(ranked, order, partition_cols)
        ranked = numbered.select(
            *ranked.columns, (F.col("position") + 1).alias(rank_col)
        )
    return ranked.drop(SLICE_COLUMN)
