"""Evaluate score tables: reports with a configurable loss and metrics, model selection and error analysis."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visionframe.defaults import CLASSES
from visionframe.functions.labels import is_valid_label
from visionframe.functions.scores import Loss, cross_entropy, softmax, round_for_ranking
from visionframe.functions.vectors import (
    argmax,
    floor_div,
    is_finite_vector,
    round_half_up,
)
from visionframe.operators.auc import compute_class_aucs, roc_aucs
from visionframe.operators.keys import union_by_name
from visionframe.operators.metrics import accuracy, average_f1, confusion, mean_loss

# Either named aggregates over the output of prepare_for_evaluation, or a function that takes that output and the
# grouping columns and returns one row per group.
Metric = Mapping[str, Column] | Callable[[DataFrame, Sequence[str]], DataFrame]

# The columns that identify one pass of a model over a split.
PASS_KEY = ("run", "split", "epoch")

SELECTION_DECIMALS = 9


def is_evaluable(
    classes: Sequence[str] = CLASSES, score_column: str = "logits"
) -> Column:
    """Return whether a row has a valid label and one finite score per class. The result is never null."""
    has_valid_label = F.coalesce(is_valid_label(F.col("label"), classes), F.lit(False))
    return has_valid_label & is_finite_vector(F.col(score_column), len(classes))


def prepare_for_evaluation(
    scored_df: DataFrame, classes: Sequence[str] = CLASSES, score_column: str = "logits"
) -> DataFrame:
    """Filter to evaluable rows and add the ``scores``, ``prediction`` and ``copies`` columns that metrics require.

    ``copies`` is the row weight, and defaults to 1 if the column is missing.
    """
    copies = F.col("copies") if "copies" in scored_df.columns else F.lit(1)
    new_columns = {
        "scores": F.col(score_column),
        "prediction": argmax(F.col(score_column)),
        "copies": copies,
    }
    return scored_df.filter(is_evaluable(classes, score_column)).withColumns(
        new_columns
    )


def standard_metrics(classes: Sequence[str] = CLASSES) -> list[Metric]:
    """Return the default metrics: accuracy, the three F1 averages, the ROC AUCs and the confusion matrix."""
    return [
        accuracy(),
        average_f1(classes),
        partial(roc_aucs, classes=classes),
        confusion(classes),
    ]


def evaluate(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    *,
    loss: Loss | None = cross_entropy,
    metrics: Sequence[Metric] | None = None,
    classes: Sequence[str] = CLASSES,
    score_column: str = "logits",
) -> DataFrame:
    """Return the example count ``n``, the mean ``loss`` and the metrics, in order, for each group with evaluable rows.

    ``metrics`` defaults to :func:`standard_metrics`, and ``loss=None`` omits the loss. All aggregate metrics are
    computed in one pass; if there are no other metrics, ``scored_df`` may be a streaming DataFrame. Each callable
    metric rescans ``scored_df``, so materialize it first if it is expensive to compute.
    """
    evaluable_df = prepare_for_evaluation(scored_df, classes, score_column)
    all_metrics: list[Metric] = [{"n": F.sum("copies")}]
    if loss is not None:
        all_metrics.append(mean_loss(loss, classes=classes))
    all_metrics.extend(standard_metrics(classes) if metrics is None else metrics)

    aggregates, metric_dfs, names = [], [], []
    for metric in all_metrics:
        if isinstance(metric, Mapping):
            aggregates.extend(column.alias(name) for name, column in metric.items())
            names.extend(metric)
        else:
            metric_dfs.append(metric(evaluable_df, by))
            names.extend(name for name in metric_dfs[-1].columns if name not in by)
    if len(set(names)) < len(names):
        raise ValueError(f"Metric names must differ, but they are {names}.")

    report_df = evaluable_df.groupBy(*by).agg(*aggregates)
    if not metric_dfs:
        return report_df
    # Unlike a join, a union and re-aggregation also handles null keys and reports with no grouping columns.
    return (
        union_by_name([report_df, *metric_dfs])
        .groupBy(*by)
        .agg(*(F.first(name, ignorenulls=True).alias(name) for name in names))
    )


def accuracy_with_skipped(
    scored_df: DataFrame, by: Sequence[str], classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return accuracy and the number of non-evaluable rows per group. Groups with no evaluable rows are kept."""
    is_correct = F.when(
        is_evaluable(classes), argmax(F.col("logits")) == F.col("label")
    )
    return (
        scored_df.select(*by, is_correct.alias("correct"))
        .groupBy(*by)
        .agg(
            F.count("correct").alias("n"),
            F.count_if(F.col("correct").isNull()).alias("n_skipped"),
            F.count_if("correct").alias("n_correct"),
        )
        .withColumn("accuracy", F.try_divide("n_correct", "n"))
    )


def auc_on_logits_and_probabilities(
    scored_df: DataFrame, by: Sequence[str], classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Compute the mean AUC on logits and on probabilities (``combined_auc_probs``), which rank examples differently."""
    logits = F.col("logits")
    scores_by_scale = F.posexplode(F.array(logits, "probabilities")).alias(
        "scale", "scores"
    )
    exploded_df = (
        prepare_for_evaluation(scored_df, classes)
        .withColumn(
            "probabilities",
            round_for_ranking(softmax(logits, len(classes)), len(classes)),
        )
        .select(*by, "label", "copies", scores_by_scale)
    )
    mean_aucs = []
    for scale, name in enumerate(("combined_auc", "combined_auc_probs")):
        auc = F.when(F.col("scale") == scale, F.col("auc"))
        mean_aucs.append(F.when(F.count(auc) == len(classes), F.avg(auc)).alias(name))
    return (
        compute_class_aucs(exploded_df, [*by, "scale"])
        .groupBy(*by)
        .agg(F.max(F.col("n_pos") + F.col("n_neg")).alias("n"), *mean_aucs)
    )


def explode_confusion_matrix(
    report_df: DataFrame, id_columns: Sequence[str], classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Explode a report's ``confusion`` arrays into rows of ``id_columns``, ``label``, ``prediction`` and ``n``."""
    cells_df = report_df.select(
        *id_columns, F.posexplode("confusion").alias("cell", "n")
    )
    label = floor_div(F.col("cell"), len(classes)).cast("int")
    return cells_df.select(
        *id_columns,
        label.alias("label"),
        (F.col("cell") % len(classes)).alias("prediction"),
        "n",
    )


def select_best_candidates(
    report_df: DataFrame,
    by: Sequence[str],
    candidate_column: str,
    metric: str = "combined_auc",
) -> DataFrame:
    """Return the row with the highest ``metric`` in each group, breaking ties by the lowest ``candidate_column``.

    Groups whose ``metric`` is always null are omitted.
    """
    ranked_df = report_df.filter(F.col(metric).isNotNull()).withColumn(
        "_place", _place(by, candidate_column, metric)
    )
    return ranked_df.filter(F.col("_place") == 1).drop("_place")


def flag_best(
    report_df: DataFrame,
    by: Sequence[str],
    candidate_column: str,
    metric: str = "combined_auc",
) -> DataFrame:
    """Add ``is_best``, true for the rows :func:`select_best_candidates` returns. Intended for small candidate sets."""
    return report_df.withColumn(
        "is_best",
        (_place(by, candidate_column, metric) == 1) & F.col(metric).isNotNull(),
    )


def selection_order(metric: str = "combined_auc") -> Column:
    """Return the sort order for model selection, rounded so that floating-point noise does not break ties."""
    return round_half_up(F.col(metric), SELECTION_DECIMALS).desc_nulls_last()


def find_worst_errors(
    scored_df: DataFrame, limit: int = 10, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return the ``limit`` misclassified images with the largest logit ``margin`` in each run's last epoch.

    Errors are ranked by descending epoch first and truncated to ``limit`` on the map side. Only those rows are then
    joined to the run's last epoch, so a very large final epoch is never shuffled into a single task.
    """
    evaluable_df = prepare_for_evaluation(
        scored_df.filter(F.col("image_id").isNotNull()), classes
    )
    last_epochs_df = evaluable_df.groupBy("run").agg(F.max("epoch").alias("epoch"))
    margin = F.array_max("scores") - F.get("scores", F.col("label"))
    sort_key = F.struct("epoch", "margin", -F.col("label"), -F.col("prediction"))
    errors_df = (
        evaluable_df.filter(F.col("label") != F.col("prediction"))
        .withColumn("margin", margin)
        .groupBy("run", "image_id")
        .agg(
            F.max_by(
                F.struct("epoch", "label", "prediction", "margin"), sort_key
            ).alias("worst")
        )
        .select("run", "image_id", "worst.*")
    )
    rank = F.row_number().over(
        Window.partitionBy("run").orderBy(F.desc("epoch"), F.desc("margin"), "image_id")
    )
    top_errors_df = errors_df.withColumn("place", rank).filter(F.col("place") <= limit)
    last_epoch_errors_df = top_errors_df.join(
        last_epochs_df, ["run", "epoch"], "left_semi"
    )
    return last_epoch_errors_df.select(
        "run", "place", "epoch", "image_id", "label", "prediction", "margin"
    )


def _place(by: Sequence[str], candidate_column: str, metric: str) -> Column:
    return F.row_number().over(
        Window.partitionBy(*by).orderBy(selection_order(metric), candidate_column)
    )
