"""Queries on the raw scores logged during training and validation. A pass is one (run, split, epoch) group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.defaults import CLASSES
from visionframe.examples.metrics import METRICS
from visionframe.functions import scores
from visionframe.functions.labels import class_name, is_valid_label
from visionframe.functions.vectors import argmax, as_columns
from visionframe.jobs.own_metrics import report_custom_metrics
from visionframe.operators import auc, evaluation, metrics
from visionframe.operators.evaluation import PASS_KEY, evaluate, prepare_for_evaluation
from visionframe.runtime import new_scratch_path
from visionframe.sources.tables import read_table


def class_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Compute probabilities and log-probabilities for each scored row, or nulls if its logits are invalid."""
    logits = F.col("logits")
    class_indices = range(len(CLASSES))
    return (
        _scores(spark, tables)
        .withColumn("logits", scores.valid_logits_or_null(logits))
        .select(
            *PASS_KEY,
            "image_id",
            *as_columns(
                scores.softmax(logits), [f"p{index}" for index in class_indices]
            ),
            *as_columns(
                scores.log_softmax(logits), [f"logp{index}" for index in class_indices]
            ),
        )
    )


def predicted_class(spark: SparkSession, tables: str) -> DataFrame:
    """Return the predicted class of each scored row and whether it matches the label."""
    label = F.col("label")
    prediction = F.col("prediction")
    return (
        _scores(spark, tables)
        .select(
            *PASS_KEY,
            "image_id",
            "label",
            argmax(scores.valid_logits_or_null(F.col("logits"))).alias("prediction"),
        )
        .withColumns(
            {
                "class_name": class_name(prediction),
                "correct": F.when(is_valid_label(label), prediction == label),
            }
        )
    )


def example_losses(spark: SparkSession, tables: str) -> DataFrame:
    """Compute standard and label-smoothed cross-entropy for each row with valid logits and a valid label."""
    logits, label = F.col("logits"), F.col("label")
    return prepare_for_evaluation(_scores(spark, tables)).select(
        *PASS_KEY,
        "image_id",
        "label",
        scores.cross_entropy(logits, label).alias("loss"),
        scores.smoothed_cross_entropy(logits, label).alias("smoothed_loss"),
    )


def accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the accuracy of each pass and count the invalid rows that were skipped."""
    return evaluation.accuracy_with_skipped(_scores(spark, tables), PASS_KEY)


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the confusion matrix of each pass, including zero-count cells."""
    report_df = evaluate(
        _scores(spark, tables), PASS_KEY, loss=None, metrics=[metrics.confusion()]
    )
    return evaluation.explode_confusion_matrix(report_df, PASS_KEY)


def f1_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-class F1 and its weighted, macro and micro averages for each pass."""
    return evaluate(
        _scores(spark, tables),
        PASS_KEY,
        loss=None,
        metrics=[metrics.class_f1(), metrics.average_f1()],
    )


def cross_entropy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean negative log-likelihood of the true class for each pass."""
    return evaluate(
        _scores(spark, tables), PASS_KEY, loss=scores.cross_entropy, metrics=[]
    )


def label_smoothing_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean and sum of the label-smoothed cross-entropy for each pass."""
    loss_fn = scores.smoothed_cross_entropy
    reductions = [
        metrics.mean_loss(loss_fn, "loss_mean"),
        metrics.summed_loss(loss_fn, "loss_sum"),
    ]
    return evaluate(_scores(spark, tables), PASS_KEY, loss=None, metrics=reductions)


def loss_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the median and tail loss percentiles of each pass, to show whether outliers drive the mean."""
    losses_df = _scores(spark, tables).withColumn(
        "loss", scores.cross_entropy(F.col("logits"), F.col("label"))
    )
    return evaluate(
        losses_df, PASS_KEY, loss=None, metrics=[metrics.percentiles("loss")]
    )


def roc_auc_per_class(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact ROC AUC for each pass and class from raw logits."""
    return auc.compute_class_aucs(
        prepare_for_evaluation(_scores(spark, tables)), PASS_KEY
    )


def roc_auc_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each pass's mean ROC AUC on raw logits (used for model selection) and probabilities (used for submission)."""
    return evaluation.auc_on_logits_and_probabilities(_scores(spark, tables), PASS_KEY)


def roc_auc_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate each pass's ROC AUCs to within 0.01, without ranking every score."""
    return auc.approx_roc_aucs(prepare_for_evaluation(_scores(spark, tables)), PASS_KEY)


def evaluation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute each run's full metric history from its raw scores."""
    smoothed_loss_metric = metrics.mean_loss(
        scores.smoothed_cross_entropy, "smoothed_loss"
    )
    return evaluate(
        _scores(spark, tables),
        PASS_KEY,
        metrics=[smoothed_loss_metric, *evaluation.standard_metrics()],
    )


def evaluate_custom_metrics(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Evaluate each pass with the example NumPy metrics. A metric error is flagged for that pass and does not fail the job."""
    return report_custom_metrics(
        _scores(spark, tables), METRICS, output or new_scratch_path(spark, "metrics")
    ).drop("reason")


def best_epoch_confusion(spark: SparkSession, tables: str) -> DataFrame:
    """Return each run's validation confusion matrix for the epoch with the highest mean ROC AUC."""
    selected_metrics = [auc.roc_aucs, metrics.confusion()]
    report_df = evaluate(
        _read_validation_scores(spark, tables),
        ["run", "epoch"],
        loss=None,
        metrics=selected_metrics,
    )
    best_epochs_df = evaluation.select_best_candidates(report_df, ["run"], "epoch")
    confusion_df = evaluation.explode_confusion_matrix(
        best_epochs_df, ["run", "epoch", "combined_auc"]
    )
    return confusion_df.select(
        "run", "label", "prediction", "epoch", "combined_auc", "n"
    )


def worst_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten validation images misclassified by the largest margin in each run's last epoch."""
    return evaluation.find_worst_errors(_read_validation_scores(spark, tables))


def _scores(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "epoch_scores")


def _read_validation_scores(spark: SparkSession, tables: str) -> DataFrame:
    return _scores(spark, tables).filter(F.col("split") == "valid")
