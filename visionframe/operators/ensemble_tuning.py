"""Tune an ensemble on labelled images: the number of views, the choice of models and the blend weights.

Throughout this module, ``labels_df`` is the output of :func:`visionframe.operators.manifests.label_counts` and
``averaged_df`` is the output of :func:`visionframe.operators.ensemble.average_views`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visionframe.defaults import CLASSES, TEST_VIEWS
from visionframe.functions.scores import (
    PROBABILITY_FLOOR,
    log_loss,
    softmax,
    round_for_ranking,
)
from visionframe.functions.vectors import elements, total
from visionframe.operators.auc import roc_aucs
from visionframe.operators.evaluation import (
    Metric,
    selection_order,
    evaluate,
    flag_best,
)
from visionframe.operators.metrics import accuracy, mean_loss, mean_of
from visionframe.operators.ordering import number_rows
from visionframe.runtime import cached, materialize, create_small_dataframe

MAX_FIT_PASSES = 100


def evaluate_view_counts(
    views_df: DataFrame,
    labels_df: DataFrame,
    max_views: int = TEST_VIEWS,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Compute each model's accuracy and log loss using its first 1, 2, ... views, on images that have every view."""
    probabilities_df = views_df.withColumn(
        "probabilities", softmax(F.col("logits"), len(classes))
    )
    pivoted_df, view_cols = _pivot_probabilities(
        probabilities_df, ["model", "image_id"], "view_no", range(max_views)
    )
    cumulative_means = [
        F.struct(
            F.lit(n_views).alias("n_views"),
            _elementwise_mean(view_cols[:n_views], len(classes)).alias("probabilities"),
        )
        for n_views in range(1, max_views + 1)
    ]
    examples_df = pivoted_df.join(labels_df, "image_id").select(
        "model", "label", "copies", F.inline(F.array(*cumulative_means))
    )
    return _evaluate_blends(examples_df, ["model", "n_views"], classes)


def grid_search_weights(
    averaged_df: DataFrame,
    labels_df: DataFrame,
    first_model: str,
    second_model: str,
    percentages: Sequence[int] = range(0, 101, 5),
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Evaluate one blend per percentage, weighting ``first_model`` by ``first_pct`` and ``second_model`` by the rest."""
    pivoted_df, model_cols = _pivot_probabilities(
        averaged_df, ["image_id"], "model", [first_model, second_model]
    )
    grid_df = materialize(pivoted_df.join(labels_df, "image_id")).withColumn(
        "first_pct", F.explode(F.lit(list(percentages)))
    )
    weight = F.col("first_pct") / 100
    per_class = zip(
        *(elements(model_col, len(classes)) for model_col in model_cols), strict=True
    )
    blends_df = grid_df.withColumn(
        "probabilities", F.array(*(weight * a + (1 - weight) * b for a, b in per_class))
    )
    report_df = _evaluate_blends(
        blends_df,
        ["first_pct"],
        classes,
        partial(_compute_probability_auc, classes=classes),
    )
    return flag_best(report_df, [], "first_pct")


def rank_model_pairs(
    averaged_df: DataFrame, labels_df: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Evaluate and rank the equally weighted blend of each model pair, on the images that both models scored.

    Pairs are generated by exploding each image's list of models, which avoids a self-join and keeps the cost linear in
    the number of images.
    """
    model_scores = F.sort_array(F.collect_list(F.struct("model", "probabilities")))
    images_df = materialize(
        averaged_df.groupBy("image_id")
        .agg(model_scores.alias("members"))
        .join(labels_df, "image_id")
    )
    remaining_models = F.slice("members", F.col("index") + 2, F.size("members"))
    blends_df = (
        images_df.select("*", F.posexplode("members").alias("index", "a"))
        .withColumn("b", F.explode(remaining_models))
        .select(
            F.col("a.model").alias("model_a"),
            F.col("b.model").alias("model_b"),
            "label",
            "copies",
            _elementwise_mean(
                [F.col("a.probabilities"), F.col("b.probabilities")], len(classes)
            ).alias("probabilities"),
        )
    )
    report_df = _evaluate_blends(
        blends_df,
        ["model_a", "model_b"],
        classes,
        partial(_compute_probability_auc, classes=classes),
    )
    ranked_df = number_rows(report_df, [selection_order(), "model_a", "model_b"])
    return ranked_df.select(
        *report_df.columns, (F.col("position") + 1).cast("int").alias("place")
    )


def fit_weights(
    averaged_df: DataFrame,
    labels_df: DataFrame,
    models: Sequence[str],
    tolerance: float = 1e-4,
) -> DataFrame:
    """Fit non-negative blend weights that sum to 1 and minimise log loss to within ``tolerance``.

    Returns one row per ``model``, or no rows if no labelled image was scored by every model. Each Newton step runs one
    aggregation over the models' true-class probabilities.
    """
    pivoted_df, model_cols = _pivot_probabilities(
        averaged_df, ["image_id"], "model", models
    )
    true_class_probs = F.array(
        *(F.get(model_col, F.col("label")) for model_col in model_cols)
    )
    with cached(
        materialize(
            pivoted_df.join(labels_df, "image_id").select(
                "copies", true_class_probs.alias("hits")
            )
        )
    ) as examples_df:
        fit = _minimise_log_loss(examples_df, len(models), tolerance)
    rows = (
        [
            (model, fit.n, fit.weights[index], fit.loss)
            for index, model in enumerate(models)
        ]
        if fit
        else []
    )
    return create_small_dataframe(
        averaged_df.sparkSession,
        rows,
        "model string, n bigint, weight double, log_loss double",
    )


class _LossEvaluation(NamedTuple):
    """The log loss at ``weights``, with its negative gradient (``pull``) and Hessian (``curvature``)."""

    weights: np.ndarray
    n: int
    loss: float
    pull: np.ndarray
    curvature: np.ndarray


def _minimise_log_loss(
    examples_df: DataFrame, n_models: int, tolerance: float
) -> _LossEvaluation | None:
    best = _evaluate_weights(examples_df, np.full(n_models, 1 / n_models))
    if best is None:
        return None
    # A step size below 1 keeps every weight positive, away from the boundary where the loss can diverge.
    step_size = max_step_size = 0.95
    for _ in range(MAX_FIT_PASSES):
        # The loss is convex, so its directional derivative towards the best single model bounds the optimality gap.
        if best.pull.max() - best.pull @ best.weights <= tolerance:
            return best
        trial = _evaluate_weights(
            examples_df,
            best.weights + step_size * (_solve_newton_subproblem(best) - best.weights),
        )
        best, step_size = (
            (trial, max_step_size) if trial.loss <= best.loss else (best, step_size / 2)
        )
    raise RuntimeError(
        f"The blend weights did not converge in {MAX_FIT_PASSES} passes."
    )


def _evaluate_weights(
    examples_df: DataFrame, weights: np.ndarray
) -> _LossEvaluation | None:
    true_class_probs = elements(F.col("hits"), len(weights))
    weight_cols = elements(F.col("weights"), len(weights))
    blended_prob = F.col("blend")
    ratios = F.array(
        *(
            F.when(blended_prob > PROBABILITY_FLOOR, prob / blended_prob).otherwise(0.0)
            for prob in true_class_probs
        )
    )
    ratios_df = (
        examples_df.withColumn("weights", F.lit(weights))
        .withColumn(
            "blend",
            total(
                prob * weight
                for prob, weight in zip(true_class_probs, weight_cols, strict=True)
            ),
        )
        .withColumn("ratios", ratios)
    )
    ratio_cols = elements(F.col("ratios"), len(weights))
    [(n, loss, neg_gradient, hessian_entries)] = ratios_df.agg(
        F.sum("copies"),
        mean_of(-F.log(F.greatest(blended_prob, F.lit(PROBABILITY_FLOOR)))),
        F.array(*map(mean_of, ratio_cols)),
        F.array(
            *(
                mean_of(a * b)
                for index, a in enumerate(ratio_cols)
                for b in ratio_cols[index:]
            )
        ),
    ).collect()
    if n is None:
        return None
    upper_triangle = np.zeros((len(weights), len(weights)))
    upper_triangle[np.triu_indices(len(weights))] = hessian_entries
    return _LossEvaluation(
        weights,
        n,
        loss,
        np.array(neg_gradient),
        upper_triangle + np.triu(upper_triangle, 1).T,
    )


def _solve_newton_subproblem(
    current: _LossEvaluation, n_sweeps: int = 500
) -> np.ndarray:
    """Minimise the quadratic approximation of the loss over non-negative weights by coordinate descent.

    A linear penalty on the sum of the weights replaces the sum-to-one constraint (Kim et al., arXiv:1806.01412).
    """
    gradient = current.pull @ current.weights - current.pull
    hessian = current.curvature + 1e-9 * np.eye(len(gradient))
    solution = current.weights.copy()
    for _ in range(n_sweeps):
        for index, row in enumerate(hessian):
            solution[index] = max(
                0.0,
                solution[index]
                - (gradient[index] + row @ (solution - current.weights)) / row[index],
            )
    return solution / solution.sum()


def _pivot_probabilities(
    df: DataFrame, by: Sequence[str], pivot_column: str, pivot_values: Sequence
) -> tuple[DataFrame, list[Column]]:
    """Pivot probabilities on ``pivot_column``. Return the groups that have all ``pivot_values``, and the new columns."""
    names = [f"member_{index}" for index in range(len(pivot_values))]
    aggregates = [
        F.first(
            F.when(F.col(pivot_column) == value, F.col("probabilities")),
            ignorenulls=True,
        )
        for value in pivot_values
    ]
    pivoted_df = (
        df.filter(F.col(pivot_column).isin(*pivot_values))
        .groupBy(*by)
        .agg(*aggregates)
        .toDF(*by, *names)
    )
    return pivoted_df.dropna(subset=names), [F.col(name) for name in names]


def _elementwise_mean(vectors: Sequence[Column], n_classes: int) -> Column:
    per_class = zip(*(elements(vector, n_classes) for vector in vectors), strict=True)
    return F.array(*(total(values) / len(vectors) for values in per_class))


def _evaluate_blends(
    blends_df: DataFrame,
    by: Sequence[str],
    classes: Sequence[str],
    *extra_metrics: Metric,
) -> DataFrame:
    metrics = [accuracy(), mean_loss(log_loss, "log_loss", classes), *extra_metrics]
    return evaluate(
        blends_df,
        by,
        loss=None,
        metrics=metrics,
        classes=classes,
        score_column="probabilities",
    )


def _compute_probability_auc(
    judged: DataFrame, by: Sequence[str], classes: Sequence[str]
) -> DataFrame:
    rounded_df = judged.withColumn(
        "scores", round_for_ranking(F.col("scores"), len(classes))
    )
    return roc_aucs(rounded_df, by, classes).select(*by, "combined_auc")
