"""Aggregate the scores of random test-time augmentation views into one prediction per image.

The order matters: apply softmax, then average each model's views, then blend the models.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visionframe.defaults import CLASSES
from visionframe.functions.scores import softmax
from visionframe.functions.vectors import as_columns, elements, is_finite_vector
from visionframe.operators.keys import (
    get_latest_records,
    lookup_by_image_id,
    union_by_name,
)
from visionframe.runtime import get_target_partitions

VIEW_KEY = ("image_id", "model", "view_no")


def get_latest_views(log_df: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Return the latest record per view. Views whose latest ``logits`` are invalid are dropped, with no fallback."""
    return get_latest_records(log_df, VIEW_KEY, "scored_at").filter(
        is_finite_vector(F.col("logits"), len(classes))
    )


def average_views(
    views_df: DataFrame,
    by: Sequence[str] = ("model", "image_id"),
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Return ``n_views`` and the mean ``probabilities`` across views for each model and image."""
    probabilities_df = views_df.withColumn(
        "probabilities", softmax(F.col("logits"), len(classes))
    )
    means = F.array(*map(F.avg, elements(F.col("probabilities"), len(classes))))
    return probabilities_df.groupBy(*by).agg(
        F.count("*").cast("int").alias("n_views"), means.alias("probabilities")
    )


def blend_models(
    averaged_df: DataFrame,
    blends: Mapping[str, Mapping[str, float]],
    by: Sequence[str] = ("image_id",),
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Return ``n_models``, ``n_views`` and the weighted mean ``probabilities`` for each ``blend`` and image.

    ``blends`` maps each blend name to its positive model weights; all blends are computed in one aggregation. If a
    model has no score for an image, the weights are renormalized over the remaining models.
    """
    if not blends or any(
        not weights or min(weights.values()) <= 0 for weights in blends.values()
    ):
        raise ValueError("Every blend needs at least one model, and positive weights.")
    models = sorted({model for weights in blends.values() for model in weights})
    blend_structs = F.array(
        *(
            _build_blend_struct(name, weights, len(classes))
            for name, weights in blends.items()
        )
    )
    blended_df = (
        averaged_df.filter(F.col("model").isin(models))
        .groupBy(*by)
        .agg(blend_structs.alias("blends"))
    )
    exploded_df = blended_df.select(*by, F.inline("blends")).filter(
        F.col("n_models") > 0
    )
    return exploded_df.select("blend", *by, "n_models", "n_views", "probabilities")


def with_class_columns(
    predictions_df: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Replace the ``probabilities`` array with one column per class."""
    return predictions_df.select(
        "*", *as_columns(F.col("probabilities"), classes)
    ).drop("probabilities")


def align_views(
    lines_df: DataFrame, log_df: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return ``n_views`` (possibly 0) and the first view's ``logits`` for each manifest line and logged model.

    The lines are joined once to a per-image map of model summaries, and only then expanded to one row per model. The
    expansion is a salted join: lines are hashed evenly across salt values, and the model list is replicated for each.
    """
    summary = F.struct(
        F.count("*").cast("int").alias("n_views"),
        F.min_by("logits", "view_no").alias("logits"),
    )
    summaries_df = (
        get_latest_views(log_df, classes)
        .groupBy("image_id", "model")
        .agg(summary.alias("summary"))
        .groupBy("image_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("model", "summary"))).alias(
                "summaries"
            )
        )
    )
    n_salts = get_target_partitions(log_df.sparkSession)
    salted_models_df = (
        log_df.select("model")
        .distinct()
        .withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1))))
    )
    model_summary = F.try_element_at("summaries", "model")
    return (
        lookup_by_image_id(lines_df, summaries_df)
        .withColumn("_share", F.pmod(F.hash("line_no"), F.lit(n_salts)))
        .join(salted_models_df, "_share")
        .withColumns(
            {
                "n_views": F.coalesce(model_summary["n_views"], F.lit(0)),
                "logits": model_summary["logits"],
            }
        )
        .drop("summaries", "_share")
    )


def union_score_logs(
    epoch_scores_df: DataFrame, view_scores_df: DataFrame
) -> DataFrame:
    """Union the training-time and test-time score logs under a common schema."""
    epochs_df = epoch_scores_df.withColumns(
        {"source": F.lit("epoch"), "scorer": F.col("run")}
    )
    views_df = view_scores_df.withColumns(
        {"source": F.lit("view"), "scorer": F.col("model"), "split": F.lit("test")}
    )
    columns = (
        "source",
        "scorer",
        "split",
        "epoch",
        "view_no",
        "image_id",
        "label",
        "logits",
        "scored_at",
    )
    return union_by_name([epochs_df, views_df]).select(*columns)


def _build_blend_struct(
    name: str, weights: Mapping[str, float], n_classes: int
) -> Column:
    weight = F.coalesce(
        *(
            F.when(F.col("model") == model, float(model_weight))
            for model, model_weight in weights.items()
        )
    )
    means = (
        F.sum(weight * value) / F.sum(weight)
        for value in elements(F.col("probabilities"), n_classes)
    )
    return F.struct(
        F.lit(name).alias("blend"),
        F.count(weight).cast("int").alias("n_models"),
        F.sum(F.when(weight.isNotNull(), F.col("n_views")))
        .cast("int")
        .alias("n_views"),
        F.array(*means).alias("probabilities"),
    )
