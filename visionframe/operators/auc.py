"""One-vs-rest ROC AUC, exact and approximate.

A class's AUC is the fraction of (positive, negative) example pairs in which the positive has the higher score for that
class, with ties counting as half (Hanley and McNeil, 1982). The pairs are counted without being materialized. The
``judged`` input holds rows prepared for evaluation, with ``scores``, ``label`` and ``copies`` columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visionframe.defaults import CLASSES, short_name
from visionframe.functions.vectors import total
from visionframe.operators.keys import union_by_name
from visionframe.operators.ordering import (
    SLICE_COLUMN,
    split_by_group_size_with_counts,
    assign_range_slices,
)
from visionframe.runtime import ship_package

# Ranking explodes each example into one row per class, so it needs far more memory than the shuffle size suggests.
ROWS_PER_TASK = 250_000


def compute_class_aucs(judged: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``n_pos``, ``n_neg`` and the exact ``auc`` per group and ``class_index``.

    The AUC is null if either count is 0.

    Group sizes are computed first. Groups that fit in one task are shuffled once and ranked within their partition.
    Large groups are pre-aggregated by score and range-partitioned into evenly sized slices, regardless of skew; pairs
    are counted within each slice and then across slices. Task count grows with the input, so task size stays bounded.
    """
    splits = split_by_group_size_with_counts(
        judged.select(*by, "label", "copies", "scores"), by
    )
    count_fns = {"small": _count_small_groups, "large": _count_large_groups}
    counts_df = union_by_name(
        [
            count_fns[size](rows, by, _choose_num_partitions(rows, count))
            for size, (rows, count) in splits.items()
        ]
    )
    n_pairs = F.col("n_pos").cast("double") * F.col("n_neg")
    return counts_df.withColumn(
        "auc", F.try_divide(n_pairs + F.col("lead"), 2 * n_pairs)
    ).drop("lead")


def roc_aucs(
    judged: DataFrame, by: Sequence[str], classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return each class's exact AUC per group, plus their mean as ``combined_auc`` (null if any AUC is null)."""
    aucs = [
        F.max(F.when(F.col("class_index") == index, F.col("auc")))
        for index in range(len(classes))
    ]
    aliased_aucs = [
        auc.alias(name) for auc, name in zip(aucs, auc_columns(classes), strict=True)
    ]
    return (
        compute_class_aucs(judged, by)
        .groupBy(*by)
        .agg(*aliased_aucs)
        .withColumn("combined_auc", mean_auc(classes))
    )


def approx_roc_aucs(
    judged: DataFrame,
    by: Sequence[str],
    classes: Sequence[str] = CLASSES,
    error: float = 0.01,
) -> DataFrame:
    """Approximate :func:`roc_aucs` to within ``error``, in one aggregation that shuffles only quantile sketches.

    Rows are unweighted, and the exact row count is returned as ``n``. Each class's positives and negatives are each
    summarized by q evenly spaced quantiles from a sketch with rank error e. This shifts either CDF by at most
    1/(2q) + e, so the AUC error is at most 1/q + 2e for any score distribution.
    """
    n_quantiles = int(np.ceil(1 / (0.7 * error)))
    sketch_accuracy = int(np.ceil(2 / (0.2 * error)))
    quantile_levels = F.lit((np.arange(n_quantiles) + 0.5) / n_quantiles)
    ship_package(judged.sparkSession)
    auc_udf = F.pandas_udf(_auc_from_quantiles, "double")

    estimates = []
    for index, name in enumerate(auc_columns(classes)):
        score, is_positive = F.get("scores", index), F.col("label") == index
        quantiles = (
            F.percentile_approx(
                F.when(condition, score), quantile_levels, sketch_accuracy
            )
            for condition in (is_positive, ~is_positive)
        )
        estimates.append(auc_udf(*quantiles).alias(name))
    return (
        judged.groupBy(*by)
        .agg(F.count("*").alias("n"), *estimates)
        .withColumn("combined_auc", mean_auc(classes))
    )


def auc_columns(classes: Sequence[str] = CLASSES) -> list[str]:
    return [f"{short_name(name)}_auc" for name in classes]


def mean_auc(classes: Sequence[str] = CLASSES) -> Column:
    """Return the mean of the given classes' AUC columns. Null AUCs propagate instead of being skipped."""
    return total(map(F.col, auc_columns(classes))) / len(classes)


def _choose_num_partitions(rows: DataFrame, count: int) -> int:
    return max(
        math.ceil(count / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def _count_small_groups(rows: DataFrame, by: Sequence[str], tasks: int) -> DataFrame:
    """Count pairs for small groups, repartitioning before the per-class explode so each example is shuffled once."""
    partitioned_df = rows.repartition(tasks, *by) if by else rows
    return _merge_ordered_counts(
        _explode_by_class(partitioned_df, by), [*by, "class_index"], "score"
    )


def _count_large_groups(rows: DataFrame, by: Sequence[str], tasks: int) -> DataFrame:
    """Count pairs for large groups, aggregating tied scores after the shuffle so no map task holds all of its scores.

    The aggregation key is salted with the input partition id, so a very common score does not skew one partition.
    """
    keys = [*by, "class_index"]
    salted_keys = [*keys, "score", "_reader"]
    exploded_df = _explode_by_class(rows, by).select(
        *keys,
        "score",
        "n_pos",
        "n_neg",
        "lead",
        F.spark_partition_id().alias("_reader"),
    )
    score_counts_df = _sum_counts(
        exploded_df.repartition(tasks, *salted_keys), salted_keys
    ).drop("_reader")
    # Hash partitioning would assign several slices to some partitions and leave others empty.
    sliced_df = assign_range_slices(
        score_counts_df, [*keys, "score"], tasks
    ).repartitionById(tasks, F.col(SLICE_COLUMN))
    return _merge_ordered_counts(
        _merge_ordered_counts(sliced_df, [*keys, SLICE_COLUMN], "score"),
        keys,
        SLICE_COLUMN,
    )


def _explode_by_class(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode to one row per example and class. ``lead`` accumulates concordant minus discordant pairs."""
    n_pos = F.when(F.col("label") == F.col("class_index"), F.col("copies")).otherwise(0)
    exploded_df = rows.select(
        *by, "label", "copies", F.posexplode("scores").alias("class_index", "score")
    )
    return exploded_df.withColumns(
        {"n_pos": n_pos, "n_neg": F.col("copies") - n_pos, "lead": F.lit(0.0)}
    )


def _merge_ordered_counts(
    parts: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Merge partial counts in ascending ``order``, adding the pairs that span two rows to ``lead``.

    A row's positives are concordant with all earlier negatives, and its negatives are discordant with all earlier
    positives. The window frame also includes the current row and its ties, whose contributions cancel out.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy(order)
    concordant = F.col("n_pos").cast("double") * F.sum("n_neg").over(cumulative_window)
    discordant = F.col("n_neg").cast("double") * F.sum("n_pos").over(cumulative_window)
    return _sum_counts(
        parts.withColumn("lead", F.col("lead") + concordant - discordant), keys
    )


def _sum_counts(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return parts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n_pos", "n_neg", "lead"))
    )


def _auc_from_quantiles(positives: pd.Series, negatives: pd.Series) -> pd.Series:
    """Compute the AUC for each pair of sorted quantile arrays."""

    def compute_auc(pos: np.ndarray | None, neg: np.ndarray | None) -> float | None:
        if pos is None or neg is None:
            return None
        return (
            neg.searchsorted(pos, "left") + neg.searchsorted(pos, "right")
        ).mean() / (2 * len(neg))

    return pd.Series(map(compute_auc, positives, negatives), dtype="float64")
