"""Queries on test-time augmentation (TTA) scores: averaging, ensembling, weight tuning and submission export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.defaults import FEATURE_WIDTHS, LOGIT_COLUMNS, MAIN_MODEL, SECOND_MODEL
from visionframe.functions.vectors import as_columns
from visionframe.operators import ensemble, ensemble_tuning
from visionframe.operators.ensemble import (
    average_views,
    get_latest_views,
    with_class_columns,
)
from visionframe.operators.keys import lookup_by_image_id
from visionframe.operators.manifests import (
    union_manifests,
    label_counts,
    get_labelled_lines,
    drop_null_ids,
)
from visionframe.runtime import new_scratch_path
from visionframe.sources.submissions import read_submission, write_submission
from visionframe.sources.tables import read_table
from visionframe.sources.versions import VersionedFolder

BLENDS = {
    "equal": {MAIN_MODEL: 0.5, SECOND_MODEL: 0.5},
    "weighted": {MAIN_MODEL: 0.75, SECOND_MODEL: 0.25},
}


def append_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Union the training, validation and test scores into one table."""
    return ensemble.union_score_logs(
        read_table(spark, tables, "epoch_scores"),
        read_table(spark, tables, "view_scores"),
    )


def align_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Join each model's scores to every manifest row and its label, keeping rows that have no scores."""
    labelled_df = get_labelled_lines(read_table(spark, tables, "train_manifest"))
    manifest_df = union_manifests(
        labelled_df, read_table(spark, tables, "test_manifest")
    )
    aligned_df = ensemble.align_views(
        manifest_df, read_table(spark, tables, "view_scores")
    )
    logit_cols = as_columns(F.col("logits"), LOGIT_COLUMNS)
    return aligned_df.select(
        "manifest", "line_no", "model", "image_id", "label", "n_views", *logit_cols
    )


def tta_average(spark: SparkSession, tables: str) -> DataFrame:
    """Average the class probabilities over the TTA views of each model and image."""
    return with_class_columns(_averaged(spark, tables))


def ensemble_blend(spark: SparkSession, tables: str) -> DataFrame:
    """Blend the top two models' probabilities for each image, with equal and with 3:1 weights."""
    return with_class_columns(
        ensemble.blend_models(_averaged(spark, tables), BLENDS).drop("n_views")
    )


def tta_gain(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate each model on the labelled images by number of TTA views, to show the gain from each extra view."""
    return ensemble_tuning.evaluate_view_counts(
        get_latest_views(read_table(spark, tables, "view_scores")),
        _read_label_counts(spark, tables),
    )


def ensemble_weight_search(spark: SparkSession, tables: str) -> DataFrame:
    """Grid search the top two models' blend weights in 5% steps and flag the best blend."""
    trials_df = ensemble_tuning.grid_search_weights(
        _averaged(spark, tables),
        _read_label_counts(spark, tables),
        MAIN_MODEL,
        SECOND_MODEL,
    )
    return trials_df.drop("accuracy").withColumnRenamed(
        "first_pct", f"{MAIN_MODEL}_pct"
    )


def ensemble_pair_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank model pairs by the performance of their equal-weight blend on the labelled images."""
    return ensemble_tuning.rank_model_pairs(
        _averaged(spark, tables), _read_label_counts(spark, tables)
    )


def ensemble_weight_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Fit blend weights for all backbones on the labelled images, as an alternative to manual tuning."""
    return ensemble_tuning.fit_weights(
        _averaged(spark, tables),
        _read_label_counts(spark, tables),
        list(FEATURE_WIDTHS),
    )


def prediction_sink(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Overwrite the submission in ``output`` using the main model's stored scores, and read it back."""
    predictions_df = _averaged(spark, tables).filter(F.col("model") == MAIN_MODEL)
    submission_df = lookup_by_image_id(
        drop_null_ids(read_table(spark, tables, "test_manifest")), predictions_df
    )
    with VersionedFolder(
        spark, output or new_scratch_path(spark, "submission")
    ).publish() as version_dir:
        write_submission(with_class_columns(submission_df), version_dir)
    return read_submission(spark, version_dir)


def _averaged(spark: SparkSession, tables: str) -> DataFrame:
    return average_views(get_latest_views(read_table(spark, tables, "view_scores")))


def _read_label_counts(spark: SparkSession, tables: str) -> DataFrame:
    return label_counts(read_table(spark, tables, "train_manifest"))
