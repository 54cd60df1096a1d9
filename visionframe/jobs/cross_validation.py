"""Cross-validation of linear heads on the stored features of each backbone.

Each output version contains the ``heads`` for every model and fold, a ``report`` of metrics on the held-out rows, a
``predictions`` table, and ``submissions`` with one CSV folder per model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visionframe.defaults import CLASSES, FEATURE_WIDTHS, SEED
from visionframe.operators.auc import roc_aucs
from visionframe.operators.ensemble import average_views, with_class_columns
from visionframe.operators.evaluation import evaluate
from visionframe.operators.heads import fit_fold_heads, filter_valid_vectors
from visionframe.operators.keys import lookup_by_image_id
from visionframe.operators.manifests import (
    union_manifests,
    join_label_counts,
    get_labelled_lines,
    drop_null_ids,
)
from visionframe.operators.metrics import accuracy
from visionframe.operators.sampling import stratified_folds
from visionframe.operators.scoring import score_features
from visionframe.runtime import materialize
from visionframe.sources.ordered_csv import write_ordered_csv
from visionframe.sources.tables import write_and_read
from visionframe.sources.versions import VersionedFolder


def cross_validate(
    train_df: DataFrame,
    test_df: DataFrame,
    features_df: DataFrame,
    output: str,
    n_folds: int = 5,
    feature_widths: Mapping[str, int] = FEATURE_WIDTHS,
    classes: Sequence[str] = CLASSES,
    seed: int = SEED,
) -> DataFrame:
    """Compute out-of-fold predictions for labelled rows, and average all fold heads for unlabelled rows.

    Folds are assigned by image id rather than by row, so duplicate ids cannot leak, and all models share the folds.
    Returns one row per model and manifest line with valid features, including ``manifest``, ``label``, ``fold`` and
    the probabilities.
    """
    vectors_df = materialize(filter_valid_vectors(features_df, feature_widths))
    first_labels_df = (
        get_labelled_lines(train_df, classes)
        .groupBy("image_id")
        .agg(F.min_by("label", "line_no").alias("label"))
    )
    folds_df = stratified_folds(
        materialize(first_labels_df.join(vectors_df, "image_id", "left_semi")),
        n_folds,
        "image_id",
        seed,
    )
    labelled_df = materialize(vectors_df.join(folds_df.drop("label"), "image_id"))
    unlabelled_df = vectors_df.join(
        test_df.select("image_id").distinct(), "image_id", "left_semi"
    )
    heads_df = fit_fold_heads(
        join_label_counts(labelled_df, train_df, classes),
        feature_widths,
        n_folds,
        len(classes),
    )

    with VersionedFolder(features_df.sparkSession, output).publish() as path:
        heads_df.write.parquet(f"{path}/heads")
        oof_scores_df = materialize(
            score_features(labelled_df, heads_df, ["model", "fold"])
        )
        metrics = [accuracy(), partial(roc_aucs, classes=classes)]
        eval_df = join_label_counts(oof_scores_df, train_df, classes)
        evaluate(
            eval_df, ["model", "fold"], metrics=metrics, classes=classes
        ).write.parquet(f"{path}/report")

        oof_probs_df = average_views(
            oof_scores_df, ["model", "image_id", "fold"], classes
        )
        test_probs_df = average_views(
            score_features(unlabelled_df, heads_df), classes=classes
        )
        test_lines_df = drop_null_ids(test_df.select("line_no", "image_id"))
        lines_df = union_manifests(
            lookup_by_image_id(
                get_labelled_lines(train_df, classes), oof_probs_df, "inner"
            ),
            lookup_by_image_id(test_lines_df, test_probs_df, "inner"),
        ).select(
            "model", "manifest", "line_no", "image_id", "label", "fold", "probabilities"
        )
        predictions_df = write_and_read(
            with_class_columns(lines_df, classes), f"{path}/predictions"
        )

        expected_rows_df = test_lines_df.withColumn(
            "model", F.explode(F.lit(list(feature_widths)))
        )
        test_predictions_df = predictions_df.filter(F.col("manifest") == "test").drop(
            "image_id"
        )
        submissions_df = expected_rows_df.join(
            test_predictions_df, ["model", "line_no"], "left"
        )
        write_ordered_csv(
            submissions_df,
            f"{path}/submissions",
            "line_no",
            [*classes, "image_id"],
            partition_by=["model"],
        )
    return predictions_df
