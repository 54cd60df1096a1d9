"""End-to-end experiment job: split the data, train, save the best checkpoint, reload it and predict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.defaults import FINAL_EPOCH
from visionframe.jobs.data_folder import DataFolder
from visionframe.jobs.predict import predict
from visionframe.jobs.recipes import KEEP_BEST, Recipe
from visionframe.jobs.train import train_classifier
from visionframe.operators.manifests import union_manifests
from visionframe.operators.scoring import to_named_models
from visionframe.sources.checkpoints import restore_networks
from visionframe.sources.versions import VersionedFolder


def run_experiment(
    data: DataFolder,
    checkpoints: DataFrame,
    model: str,
    output: str,
    recipe: Recipe = KEEP_BEST,
    *,
    frozen: bool = True,
    start_epoch: int = FINAL_EPOCH,
) -> DataFrame:
    """Train into ``output/training``, reload the best checkpoint, and write predictions to ``output/prediction``.

    Returns the predictions with ``best_epoch`` and its ``valid_auc``, which is null if the recipe does not track AUC.
    A restarted job skips training if it had already completed. The recipe's augmentation applies to all three splits.
    If ``recipe.trace`` is set, per-example records are saved and can be loaded with :func:`read_trace`.
    """
    training_path = f"{output}/training"
    results = train_classifier(
        data,
        checkpoints,
        model,
        training_path,
        recipe,
        frozen=frozen,
        start_epoch=start_epoch,
    )
    best_row = results.history().filter("is_best").first().asDict()
    networks = restore_networks(results.best_checkpoints(), n_classes=len(data.classes))
    options = {
        "seed": recipe.seed,
        "augmentation": recipe.augmentation,
        "keep_features": recipe.trace,
    }
    predictions_df = predict(
        data, to_named_models(networks), f"{output}/prediction", **options
    )
    if recipe.trace:
        _write_trace(data, results.scores(), output)
    auc = F.lit(best_row.get("combined_auc")).cast("double")
    return predictions_df.withColumns(
        {"best_epoch": F.lit(best_row["epoch"]), "valid_auc": auc}
    )


def read_trace(spark: SparkSession, output: str) -> DataFrame:
    """Read an experiment's trace, with one row per manifest line and ``pass_no`` (an epoch or a test view).

    Rows contain the sampled augmentation parameters, the ``step`` for training rows, and the ``features`` and
    ``logits``. These are computed before the batch's weight update for training, after the epoch for validation, and
    with the best checkpoint for testing.
    """
    return spark.read.parquet(VersionedFolder(spark, f"{output}/trace").current())


def _write_trace(data: DataFolder, scores_df: DataFrame, output: str) -> None:
    views_df = data.spark.read.parquet(
        f"{VersionedFolder(data.spark, f'{output}/prediction').current()}/views"
    )
    labelled_df = scores_df.join(
        data.train_manifest.select("line_no", "image_id"), "line_no"
    )
    unlabelled_df = views_df.withColumns(
        {"split": F.lit("test"), "pass_no": F.col("view_no")}
    )
    trace_df = union_manifests(
        labelled_df.withColumnRenamed("epoch", "pass_no"), unlabelled_df
    )
    id_cols = "manifest", "line_no", "pass_no", "image_id", "label", "split"
    with VersionedFolder(data.spark, f"{output}/trace").publish() as path:
        trace_df.select(*id_cols, "draw.*", "step", "features", "logits").write.parquet(
            path
        )
