"""Batch inference job that scores a data folder with trained models and writes a submission.

Each output version contains the ``submission`` CSV, the same ``predictions`` as a table with each view's augmentation
parameters, the raw scores in ``views``, and the rows without a decodable photo in ``set_aside``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visionframe.defaults import BATCH_SIZE, SEED, TEST_VIEWS
from visionframe.functions.steps import STANDARD_AUGMENTATION, Augmentation
from visionframe.jobs.data_folder import DataFolder
from visionframe.models.classifier import validate_output_widths
from visionframe.operators.ensemble import (
    average_views,
    blend_models,
    with_class_columns,
)
from visionframe.operators.manifests import drop_null_ids
from visionframe.operators.scoring import Models, score_views
from visionframe.runtime import repartition_for_compute
from visionframe.sources.parts import write_in_parts
from visionframe.sources.submissions import write_submission
from visionframe.sources.tables import write_and_read
from visionframe.sources.versions import VersionedFolder


def predict(
    data: DataFolder,
    models: Models,
    output: str,
    weights: Sequence[float] | None = None,
    views: int = TEST_VIEWS,
    seed: int = SEED,
    *,
    augmentation: Augmentation = STANDARD_AUGMENTATION,
    batch_size: int = BATCH_SIZE,
    keep_features: bool = False,
    lines_per_part: int | None = None,
) -> DataFrame:
    """Average each model over ``views`` test-time augmentations of each photo, blend the models, and write the result.

    ``weights`` has one entry per model and defaults to equal weights. Photos are resized to each model's input size.
    Returns the stored predictions, one row per test manifest line with a non-null id. Rows without a decodable photo
    have zero views and null probabilities. ``keep_features`` also stores each head's input features with the per-view
    scores.

    With ``lines_per_part``, decoded photos and scores are cached as described in :mod:`visionframe.sources.parts`. An
    interrupted job then resumes, appending to the manifest recomputes only the last parts, and changing ``weights``
    needs no rescoring. Models are identified by a hash of their pickled form, so use a new ``output`` after changing
    the code of a custom model class.
    """

    def compute_scores(images_df: DataFrame) -> DataFrame:
        options = {
            "augmentation": augmentation,
            "batch_size": batch_size,
            "keep_features": keep_features,
        }
        return score_views(
            repartition_for_compute(images_df), models, views, seed=seed, **options
        )

    resolved_weights = [1.0] * len(models) if weights is None else weights
    if len(resolved_weights) != len(models) or min(resolved_weights) <= 0:
        raise ValueError(
            f"Give one positive weight for each of the {len(models)} models, not {weights}."
        )
    validate_output_widths(models, len(data.classes))
    model_weights = dict(zip(models, resolved_weights, strict=True))

    data = data if lines_per_part is None else data.cached_in(output)
    input_sizes = sorted({model.input_size for model in models.values()})
    valid_df, rejected_df = data.sort_out(
        data.test_manifest, input_sizes, lines_per_part
    )
    with VersionedFolder(data.spark, output).publish() as path:
        rejected_df.write.parquet(f"{path}/set_aside")
        if lines_per_part is None:
            scores_df = write_and_read(compute_scores(valid_df), f"{path}/views")
        else:
            digest = hashlib.sha256(cloudpickle.dumps(dict(models))).hexdigest()
            cache_key = digest, data.resize, views, seed, augmentation, keep_features
            scores_df = write_in_parts(
                valid_df, compute_scores, cache_key, f"{path}/views"
            )
        manifest_df = drop_null_ids(data.test_manifest).drop("fault")
        lines_df = manifest_df.join(
            _aggregate_per_line(
                scores_df, model_weights, list(augmentation.drawn("test")), data.classes
            ),
            "line_no",
            "left",
        )
        predictions_df = write_and_read(
            lines_df.fillna({"n_views": 0}), f"{path}/predictions"
        )
        write_submission(predictions_df, f"{path}/submission", data.classes)
    return predictions_df


def _aggregate_per_line(
    scores_df: DataFrame,
    model_weights: dict[str, float],
    draw_fields: Sequence[str],
    classes: Sequence[str],
) -> DataFrame:
    """Blend the probabilities per manifest line and collect each draw field into an array column, e.g. ``angles``."""
    averaged_df = average_views(scores_df, ["line_no", "model"], classes)
    blended_df = blend_models(averaged_df, {"all": model_weights}, ["line_no"], classes)
    draws = F.sort_array(F.collect_list(F.struct("view_no", "draw")))["draw"]
    if draw_aggs := [draws[field].alias(f"{field}s") for field in draw_fields]:
        blended_df = blended_df.join(
            scores_df.groupBy("line_no").agg(*draw_aggs), "line_no"
        )
    result_df = blended_df.select(
        "line_no", "n_views", *(f"{field}s" for field in draw_fields), "probabilities"
    )
    return with_class_columns(result_df, classes)
