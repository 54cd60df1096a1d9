"""Learning rate range test for fine-tuning a full network."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visionframe.defaults import LABEL_SMOOTHING
from visionframe.functions import pixels
from visionframe.models.schedules import RateSweep
from visionframe.models.updates import Learner
from visionframe.operators.descent import Step, until_divergence
from visionframe.operators.keys import lookup_by_image_id
from visionframe.operators.manifests import narrowed_to
from visionframe.operators.minibatch import Regimen, plan_batches, take_steps
from visionframe.operators.sampling import stratified_split
from visionframe.operators.stages import has_valid_picture
from visionframe.runtime import materialize, scratch_folder, create_small_dataframe
from visionframe.sources.ordered_csv import write_ordered_csv
from visionframe.sources.pictures import store_pictures
from visionframe.sources.versions import VersionedFolder

# The sweep runs lazily in chunks, so the remaining chunks are skipped once the loss diverges.
_NUM_CHUNKS = 4


def run_lr_sweep(
    manifest: DataFrame,
    images: DataFrame,
    learner: Learner,
    output_path: str,
    sweep: RateSweep = RateSweep(),
    smoothing: float = LABEL_SMOOTHING,
    min_batch_size: int = 20,
) -> DataFrame:
    """Train a temporary copy of a model on augmented batches at increasing learning rates until the loss diverges.

    Labelled ``manifest`` rows with a valid image are split the same way as for training, and batches are sized so that
    the sweep covers the whole training split. The loss curve is written to ``output_path`` as CSV, replacing the
    previous one. Returns one row per completed step and example in its batch, including the augmentation parameters,
    so the losses can be recomputed in double precision.
    """
    spark = manifest.sparkSession
    with scratch_folder(spark) as scratch_dir:
        valid_images = narrowed_to(images.filter(has_valid_picture(images)), manifest)
        stored_images = materialize(
            store_pictures(
                valid_images, f"{scratch_dir}/pictures", [learner.model.input_size]
            )
        )
        split_df = stratified_split(
            materialize(lookup_by_image_id(manifest, stored_images, "inner"))
        )
        train_df = materialize(split_df.filter(F.col("split") == "train"))
        num_examples = train_df.count()
        batch_size = max(min_batch_size, math.ceil(num_examples / sweep.steps))
        epochs = math.ceil(sweep.steps / math.ceil(max(num_examples, 1) / batch_size))
        config = Regimen(learner.optimizer, sweep, smoothing, epochs, batch_size)

        batches = materialize(
            plan_batches(train_df, num_examples, range(epochs), config)
        )
        completed_steps = until_divergence(
            _iter_sweep_steps(
                batches,
                num_examples,
                range(sweep.steps if num_examples else 0),
                learner,
                config,
                scratch_dir,
            )
        )
        points = [
            (step.number, step.rate, step.loss, running_loss)
            for step, running_loss in completed_steps
        ]

    curve = create_small_dataframe(
        spark, points, "step int, lr double, loss double, running_loss double"
    )
    with VersionedFolder(spark, output_path).publish() as path:
        write_ordered_csv(curve, path, "step", curve.columns)
    batch_examples = batches.select(
        F.col("step").cast("int"), "line_no", "label", "draw.*"
    )
    return batch_examples.join(F.broadcast(curve), "step")


def _iter_sweep_steps(
    batches: DataFrame,
    num_examples: int,
    step_range: range,
    learner: Learner,
    config: Regimen,
    scratch_dir: str,
) -> Iterator[Step]:
    chunk_size = max(math.ceil(len(step_range) / _NUM_CHUNKS), 1)
    for chunk in (
        step_range[start : start + chunk_size]
        for start in range(0, len(step_range), chunk_size)
    ):
        for steps in take_steps(
            batches,
            num_examples,
            chunk,
            {"copy": learner},
            config,
            scratch_dir,
            augment=pixels.exact_tensor,
        ):
            learner = steps["copy"].learner
            yield steps["copy"]
