"""Resumable full-batch training with checkpoints."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visionframe.defaults import SAVE_EVERY
from visionframe.models.updates import Learner
from visionframe.operators.descent import descend, working_set
from visionframe.operators.keys import content_hash
from visionframe.runtime import create_small_dataframe
from visionframe.sources.progress import Progress

_HISTORY_SCHEMA = "epoch int, attempt int, n bigint, loss double, weight_norm double"
_RUN_NAME = "head"


def train_with_checkpoints(
    examples: DataFrame,
    learner: Learner,
    learning_rates: Sequence[float],
    output_path: str,
    *,
    smoothing: float = 0.0,
    save_every: int = SAVE_EVERY,
    stop_after: int | None = None,
) -> DataFrame:
    """Train one epoch per learning rate, resuming from the latest complete checkpoint in ``output_path``, if any.

    Weights, optimizer moments and history are checkpointed every ``save_every`` epochs and at the end, so the result
    matches an uninterrupted run. ``stop_after`` ends this attempt after the given epoch and, like any interruption,
    discards unsaved progress. Returns the saved history, where ``attempt`` identifies the job attempt that ran each
    epoch. Checkpoints created with different examples, learning rates, settings or initial weights are ignored.
    """
    spark = examples.sparkSession
    settings = repr(
        (content_hash(examples), learner.optimizer, smoothing, len(learning_rates))
    ).encode()
    fingerprint = hashlib.sha256(
        settings + np.append(learning_rates, learner.state).tobytes()
    ).hexdigest()[:16]
    checkpoints = Progress(spark, output_path, fingerprint)
    start_epoch, learners = checkpoints.resume({_RUN_NAME: learner})
    attempt = 1 + (
        checkpoints.table("history", _HISTORY_SCHEMA).agg(F.max("attempt")).first()[0]
        or 0
    )
    remaining_rates = learning_rates[
        start_epoch : None if stop_after is None else stop_after + 1
    ]

    pending_history = []
    with working_set(examples) as train_data:
        for step in descend(
            train_data, learners[_RUN_NAME], remaining_rates, smoothing, start_epoch
        ):
            pending_history.append(
                (
                    step.number,
                    attempt,
                    step.n,
                    step.loss,
                    np.linalg.norm(step.learner.model.parameters),
                )
            )
            if (step.number + 1) % save_every == 0 or step.number + 1 == len(
                learning_rates
            ):
                with checkpoints.save(step.number, {_RUN_NAME: step.learner}) as path:
                    create_small_dataframe(
                        spark, pending_history, _HISTORY_SCHEMA
                    ).coalesce(1).write.parquet(f"{path}/history")
                pending_history = []
    return checkpoints.table("history", _HISTORY_SCHEMA)
