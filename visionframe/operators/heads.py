"""Train linear heads on precomputed features from frozen backbones."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.defaults import CLASSES
from visionframe.functions.scores import smoothed_cross_entropy
from visionframe.functions.vectors import is_finite_vector
from visionframe.models.linear import LinearHead, log_softmax, summed_loss
from visionframe.models.updates import Learner
from visionframe.operators.descent import WorkingSet, weighted_targets, working_set
from visionframe.operators.evaluation import evaluate
from visionframe.operators.keys import (
    MAX_BROADCAST_BYTES,
    lookup_by_image_id,
    union_by_name,
)
from visionframe.operators.metrics import accuracy
from visionframe.operators.minibatch import Regimen, train_epochs
from visionframe.operators.sampling import stratified_split
from visionframe.operators.scoring import HEAD_SCHEMA, score_features
from visionframe.operators.stages import vectors_to_matrix
from visionframe.runtime import materialize, create_small_dataframe

L2_PENALTY = 5e-4
LBFGS_HISTORY_SIZE = 40
MAX_PASSES = 1_000
# Heads with at most this many weights use Newton's method: computing the exact Hessian takes far fewer passes to
# reach the same minimum.
NEWTON_WEIGHTS = 256

# Stop backtracking after this many step halvings; any remaining improvement is below floating-point precision.
_MAX_HALVINGS = 40

# (model name, held-out fold or None)
_HeadKey = tuple[str, int | None]


def deduplicate_vectors(features: DataFrame) -> DataFrame:
    """Keep one feature vector per image and model. Duplicate rows are assumed to be identical."""
    return features.dropDuplicates(["image_id", "model"])


def filter_valid_vectors(features: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Return deduplicated vectors for the models in ``widths`` that have the expected length and only finite values."""
    expected_width = F.coalesce(
        *(F.when(F.col("model") == model, width) for model, width in widths.items())
    )
    return deduplicate_vectors(
        features.filter(
            F.col("model").isin(*widths)
            & is_finite_vector(F.col("features"), expected_width)
        )
    )


def join_features_to_labels(
    features: DataFrame, labels: DataFrame, widths: Mapping[str, int]
) -> DataFrame:
    """Inner-join the valid feature vectors to ``labels`` on ``image_id``."""
    return filter_valid_vectors(features, widths).join(labels, "image_id")


def train_head_with_history(
    vectors: DataFrame,
    lines: DataFrame,
    learner: Learner,
    config: Regimen,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Train a head in mini-batches and return its metrics per ``split`` and ``epoch``.

    Manifest lines that have a feature vector are split into training and validation sets. Training rows are scored
    before their batch's update, validation rows with the epoch's final weights.
    """
    examples = materialize(
        stratified_split(
            materialize(lookup_by_image_id(lines, vectors, "inner")), seed=config.seed
        )
    )
    is_train = F.col("split") == "train"
    train_df = examples.filter(is_train).select("line_no", "label", "features")
    with train_epochs(
        train_df, train_df.count(), {"head": learner}, range(config.epochs), config
    ) as result:
        rows = [
            (
                run,
                epoch,
                trained.model.weight.ravel(),
                trained.model.bias,
                trained.model.weight.shape[1],
            )
            for epoch, learners in result.learners.items()
            for run, trained in learners.items()
        ]
        heads = _create_heads_df(vectors.sparkSession, rows, "model string, epoch int")
        valid_scores = score_features(
            examples.filter(~is_train).withColumn("model", F.lit("head")), heads
        )
        all_scores = union_by_name(
            [result.scores.withColumn("split", F.lit("train")), valid_scores]
        )
        scores = materialize(all_scores.select("split", "epoch", "label", "logits"))
    loss = partial(smoothed_cross_entropy, smoothing=config.smoothing)
    return evaluate(scores, ["split", "epoch"], loss=loss, classes=classes)


def compare_backbones(
    features: DataFrame,
    lines: DataFrame,
    widths: Mapping[str, int],
    penalty: float = L2_PENALTY,
    tolerance: float = 1e-3,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Fit one head per backbone on the ``train`` split and evaluate it on the ``valid`` split.

    The ``objective`` (mean cross-entropy plus ``penalty`` times the sum of squared ``weights``) converges to within
    ``tolerance`` of its minimum. All heads are fitted together and share each pass over the examples. Tasks return
    only partial sums on the order of the heads' size, regardless of feature width.
    """
    labels = lines.groupBy("image_id", "label", "split").agg(
        F.count("*").alias("copies")
    )
    train_df, valid_df = (
        join_features_to_labels(features, labels.filter(F.col("split") == s), widths)
        for s in ("train", "valid")
    )
    with working_set(
        train_df.select("model", "label", "copies", "features")
    ) as examples:
        optimizers = _init_optimizers(
            examples,
            {(model, None): width for model, width in widths.items()},
            len(classes),
            penalty,
        )
        _run_until_converged(examples, optimizers, tolerance)

    rows = [
        (
            model,
            optimizer.n,
            optimizer.objective,
            optimizer.best.weight.ravel(),
            optimizer.best.bias,
            widths[model],
        )
        for (model, _), optimizer in optimizers.items()
    ]
    heads = _create_heads_df(
        features.sparkSession, rows, "model string, n_train bigint, objective double"
    )
    report = evaluate(
        score_features(valid_df, heads),
        ["model"],
        metrics=[accuracy()],
        classes=classes,
    )
    return heads.join(report, "model", "left").select(
        "model",
        "n_train",
        F.coalesce("n", F.lit(0)).alias("n_valid"),
        "objective",
        F.col("loss").alias("valid_loss"),
        F.col("accuracy").alias("valid_accuracy"),
        F.concat("weight", "bias").alias("weights"),
    )


def fit_fold_heads(
    examples: DataFrame,
    widths: Mapping[str, int],
    folds: int,
    n_classes: int = len(CLASSES),
    penalty: float = L2_PENALTY,
    weight_tolerance: float = 1e-4,
) -> DataFrame:
    """Fit one head per ``model`` and held-out ``fold``, using the same objective as :func:`compare_backbones`.

    ``examples`` must have ``model``, ``fold``, ``label``, ``copies`` and ``features``. It is not replicated per fold:
    all heads share each pass over it. Each head converges to within Euclidean distance ``weight_tolerance`` of the
    exact minimum. A head with no training examples is all zeros.
    """
    head_widths = {
        (model, fold): width for model, width in widths.items() for fold in range(folds)
    }
    with working_set(
        examples.select("model", "fold", "label", "copies", "features")
    ) as dataset:
        optimizers = _init_optimizers(dataset, head_widths, n_classes, penalty)
        _run_until_converged(dataset, optimizers, penalty * weight_tolerance**2)
    heads = {
        key: (
            optimizers[key].best
            if key in optimizers
            else LinearHead.zeros(n_classes, width)
        )
        for key, width in head_widths.items()
    }
    rows = [
        (*key, head.weight.ravel(), head.bias, head_widths[key])
        for key, head in heads.items()
    ]
    return _create_heads_df(examples.sparkSession, rows, "model string, fold int")


def _create_heads_df(
    spark: SparkSession, rows: Sequence[tuple], leading: str
) -> DataFrame:
    """Create a DataFrame with the ``leading`` columns followed by ``HEAD_SCHEMA``, with a broadcast hint if small."""
    heads = create_small_dataframe(spark, rows, f"{leading}, {HEAD_SCHEMA}")
    return (
        F.broadcast(heads)
        if sum(weight.nbytes for *_, weight, _, _ in rows) <= MAX_BROADCAST_BYTES
        else heads
    )


@dataclass
class _HeadOptimizer:
    """Optimizer state for one head, with a backtracking line search.

    ``trial`` is the candidate that the next pass evaluates; the step is halved if the objective gets worse. Small heads
    use Newton's method. Large heads use L-BFGS, preconditioned with the feature ``means`` and ``variances`` so that
    feature scales and offsets do not slow convergence.
    """

    trial: LinearHead
    penalty: float
    n: int
    means: np.ndarray
    variances: np.ndarray
    best: LinearHead | None = None
    gradient: np.ndarray | None = None
    objective: float = np.inf
    halvings: int = 0
    moves: deque = field(default_factory=lambda: deque(maxlen=LBFGS_HISTORY_SIZE))

    @property
    def gap(self) -> float:
        """Upper bound on the optimality gap, which holds because the L2 penalty makes the objective strongly convex."""
        return (
            np.inf
            if self.best is None
            else self.gradient @ self.gradient / (4 * self.penalty)
        )

    def take(self, totals: np.ndarray) -> None:
        params = self.trial.parameters
        objective = totals[0] / self.n + self.penalty * params @ params
        gradient, hessian = np.split(totals[1:] / self.n, [params.size])
        gradient += 2 * self.penalty * params
        if self.best is not None:
            if not objective <= self.objective:
                self.trial = self.trial.with_parameters(
                    (params + self.best.parameters) / 2
                )
                self.halvings += 1
                return
            self.moves.append((params - self.best.parameters, gradient - self.gradient))
        self.best, self.objective, self.gradient, self.halvings = (
            self.trial,
            objective,
            gradient,
            0,
        )
        if hessian.size:
            regularized_hessian = hessian.reshape(
                params.size, -1
            ) + 2 * self.penalty * np.eye(params.size)
            self.trial = self.trial.with_parameters(
                params - np.linalg.solve(regularized_hessian, gradient)
            )
        else:
            self.trial = self.trial.with_parameters(params - self._direction())

    def _direction(self) -> np.ndarray:
        """Compute the L-BFGS search direction with the two-loop recursion (Nocedal, 1980)."""
        direction, alphas = self.gradient.copy(), []
        for step, grad_delta in reversed(self.moves):
            alphas.append(step @ direction / (step @ grad_delta))
            direction -= alphas[-1] * grad_delta
        direction = self._standardised(direction)
        if self.moves:
            step, grad_delta = self.moves[-1]
            direction *= (
                step @ grad_delta / (grad_delta @ self._standardised(grad_delta))
            )
        for (step, grad_delta), alpha in zip(self.moves, reversed(alphas), strict=True):
            direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        return direction

    def _standardised(self, gradient: np.ndarray) -> np.ndarray:
        """Precondition the gradient, giving the step it would produce for features with mean 0 and variance 1."""
        head_grad = self.trial.with_parameters(gradient)
        scales = self.variances + 2 * self.penalty * (1 + self.means**2)
        weight = (head_grad.weight - np.outer(head_grad.bias, self.means)) / scales
        return np.append(weight, head_grad.bias - weight @ self.means)


def _init_optimizers(
    examples: WorkingSet, widths: Mapping[_HeadKey, int], n_classes: int, penalty: float
) -> dict[_HeadKey, _HeadOptimizer]:
    """Create an optimizer for each head that has training examples."""
    optimizers = {}
    lengths = {key: 1 + 2 * width for key, width in widths.items()}
    for key, totals in _sum_by_head(
        examples, dict.fromkeys(widths, _compute_moments), lengths
    ).items():
        if n := round(totals[0]):
            means, mean_squares = totals[1:].reshape(2, -1) / n
            initial_head = LinearHead.zeros(n_classes, widths[key])
            optimizers[key] = _HeadOptimizer(
                initial_head, penalty, n, means, np.maximum(mean_squares - means**2, 0)
            )
    return optimizers


def _run_until_converged(
    examples: WorkingSet, fits: Mapping[_HeadKey, _HeadOptimizer], tolerance: float
) -> None:
    for _ in range(MAX_PASSES):
        trials = {
            key: fit.trial
            for key, fit in fits.items()
            if fit.gap > tolerance and fit.halvings < _MAX_HALVINGS
        }
        if not trials:
            return
        sizes = {key: head.parameters.size for key, head in trials.items()}
        use_newton = {key: size <= NEWTON_WEIGHTS for key, size in sizes.items()}
        batch_fns = {
            key: partial(_compute_loss_and_derivatives, head, use_newton[key])
            for key, head in trials.items()
        }
        lengths = {
            key: 1 + size + use_newton[key] * size**2 for key, size in sizes.items()
        }
        for key, totals in _sum_by_head(examples, batch_fns, lengths).items():
            fits[key].take(totals)
    raise RuntimeError(f"The heads did not converge in {MAX_PASSES} passes.")


def _sum_by_head(
    examples: WorkingSet,
    batch_fns: Mapping[_HeadKey, Callable],
    lengths: Mapping[_HeadKey, int],
) -> dict[_HeadKey, np.ndarray]:
    """Sum each head's batch function over that head's training examples, in a single pass."""

    def compute_partial_sum(
        batch: pa.RecordBatch, model: str, fold: int | None
    ) -> np.ndarray:
        model_mask = pc.equal(batch["model"], model)
        rows = batch.filter(
            model_mask
            if fold is None
            else pc.and_(model_mask, pc.not_equal(batch["fold"], fold))
        )
        return (
            batch_fns[model, fold](rows)
            if len(rows)
            else np.zeros(lengths[model, fold])
        )

    offsets = np.cumsum(list(lengths.values()))
    totals = examples.total(
        lambda batch: np.concatenate(
            [compute_partial_sum(batch, *key) for key in lengths]
        ),
        offsets[-1],
    )
    return dict(zip(lengths, np.split(totals, offsets[:-1]), strict=True))


def _compute_moments(batch: pa.RecordBatch) -> np.ndarray:
    features = vectors_to_matrix(batch["features"])
    copies = batch["copies"].to_numpy()
    return np.concatenate([[copies.sum()], copies @ features, copies @ features**2])


def _compute_loss_and_derivatives(
    head: LinearHead, with_curvature: bool, batch: pa.RecordBatch
) -> np.ndarray:
    features = vectors_to_matrix(batch["features"])
    targets = weighted_targets(batch, head.n_classes)
    logits, gradient = head.logits_and_gradient(features, targets)
    hessian = (
        _compute_hessian(features, np.exp(log_softmax(logits)), targets.sum(axis=1))
        if with_curvature
        else []
    )
    return np.concatenate(
        [[summed_loss(logits, targets)], gradient, hessian], axis=None
    )


def _compute_hessian(
    features: np.ndarray, probabilities: np.ndarray, copies: np.ndarray
) -> np.ndarray:
    """Compute the Hessian of the summed cross-entropy, in the same order as the head's parameters."""
    classes = np.arange(probabilities.shape[1])
    width = features.shape[1]
    param_classes = np.append(classes.repeat(width), classes)
    inputs = np.column_stack(
        [np.tile(features, len(classes)), np.ones(probabilities.shape)]
    )
    scaled = probabilities[:, param_classes] * inputs
    weighted = copies * scaled.T
    return (param_classes[:, None] == param_classes) * (
        weighted @ inputs
    ) - weighted @ scaled
