"""Column expressions for per-row probabilities and losses.

For numerical stability, the maximum logit is subtracted before exponentiating, so extreme scores give finite results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from visionframe.defaults import CLASSES, LABEL_SMOOTHING
from visionframe.functions.vectors import (
    elements,
    is_finite_vector,
    round_half_up,
    total,
)

# A loss function takes a row's scores, its label and the number of classes.
Loss = Callable[[Column, Column, int], Column]

PROBABILITY_FLOOR = 1e-15
TIE_DECIMALS = 10


def valid_logits_or_null(logits: Column, n_classes: int = len(CLASSES)) -> Column:
    """Return the logits if they contain one finite value per class, otherwise null."""
    return F.when(is_finite_vector(logits, n_classes), logits)


def softmax(logits: Column, n_classes: int = len(CLASSES)) -> Column:
    """Return an array of class probabilities."""
    exps = [F.exp(value) for value in _subtract_max(logits, n_classes)]
    normalizer = total(exps)
    return F.array(*(exp / normalizer for exp in exps))


def log_softmax(logits: Column, n_classes: int = len(CLASSES)) -> Column:
    """Return an array of log-probabilities, which stay finite even where the probability underflows to 0."""
    shifted = _subtract_max(logits, n_classes)
    log_normalizer = _log_sum_exp(shifted)
    return F.array(*(value - log_normalizer for value in shifted))


def round_for_ranking(probabilities: Column, n_classes: int = len(CLASSES)) -> Column:
    """Round probabilities so that values differing only by floating-point noise rank as ties."""
    return F.array(
        *(
            round_half_up(value, TIE_DECIMALS)
            for value in elements(probabilities, n_classes)
        )
    )


def cross_entropy(
    logits: Column, label: Column, n_classes: int = len(CLASSES)
) -> Column:
    """Return the negative log-probability of the true class, without clipping."""
    return _log_sum_exp(_subtract_max(logits, n_classes)) + (
        F.array_max(logits) - F.get(logits, label)
    )


def smoothed_cross_entropy(
    logits: Column,
    label: Column,
    n_classes: int = len(CLASSES),
    smoothing: float = LABEL_SMOOTHING,
) -> Column:
    """Compute cross-entropy with label smoothing, spreading ``smoothing`` of the target evenly over all classes."""
    shifted = _subtract_max(logits, n_classes)
    target_logit = F.get(logits, label) - F.array_max(logits)
    return _log_sum_exp(shifted) - (
        target_logit * (1 - smoothing) + total(shifted) * (smoothing / n_classes)
    )


def log_loss(
    probabilities: Column, label: Column, n_classes: int = len(CLASSES)
) -> Column:
    """Compute cross-entropy from probabilities, clipped from below so that a zero probability gives a finite loss."""
    return -F.log(F.greatest(F.get(probabilities, label), F.lit(PROBABILITY_FLOOR)))


def _subtract_max(logits: Column, n_classes: int) -> list[Column]:
    max_logit = F.array_max(logits)
    return [value - max_logit for value in elements(logits, n_classes)]


def _log_sum_exp(shifted: list[Column]) -> Column:
    return F.log(total(F.exp(value) for value in shifted))
