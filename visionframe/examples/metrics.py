"""Example metrics for :func:`visionframe.operators.own_metrics.evaluate_user_metrics`: two plain and two mergeable."""

from __future__ import annotations

import numpy as np

from visionframe.models.linear import log_softmax
from visionframe.operators.own_metrics import MergeableMetric


def median_margin(labels: np.ndarray, logits: np.ndarray) -> float:
    """Return the median margin between the true-class logit and the largest other logit."""
    label_mask = labels[:, None] == np.arange(logits.shape[1])
    return np.median(
        logits[label_mask] - np.where(label_mask, -np.inf, logits).max(axis=1)
    )


def worst_recall(labels: np.ndarray, logits: np.ndarray) -> float:
    """Return the minimum per-class recall."""
    counts = confusion_counts(labels, logits)
    if not (support := counts.sum(axis=1)).all():
        raise ValueError(f"No example has the label {support.argmin()}.")
    return (counts.diagonal() / support).min()


def squared_errors(labels: np.ndarray, logits: np.ndarray) -> np.ndarray:
    """Return the sum of squared errors between the probabilities and one-hot labels, and the example count."""
    errors = np.exp(log_softmax(logits)) - np.eye(logits.shape[1])[labels]
    return np.array([(errors**2).sum(), len(labels)])


def confusion_counts(labels: np.ndarray, logits: np.ndarray) -> np.ndarray:
    num_classes = logits.shape[1]
    return np.bincount(
        labels * num_classes + logits.argmax(axis=1), minlength=num_classes**2
    ).reshape(num_classes, num_classes)


def kappa(counts: np.ndarray) -> float:
    """Compute Cohen's kappa (chance-corrected agreement) from a confusion matrix."""
    n = counts.sum()
    expected_agreement = float((counts.sum(axis=0) / n) @ (counts.sum(axis=1) / n))
    return (float(counts.trace() / n) - expected_agreement) / (1 - expected_agreement)


METRICS = {
    "median_margin": median_margin,
    "worst_recall": worst_recall,
    "brier": MergeableMetric(squared_errors, finish=lambda sums: sums[0] / sums[1]),
    "kappa": MergeableMetric(confusion_counts, finish=kappa),
}
