"""The linear classifier head and the cross-entropy loss used to train all models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def smoothed_targets(
    labels: np.ndarray, n_classes: int, smoothing: float
) -> np.ndarray:
    """Return one label-smoothed target distribution per label. Scaling a row applies a sample weight."""
    return (np.eye(n_classes) * (1 - smoothing) + smoothing / n_classes)[labels]


def summed_loss(logits: np.ndarray, targets: np.ndarray) -> float:
    return -(targets * log_softmax(logits)).sum()


def logit_gradients(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the gradient of :func:`summed_loss` with respect to the logits."""
    return np.exp(log_softmax(logits)) * targets.sum(axis=-1, keepdims=True) - targets


@dataclass(frozen=True, eq=False)
class LinearHead:
    """Linear layer that computes logits as ``features @ weight.T + bias``, where ``weight`` is classes x features."""

    weight: np.ndarray
    bias: np.ndarray

    @classmethod
    def zeros(cls, n_classes: int, n_features: int) -> LinearHead:
        return cls(np.zeros((n_classes, n_features)), np.zeros(n_classes))

    @property
    def n_classes(self) -> int:
        return len(self.bias)

    @property
    def parameters(self) -> np.ndarray:
        """The weight matrix flattened in row-major order, followed by the bias."""
        return np.append(self.weight, self.bias)

    def with_parameters(self, parameters: np.ndarray) -> LinearHead:
        weight, bias = np.split(parameters, [self.weight.size])
        return LinearHead(weight.reshape(self.weight.shape), bias)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weight.T + self.bias

    def logits_and_gradient(
        self, features: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        logits = self.logits(features)
        errors = logit_gradients(logits, targets)
        return logits, np.append(errors.T @ features, errors.sum(axis=0))
