"""A convolutional classifier for byte windows, based on Kim's sentence classification CNN (arXiv:1408.5882)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Token id that pads a window past the end of the text.
PADDING = 256


@dataclass
class ByteNetwork:
    """A CNN with byte embeddings, filters of several widths, global max pooling and a softmax output.

    All filters share one matrix; ``reach`` is the mask that zeroes the narrower filters beyond their width.
    """

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray
    reach: np.ndarray

    @classmethod
    def untrained(
        cls,
        classes: int,
        widths: Sequence[int],
        filters_per_width: int,
        embedding_dim: int,
        rng: np.random.Generator,
    ) -> ByteNetwork:
        filter_mask = (
            np.arange(max(widths) * embedding_dim)[:, None]
            < np.repeat(widths, filters_per_width) * embedding_dim
        )
        num_filters = filter_mask.shape[1]
        initial_params = (
            rng.normal(size=(PADDING + 1, embedding_dim)) * 0.3,
            rng.normal(size=filter_mask.shape)
            * filter_mask
            / np.sqrt(filter_mask.sum(axis=0)),
            np.zeros(num_filters),
            rng.normal(size=(num_filters, classes)) / np.sqrt(num_filters),
            np.zeros(classes),
        )
        return cls(*(param.astype(np.float32) for param in initial_params), filter_mask)

    @property
    def width(self) -> int:
        """Width of the widest filter, in bytes."""
        return len(self.filters) // self.embedding.shape[1]

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.head,
            self.head_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window of byte values."""
        return self._classify(self._responses(self._grams(windows)).max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each of the ``parameters``."""
        ngrams = self._grams(windows)
        row_indices = np.arange(len(windows))
        feature_maps = self._responses(ngrams)
        features, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[row_indices, labels] -= 1
        grad_logits /= len(windows)
        grad_features = grad_logits @ self.head.T * (features > 0)

        # Max pooling propagates each filter's gradient only to the n-gram at its argmax.
        argmax_ngrams = ngrams[feature_maps.argmax(axis=0), row_indices[:, None]]
        inputs = self.embedding[argmax_ngrams].reshape(*grad_features.shape, -1)
        grad_inputs = (grad_features[:, :, None] * self.filters.T).reshape(
            argmax_ngrams.size, -1
        )
        grad_embedding = np.stack(
            [
                np.bincount(argmax_ngrams.ravel(), column, PADDING + 1)
                for column in grad_inputs.T
            ],
            axis=1,
        )
        grad_filters = np.einsum("nfi,nf->if", inputs, grad_features) * self.reach
        return [
            grad_embedding,
            grad_filters,
            grad_features.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _grams(self, windows: np.ndarray) -> np.ndarray:
        """Return byte n-grams indexed by position, then window, so that pooling reduces over the leading axis."""
        return sliding_window_view(windows.T, self.width, axis=0)

    def _responses(self, ngrams: np.ndarray) -> np.ndarray:
        inputs = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(*ngrams.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.head + self.head_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
