"""The CNN stored in checkpoints: strided convolution, ReLU, global average pooling and a linear head."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from visionframe.defaults import INPUT_SIZE
from visionframe.functions.pixels import normalize, zero_pad
from visionframe.models.batching import Batcher
from visionframe.models.linear import LinearHead, logit_gradients

KERNEL_SIZE = 5
STRIDE = 4
PADDING = 2

_FILTER_BATCH_SIZE = 192


def patches_of(tensor: np.ndarray) -> np.ndarray:
    """Extract patches from a normalised image (im2col), with one row per output position in row-major order."""
    windows = sliding_window_view(
        zero_pad(tensor, PADDING), (KERNEL_SIZE, KERNEL_SIZE, 3)
    )
    return windows[::STRIDE, ::STRIDE].reshape(-1, KERNEL_SIZE * KERNEL_SIZE * 3)


def prepare_network_input(image: np.ndarray) -> np.ndarray:
    """Normalise raw pixel values and extract patches. This is the expensive step, and networks can share its result."""
    return patches_of(normalize(image))


@dataclass(frozen=True, eq=False)
class FilterBank:
    """Convolution filters. ``weight`` has one row per filter, flattened like a patch: by row, column and channel."""

    weight: np.ndarray
    bias: np.ndarray

    def maps(self, patches: np.ndarray) -> np.ndarray:
        """Compute the feature maps (filters x positions) in the dtype of ``patches``."""
        responses = self.weight.astype(patches.dtype) @ patches.T
        responses += self.bias.astype(patches.dtype)[:, None]
        return responses

    def embed(self, patches: np.ndarray) -> np.ndarray:
        """Compute the pooled features for the head. Filters run in chunks so the feature maps fit in the CPU cache."""
        chunks = (
            slice(start, start + _FILTER_BATCH_SIZE)
            for start in range(0, len(self.bias), _FILTER_BATCH_SIZE)
        )
        return np.concatenate(
            [
                _relu_average_pool(
                    FilterBank(self.weight[chunk], self.bias[chunk]).maps(patches)
                )
                for chunk in chunks
            ]
        )


@dataclass(frozen=True, eq=False)
class ConvNetwork:
    """A convolutional layer with a linear head. If ``frozen`` is set, only the head is trained."""

    conv: FilterBank
    head: LinearHead
    frozen: bool = False
    input_size: int = INPUT_SIZE

    encode = staticmethod(patches_of)

    @classmethod
    def from_params(cls, params: Mapping[str, np.ndarray]) -> ConvNetwork:
        filters = np.moveaxis(params["conv.weight"], 1, -1)
        conv = FilterBank(filters.reshape(len(filters), -1), params["conv.bias"])
        return cls(conv, LinearHead(params["fc.weight"], params["fc.bias"]))

    def with_params(self, params: Mapping[str, np.ndarray]) -> ConvNetwork:
        return replace(
            self.from_params(params), frozen=self.frozen, input_size=self.input_size
        )

    def to_params(self) -> dict[str, np.ndarray]:
        return {
            "conv.weight": np.moveaxis(
                self.conv.weight.reshape(-1, KERNEL_SIZE, KERNEL_SIZE, 3), -1, 1
            ),
            "conv.bias": self.conv.bias,
            "fc.weight": self.head.weight,
            "fc.bias": self.head.bias,
        }

    def with_new_head(self, n_classes: int, *, frozen: bool) -> ConvNetwork:
        """Return a copy with the same filters and a zero-initialized head, for transfer learning."""
        return replace(
            self, head=LinearHead.zeros(n_classes, len(self.conv.bias)), frozen=frozen
        )

    @property
    def n_classes(self) -> int:
        return self.head.n_classes

    @property
    def parameters(self) -> np.ndarray:
        """The flattened trainable parameters: the head, followed by the filters unless they are frozen."""
        conv_parameters = (
            [] if self.frozen else [self.conv.weight.ravel(), self.conv.bias]
        )
        return np.concatenate([self.head.parameters, *conv_parameters])

    def with_parameters(self, parameters: np.ndarray) -> ConvNetwork:
        head, weight, bias = np.split(
            parameters, np.cumsum([self.head.parameters.size, self.conv.weight.size])
        )
        conv = (
            self.conv
            if self.frozen
            else FilterBank(weight.reshape(self.conv.weight.shape), bias)
        )
        return replace(self, conv=conv, head=self.head.with_parameters(head))

    def features(self, tensor: np.ndarray) -> np.ndarray:
        """Return the pooled features of a normalised image, which are the input to the head."""
        return self.conv.embed(patches_of(tensor))

    def outputs(self, tensor: np.ndarray) -> np.ndarray:
        """Return the logits for a normalised image."""
        return self.head.logits(self.features(tensor))

    @staticmethod
    def together(networks: Sequence[ConvNetwork]) -> Batcher:
        """Return a batcher that extracts image features for every network."""
        return Batcher.one_by_one(NetworkGroup(networks).features)

    def logits_and_gradient(
        self, inputs: Iterable[np.ndarray], targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and the gradient of the loss with respect to the trainable parameters.

        ``inputs`` yields each example's patches. They are consumed one at a time, so it may be a generator.
        """
        if self.frozen:
            return self.head.logits_and_gradient(
                np.array([self.conv.embed(patches) for patches in inputs]), targets
            )
        features = []
        weight_gradient = np.zeros_like(self.conv.weight)
        bias_gradient = np.zeros_like(self.conv.bias)
        for patches, target in zip(inputs, targets, strict=True):
            maps = self.conv.maps(patches)
            relu_mask = (maps > 0).view(np.uint8).astype(maps.dtype)
            features.append(np.vecdot(maps, relu_mask) / len(patches))
            errors = (
                logit_gradients(self.head.logits(features[-1]), target)
                @ self.head.weight
                / len(patches)
            )
            weight_gradient += errors[:, None] * (relu_mask @ patches)
            bias_gradient += errors * (
                relu_mask @ np.ones(len(patches), relu_mask.dtype)
            )
        logits, head_gradient = self.head.logits_and_gradient(
            np.array(features), targets
        )
        return logits, np.concatenate(
            [head_gradient, weight_gradient.ravel(), bias_gradient]
        )

    def input_gradient(self, tensor: np.ndarray, label: int) -> np.ndarray:
        """Return the gradient of one class's logit with respect to a normalised height x width x 3 image."""
        height, width = tensor.shape[:2]
        relu_mask = self.conv.maps(patches_of(tensor)) > 0
        tap_gradients = (
            self.conv.weight.T * (self.head.weight[label] / relu_mask.shape[1])
        ) @ relu_mask.astype(np.float64)
        tap_gradients = tap_gradients.reshape(
            KERNEL_SIZE, KERNEL_SIZE, 3, len(range(0, height, STRIDE)), -1
        )
        gradient = np.zeros((3, height + 2 * PADDING, width + 2 * PADDING))
        for row, column in np.ndindex(KERNEL_SIZE, KERNEL_SIZE):
            gradient[
                :, row : row + height : STRIDE, column : column + width : STRIDE
            ] += tap_gradients[row, column]
        return np.moveaxis(gradient[:, PADDING:-PADDING, PADDING:-PADDING], 0, -1)


class NetworkGroup:
    """Apply several networks to one image with a single matrix multiplication, deduplicating shared filters."""

    def __init__(self, networks: Sequence[ConvNetwork]) -> None:
        filters = np.vstack(
            [
                np.column_stack([network.conv.weight, network.conv.bias])
                for network in networks
            ]
        )
        unique_filters, indices = np.unique(filters, axis=0, return_inverse=True)
        self._bank = FilterBank(unique_filters[:, :-1].copy(), unique_filters[:, -1])
        self._places = np.split(
            indices.ravel(),
            np.cumsum([len(network.conv.bias) for network in networks])[:-1],
        )

    def features(self, tensor: np.ndarray) -> list[np.ndarray]:
        features = self._bank.embed(patches_of(tensor))
        return [features[indices] for indices in self._places]


def _relu_average_pool(maps: np.ndarray) -> np.ndarray:
    """Apply ReLU in place and average each feature map. A row of zeros is faster here than a scalar zero."""
    return np.maximum(maps, np.zeros(maps.shape[1], maps.dtype), out=maps).mean(
        axis=1, dtype=np.float64
    )
