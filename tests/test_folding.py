"""Tests for full-batch gradients with the resize folded into the convolution filters."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from visionframe.functions import pixels
from visionframe.models import folding
from visionframe.models.convnet import ConvNetwork, FilterBank, prepare_network_input
from visionframe.models.linear import LinearHead


@pytest.fixture
def network():
    """Return a network whose first filter always outputs exactly 0, where the ReLU gradient is also 0."""
    rng = np.random.default_rng(0)
    filters = rng.normal(size=(5, 76)) * np.arange(5)[:, None] / 20
    head = LinearHead(rng.normal(size=(4, 5)), rng.normal(size=4))
    return ConvNetwork(FilterBank(filters[:, :-1], filters[:, -1]), head)


@pytest.mark.parametrize("side", [224, 99])
def test_folded_filters_match_gradient_of_resized_images(network, side):
    rng = np.random.default_rng(1)
    sizes = (
        [(1, 1), (2, 9), (45, 31), (112, 100), (224, 224), (3, 300)] * 3
        + [(17, 23)] * 17
        + [(5, 5)]
    )
    images = [rng.integers(0, 256, (*size, 3), np.uint8) for size in sizes]
    targets = rng.random((len(sizes), 4))
    reference = network.logits_and_gradient(
        (prepare_network_input(pixels.to_square(image, side)) for image in images),
        targets,
    )
    for actual, expected in zip(
        folding.logits_and_gradient(network, images, targets, side),
        reference,
        strict=True,
    ):
        assert_allclose(actual, expected, rtol=0, atol=1e-11)
