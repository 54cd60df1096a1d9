"""Tests that the column functions for standard views match the equivalent Python augmentation steps."""

from copy import copy
from itertools import product

import numpy as np
import pytest
from numpy.testing import assert_allclose

from visionframe.functions import pixels
from visionframe.functions.steps import STANDARD_AUGMENTATION
from visionframe.models.convnet import ConvNetwork, FilterBank
from visionframe.models.linear import LinearHead
from visionframe.operators.scoring import score_views
from visionframe.runtime import create_small_dataframe

IMAGES_SCHEMA = "line_no long, height int, width int, rgb binary"
SIZES = [(1, 1), (2, 9), (19, 33), (224, 224), (300, 260)]


def picture(line_no):
    return np.random.default_rng(line_no).integers(
        0, 256, (*SIZES[line_no], 3), np.uint8
    )


def make_image_rows():
    return [
        (line_no, *size, picture(line_no).tobytes())
        for line_no, size in enumerate(SIZES)
    ]


def network(num_filters, side=224, backbone_cls=FilterBank):
    rng = np.random.default_rng(num_filters)
    head = LinearHead(rng.normal(size=(4, num_filters)), rng.normal(size=4))
    return ConvNetwork(
        backbone_cls(
            rng.normal(size=(num_filters, 75)) / 9, rng.normal(size=num_filters)
        ),
        head,
        True,
        side,
    )


def make_weights_only_backbone():
    """Return a ``FilterBank`` subclass with ``embed`` disabled, so it cannot run in Python."""
    return type("WeightsOnly", (FilterBank,), {"embed": None})


def test_ensemble_is_scored_in_jvm_at_each_network_input_size(spark):
    shapes = {"first": (12, 224), "small": (6, 32), "third": (10, 224)}
    models = {
        name: network(*shape, make_weights_only_backbone())
        for name, shape in shapes.items()
    }
    rows = score_views(
        create_small_dataframe(spark, make_image_rows(), IMAGES_SCHEMA), models, 2
    ).collect()
    expected = [
        (line_no, view_no, list(shapes)[view_no // 2])
        for line_no in range(5)
        for view_no in range(6)
    ]
    assert sorted((row.line_no, row.view_no, row.model) for row in rows) == expected
    for row in rows:
        model = network(*shapes[row.model])
        resized = pixels.to_square(picture(row.line_no), model.input_size)
        tensor = STANDARD_AUGMENTATION.tensor("test", resized, row.draw.asDict())
        assert_allclose(row.logits, model.outputs(tensor), rtol=0, atol=1e-5)
