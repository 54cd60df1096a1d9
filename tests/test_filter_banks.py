"""Tests for large filter banks, which arise when networks from many runs and epochs are validated at once."""

import tracemalloc

import numpy as np
from numpy.testing import assert_allclose

from visionframe.models.convnet import FilterBank, patches_of


def test_large_filter_bank_does_not_materialize_all_feature_maps():
    rng = np.random.default_rng(0)
    bank = FilterBank(rng.normal(size=(2_000, 75)), rng.normal(size=2_000))
    patches = patches_of(rng.normal(size=(224, 224, 3)))
    tracemalloc.start()
    features = bank.embed(patches)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 10 << 20
    assert_allclose(
        features,
        (patches @ bank.weight.T + bank.bias).clip(0).mean(axis=0),
        rtol=0,
        atol=1e-12,
    )
