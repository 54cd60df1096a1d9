"""Tests for user-defined augmentation steps in preprocessing, training and prediction."""

from dataclasses import replace
from itertools import groupby

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from tests.support import awkward as made_up
from tests.support import naive
from visionframe.examples.steps import AUGMENTATION
from visionframe.functions.steps import Augmentation
from visionframe.jobs.experiment import run_experiment
from visionframe.jobs.predict import predict
from visionframe.sources.tables import read_table

PHOTOS = made_up.rgb_photos()


def apply_reference_steps(row):
    image = naive.nearest(PHOTOS[row.image_id])
    crop_indices = np.arange(224) * 3 // 4
    if row.crop_top is not None:
        image = image[
            np.ix_(row.crop_top + crop_indices, row.crop_left + crop_indices)
        ][:, :: -1 if row.hflip else 1]
    return (
        image if row.gamma is None else np.floor(255 * (image / 255) ** row.gamma + 0.5)
    )


def test_sampled_params_cover_their_ranges_and_are_uncorrelated(spark):
    params_pdf = (
        spark.range(6_000)
        .select(F.inline(AUGMENTATION.draws("train", "id", [0, 1])))
        .toPandas()
        .astype(float)
    )
    assert set(params_pdf.crop_top) == set(params_pdf.crop_left) == set(range(57))
    assert (
        params_pdf.gamma.min(),
        params_pdf.gamma.max(),
        params_pdf.hflip.mean(),
    ) == pytest.approx((0.7, 1.4, 0.5), abs=0.02)
    assert_allclose(params_pdf.corr(), np.eye(4), atol=0.04)
