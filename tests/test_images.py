"""Check the image and tensor queries against per-pixel reference implementations."""

import hashlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql import functions as F

from tests.support import naive
from visionframe.functions import pixels
from visionframe.operators import images, tensors
from visionframe.plans import images as queries
from visionframe.sources.tables import read_frames
from visionframe.sources.versions import VersionedFolder

SIDES = st.integers(1, 12)
IMAGE_STRATEGY = arrays(np.uint8, st.tuples(SIDES, SIDES, st.just(3)))


@pytest.fixture(scope="module")
def pictures(awkward):
    return naive.pictures(awkward)


def pair_with_sources(result_df, sources, rows_per_source=1):
    """Pair each result row with its source image or tensor, checking the row count per source."""
    rows = result_df.toArrow().to_pylist()
    assert sorted(row["image_id"] for row in rows) == sorted(
        list(sources) * rows_per_source
    )
    return [(row, sources[row["image_id"]]) for row in rows]


def assert_image_stats(row, expected, tolerance):
    height, width = expected.shape[:2]
    diagonal = [expected[i * height // 224, i * width // 224] for i in range(224)]
    assert_allclose(row["diagonal"], np.ravel(diagonal), atol=tolerance)
    assert_allclose(
        [row["mean_r"], row["mean_g"], row["mean_b"]],
        expected.mean(axis=(0, 1)),
        atol=0.1,
    )


def test_every_manifest_line_has_image_or_error_status(
    spark, awkward, pictures, scattered
):
    stored_ids = {row["image_id"] for row in naive.table(awkward, "leaf_images")}
    rows = sorted(queries.labelled_images(spark, awkward).collect())
    assert [row[:3] for row in rows] == naive.lines(awkward)
    for row in rows:
        if row.image_id in pictures:
            assert row.status == "ok"
            assert_array_equal(naive.row_to_image(row), pictures[row.image_id])
        else:
            assert row[3:] == (
                "bad_frame" if row.image_id in stored_ids else "no_frame",
                None,
                None,
                None,
            )


def test_nearest_resize_is_exact_and_writes_output(spark, awkward, pictures, tmp_path):
    for row, image in pair_with_sources(
        queries.image_resize(spark, awkward, str(tmp_path)), pictures
    ):
        expected = naive.nearest(image)
        assert (row["source_height"], row["source_width"], row["level_sum"]) == (
            *image.shape[:2],
            expected.sum(),
        )
        assert row["sha256"] == hashlib.sha256(expected.tobytes()).hexdigest()
    for row, image in pair_with_sources(
        spark.read.parquet(VersionedFolder(spark, str(tmp_path)).current()), pictures
    ):
        assert_array_equal(naive.row_to_image(row), naive.nearest(image))


def test_bicubic_resize(spark, awkward, pictures):
    for row, expected in pair_with_sources(
        queries.image_resize_bicubic(spark, awkward), pictures
    ):
        for axis in (1, 0):
            expected = (
                naive.resample_axis(expected, axis, 224, naive.cubic)
                .round()
                .clip(0, 255)
            )
        assert_image_stats(row, expected, tolerance=1)


def test_shorter_side_resize(spark, awkward, pictures):
    for row, image in pair_with_sources(
        queries.image_resize_shortest_side(spark, awkward), pictures
    ):
        expected = naive.resize_shorter_side(image)
        assert (row["height"], row["width"]) == expected.shape[:2]
        assert_image_stats(row, expected, tolerance=0.501)


def test_normalize(spark, awkward, pictures):
    for row, image in pair_with_sources(
        queries.image_normalize(spark, awkward), pictures
    ):
        assert_allclose(
            np.reshape(row["vals"], (3, row["height"], row["width"])),
            naive.normalize_image(image),
            atol=1e-6,
        )


def test_denormalize(spark, awkward):
    for row, tensor in pair_with_sources(
        queries.image_denormalize(spark, awkward), naive.load_tensors(awkward), 3
    ):
        intensities = tensor.transpose(1, 2, 0) * naive.STDS + naive.MEANS
        intensities = (
            intensities.clip(0, 1) if row["mode"] == "clamp_rescale" else intensities
        )
        if row["mode"] != "plain":
            low, high = intensities.min(), intensities.max()
            intensities = (
                (intensities - low) / (high - low) if high > low else intensities * 0
            )
        assert_array_equal(
            naive.row_to_image(row), np.floor(np.clip(255 * intensities, 0, 255))
        )


def test_normalize_round_trip_loses_at_most_one_intensity_level(
    spark, awkward, pictures
):
    normalized_df = queries.image_normalize(spark, awkward).withColumn(
        "shape", F.array(F.lit(3), "height", "width")
    )
    for row, image in pair_with_sources(
        tensors.denormalize(normalized_df, ["plain"]), pictures
    ):
        assert set(np.unique(image - naive.row_to_image(row))) <= {0, 1}


def test_max_pool(spark, awkward):
    windows = {"square": (2, 2, 2), "overlap": (3, 3, 2), "wide": (2, 3, 1)}
    for row, tensor in pair_with_sources(
        queries.image_max_pool(spark, awkward), naive.load_tensors(awkward), 3
    ):
        pool_h, pool_w, stride = windows[row["pool"]]
        tops, lefts = range(0, tensor.shape[1] - pool_h + 1, stride), range(
            0, tensor.shape[2] - pool_w + 1, stride
        )
        expected = [False, None, None, None]
        if tensor.shape[1] - pool_h in tops and tensor.shape[2] - pool_w in lefts:
            maxima = [
                channel[r : r + pool_h, c : c + pool_w].max()
                for channel in tensor
                for r in tops
                for c in lefts
            ]
            expected = [True, len(tops), len(lefts), maxima]
        assert list(row.values())[2:] == expected


def expected_variant(image, name):
    height, width = image.shape[:2]
    return {
        "original": lambda: image,
        "hflip": lambda: image[:, ::-1],
        "vflip": lambda: image[::-1],
        "shift": lambda: image[
            np.ix_((np.arange(height) - 16) % height, (np.arange(width) - 16) % width)
        ],
        "box": lambda: naive.box(image),
        "rotated": lambda: naive.rotated(image),
    }[name]()


def test_variants(spark, awkward, pictures, scattered):
    for row, image in pair_with_sources(
        queries.image_variants(spark, awkward), pictures, 5
    ):
        assert_array_equal(
            naive.row_to_image(row), expected_variant(image, row["variant"])
        )


def test_rotate(spark, awkward, pictures):
    for row, image in pair_with_sources(queries.image_rotate(spark, awkward), pictures):
        assert_allclose(naive.row_to_image(row), naive.rotated(image), atol=0.501)


def test_gallery_uses_first_valid_image_per_class(spark, awkward, pictures):
    first_ids = {
        label: image_id
        for _, image_id, label in reversed(naive.lines(awkward))
        if image_id in pictures
    }
    rows = queries.augmentation_gallery(spark, awkward).collect()
    variants = ("original", "hflip", "vflip", "rotated", "box")
    assert sorted(row[:3] for row in rows) == sorted(
        (label, name, first_ids[label]) for label in first_ids for name in variants
    )
    for row in rows:
        assert_allclose(
            naive.row_to_image(row),
            expected_variant(pictures[row.image_id], row.variant),
            atol=0.501,
        )


def test_gaussian_smoothing(spark, awkward, pictures):
    for row, expected in pair_with_sources(
        queries.image_smooth_gaussian(spark, awkward), pictures, 2
    ):
        radius = {0.5: 2, 1.0: 4}[row["sigma"]]
        kernel = {
            d: np.exp(-d * d / (2 * row["sigma"] ** 2))
            for d in range(-radius, radius + 1)
        }
        for axis, size in enumerate(expected.shape[:2]):
            indices = {
                d: [naive.reflect_index(i + d, size, True) for i in range(size)]
                for d in kernel
            }
            expected = sum(
                weight * expected.take(indices[d], axis) for d, weight in kernel.items()
            ) / sum(kernel.values())
        assert_allclose(row["vals"], expected.transpose(2, 0, 1).ravel(), rtol=1e-6)


def test_gentle_smoothing(spark, awkward, pictures):
    for row, image in pair_with_sources(
        queries.image_smooth_gentle(spark, awkward), pictures
    ):
        padded = np.pad(
            image.transpose(2, 0, 1).astype(float), [(0, 0), (1, 1), (1, 1)]
        )
        sides = (
            padded[:, :-2, 1:-1]
            + padded[:, 2:, 1:-1]
            + padded[:, 1:-1, :-2]
            + padded[:, 1:-1, 2:]
        )
        corners = (
            padded[:, :-2, :-2]
            + padded[:, 2:, :-2]
            + padded[:, :-2, 2:]
            + padded[:, 2:, 2:]
        )
        assert_allclose(
            row["vals"],
            ((188 * padded[:, 1:-1, 1:-1] + 2 * sides + corners) / 200).ravel(),
            rtol=1e-6,
        )


def filter_by_manifest(awkward, manifest, images_by_id):
    ids = {row["image_id"] for row in naive.table(awkward, manifest)}
    return {
        image_id: image for image_id, image in images_by_id.items() if image_id in ids
    }


def test_tta_views_exactly_match_sampled_parameters(spark, awkward, pictures):
    for row, image in pair_with_sources(
        queries.augment_views(spark, awkward),
        filter_by_manifest(awkward, "test_manifest", pictures),
        5,
    ):
        assert_array_equal(
            naive.row_to_image(row),
            naive.view(image, row["angle"], row["hflip"], row["vflip"]),
        )


def test_training_augmentations_match_sampled_parameters(spark, awkward, pictures):
    for row, image in pair_with_sources(
        queries.augment_train(spark, awkward),
        filter_by_manifest(awkward, "train_manifest", pictures),
        2,
    ):
        assert_allclose(
            naive.row_to_image(row), naive.augment_image(image, row), atol=1.3
        )


@given(IMAGE_STRATEGY, st.integers(-30, 30), st.integers(-30, 30))
def test_shift_is_invertible(image, dx, dy):
    assert_array_equal(images.shifted(images.shifted(image, dx, dy), -dx, -dy), image)


@given(
    arrays(np.uint8, 3),
    st.tuples(SIDES, SIDES),
    st.tuples(SIDES, SIDES),
    st.sampled_from(pixels.RESIZE_METHODS),
)
def test_resize_preserves_solid_colour(colour, old_size, new_size, method):
    assert_array_equal(
        pixels.resize(np.tile(colour, (*old_size, 1)), new_size, method),
        np.tile(colour, (*new_size, 1)),
    )


def test_rejects_invalid_arguments_before_any_task_runs(spark, awkward):
    frames_df = read_frames(spark, awkward)
    with pytest.raises(ValueError, match="resize method"):
        images.resize(frames_df, method="lanczos")
    with pytest.raises(ValueError, match="sigma"):
        images.smooth_gaussian(frames_df, [0.0])
    with pytest.raises(ValueError, match="mode"):
        tensors.denormalize(frames_df, ["vivid"])
