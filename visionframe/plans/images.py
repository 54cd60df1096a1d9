"""Queries that transform the stored frames and tensors into images, tensors or features.

Queries with an ``output`` argument write their images as the current version of that directory (by default, a new one
under the session's shared directory), then read them back and return summary statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.defaults import INPUT_SIZE
from visionframe.operators import augment, images, manifests, tensors
from visionframe.operators.tensors import MaxPool
from visionframe.runtime import repartition_small_scan, new_scratch_path
from visionframe.sources.bucketed_frames import (
    write_bucketed_frames,
    update_bucketed_frames,
)
from visionframe.sources.frame_store import FrameStore
from visionframe.sources.frame_table import TARGET_FILE_BYTES
from visionframe.sources.photos import decode_file_table
from visionframe.sources.pictures import COMPACT_OPTIONS, publish_wide
from visionframe.sources.tables import read_frames, read_table

POOLING_CONFIGS = {
    "square": MaxPool(2, 2, stride=2),
    "overlap": MaxPool(3, 3, stride=2),
    "wide": MaxPool(2, 3, stride=1),
}

_SOURCE_SIZE_COLUMNS = ("source_height", "source_width")
_IMAGE_STAT_COLUMNS = ("mean_r", "mean_g", "mean_b", "diagonal")


def labelled_images(spark: SparkSession, tables: str) -> DataFrame:
    """Join each labelled manifest row to its image. Rows without an image are kept, with the reason as their status."""
    labelled_df = manifests.get_labelled_lines(
        read_table(spark, tables, "train_manifest")
    )
    joined_df = manifests.attach_frames(
        labelled_df, read_table(spark, tables, "leaf_images")
    )
    return images.transform_pictures(joined_df, keep_all=True)


def labelled_images_bucketed(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the frames bucketed by image ID, and return the same rows as :func:`labelled_images` from that store.

    Bucketing is worthwhile when the dataset is repeatedly joined to manifests that are too large to broadcast.
    """
    bucketed_frames = write_bucketed_frames(
        read_table(spark, tables, "leaf_images"),
        output or new_scratch_path(spark, "bucketed"),
    )
    labelled_df = manifests.get_labelled_lines(
        read_table(spark, tables, "train_manifest")
    )
    return images.transform_pictures(
        manifests.attach_frames(labelled_df, *bucketed_frames), keep_all=True
    )


def labelled_images_refreshed(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Like :func:`labelled_images_bucketed`, but upsert every decodable photo file by image ID before the join.

    Only the upserted photos are shuffled into the store; existing frames are not rewritten.
    """
    output = output or new_scratch_path(spark, "bucketed")
    bucketed_frames = write_bucketed_frames(
        read_table(spark, tables, "leaf_images"), output
    )
    for photos_df in decode_file_table(read_table(spark, tables, "image_files")):
        bucketed_frames = update_bucketed_frames(
            photos_df.filter("decoded").withColumnRenamed("modified_at", "taken_at"),
            output,
        )
    labelled_df = manifests.get_labelled_lines(
        read_table(spark, tables, "train_manifest")
    )
    return images.transform_pictures(
        manifests.attach_frames(labelled_df, *bucketed_frames), keep_all=True
    )


def image_store_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert the photo files into the frame store in ``output``, initializing it from ``leaf_images`` if missing.

    Returns every image ID in the updated store, with the ``action`` taken: ``inserted``, ``replaced`` or ``kept``.
    """
    store = FrameStore(spark, output or new_scratch_path(spark, "frame-store"))
    if not store.exists():
        store.replace(read_table(spark, tables, "leaf_images"))
    actions_df = store.merge_photos(
        repartition_small_scan(read_table(spark, tables, "image_files"))
    )
    merged_df = (
        store.read().join(actions_df, "image_id", "left").fillna({"action": "kept"})
    )
    return merged_df.select("image_id", "action", "taken_at", "height", "width")


def image_store_compaction(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Upsert the photos into the frame store and compact it. Returns each image's ``file`` and validity flag (``sound``)."""
    output = output or new_scratch_path(spark, "frame-store")
    image_store_upsert(spark, tables, output)
    store = FrameStore(spark, output)
    store.compact(file_bytes)
    return store.with_facts().select(
        "image_id", "file", "sound", "taken_at", "height", "width"
    )


def image_resize(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Resize images to the model input size with nearest-neighbour interpolation, and return each result's SHA-256."""
    resized_df = images.resize(_read_frames_with_source_size(spark, tables)).withColumn(
        "sha256", F.sha2("rgb", 256)
    )
    stored_df = publish_wide(resized_df, output or new_scratch_path(spark, "resized"))
    return stored_df.select("image_id", *_SOURCE_SIZE_COLUMNS, "level_sum", "sha256")


def image_resize_bicubic(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Resize images to the model input size with bicubic interpolation."""
    resized_df = images.resize(
        _read_frames_with_source_size(spark, tables), method="bicubic"
    )
    stored_df = publish_wide(
        resized_df, output or new_scratch_path(spark, "resized"), COMPACT_OPTIONS
    )
    return stored_df.select("image_id", *_SOURCE_SIZE_COLUMNS, *_IMAGE_STAT_COLUMNS)


def image_resize_shortest_side(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Resize each image so its shorter side matches the model input size, preserving the aspect ratio."""
    resized_df = images.resize(
        read_frames(spark, tables), INPUT_SIZE, method="bilinear"
    )
    stored_df = publish_wide(
        resized_df, output or new_scratch_path(spark, "resized"), COMPACT_OPTIONS
    )
    return stored_df.select("image_id", "height", "width", *_IMAGE_STAT_COLUMNS)


def image_normalize(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each image to a normalized, channel-first tensor."""
    return images.normalize(read_frames(spark, tables))


def image_denormalize(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each tensor back to an image in three ways: directly, contrast-stretched, and clamped then stretched."""
    return tensors.denormalize(
        repartition_small_scan(read_table(spark, tables, "leaf_tensors"))
    )


def image_max_pool(spark: SparkSession, tables: str) -> DataFrame:
    """Downsample each tensor with square, overlapping and rectangular max pooling, where the kernel fits."""
    return tensors.max_pool(
        repartition_small_scan(read_table(spark, tables, "leaf_tensors")),
        POOLING_CONFIGS,
    )


def image_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Generate the original, horizontal flip, vertical flip, circular shift and box filter variants of each image."""
    transforms = images.standard_variants("original", "hflip", "vflip", "shift", "box")
    return images.generate_variants(read_frames(spark, tables), transforms)


def image_rotate(spark: SparkSession, tables: str) -> DataFrame:
    """Rotate each image by 25 degrees, the maximum angle used in augmentation."""
    return images.transform_pictures(read_frames(spark, tables), images.rotated)


def image_smooth_gaussian(spark: SparkSession, tables: str) -> DataFrame:
    """Apply Gaussian blur to each image with sigma 0.5 (for regularization) and with the standard sigma 1.0."""
    return images.smooth_gaussian(read_frames(spark, tables), sigmas=(0.5, 1.0))


def image_smooth_gentle(spark: SparkSession, tables: str) -> DataFrame:
    """Apply a mild 3 x 3 smoothing filter to each image."""
    return images.smooth(read_frames(spark, tables))


def augmentation_gallery(spark: SparkSession, tables: str) -> DataFrame:
    """Generate five preview variants of one sample image per class, for inspection before training."""
    frames_df = read_table(spark, tables, "leaf_images").drop("taken_at")
    exemplars_df = manifests.find_class_exemplars(
        read_table(spark, tables, "train_manifest"), frames_df
    )
    # Safe to broadcast: there is at most one exemplar per class.
    exemplar_frames_df = frames_df.join(
        F.broadcast(exemplars_df.select("label", "image_id")), "image_id"
    )
    previews_df = images.generate_variants(
        exemplar_frames_df,
        images.standard_variants("original", "hflip", "vflip", "rotated", "box"),
    )
    return previews_df.select("label", "variant", "image_id", "height", "width", "rgb")


def augment_train(spark: SparkSession, tables: str, epochs: int = 2) -> DataFrame:
    """Apply the training augmentation to each labelled image, with new random parameters for each epoch."""
    return augment.augment_for_training(
        _read_frames_in_manifest(spark, tables, "train_manifest"), epochs
    )


def augment_views(spark: SparkSession, tables: str) -> DataFrame:
    """Generate five random views of each unlabelled image for test-time augmentation (TTA)."""
    return augment.random_views(
        _read_frames_in_manifest(spark, tables, "test_manifest")
    )


def _read_frames_with_source_size(spark: SparkSession, tables: str) -> DataFrame:
    return read_frames(spark, tables).withColumns(
        {"source_height": F.col("height"), "source_width": F.col("width")}
    )


def _read_frames_in_manifest(
    spark: SparkSession, tables: str, manifest: str
) -> DataFrame:
    image_ids_df = read_table(spark, tables, manifest).select("image_id").distinct()
    return read_frames(spark, tables).join(image_ids_df, "image_id", "left_semi")
