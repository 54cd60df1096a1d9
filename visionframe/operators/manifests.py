"""Label decoding, validation and image lookups for manifests.

A manifest has one row per line: a unique ``line_no`` and an ``image_id``, which may be null or duplicated. A labelled
manifest also has one indicator column for each class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visionframe.defaults import CLASSES
from visionframe.functions.labels import class_name, decode_label, is_one_hot
from visionframe.functions.paths import is_photo_path, photo_id, photo_path
from visionframe.functions.pictures import FRAME_COLUMNS, is_valid_frame
from visionframe.operators.frame_join import join_frames
from visionframe.operators.keys import (
    build_key_filter,
    lookup_by_image_id,
    union_by_name,
)


def get_labelled_lines(
    manifest: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return ``line_no``, ``image_id`` and the decoded ``label`` for every line of a labelled manifest."""
    return manifest.select("line_no", "image_id", decode_label(classes).alias("label"))


def drop_null_ids(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("image_id").isNotNull())


def union_manifests(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both manifests, adding a leading ``manifest`` column set to ``train`` or ``test``."""
    manifests = {"train": train, "test": test}
    return union_by_name(
        [
            lines.select(F.lit(name).alias("manifest"), "*")
            for name, lines in manifests.items()
        ]
    )


def filter_by_manifest(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Keep the rows whose ``image_id`` appears in the manifest lines."""
    return build_key_filter(drop_null_ids(lines).select("image_id"))(df)


def narrowed_to(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Approximate :func:`filter_by_manifest` without shuffling ``df``; very large manifests may leave false positives.

    Filters are not pushed down through pixel stages, so apply this first and join the lines to the stage's output.
    """
    return build_key_filter(drop_null_ids(lines).select("image_id"), exact=False)(df)


def label_counts(manifest: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Count the manifest lines per ``image_id`` and ``label`` as ``copies``.

    Join to this instead of the raw lines when averaging over examples. Each id then has at most one row per class
    however often it is duplicated, which also limits how often its picture is processed.
    """
    lines = drop_null_ids(get_labelled_lines(manifest, classes))
    return lines.groupBy("image_id", "label").agg(F.count("*").alias("copies"))


def join_label_counts(
    df: DataFrame, manifest: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Inner-join to :func:`label_counts`, giving one row per label with ``label`` and ``copies`` in place of the id."""
    return df.join(label_counts(manifest, classes), "image_id").drop("image_id")


def class_distribution(
    manifest: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return the indicator sum, decoded line count and share of lines for every class, including empty classes."""
    class_stats = [
        F.struct(
            F.lit(label).alias("label"),
            F.lit(name).alias("class_name"),
            F.coalesce(F.sum(name), F.lit(0)).alias("indicator_sum"),
            F.count_if(F.col("label") == label).alias("n"),
        )
        for label, name in enumerate(classes)
    ]
    labelled = manifest.withColumn("label", decode_label(classes))
    counts = labelled.agg(
        F.array(*class_stats).alias("classes"), F.count("*").alias("lines")
    )
    return (
        counts.select(F.inline("classes"), "lines")
        .withColumn("share", F.try_divide("n", "lines"))
        .drop("lines")
    )


def locate_photos(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Add each line's photo ``path`` and a ``found`` flag for whether it appears in the ``path`` column of ``files``."""
    photos = _filter_photo_files(files).select("image_id", F.lit(True).alias("listed"))
    return lookup_by_image_id(lines, photos).select(
        *lines.columns,
        photo_path(F.col("image_id")).alias("path"),
        F.col("listed").isNotNull().alias("found"),
    )


def audit(
    train: DataFrame,
    test: DataFrame,
    files: DataFrame,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Run data quality checks and return one row per manifest line and ``problem``.

    The checks cover issues that would break loading or make a label unreliable. ``files`` is a listing of the data
    directory with ``path`` and ``n_bytes`` columns.
    """
    lines = union_manifests(
        train.select("line_no", "image_id", is_one_hot(classes).alias("one_hot")),
        test.select("line_no", "image_id"),
    )
    is_train = F.col("manifest") == "train"
    first_occurrences = (
        drop_null_ids(lines)
        .groupBy("image_id")
        .agg(
            F.min(F.when(is_train, F.col("line_no"))).alias("first_train"),
            F.min(F.when(~is_train, F.col("line_no"))).alias("first_test"),
        )
    )
    image_metadata = first_occurrences.join(
        _filter_photo_files(files).select("image_id", "n_bytes"), "image_id", "left"
    )
    checks = {
        "no_id": F.col("image_id").isNull(),
        "repeated_id": F.col("line_no")
        > F.when(is_train, F.col("first_train")).otherwise(F.col("first_test")),
        "no_file": F.col("image_id").isNotNull() & F.col("n_bytes").isNull(),
        "empty_file": F.col("n_bytes") == 0,
        "not_one_hot": ~F.col("one_hot"),
    }
    problem = F.explode(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    findings = lookup_by_image_id(lines, image_metadata).select(
        "manifest", "line_no", problem.alias("problem"), "image_id"
    )
    return findings.filter(F.col("problem").isNotNull())


def attach_frames(
    lines: DataFrame, frames: DataFrame, num_buckets: int | None = None
) -> DataFrame:
    """Join each line to its frame and add a ``status``: ``ok``, ``bad_frame`` (invalid) or ``no_frame`` (missing).

    Pass ``num_buckets`` if the frames table is bucketed by id; see :func:`join_frames`.
    """
    status = F.when(is_valid_frame(), "ok").otherwise("bad_frame")
    frames_with_status = frames.select(
        "image_id", status.alias("status"), *FRAME_COLUMNS
    )
    return join_frames(
        lines, frames_with_status, keep_unmatched=True, buckets=num_buckets
    ).fillna({"status": "no_frame"})


def find_class_exemplars(
    manifest: DataFrame, frames: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """For each class, return the first line with a valid frame, that frame's size, and the count of such lines."""
    lines = get_labelled_lines(manifest, classes)
    candidates = lines.groupBy("image_id", "label").agg(
        F.count("*").alias("copies"), F.min("line_no").alias("line_no")
    )
    frame_sizes = frames.filter(is_valid_frame()).select("image_id", "height", "width")
    return (
        candidates.join(frame_sizes, "image_id")
        .groupBy("label")
        .agg(
            F.sum("copies").alias("n_candidates"),
            F.min(F.struct("line_no", "image_id", "height", "width")).alias("first"),
        )
        .select(
            "label",
            class_name(F.col("label"), classes).alias("class_name"),
            "n_candidates",
            "first.*",
        )
    )


def _filter_photo_files(files: DataFrame) -> DataFrame:
    return files.filter(is_photo_path(F.col("path"))).withColumn(
        "image_id", photo_id(F.col("path"))
    )
