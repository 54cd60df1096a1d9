"""Helpers that write input data folders for the jobs under test."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

from tests.support import awkward as made_up
from visionframe.sources.manifests import write_manifest
from visionframe.sources.photos import create_photo_folder
from visionframe.sources.tables import read_table


def write_data_folder(spark: SparkSession, tables_dir: str, root: Path) -> str:
    """Export the photos and the train and test manifests from `tables_dir` to a data folder at `root`."""
    create_photo_folder(read_table(spark, tables_dir, "image_files"), str(root))
    for name in ("train", "test"):
        write_manifest(
            read_table(spark, tables_dir, f"{name}_manifest"), f"{root}/{name}.csv"
        )
    return str(root)


def write_photo(
    folder: Path, image_id: str, content: int | bytes, mtime: int = 1_000, side: int = 1
) -> None:
    """Write a synthetic photo to a data folder. `content` is either a uniform grey level or the raw file bytes."""
    path = folder / f"images/{image_id}.jpg"
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(
        content
        if isinstance(content, bytes)
        else made_up.encode_png(np.full((side, side, 3), content, np.uint8))
    )
    os.utime(path, (mtime, mtime))
