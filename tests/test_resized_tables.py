"""Tests for the storage size of images resized with interpolation."""

import pyarrow.parquet as pq
import pytest

from visionframe.plans import images


@pytest.mark.parametrize(
    "query", [images.image_resize_bicubic, images.image_resize_shortest_side]
)
def test_resized_images_compress_better_than_with_snappy(
    spark, sample, tmp_path, query
):
    query(spark, sample, f"{tmp_path}/resized")
    output_dir = tmp_path / "resized/000001-full"
    snappy_path = tmp_path / "snappy.parquet"
    pq.write_table(
        pq.read_table(output_dir),
        snappy_path,
        compression="snappy",
        use_dictionary=False,
    )
    assert (
        sum(file.stat().st_size for file in output_dir.glob("*.parquet"))
        < 0.8 * snappy_path.stat().st_size
    )
