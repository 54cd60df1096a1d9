"""Tests for the Parquet layout of saliency maps."""

import pyarrow.parquet as pq

from visionframe.plans import scoring


def test_saliency_maps_are_stored_as_repeated_floats_readable_as_lists(
    spark, awkward, tmp_path
):
    scoring.saliency_maps(spark, awkward, str(tmp_path))
    table = pq.read_table(tmp_path / "000001-full")
    sizes = [
        row["height"] * row["width"]
        for row in table.select(["height", "width"]).to_pylist()
    ]
    assert sizes and list(map(len, table["saliency"])) == sizes
    for file in tmp_path.glob("*/*.parquet"):
        assert "saliency.array" in [
            column.path for column in pq.ParquetFile(file).schema
        ]
