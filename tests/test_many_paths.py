"""Tests for opening a long list of file paths in concurrent batches."""

from tests.support.folders import write_photo
from visionframe.sources import folders
from visionframe.sources.photos import list_photo_files, read_photos


def test_concurrent_batches_of_one_chunk_read_each_photo_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "_PATHS_WORTH_A_THREAD", 2)
    pixel_values = {
        name: value
        for value, name in enumerate(["a", "b c", "d,e", "f*", "{g}", "h%20", "é"])
    }
    for name, value in pixel_values.items():
        write_photo(tmp_path, name, value)
    folder = folders.FileFolder(spark, str(tmp_path))
    [photos_df] = read_photos(folder, list_photo_files(folder))
    assert sorted(
        (row.image_id, row.pixels[0]) for row in photos_df.collect()
    ) == sorted(pixel_values.items())
