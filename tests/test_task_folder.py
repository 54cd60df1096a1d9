"""Tasks that write many small files."""

from unittest.mock import Mock

from visionframe.sources.filesystem import TaskFolder


def test_a_folder_is_made_once_for_a_run_of_files(tmp_path):
    folder = TaskFolder(f"file:{tmp_path}")
    names = ["a/1", "a/2", "a/3", "b/c/1", "b/c/2"]
    folder.filesystem = Mock(wraps=folder.filesystem)
    for name in names:
        with folder.writing(name) as file:
            file.write(name.encode())
    assert [(tmp_path / name).read_text() for name in names] == names
    assert folder.filesystem.create_dir.call_count == 2
