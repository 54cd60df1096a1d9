"""File system utilities that work with any storage backend the session uses."""

from __future__ import annotations

import errno
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

from pyarrow import NativeFile
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# The scheme and authority of a qualified path, such as ``file:`` or ``s3a://bucket``.
URI_PREFIX_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?"


class Location:
    """A Hadoop path resolved the same way Spark resolves it, with the session's default file system and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self.filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self.filesystem.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The fully qualified, unescaped path, as expected by Spark's readers and writers."""
        return self.path.toString()

    @property
    def url(self) -> str:
        """The fully qualified, percent-encoded path."""
        return self.path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self.filesystem.exists(self.path)

    def is_folder(self) -> bool:
        return self.filesystem.isDirectory(self.path)

    def modified_at(self) -> int:
        """Return the modification time in milliseconds since the Unix epoch."""
        return self.filesystem.getFileStatus(self.path).getModificationTime()

    def make_folder(self) -> None:
        self.filesystem.mkdirs(self.path)

    def names(self) -> list[str]:
        """Return the names of the directory's direct children, or an empty list if it does not exist."""
        if not self.is_folder():
            return []
        return [
            status.getPath().getName()
            for status in self.filesystem.listStatus(self.path)
        ]

    def write(self, content: bytes) -> None:
        """Write ``content`` to a new file. Fails if the file already exists."""
        stream = self.filesystem.create(self.path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


class TaskFolder:
    """Directory access from inside a Python task, where no Spark session is available. Takes a ``Location.uri``."""

    def __init__(self, uri: str) -> None:
        uri_prefix = re.match(URI_PREFIX_PATTERN, uri).group()
        self.filesystem, base_path = arrow_fs.FileSystem.from_uri(
            re.sub(r"^s3[an]:", "s3:", uri_prefix) + "/"
        )
        self.root = base_path.rstrip("/") + uri[len(uri_prefix) :].rstrip("/")
        self._last_parent = None

    def names(self, subdir: str) -> Iterator[str]:
        """List the direct children of ``subdir``, relative to the root. Listing is lazy on a local file system."""
        path = f"{self.root}/{subdir}".rstrip("/")
        if isinstance(self.filesystem, arrow_fs.LocalFileSystem):
            entries = os.scandir(path)
        else:
            entries = self.filesystem.get_file_info(arrow_fs.FileSelector(path))
        return (entry.path[len(self.root) + 1 :] for entry in entries)

    def find(self, name: str, descend: bool = False) -> Iterator[tuple[str, int, int]]:
        """Yield the name, size and modification time in milliseconds of the given file, if it exists."""
        try:
            info = self.filesystem.get_file_info(f"{self.root}/{name}")
        except OSError as error:
            if error.errno == errno.ENAMETOOLONG:
                return
            raise
        if info.is_file:
            yield name, info.size, info.mtime_ns // 1_000_000
        elif descend and info.type == arrow_fs.FileType.Directory:
            for child in self.names(name):
                yield from self.walk(child)

    def walk(self, name: str) -> Iterator[tuple[str, int, int]]:
        """Like :meth:`find`, but recursively yields all files under a directory."""
        return self.find(name, descend=True)

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        with self.filesystem.open_input_file(f"{self.root}/{name}") as file:
            return file.read_at(
                file.size() - offset if length is None else length, offset
            )

    @contextmanager
    def writing(self, name: str) -> Iterator[NativeFile]:
        """Write a file atomically via a temporary file. If several task attempts write it, the last to finish wins."""
        target_path = f"{self.root}/{name}"
        parent = target_path.rpartition("/")[0]
        temp_path = f"{parent}/.{uuid.uuid4().hex}.part"
        if parent != self._last_parent:
            self.filesystem.create_dir(parent)
            self._last_parent = parent
        stream = self.filesystem.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                yield stream
        except Exception:
            self.filesystem.delete_file(temp_path)
            raise
        self.filesystem.move(temp_path, target_path)


def read_file(uri: str, offset: int = 0, length: int | None = None) -> bytes:
    """Read a file, or a byte range of it, without a Spark session. Takes a ``Location.uri``."""
    parent_uri, _, name = uri.rpartition("/")
    return _open_folder(parent_uri).read(name, offset, length)


_open_folder = lru_cache(maxsize=8)(TaskFolder)
