"""Versioned outputs that a rerun replaces atomically, without deleting earlier versions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from visionframe.sources.filesystem import Location

# Tag for a full snapshot. Versions with other tags are increments on top of the latest snapshot.
FULL_TAG = "full"

_COMMIT_MARKER_SUFFIX = ".committed"
_VERSION_ENTRY_PATTERN = re.compile(
    rf"(\d+)-([\w-]+)({re.escape(_COMMIT_MARKER_SUFFIX)})?"
)


class Version(NamedTuple):
    number: int
    tag: str
    path: str


class VersionedFolder:
    """A directory of numbered versions, such as ``000002-full``. Supports one writer at a time.

    A version is committed once an empty marker file, such as ``000002-full.committed``, exists next to it. The latest
    committed version is current, so readers never see partial output and an interrupted job leaves the previous version
    in place. Cleanup of superseded versions is left to the storage retention policy.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._last_number = 0

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        committed = (entry for entry in self._entries() if entry[3])
        return sorted(
            Version(int(entry[1]), entry[2], f"{self.root}/{entry[1]}-{entry[2]}")
            for entry in committed
        )

    def live(self) -> list[Version]:
        """Return the latest full snapshot and all later versions, or every version if there is no snapshot."""
        versions = self.versions()
        return versions[
            max(
                (
                    index
                    for index, version in enumerate(versions)
                    if version.tag == FULL_TAG
                ),
                default=0,
            ) :
        ]

    def current(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"No finished output in {self.root}.")
        return versions[-1].path

    @contextmanager
    def publish(self, tag: str = FULL_TAG) -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the ``with`` block exits without an error.

        The directory is listed only on the first call, so a stream that reuses this instance does not slow down as
        versions accumulate.
        """
        self._last_number = (
            self._last_number
            or max((int(entry[1]) for entry in self._entries()), default=0)
        ) + 1
        path = f"{self.root}/{self._last_number:06d}-{tag}"
        yield path
        Location(self.spark, path + _COMMIT_MARKER_SUFFIX).write(b"")

    def _entries(self) -> list[re.Match[str]]:
        return [
            entry
            for entry in map(
                _VERSION_ENTRY_PATTERN.fullmatch,
                Location(self.spark, self.root).names(),
            )
            if entry
        ]
