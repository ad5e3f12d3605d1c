"""Versioned output that is replaced atomically without deleting earlier versions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from thermotill.storage.files import Files

COMMIT_MARKER = "_finished"


class VersionedFolder:
    """Numbered version folders under `path`, where the latest committed version is current.

    Supports one writer at a time. A failed write leaves the previous version current, and a
    DataFrame read from a version is unaffected by later writes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = f"{path.rstrip('/')}/_saves"
        self._files = Files(spark)

    def add(self, write_fn: Callable[[str], object]) -> str:
        """Write a new version with `write_fn`, commit it, and return its folder."""
        folder = f"{self._root}/{max(self._numbers(), default=0) + 1}"
        write_fn(folder)
        self._files.write_marker(f"{folder}/{COMMIT_MARKER}")
        return folder

    def current(self) -> str | None:
        """Return the folder of the latest committed version, if any."""
        for folder in reversed(self._folders()):
            if self._files.exists(f"{folder}/{COMMIT_MARKER}"):
                return folder
        return None

    def superseded(self) -> list[str]:
        """Return the folders of superseded and uncommitted versions."""
        current = self.current()
        return [folder for folder in self._folders() if folder != current]

    def _folders(self) -> list[str]:
        return [f"{self._root}/{version}" for version in self._numbers()]

    def _numbers(self) -> list[int]:
        return sorted(
            int(name) for name in self._files.folders(self._root) if name.isdecimal()
        )
