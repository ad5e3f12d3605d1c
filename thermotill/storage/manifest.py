"""The manifest: a small metadata file that tracks each table's current Parquet folders."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from thermotill.storage.files import Files

_SAVE_LOCK = threading.RLock()


class Manifest:
    """A key-value metadata store that supports one writer at a time.

    Commits alternate between two files, so an interrupted write leaves the previous commit current.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.after_save: list[Callable[[], object]] = []
        self._files = Files(spark)
        self._slots = [f"{folder}/_manifest/{slot}.json" for slot in ("even", "odd")]
        self._draft: dict[str, Any] | None = None

    def entries(self) -> dict[str, Any]:
        with _SAVE_LOCK:
            return self._load()[1] if self._draft is None else self._draft

    def update(self, changes: Mapping[str, Any]) -> None:
        """Upsert the given entries, deleting those whose value is None."""
        with _SAVE_LOCK:
            if self._draft is not None:
                self._draft = _apply_changes(self._draft, changes)
                return
            generation, entries = self._load()
            content = (
                json.dumps([generation + 1, _apply_changes(entries, changes)]) + "\n"
            )
            self._files.write_marker(self._slots[(generation + 1) % 2], content)
        for callback in self.after_save:
            callback()

    @contextmanager
    def together(self) -> Iterator[None]:
        """Open a transaction that hides updates from other readers and commits only on success."""
        if self._draft is not None:
            yield
            return
        self._draft = before = self.entries()
        try:
            yield
        finally:
            after, self._draft = self._draft, None
        if changed := [
            name for name in before | after if after.get(name) != before.get(name)
        ]:
            self.update({name: after.get(name) for name in changed})

    def _load(self) -> tuple[int, dict[str, Any]]:
        contents = [
            self._files.text(slot) for slot in self._slots if self._files.exists(slot)
        ]
        commits = [
            json.loads(content) for content in contents if content.endswith("\n")
        ]
        return max(commits, key=lambda commit: commit[0], default=(0, {}))


def _apply_changes(
    entries: dict[str, Any], changes: Mapping[str, Any]
) -> dict[str, Any]:
    return {
        name: entry for name, entry in (entries | changes).items() if entry is not None
    }
