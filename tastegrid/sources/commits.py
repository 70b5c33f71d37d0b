"""Atomic output commits on a plain file system.

Each attempt writes to its own directory and commits by writing a marker file last. Incomplete
attempts are never visible, committed writes are never rerun, and nothing is overwritten or deleted.
Each root supports one writer at a time and any number of concurrent readers.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tastegrid.sources import files

Writer = Callable[[str], dict | None]


@dataclass(frozen=True)
class Commit:
    """A committed output: its data directory and the metadata returned by its writer."""

    folder: str
    notes: dict


class CommitStore:
    """Commits under one root directory, each identified by a job stage name or a version number."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._known: dict[str | int, Commit] = {}

    def find(self, name: str | int) -> Commit | None:
        """Return the commit with the given name, or None if it does not exist."""
        if name not in self._known and (
            marker_json := files.read_text(self._spark, self._marker(name))
        ):
            marker = json.loads(marker_json)
            self._known[name] = Commit(
                f"{self._root}/{marker['folder']}", marker["notes"]
            )
        return self._known.get(name)

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        names = (
            name.removesuffix(".json")
            for name in files.list_names(self._spark, f"{self._root}/_commits")
        )
        return sorted(int(name) for name in names if name.isdigit())

    def latest(self) -> Commit | None:
        """Return the commit with the highest version, or None if no version has been committed."""
        versions = self.versions()
        return self.find(versions[-1]) if versions else None

    def current(self) -> Commit:
        """Return the latest commit, raising LookupError if no version has been committed."""
        latest = self.latest()
        if latest is None:
            raise LookupError(f"nothing has been published in {self._root}")
        return latest

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return max(self.versions(), default=-1) + 1

    def once(self, name: str | int, write: Writer) -> Commit:
        """Get or create the named commit; on creation, `write` populates a new directory and returns its metadata."""
        if self.find(name) is None:
            attempt_dir = f"{name}-{uuid.uuid4().hex[:12]}"
            metadata = write(f"{self._root}/{attempt_dir}") or {}
            files.create_text(
                self._spark,
                self._marker(name),
                json.dumps({"folder": attempt_dir, "notes": metadata}),
            )
        return self.find(name)

    def _marker(self, name: str | int) -> str:
        return f"{self._root}/_commits/{name}.json"
