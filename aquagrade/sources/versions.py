"""Versioned outputs with atomic commits.

Overwriting a folder deletes the old output before the new one exists. Instead, each write goes to a new
subfolder and is committed by creating an empty marker file next to it. Readers see the previous version
until then, an interrupted write is never visible, and nothing is deleted or renamed.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from aquagrade.sources.files import create_empty_file, list_names

COMMIT_MARKER = ".committed"


class VersionedFolder:
    """A folder of numbered versions named `v<number>-<attempt>`. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> dict[int, str]:
        """Return the paths of committed versions keyed by version number, oldest first."""
        names = [
            name.removesuffix(COMMIT_MARKER)
            for name in list_names(self.spark, self.path)
            if name.endswith(COMMIT_MARKER)
        ]
        return {
            int(name[1:].partition("-")[0]): f"{self.path}/{name}" for name in names
        }

    def history(self) -> list[str]:
        """Return the paths of all committed versions, oldest first. Raises if there are none."""
        paths = list(self.versions().values())
        if not paths:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        return paths

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        return self.history()[-1]

    def latest_parts(self) -> dict[str, str]:
        """Map each subfolder name to the latest version path containing it, for outputs overwritten by partition."""
        return {
            name: version_path
            for version_path in self.versions().values()
            for name in list_names(self.spark, version_path)
            if not name.startswith(("_", "."))
        }

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the block exits without an exception."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        path = f"{self.path}/v{version:010d}-{uuid.uuid4().hex[:8]}"
        yield path
        create_empty_file(self.spark, path + COMMIT_MARKER)
