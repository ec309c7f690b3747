"""Versioned output folders that become visible to readers only once published.

Overwriting a Parquet folder deletes its contents first, so a failed job would lose the table. Each write
therefore goes to a new folder and is committed by a small marker file, written last. Versions are never
modified in place or deleted. Assumes a single writer per folder and any number of readers.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ludomart.storage.files import HadoopFileSystem

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_FOLDER_PATTERN = re.compile(r"([0-9]{10})-(.+)")


@dataclass(frozen=True)
class Version:
    """A version folder named `<number>-<kind>`."""

    number: int
    kind: str
    path: str


class VersionStore:
    """Manages the version folders under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark, root)

    def reserve(self, kind: str) -> Version:
        """Return the next version to write, without reusing folders left by failed writes."""
        number = max((version.number for version in self.all()), default=0) + 1
        return Version(number, kind, f"{self.root}/{number:010d}-{kind}")

    def publish(self, version: Version, **metadata: object) -> None:
        """Commit a fully written version by creating its marker file, which stores `metadata` for readers."""
        self._files.create(
            f"{version.path}/{_PUBLISHED_MARKER}", json.dumps(metadata).encode()
        )

    def all(self) -> list[Version]:
        """List all versions, published or not, newest first."""
        matches = (
            _VERSION_FOLDER_PATTERN.fullmatch(name)
            for name in reversed(self._files.names(self.root))
        )
        return [Version(int(m[1]), m[2], f"{self.root}/{m[0]}") for m in matches if m]

    def published(self) -> Iterator[Version]:
        """Iterate over the published versions, newest first."""
        return filter(self.is_published, self.all())

    def is_published(self, version: Version) -> bool:
        return self._files.exists(f"{version.path}/{_PUBLISHED_MARKER}")

    def newest(self) -> Version:
        for version in self.published():
            return version
        raise FileNotFoundError(f"nothing has been published at {self.root}")

    def notes(self, version: Version) -> dict:
        """Return the metadata that was passed to `publish` for this version."""
        return json.loads(self._files.read_text(f"{version.path}/{_PUBLISHED_MARKER}"))

    def size(self, version: Version) -> int:
        return self._files.size(version.path)
