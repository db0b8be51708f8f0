"""Atomic, versioned writes that replace stored results without overwriting or deleting files.

Each write goes to a new folder and is committed by creating a single marker file as the last step.
Readers therefore see either the old or the new version, never a partial write, and an interrupted job
can simply be rerun. Concurrent writers to the same location are not supported.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from tallymark.sources import filesystem

_COMMIT_MARKER_DIR = "_committed"


@dataclass(frozen=True)
class Version:
    number: int
    kind: str
    path: str


class VersionedFolder:
    """A folder of ``<number>-<kind>-<attempt>`` subfolders. Only those with a commit marker are visible."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = filesystem.qualify_path(spark, location)

    def versions(self, before: int | None = None) -> list[Version]:
        """List committed versions, oldest first, optionally limited to version numbers below ``before``."""
        committed = [
            self._version(name)
            for name in filesystem.list_folder(
                self.spark, f"{self.location}/{_COMMIT_MARKER_DIR}"
            )
        ]
        return [
            version
            for version in committed
            if before is None or version.number < before
        ]

    def next_number(self) -> int:
        return max((version.number for version in self.versions()), default=-1) + 1

    def current(self) -> str:
        """Return the path of the latest committed version."""
        if not (versions := self.versions()):
            raise FileNotFoundError(f"Nothing has been published at {self.location}.")
        return versions[-1].path

    @contextmanager
    def publish(
        self, kind: str = "release", version_number: int | None = None
    ) -> Iterator[str]:
        """Yield the output path for a new version, and commit it if the block exits without an error."""
        folder_name = f"{self.next_number() if version_number is None else version_number:010d}-{kind}-{uuid4().hex[:12]}"
        yield f"{self.location}/{folder_name}"
        filesystem.create_marker(
            self.spark, f"{self.location}/{_COMMIT_MARKER_DIR}/{folder_name}"
        )

    def _version(self, folder_name: str) -> Version:
        version_number, kind, _ = folder_name.split("-")
        return Version(int(version_number), kind, f"{self.location}/{folder_name}")
