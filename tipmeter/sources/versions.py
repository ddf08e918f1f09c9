"""Versioned folders whose contents are replaced atomically."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tipmeter.errors import InputError
from tipmeter.runtime import filesystem

_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of numbered subfolders, where the last committed one is the current version.

    A version is committed once its marker file contains its version number. An interrupted write
    therefore leaves the previous version current, even on stores without atomic rename. Concurrent
    writers are not supported. If `slots` is set and that many subfolders exist, a new version
    reuses an uncommitted subfolder, or else the oldest one. Without `slots`, every version gets a
    new subfolder.
    """

    spark: SparkSession
    folder: str
    slots: int | None = None

    def __post_init__(self):
        if self.slots is not None and self.slots < 2:
            raise InputError(
                "At least two versions must be kept: one in force and one to write"
            )

    def current(self) -> str | None:
        """Return the path of the current version, or None before the first commit."""
        versions = self._numbers()
        return (
            self._path(max(versions, key=versions.get))
            if any(versions.values())
            else None
        )

    @contextmanager
    def writing(self) -> Iterator[str]:
        """Yield the path of the next version, and commit it if the block exits without error."""
        versions = self._numbers()
        subfolder = next_version = 1 + max([0, *versions, *versions.values()])
        if self.slots and len(versions) >= self.slots:
            subfolder = min(versions, key=versions.get)
            filesystem.write_text(self.spark, self._marker(subfolder), "")
        yield self._path(subfolder)
        filesystem.write_text(self.spark, self._marker(subfolder), str(next_version))

    def _numbers(self) -> dict[int, int]:
        """Map each subfolder to its version number, or to 0 if it is uncommitted."""

        def read_version(marker_path: str) -> int:
            marker_exists = filesystem.exists(self.spark, marker_path)
            return (
                int(filesystem.read_text(self.spark, marker_path) or 0)
                if marker_exists
                else 0
            )

        entries = filesystem.list_folder(self.spark, self.folder)
        subfolders = sorted(
            int(entry.name) for entry in entries if entry.name.isdecimal()
        )
        return {
            subfolder: read_version(self._marker(subfolder)) for subfolder in subfolders
        }

    def _path(self, subfolder: int) -> str:
        return f"{self.folder}/{subfolder:06d}"

    def _marker(self, subfolder: int) -> str:
        return f"{self._path(subfolder)}/{_COMMIT_MARKER}"
