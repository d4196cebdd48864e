"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder that supports listing, marker files and moves, but not deleting its contents."""

    def __init__(self, spark: SparkSession, path: str, parent: Folder | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        if parent:
            self._to_path = parent._to_path
            self._files = parent._files
        else:
            self._to_path = spark._jvm.org.apache.hadoop.fs.Path
            self._files = self._to_path(self.path).getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            )

    def child(self, name: str) -> Folder:
        """Return the subfolder `name`, whether or not it exists."""
        return Folder(self.spark, f"{self.path}/{name}", self)

    def names(self) -> set[str]:
        """Return the names of the folder's entries, or an empty set if it doesn't exist."""
        return {status.getPath().getName() for status in self._list()}

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each entry, keyed by name."""
        return {status.getPath().getName(): status.getLen() for status in self._list()}

    def total_bytes(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._files.getContentSummary(self._to_path(self.path)).getLength()

    def has(self, name: str) -> bool:
        """Return whether this path is a folder containing an entry called `name`."""
        return self._files.isDirectory(self._to_path(self.path)) and self._files.exists(
            self._to_path(self.path, name)
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file, creating the folder if needed."""
        self._files.createNewFile(self._to_path(self.path, name))

    def move_to(self, target: Folder) -> None:
        """Move the folder to `target`, which must not already exist."""
        source = self._to_path(self.path)
        destination = self._to_path(target.path)
        if self._files.exists(destination) or not self._files.rename(
            source, destination
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def remove_empty(self) -> None:
        """Delete the empty folder left by a zero-row write. Fails if the folder is not empty."""
        self._files.delete(self._to_path(self.path), False)

    def _list(self) -> Iterable[JavaObject]:
        path = self._to_path(self.path)
        return self._files.listStatus(path) if self._files.exists(path) else ()


class StagingFolder(Folder):
    """A uniquely named staging folder. Staging files are the only files this library deletes directly."""

    READY = "_READY"

    def __init__(self, parent: Folder, prefix: str = ""):
        self.token = uuid.uuid4().hex
        super().__init__(parent.spark, f"{parent.path}/{prefix}{self.token}", parent)

    def discard(self) -> None:
        """Delete the folder, starting with the ready marker so a partially deleted folder never appears complete."""
        self._files.delete(self._to_path(self.path, self.READY), False)
        self._files.delete(self._to_path(self.path), True)
