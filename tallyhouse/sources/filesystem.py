"""Listing, renaming and marker file I/O on any file system Spark is configured for. Not used for table data."""

from __future__ import annotations

import hashlib
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``. Exposes no delete or overwrite operations."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder is missing."""
        return list(self._entries(folder))

    def file_names(self, folder: str) -> list[str]:
        """Like :meth:`names`, but exclude subfolders."""
        return [
            name
            for name, status in self._entries(folder).items()
            if not status.isDirectory()
        ]

    def fingerprint(self, path: str) -> str:
        """Hash the name, size and modification time of a file, or recursively of every file in a folder."""
        file_metadata = [
            (
                (name, self.fingerprint(f"{path}/{name}"))
                if status.isDirectory()
                else (name, status.getLen(), status.getModificationTime())
            )
            for name, status in self._entries(path).items()
        ]
        return hashlib.sha256(repr(file_metadata).encode()).hexdigest()[:32]

    def glob(self, pattern: str) -> list[str]:
        return [
            status.getPath().toString()
            for status in self._hadoop.globStatus(self._path(pattern))
        ]

    def size(self, path: str) -> int:
        return (
            self._hadoop.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else 0
        )

    def make_folder(self, folder: str) -> None:
        self._hadoop.mkdirs(self._path(folder))

    def try_rename(self, source: str, target: str) -> bool:
        """Rename ``source`` unless ``target`` exists, and return whether the rename succeeded."""
        target_path = self._path(target)
        return not self._hadoop.exists(target_path) and self._hadoop.rename(
            self._path(source), target_path
        )

    def rename(self, source: str, target: str) -> None:
        if not self.try_rename(source, target):
            raise OSError(f"cannot rename {source} to {target}")

    def write_bytes(self, path: str, content: bytes) -> None:
        with closing(self._hadoop.create(self._path(path), False)) as stream:
            stream.write(content)

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def read_text(self, path: str) -> str:
        with closing(self._hadoop.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def peek(self, path: str, offset: int, length: int) -> bytes:
        """Read up to ``length`` bytes from a file, starting at ``offset``."""
        with closing(self._hadoop.open(self._path(path))) as stream:
            stream.seek(offset)
            return bytes(stream.readNBytes(length))

    def _entries(self, folder: str) -> dict[str, JavaObject]:
        statuses = (
            self._hadoop.listStatus(self._path(folder)) if self.exists(folder) else ()
        )
        status_by_name = {status.getPath().getName(): status for status in statuses}
        return {
            name: status_by_name[name]
            for name in sorted(status_by_name)
            if not name.startswith((".", "_"))
        }
