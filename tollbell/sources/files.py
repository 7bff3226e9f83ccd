"""Path and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import contextlib
import json

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path segments onto a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


class StoragePath:
    """A path resolved with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, folder: str, *parts: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(join_path(folder, *parts))
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self._fs.isFile(self._path)

    def children(self) -> list[str]:
        """List the names of the directory's entries, or an empty list if it does not exist."""
        if not self._fs.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def child_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each file or subdirectory directly under this directory."""
        paths = [status.getPath() for status in self._fs.listStatus(self._path)]
        return {
            path.getName(): self._fs.getContentSummary(path).getLength()
            for path in paths
        }

    def read_text(self) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self._fs.exists(self._path):
            return ""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._path)

    def make_transient_folder(self) -> None:
        """Create a new temporary directory that is deleted when the application exits."""
        if self._fs.exists(self._path):
            raise FileExistsError(self._path.toString())
        self.make_folder()
        self._fs.deleteOnExit(self._path)


class JsonStateFile:
    """Small JSON state that survives interrupted writes by alternating between two files."""

    def __init__(self, spark: SparkSession, folder: str, *parts: str) -> None:
        self._files = [StoragePath(spark, folder, *parts, slot) for slot in "01"]

    def read(self) -> dict:
        """Return the last fully written state, or an empty dict if there is none."""
        return self._latest()[1]

    def write(self, state: dict) -> None:
        """Write a new version of the state."""
        version = self._latest()[0] + 1
        self._files[version % 2].write_text(json.dumps([version, state]))

    def _latest(self) -> list:
        entries = [[0, {}]]
        for file in self._files:
            with contextlib.suppress(json.JSONDecodeError):
                entries.append(json.loads(file.read_text()))
        return max(entries)
