"""File system utilities for HDFS, object stores and local disks."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession

_PUBLISH_LOCK = threading.Lock()


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def describe(self, path: str) -> list[tuple[str, int, int]]:
        """List the path, size and modification time of a file, or of every file under a directory."""
        files = []
        statuses = self._fs.listFiles(self._path(path), True)
        while statuses.hasNext():
            status = statuses.next()
            files.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return sorted(files)

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Create a file atomically by writing and renaming a temporary file. Return False if ``path`` already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _PUBLISH_LOCK:
            if not self.exists(path) and self._fs.rename(temp_path, self._path(path)):
                return True
        self._fs.delete(temp_path, False)
        if not self.exists(path):
            raise OSError(f"could not create {path}")
        return False
