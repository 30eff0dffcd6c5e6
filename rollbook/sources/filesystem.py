"""Filesystem operations that jobs need in addition to DataFrame reads and writes."""

from __future__ import annotations

import copy
import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A path on any filesystem accessible to the session: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(path)
        self._filesystem = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._text = self._filesystem.makeQualified(jvm_path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        child = copy.copy(self)
        child._text = f"{self._text.rstrip('/')}/{name}"
        return child

    @property
    def _path(self):
        return self._hadoop_path(self._text)

    def uri_path(self) -> str:
        """Return the percent-encoded URI path, without scheme or host."""
        return self._path.toUri().getRawPath()

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def child_names(self) -> list[str]:
        """List the names of this directory's immediate children."""
        return [
            status.getPath().getName()
            for status in self._filesystem.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._filesystem.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._filesystem.mkdirs(self._path)

    def read_text(self) -> str:
        """Read the entire contents of a small file as text."""
        stream = self._filesystem.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, contents: bytes) -> None:
        """Create a small file atomically. Never overwrites an existing file."""
        temp_path = self._hadoop_path(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._filesystem.create(temp_path, False)
        try:
            stream.write(contents)
        finally:
            stream.close()
        if self.exists() or not self._filesystem.rename(temp_path, self._path):
            self._filesystem.delete(temp_path, False)
            raise FileExistsError(self._text)

    def remove(self) -> None:
        """Delete a directory recursively. Use only on directories created by the running job."""
        self._filesystem.delete(self._path, True)
