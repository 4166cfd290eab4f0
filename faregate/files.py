"""Read and write small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._path.toString()

    def size(self) -> int:
        """Return the total size in bytes of all files under the path, which may also be a single file."""
        return self._file_system.getContentSummary(self._path).getLength()

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._new_path(self._path, name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        entries = (
            self._file_system.globStatus(self._new_path(self._path, pattern)) or []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def read(self, name: str) -> str:
        with closing(
            self._file_system.open(self._new_path(self._path, name))
        ) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = f"{self.uri}/.draft-{uuid.uuid4().hex}"
        with closing(
            self._file_system.create(self._new_path(temp_path), False)
        ) as stream:
            stream.write(text.encode())
        self.move_in(temp_path, name)

    def move_in(self, source_path: str, name: str) -> None:
        """Move a fully written file or directory into this directory as ``name``, which must not exist yet."""
        target_path = self._new_path(self._path, name)
        self._file_system.mkdirs(self._path)
        if self.has(name) or not self._file_system.rename(
            self._new_path(source_path), target_path
        ):
            raise FileExistsError(f"{self.uri}/{name}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories that this process created and named."""
        self._file_system.delete(self._path, True)
