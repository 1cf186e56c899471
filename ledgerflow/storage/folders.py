"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop configuration, so paths resolve the same way as in Spark.
"""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob patterns."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Folder:
    """A folder on any file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._new_path(self._system.makeQualified(hadoop_path).toString())

    @property
    def location(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._path.toString().rstrip("/")

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def exists(self, name: str = ".") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._system.exists(self._new_path(self._path, name))

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._new_path(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._new_path(self._path, f"_{name}")
        with closing(self._system.create(temp_path, True)) as stream:
            stream.write(text.encode())
        if not self._system.rename(temp_path, self._new_path(self._path, name)):
            raise FileExistsError(f"{self.location}/{name}")


class TemporaryFolder(Folder):
    """A newly created folder, deleted when its `with` block exits or, at the latest, on application exit."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._system.exists(self._path):
            raise FileExistsError(self.location)
        self.create()
        self._system.deleteOnExit(self._path)

    def __enter__(self) -> str:
        return self.location

    def __exit__(self, *exc_info: object) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
