"""A minimal Hadoop FileSystem wrapper that works with any file system Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or local disk. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._own_names: set[str] = set()
        self._hadoop_path = getattr(
            spark.sparkContext._jvm, "org.apache.hadoop.fs.Path"
        )
        location = self._hadoop_path(path)
        self._files = location.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        # Fully qualify the path, because the catalog and readers resolve relative paths differently.
        self.path = self._files.makeQualified(location).toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def holds(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._child(name))

    def last_number(self, suffix: str) -> int:
        """Find the highest file number by exponential search, or 0 if none. Numbers must be contiguous from 1."""
        number, step = 0, 1
        while step:
            number, step = (
                (number + step, step * 2)
                if self.holds(f"{number + step}{suffix}")
                else (number, step // 2)
            )
        return number

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.holds(name) and self._files.rename(temp_path, self._child(name))

    def new_temporary(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted on application exit, and return its unique name."""
        name = self.new_name(f"{prefix}-")
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        return name

    def new_name(self, prefix: str) -> str:
        """Generate a unique subfolder name and register it as owned by this instance."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._own_names.add(name)
        return name

    def owns(self, name: str) -> bool:
        """Return whether this instance generated the subfolder's name and is therefore allowed to delete it."""
        return name in self._own_names

    def remove(self, name: str) -> None:
        """Delete a subfolder owned by this instance. Raise ``KeyError`` for any other name."""
        self._own_names.remove(name)
        self._files.cancelDeleteOnExit(self._child(name))
        self._files.delete(self._child(name), True)
