"""File system operations that Spark's readers and writers don't provide."""

import uuid
from collections.abc import Collection

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system available to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def full_path(self) -> str:
        """Return the normalized, fully qualified path."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._fs.exists(self._hadoop_path(self / name))

    def data_files(self, name: str) -> tuple[int, int]:
        """Return a subdirectory's data file count and total size in bytes."""
        size_bytes = self._fs.getContentSummary(
            self._hadoop_path(self / name)
        ).getLength()
        return self.count(f"{name}/part-*"), size_bytes

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the entries matching a glob, in ascending order."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def count(self, pattern: str) -> int:
        """Count the entries matching a glob."""
        return len(self._matches(pattern))

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, without fetching the others."""
        entries = self._matches(pattern)
        return entries[len(entries) - 1].getPath().getName() if len(entries) else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_once(self, name: str, content: str | bytes) -> bool:
        """Create a file atomically. Return False if it already exists."""
        temp_path = self._hadoop_path(self / f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        target_path = self._hadoop_path(self / name)
        if not self._fs.exists(target_path) and self._fs.rename(temp_path, target_path):
            return True
        self._fs.delete(temp_path, False)
        return False

    def _matches(self, pattern: str):
        escaped_root = "".join(f"\\{c}" if c in "*?[]{}\\" else c for c in self.path)
        return self._fs.globStatus(self._hadoop_path(f"{escaped_root}/{pattern}")) or []


class OwnedFolder(Folder):
    """A randomly named directory owned by this process. Only owned directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self._made = self._hadoop_path(self.path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.cancelDeleteOnExit(self._made)
        self._fs.delete(self._made, True)

    def remove_parts(self, names: Collection[str]) -> None:
        """Delete the partition directories with the given names."""
        for entry in self._matches("*=*"):
            if entry.getPath().getName() in names:
                self._fs.delete(entry.getPath(), True)


class TemporaryFolder(OwnedFolder):
    """A new directory under ``parent``, deleted on application exit if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "viewmart-temporary-")
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)
