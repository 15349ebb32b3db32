"""Directory operations on the Hadoop file system that Spark resolves for a path."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = self._files.makeQualified(self._new_path(path)).toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._new_path(self.path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this directory."""
        statuses = self._files.globStatus(self._new_path(self.path, pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def files(self, pattern: str) -> list[str]:
        """Return the names of the files in this directory that match ``pattern``."""
        statuses = self._files.globStatus(self._new_path(self.path, pattern)) or []
        return [status.getPath().getName() for status in statuses if status.isFile()]

    def hand_over(self, name: str, target: str) -> None:
        """Move a subdirectory to ``target``, which must be on the same file system and must not exist yet."""
        source_path = self._new_path(self.path, name)
        target_path = self._new_path(target)
        if self._files.exists(target_path) or not self._files.rename(
            source_path, target_path
        ):
            raise OSError(f"{source_path.toString()} could not be moved to {target}")

    def write(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._new_path(self.path, name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def make(self, name: str) -> None:
        """Create a subdirectory."""
        self._files.mkdirs(self._new_path(self.path, name))

    def touch(self, name: str) -> None:
        """Create an empty file if it doesn't already exist."""
        self._files.createNewFile(self._new_path(self.path, name))

    def make_temporary(self, name: str) -> str:
        """Create a new subdirectory that is deleted on application exit, and return its path."""
        temp_path = self._new_path(self.path, name)
        if self._files.exists(temp_path):
            raise FileExistsError(temp_path.toString())
        self._files.mkdirs(temp_path)
        self._files.deleteOnExit(temp_path)
        return temp_path.toString()

    def remove_temporary(self) -> None:
        """Delete this directory now if :meth:`make_temporary` created it in this application; otherwise do nothing."""
        if self._files.cancelDeleteOnExit(self._new_path(self.path)):
            self._files.delete(self._new_path(self.path), True)
