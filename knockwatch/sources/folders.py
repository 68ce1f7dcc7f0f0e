"""Hadoop file system directory operations that Spark's readers and writers do not provide."""

from copy import copy

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._jvm = spark._jvm
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(self.location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        """Return the subdirectory ``name``."""
        child = copy(self)
        child.location = f"{self.location}/{name}".rstrip("/")
        child._path = self._new_path(child.location)
        return child

    def exists(self) -> bool:
        """Return whether a file or directory exists at this location."""
        return self._file_system.exists(self._path)

    def create(self) -> None:
        """Create the directory if the path does not exist."""
        if not self.exists():
            self._file_system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as one string; a Py4J call per entry would be slow for a large log.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._file_system.listStatus(self._path)
        )
        listing = self._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def delete(self) -> None:
        """Delete the directory recursively. Only use this on directories the caller created."""
        self._file_system.delete(self._path, True)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry in this directory. The target must not already exist."""
        target = self._new_path(self._path, new_name)
        if self._file_system.exists(target) or not self._file_system.rename(
            self._new_path(self._path, old_name), target
        ):
            raise OSError(
                f"Could not rename {old_name} to {new_name} in {self.location}"
            )
