"""File operations on any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.sql import SparkSession

# Delimiter used to fetch a listing from the JVM as a single string. It never occurs in a path.
_PATH_LIST_DELIMITER = "\n//\n"


def strip_scheme(uri: str) -> str:
    """Return the path component of a URI, which Spark and Hadoop format identically."""
    return re.sub(r"^\w+:(//[^/]*)?", "", uri)


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark treats every path as a glob."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Location:
    """A Hadoop path wrapper for file operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return (
            self.exists()
            and self._file_system.getFileStatus(self._hadoop_path).isFile()
        )

    def total_size(self) -> int:
        """Return the total size of the directory's contents in bytes."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._file_system.getFileStatus(self._hadoop_path).getLen()

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the path is missing."""
        listing = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else None
        )
        names = (uri.rpartition("/")[2] for uri in self._uris(listing))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, pattern: str) -> list[str]:
        """Return the URIs under this directory that match a glob, including hidden ones."""
        escaped_root = Location(self.spark, literal_pattern(self.path))
        return self._uris(
            self._file_system.globStatus((escaped_root / pattern)._hadoop_path)
        )

    def file_sizes(self) -> dict[str, int]:
        """Map the URI of each non-hidden file at or under this path to its size in bytes."""
        sizes = {}
        for uri, status in self._entries():
            if status.isDirectory():
                sizes.update(Location(self.spark, uri).file_sizes())
            else:
                sizes[uri] = status.getLen()
        return sizes

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file. Fail if it already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_as(self, target: Location) -> None:
        """Rename a fully written file or directory to `target`, which must not exist."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(
                f"{target.path} was written by another job in the meantime"
            )

    def _uris(self, listing) -> list[str]:
        if listing is None or not len(listing):
            return []
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            listing
        )
        scala_seq = getattr(
            self.spark._jvm, "scala.runtime.ScalaRunTime"
        ).genericWrapArray(paths)
        return scala_seq.mkString(_PATH_LIST_DELIMITER).split(_PATH_LIST_DELIMITER)

    def _entries(self) -> list[tuple]:
        if not self.exists():
            return []
        listing = self._file_system.listStatus(self._hadoop_path)
        entries = [(status.getPath().toString(), status) for status in listing]
        return [
            pair
            for pair in entries
            if not pair[0].rpartition("/")[2].startswith(("_", "."))
        ]
