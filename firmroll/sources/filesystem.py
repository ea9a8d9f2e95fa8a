"""File listing and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def listed_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a scan, without moving the list out of the JVM."""
    spark = scan_df.sparkSession
    uris = _sequence(spark._jvm, scan_df._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def count_files(scan_df: DataFrame) -> int:
    """Return the number of input files in a scan."""
    return len(scan_df._jdf.inputFiles())


def listed_bytes(scan_df: DataFrame) -> int:
    """Return the total size of a scan's input files in bytes."""
    return int(str(scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


class Location:
    """A file or directory identified by a Hadoop path or URI."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The URI with scheme and authority, which resolves identically on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match the glob ``pattern``."""
        statuses = self._fs.globStatus(self._new_path(self._path, pattern))
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return _java_array_to_strings(self._jvm, paths)

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def rename(self, new_name: str) -> None:
        """Rename this file within its directory."""
        if not self._fs.rename(
            self._path, self._new_path(self._path.getParent(), new_name)
        ):
            raise OSError(f"cannot rename {self.uri} to {new_name}")

    def move_to(self, path: str) -> None:
        """Move this file or directory to a new path on the same file system."""
        target = self._new_path(path)
        if not (
            self._fs.mkdirs(target.getParent()) and self._fs.rename(self._path, target)
        ):
            raise OSError(f"cannot move {self.uri} to {path}")

    def remove(self) -> None:
        """Delete this directory recursively. Use only for this run's temporary directories."""
        self._fs.delete(self._path, True)

    def read_text(self) -> str:
        """Read this entire file as UTF-8 text. Intended for small files."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.uri)


def _sequence(jvm, array):
    return getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(array)


def _java_array_to_strings(jvm, array) -> list[str]:
    """Convert a Java array to a list of Python strings."""
    joined = _sequence(jvm, array).mkString("\0")
    return joined.split("\0") if joined else []
