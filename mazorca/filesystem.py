"""Directory listing and small-file I/O on the file system that Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_collections import JavaArray
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# PySpark transfers lists to and from the JVM with one Py4J call per item. Joining paths with a
# character that cannot appear in them transfers the whole list in a single call.
_PATH_DELIMITER = "\0"
_STRING_UTILS = "org.apache.hadoop.util.StringUtils"


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at this exact path."""
        return self._fs.exists(self._path(path))

    def all_listable(self, paths: Sequence[str]) -> bool:
        """Return whether every path is a file or a listable directory, without expanding globs."""
        string_utils = getattr(self._spark._jvm, _STRING_UTILS)
        try:
            self._fs.listStatus(
                string_utils.stringToPath(_to_java_string_array(self._spark, paths))
            )
        except Py4JJavaError:
            return False
        return True

    def matching(self, pattern: str) -> list[str]:
        """Return the files and directories that match a glob pattern."""
        statuses = self._fs.globStatus(self._path(pattern)) or ()
        return [status.getPath().toString() for status in statuses]

    def names(self, folder: str) -> list[str]:
        """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
        if not self.exists(folder):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def create_text(self, path: str, text: str) -> None:
        """Write a new UTF-8 file atomically."""
        self.create_bytes(path, text.encode("utf-8"))

    def create_bytes(self, path: str, content: bytes) -> None:
        """Write a new file atomically."""
        parent = path.rpartition("/")[0]
        temp_path = f"{parent}/_{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"cannot move {source} to {target}")

    def fresh_path(self, parent: str, prefix: str) -> str:
        """Generate a unique path and register it as owned by this instance."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._own.add(path)
        return path

    def remove_own(self, path: str) -> None:
        """Delete a directory returned by this instance's ``fresh_path``; reject any other path."""
        if path not in self._own:
            raise PermissionError(f"{path} was not made in this run")
        self._own.remove(path)
        self._fs.delete(self._path(path), True)

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named directory and delete it when the context exits."""
        path = self.fresh_path(parent, prefix)
        self.make_folder(path)
        try:
            yield path
        finally:
            self.remove_own(path)

    def application_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        path = self.fresh_path(parent, prefix)
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))
        return path


def load_paths(
    spark: SparkSession, reader: DataFrameReader, paths: Sequence[str]
) -> DataFrame:
    """Run ``reader.load(paths)`` without a Py4J call per path."""
    return DataFrame(reader._jreader.load(_to_java_string_array(spark, paths)), spark)


def list_input_files(df: DataFrame) -> list[str]:
    """Return ``df.inputFiles()`` without a Py4J call per file."""
    string_utils = getattr(df.sparkSession._jvm, _STRING_UTILS)
    joined_paths = string_utils.join(_PATH_DELIMITER, df._jdf.inputFiles())
    return joined_paths.split(_PATH_DELIMITER) if joined_paths else []


def _to_java_string_array(spark: SparkSession, paths: Sequence[str]) -> JavaArray:
    delimiter_pattern = getattr(spark._jvm, "java.util.regex.Pattern").compile(
        _PATH_DELIMITER
    )
    return delimiter_pattern.split(_PATH_DELIMITER.join(paths), -1)
