"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


class Location:
    """A path resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, so task code and Spark resolve the same location."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM, because one Py4J call per path would be much slower.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path)
        )
        joined = self._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Yield each file's name, modification time in microseconds and size, paginating lazily."""
        entries = self._fs.listStatusIterator(self._path)
        while entries.hasNext():
            if (entry := entries.next()).isFile():
                yield entry.getPath().getName(), entry.getModificationTime() * 1000, entry.getLen()

    def read_bytes(self) -> bytes:
        """Read the entire contents of a small file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        temp_path = self._path.suffix(".draft")
        stream = self._fs.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def rename(self, new_name: str) -> None:
        """Rename the file within its parent directory."""
        target = self._jvm.org.apache.hadoop.fs.Path(self._path.getParent(), new_name)
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise FileExistsError(target.toString())

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._path, True)


def arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `Location.uri` to an Arrow file system and path for use inside a task."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", quote(uri, safe="/:@")))


def count_listed_files(df: DataFrame) -> int:
    """Return the number of input files Spark listed for a scan."""
    return len(df._jdf.inputFiles())
