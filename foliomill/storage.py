"""File system operations that Spark's reader and writer lack, for any scheme Hadoop supports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class StoragePath:
    """A local, HDFS or object-store path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._handle.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path. A catalog would resolve a relative path against its warehouse directory."""
        return self._files.makeQualified(self._handle).toString()

    def local_path(self) -> str | None:
        """Return the local file system path, or None if the path is not on a local or mounted disk."""
        uri = self._files.makeQualified(self._handle).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._handle)

    def is_folder(self) -> bool:
        """Return whether this path is an existing folder."""
        return self.exists() and self._files.getFileStatus(self._handle).isDirectory()

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self.exists() and not self.is_folder()

    def child_names(self) -> Iterator[str]:
        """Yield the names of this folder's direct children in arbitrary order, or nothing if it does not exist."""
        for status in self._files.listStatus(self._handle) if self.exists() else ():
            yield status.getPath().getName()

    def write_bytes(self, content: bytes) -> None:
        """Write a small binary file, overwriting any existing file."""
        with closing(self._files.create(self._handle, True)) as stream:
            stream.write(content)

    def write_text(self, text: str = "") -> None:
        """Write a small text file, such as a marker or a schema."""
        self.write_bytes(text.encode())

    def read_bytes(self) -> bytes:
        """Read a small file as bytes."""
        with closing(self._files.open(self._handle)) as stream:
            return bytes(stream.readAllBytes())

    def read_text(self) -> str:
        """Read a small file as text."""
        return self.read_bytes().decode()

    def discard(self) -> None:
        """Delete this path recursively. Use only for uniquely named scratch paths the caller has just created."""
        self._files.delete(self._handle, True)
