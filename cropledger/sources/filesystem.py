"""Small-file I/O through the Hadoop FileSystem API, supporting any path that Spark can read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on the cluster's file system or object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme and host."""
        return self._fs.makeQualified(self._path).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host, for use on any cluster node."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def is_within(self, other: HadoopPath) -> bool:
        """Return whether this path is ``other`` or one of its descendants."""
        self_uri, other_uri = (
            f"{p._fs.makeQualified(p._path).toString()}/" for p in (self, other)
        )
        return self_uri.startswith(other_uri)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def total_bytes(self) -> int:
        """Return the total size of all files under this directory, recursively."""
        return self._fs.getContentSummary(self._path).getLength()

    def filled_files(self) -> Iterator[str]:
        """Recursively yield the absolute paths of non-empty files under this directory."""
        pending_dirs = [self._path]
        while pending_dirs:
            for status in self._fs.listStatus(pending_dirs.pop()):
                if status.isDirectory():
                    pending_dirs.append(status.getPath())
                elif status.getLen():
                    yield status.getPath().toUri().getPath()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish_bytes(text.encode())

    def publish_bytes(self, content: bytes) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_file = HadoopPath(self._spark, f"{self}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self} was written by another run")

    def new_temporary_folder(self, prefix: str) -> HadoopPath:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._new_subfolder(prefix)
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[HadoopPath]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = self._new_subfolder(prefix)
        try:
            yield temp_dir
        finally:
            self._fs.delete(temp_dir._path, True)

    def _new_subfolder(self, prefix: str) -> HadoopPath:
        subdir = self / f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(subdir._path)
        return subdir
