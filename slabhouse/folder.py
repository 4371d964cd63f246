"""Minimal wrapper around the Hadoop FileSystem API, for any file system that Spark supports."""

import uuid
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def get_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a `Folder.uri`. Python tasks can't use Spark's JVM file systems."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@dataclass(frozen=True)
class Folder:
    """A directory on local disk, HDFS or an object store. `folder / name` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def _matches(self, pattern: str):
        return self._file_system.globStatus((self / pattern)._path) or ()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the directory is missing."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None, without fetching the others from the JVM."""
        statuses = self._matches(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def read_file(self, name: str) -> str:
        with closing(self._file_system.open((self / name)._path)) as file:
            return file.readAllBytes().decode()

    def create_file(self, name: str, content: str) -> bool:
        """Create a small file atomically. Return False if it already exists."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        target = self / name
        with closing(self._file_system.create(temp_file._path, False)) as file:
            file.write(content.encode())
        if self._file_system.exists(target._path) or not self._file_system.rename(
            temp_file._path, target._path
        ):
            temp_file.remove()
            return False
        return True

    def make(self) -> "Folder":
        self._file_system.mkdirs(self._path)
        return self

    def remove(self) -> None:
        """Delete the directory recursively. Only use this on directories created by the current run."""
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)
