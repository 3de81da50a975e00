"""Directory listing and small-file I/O on any file system that Spark can write to."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedFolder:
    """A folder accessible from every node in the cluster."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _path(self, name: str):
        return self._new_path(f"{self.location}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified location, including its scheme."""
        return self._fs.makeQualified(self._new_path(self.location)).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def is_file(self) -> bool:
        """Return whether the location is a file rather than a folder."""
        return self._fs.getFileStatus(self._new_path(self.location)).isFile()

    def names(self, pattern: str) -> list[str]:
        """List the names that match a glob pattern, in ascending order."""
        return [
            entry.getPath().getName()
            for entry in self._fs.globStatus(self._path(pattern)) or []
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically; raise `FileExistsError` if it already exists."""
        temp_path = self._path(f".draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self.location}/{name}")

    def make_temporary_folder(self) -> str:
        """Create a subfolder that is deleted when the application exits, and return its location."""
        name = f"tmp-{uuid4().hex}"
        self._fs.mkdirs(self._path(name))
        self._fs.deleteOnExit(self._path(name))
        return f"{self.location}/{name}"

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Yield the location of a new subfolder, and delete it recursively when the `with` block exits."""
        location = self.make_temporary_folder()
        try:
            yield location
        finally:
            self._fs.delete(self._new_path(location), True)
