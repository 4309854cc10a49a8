"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        input_path = self._hadoop_path(os.fspath(path))
        self._files = input_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(input_path).toString()

    def child(self, name: str) -> str:
        """Return the fully qualified path of an entry."""
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether an entry (by default, the directory itself) exists."""
        return self._files.exists(self._entry(name))

    def names(self, name: str = "") -> list[str]:
        """List the sorted entries of this directory or a subdirectory, or [] if it is missing."""
        if not self.exists(name):
            return []
        statuses = self._files.listStatus(self._entry(name))
        return sorted(status.getPath().getName() for status in statuses)

    def contains(self, other: "Folder") -> bool:
        """Return whether `other` is this directory or a descendant, resolving local symlinks."""
        return other._resolved().startswith(self._resolved())

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, raising FileExistsError if the target already exists."""
        target = self._entry(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._entry(name), target
        ):
            raise FileExistsError(self.child(new_name))

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Callers must pass only names they generated in this run."""
        self._files.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._hadoop_path(self.child(name))

    def _resolved(self) -> str:
        path = self.path
        if path.startswith("file:"):
            path = os.path.realpath(path.removeprefix("file:"))
        return path.rstrip("/") + "/"
