"""Hadoop FileSystem helpers for paths on HDFS, object stores or local disk."""

import posixpath
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import SparkSession


def unique_name() -> str:
    """Generate a unique name that is valid in paths and SQL identifiers."""
    return f"t{uuid.uuid4().hex[:15]}"


class Folder:
    """A folder that may not exist yet. Methods take paths relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._spark = spark

    def path(self, rel_path: str) -> str:
        """Return the full path for use with Spark readers and writers."""
        return f"{self.root}/{rel_path}" if rel_path else self.root

    def address(self) -> str:
        """Return the absolute URI, as the catalog resolves relative paths against its warehouse."""
        return self._files.makeQualified(self._resolve("")).toString()

    def exists(self, rel_path: str = "") -> bool:
        """Return whether a file or folder exists at the path."""
        return self._files.exists(self._resolve(rel_path))

    def make(self, rel_path: str = "") -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._resolve(rel_path))

    def names(self, rel_path: str = "") -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(rel_path):
            return []
        entries = self._files.listStatus(self._resolve(rel_path))
        return sorted(entry.getPath().getName() for entry in entries)

    def stamp(self, rel_path: str = "") -> str:
        """Fingerprint a file, or a folder's files, by total size and latest modification time."""
        entries = list(self._files.listStatus(self._resolve(rel_path)))
        last_modified = max(
            (entry.getModificationTime() for entry in entries), default=0
        )
        return f"{sum(entry.getLen() for entry in entries)} bytes at {last_modified}"

    def create_text(self, rel_path: str, text: str) -> None:
        """Write a UTF-8 text file using ``create``."""
        self.create(rel_path, text.encode())

    def create(self, rel_path: str, content: bytes) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if the path exists."""
        temp_path = posixpath.join(posixpath.dirname(rel_path), f".{unique_name()}")
        stream = self._files.create(self._resolve(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            self.move(temp_path, rel_path)
        except OSError:
            self._files.delete(self._resolve(temp_path), False)
            raise

    def create_folder(self, rel_path: str, write_fn: Callable[[str], object]) -> None:
        """Create and populate a folder atomically. Raise ``FileExistsError`` if the path exists."""
        temp_path = f"_drafts/{unique_name()}"
        write_fn(self.path(temp_path))
        self.move(temp_path, rel_path)

    def move(self, source: str, target: str) -> None:
        """Rename a path without overwriting an existing target."""
        if self.exists(target):
            raise FileExistsError(self.path(target))
        self.make(posixpath.dirname(target))
        if not self._files.rename(self._resolve(source), self._resolve(target)):
            error_cls = FileExistsError if self.exists(target) else OSError
            raise error_cls(f"cannot rename {self.path(source)} to {self.path(target)}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _files(self):
        return self._resolve("").getFileSystem(self._spark._jsc.hadoopConfiguration())

    def _resolve(self, rel_path: str):
        return self._hadoop_path(self.path(rel_path))


class ManagedFolder(Folder):
    """A new, uniquely named folder. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}{unique_name()}")

    def discard(self) -> None:
        """Recursively delete the folder and everything this run wrote to it."""
        self._files.delete(self._resolve(""), True)
