"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def uri_of(self, name: str) -> str:
        """Return an entry's fully qualified URI, which is valid from any working directory."""
        return self._system.makeQualified(self._child(name)).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries that match a glob."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def uris(self, pattern: str) -> list[str]:
        """Return the full URIs of the entries that match a glob."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last item of ``names(pattern)`` without fetching the others."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a file atomically. If concurrent writers use the same name, all but one get False."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            return self._claim(temp_path, target_path)
        finally:
            self._system.delete(temp_path, False)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target already exists."""
        target_path = self._child(new_name)
        self._system.mkdirs(target_path.getParent())
        if self.has(new_name) or not self._system.rename(
            self._child(name), target_path
        ):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}.")

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = self._make_unique(prefix)
        self._system.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the ``with`` block exits."""
        name = self._make_unique(prefix)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._system.delete(self._child(name), True)

    def _claim(self, temp_path, target_path) -> bool:
        """Atomically publish a file at ``target_path`` in the same directory. Return False if the target exists.

        HDFS rename provides this guarantee. POSIX rename would overwrite the target, so a hard link is used there.
        """
        uri = self._system.resolvePath(temp_path).toUri()
        if uri.getScheme() != "file":
            return self._system.rename(temp_path, target_path)
        try:
            os.link(
                uri.getPath(),
                os.path.join(os.path.dirname(uri.getPath()), target_path.getName()),
            )
        except FileExistsError:
            return False
        return True

    def _make_unique(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._child(name))
        return name

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return self._system.globStatus(self._child(pattern)) or []
