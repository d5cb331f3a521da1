"""Folder metadata operations on any file system that Spark supports."""

from __future__ import annotations

import threading
import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession

# Renaming onto an existing file fails on HDFS but overwrites it locally, so serialize renames across threads.
_RENAME_LOCK = threading.Lock()


def safe_folder_name(text: str) -> str:
    """Escape a job or table name as a single path segment, preventing path traversal."""
    name = quote(text, safe="").replace("%", "+")
    # Spark ignores paths that start with a dot or an underscore.
    return (
        f"+{ord(name[0]):02X}{name[1:]}" if name.startswith((".", "_")) else name or "+"
    )


class Folder:
    """A folder accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._locate(name))

    def is_file(self) -> bool:
        return self._files.isFile(self._locate())

    def is_mounted(self) -> bool:
        """Check whether the folder is on a local or network disk, rather than in a store such as HDFS or S3."""
        return self._files.getUri().getScheme() == "file"

    def make(self, name: str = "") -> None:
        self._files.mkdirs(self._locate(name))

    def size(self, name: str = "") -> int:
        """Return the total size of `name` in bytes, including subfolders."""
        if not self.exists(name):
            raise FileNotFoundError(f"there is nothing at {self.child(name)}")
        return self._files.getContentSummary(self._locate(name)).getLength()

    def names(self, name: str = "") -> list[str]:
        """Return the sorted names of the entries directly under `name`, excluding those that Spark ignores."""
        if not self.exists(name):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._locate(name))
        )
        return sorted(entry for entry in names if not entry.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a text file atomically. Return False if `name` already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> bool:
        """Rename a fully written temporary entry to `name`. Return False if `name` already exists."""
        with _RENAME_LOCK:
            if not self.exists(name) and self._files.rename(
                self._locate(temp_name), self._locate(name)
            ):
                return True
        if not self.exists(name):
            raise OSError(f"could not publish {self.child(name)}")
        return False

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Only use this for entries the caller created in the same run."""
        if not name:
            raise ValueError("a folder cannot remove itself")
        self._files.delete(self._locate(name), True)

    def _locate(self, name: str = ""):
        return self._new_path(self.child(name) if name else self.path)
