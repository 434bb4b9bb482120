"""Folder operations using the Hadoop FileSystem API, supporting any URI that Spark can read."""

import threading
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import SparkSession

# Serialise file creation across threads: unlike HDFS, a local rename overwrites an existing file.
_CREATE_LOCK = threading.Lock()


class Folder:
    """A folder on the cluster's storage. All names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._store = self._new_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._reserved: set[str] = set()

    def path(self, name: str) -> str:
        """Return the full path of ``name``."""
        return f"{self.root}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether any path matches ``name``, which defaults to the folder itself."""
        return len(self._matches(name)) > 0

    def names(self, pattern: str) -> list[str]:
        """Return the basenames of all paths matching a glob, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names(pattern)`` without fetching the other names."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of ``name``, which defaults to the whole folder."""
        return self._store.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._store.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> bool:
        """Create a small file atomically. If it exists, leave it unchanged and return False."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        with _CREATE_LOCK:
            if self.exists(name):
                return False
            stream = self._store.create(self._locate(temp_name), False)
            try:
                stream.write(content)
            finally:
                stream.close()
            return self._store.rename(self._locate(temp_name), self._locate(name))

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subfolder within this folder."""
        target = self._locate(new_name)
        self._store.mkdirs(target.getParent())
        if not self._store.rename(self._locate(name), target):
            raise OSError(f"could not move {self.path(name)} to {self.path(new_name)}")

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time."""
        self._store.setTimes(self._locate(name), epoch_millis, -1)

    def reserve(self, prefix: str) -> str:
        """Reserve and return a unique subfolder name. Only reserved subfolders can be deleted."""
        name = f"{prefix}{uuid4().hex}"
        self._reserved.add(name)
        return name

    def claim(self, names: Iterable[str]) -> str:
        """Create and reserve the first subfolder in ``names`` that no other writer has created."""
        available = (name for name in names if not self.exists(name))
        name = next(name for name in available if self.create(f"{name}/_claimed", b""))
        self._reserved.add(name)
        return name

    @property
    def reserved(self) -> frozenset[str]:
        """The subfolders that this instance has reserved and not deleted."""
        return frozenset(self._reserved)

    def owns(self, name: str) -> bool:
        """Return whether ``name`` is a subfolder reserved by this instance or its direct child."""
        parent, _, basename = name.rpartition("/")
        return name in self._reserved or (parent in self._reserved and basename != "..")

    def delete(self, name: str) -> None:
        """Delete a subfolder, raising ``PermissionError`` unless this instance ``owns`` it."""
        if not self.owns(name):
            raise PermissionError(f"{self.path(name)} was not made in this run")
        if not self._store.delete(self._locate(name), True):
            raise OSError(f"could not delete {self.path(name)}")
        self._reserved.discard(name)

    def _locate(self, name: str):
        return self._new_path(self.path(name))

    def _matches(self, pattern: str):
        return self._store.globStatus(self._locate(pattern)) or []
