"""Filesystem operations that Spark's readers and writers do not provide.

Output is never overwritten. Each write goes to a new ``version=<n>`` folder that is marked complete
on success, and readers use the latest complete version. A rerun therefore replaces the previous
output atomically, and a failed rerun leaves it unchanged.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Empty marker file indicating that a folder was fully written.
COMPLETE_MARKER = "_COMPLETE"

# Codec for persistent tables. Ids are mostly digits, which Spark's default codec compresses poorly.
COMPRESSION = "zstd"


class Folder:
    """A folder at any URI that Spark can write to. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, for code that does not use Hadoop's default filesystem."""
        return self._files.makeQualified(self._resolve()).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._resolve(name))

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._resolve()).isDirectory()

    def children(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        statuses = self._files.listStatus(self._resolve(name))
        return sorted(status.getPath().getName() for status in statuses)

    def values_of(self, column: str, name: str = "") -> list[str]:
        """Return the partition values from a folder's ``<column>=<value>`` subfolder names."""
        prefix = f"{column}="
        return [
            n.removeprefix(prefix) for n in self.children(name) if n.startswith(prefix)
        ]

    def touch(self, name: str) -> None:
        """Create an empty file and any missing parent folders."""
        self._files.create(self._resolve(name), True).close()

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._resolve(name)).getLength()

    def modified_at(self, name: str = "") -> datetime:
        millis = self._files.getFileStatus(self._resolve(name)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC)

    def promote(self, staging_name: str, name: str) -> None:
        """Rename a staging folder from this run to its final name, which must not already exist."""
        target = self._resolve(name)
        self._files.mkdirs(target.getParent())
        if self.exists(name) or not self._files.rename(
            self._resolve(staging_name), target
        ):
            raise FileExistsError(f"another writer has taken {self.path}/{name}")

    def next_version(self, name: str = "") -> int:
        """Return a number above all existing versions, so a failed write's path is never reused."""
        return 1 + max(map(int, self.values_of("version", name)), default=0)

    def versions(self, name: str = "") -> list[str]:
        """Return the relative paths of all versions, complete or not, newest first."""
        numbers = sorted(map(int, self.values_of("version", name)), reverse=True)
        return [f"{name}/version={number}".lstrip("/") for number in numbers]

    def newest_version(self, name: str = "") -> str | None:
        """Return the path of the latest complete version, or None if there is none."""
        for version in self.versions(name):
            if self.exists(f"{version}/{COMPLETE_MARKER}"):
                return f"{self.path}/{version}"
        return None

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield the path for a new version and mark it complete if the block succeeds."""
        version = f"version={self.next_version()}"
        yield f"{self.path}/{version}"
        self.touch(f"{version}/{COMPLETE_MARKER}")

    def _resolve(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")
