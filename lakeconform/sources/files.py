"""File system operations that Spark's readers and writers lack, for any storage the session can access."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrameWriter, SparkSession

_ATOMIC_RENAME_SCHEMES = ("file", "hdfs")


class UnreadableTableError(OSError):
    """Raised when a table exists but has lost data. Treating it as empty would silently reset its history."""


class Folder:
    """A directory that may not exist yet. Methods take paths relative to it.

    An instance only deletes paths it created, so it never deletes data from an earlier run.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._made: set[str] = set()
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._store = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, rel_path: str):
        return self._hadoop_path(f"{self.path}/{rel_path}")

    @property
    def renames_atomically(self) -> bool:
        """Whether directory renames are atomic. Object stores move a directory one file at a time."""
        return self._store.getUri().getScheme() in _ATOMIC_RENAME_SCHEMES

    def exists(self, rel_path: str = "") -> bool:
        return self._store.exists(self._at(rel_path))

    def is_file(self, rel_path: str = "") -> bool:
        return self._store.isFile(self._at(rel_path))

    def names(self, rel_path: str = "") -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        if not self.exists(rel_path):
            return []
        entries = self._store.listStatus(self._at(rel_path))
        return sorted(entries[i].getPath().getName() for i in range(len(entries)))

    def size(self, rel_path: str) -> int:
        """Return the total size of a path in bytes, or 0 if it does not exist."""
        return (
            self._store.getContentSummary(self._at(rel_path)).getLength()
            if self.exists(rel_path)
            else 0
        )

    def mark(self, rel_path: str) -> None:
        """Create a marker file. It is empty, so its creation is atomic on every file system."""
        self._store.create(self._at(rel_path), False).close()
        self._made.add(rel_path)

    def read_text(self, rel_path: str) -> str | None:
        """Return the contents of a small file, or ``None`` if it does not exist."""
        if not self.exists(rel_path):
            return None
        with closing(self._store.open(self._at(rel_path))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, rel_path: str, text: str) -> None:
        """Create a small text file atomically."""
        with closing(
            self._store.create(self._at(f"{rel_path}.partial"), False)
        ) as stream:
            stream.write(text.encode())
        self.move(f"{rel_path}.partial", rel_path)

    def write_own(self, rel_path: str, writer: DataFrameWriter) -> None:
        """Write a working copy as Parquet and track its path so that ``discard`` can delete it."""
        writer.parquet(f"{self.path}/{rel_path}", "overwrite")
        self._made.add(rel_path)

    def move(self, source: str, target: str, into: Folder | None = None) -> None:
        """Move a path. The target must not exist, or Hadoop would nest the source inside it and report success."""
        into = into or self
        if into.exists(target):
            raise FileExistsError(f"{into.path}/{target}")
        destination = into._at(target)
        self._store.mkdirs(destination.getParent())
        if not self._store.rename(self._at(source), destination):
            raise OSError(
                f"could not move {self.path}/{source} to {into.path}/{target}"
            )
        self._made.discard(source)

    def discard(self, rel_path: str) -> None:
        """Delete a path if this instance created it; otherwise do nothing."""
        if rel_path in self._made:
            self._store.delete(self._at(rel_path), True)
            self._made.remove(rel_path)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a staging subdirectory that Spark's readers ignore, yield its name, and delete it on exit."""
        name = f"_staging-{uuid4().hex}"
        self._store.mkdirs(self._at(name))
        self._made.add(name)
        try:
            yield name
        finally:
            self.discard(name)
