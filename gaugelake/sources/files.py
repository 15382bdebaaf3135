"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILES_PER_PAGE = 200_000

_GLOB_CHARACTERS = "*?[]{}\\"


class FileEntry(NamedTuple):
    """Metadata for one file in a directory listing."""

    path: str
    modified_ms: int
    size_bytes: int


def plain_path(uri: str) -> str:
    """Normalize a percent-encoded Spark file URI to the path format used by ``Folder`` and listings."""
    return unquote(uri).replace(":///", ":/", 1)


def source_file() -> Column:
    """Return each scanned row's source file path, in the same format as ``plain_path``."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )


class Folder:
    """A directory whose file system is resolved from its path and the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._store = self._hadoop_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._store.makeQualified(self._hadoop_path(path)).toString()
        if any(character in self.path for character in _GLOB_CHARACTERS):
            raise ValueError(
                f"Spark would read {self.path} as a pattern; choose a path without {_GLOB_CHARACTERS}"
            )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._store.mkdirs(self._at(name))

    def exists(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._store.exists(self._at(name))

    def find(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._store.globStatus(self._at(pattern)) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, or None if nothing matches."""
        matches = self._store.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def walk(self) -> Iterator[FileEntry]:
        """Recursively yield all files, including hidden and empty ones."""
        pending_dirs = [self._at("")] if self.exists("") else []
        while pending_dirs:
            for status in self._store.listStatus(pending_dirs.pop()):
                if status.isDirectory():
                    pending_dirs.append(status.getPath())
                else:
                    yield FileEntry(
                        status.getPath().toString(),
                        status.getModificationTime(),
                        status.getLen(),
                    )

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._store.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"drafts/{uuid.uuid4().hex}")
        stream = self._store.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._store.mkdirs(self._at(name).getParent())
        if self.exists(name) or not self._store.rename(temp_path, self._at(name)):
            self._store.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")


class UniqueFolder(Folder):
    """A randomly named directory. Exclusive ownership makes it the only folder type that is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex[:16]}")

    def discard(self) -> None:
        """Delete the directory and everything this run wrote to it."""
        self._store.delete(self._hadoop_path(self.path), True)

    def discard_partition(self, column: str, value: str) -> None:
        """Delete the ``column=value`` partition that this run wrote to the directory."""
        for status in self._store.listStatus(self._at("")):
            if status.getPath().getName() == f"{column}={value}":
                self._store.delete(status.getPath(), True)

    def discard_files(self, files_df: DataFrame) -> None:
        """Delete the files whose ``path`` is in ``files_df``. Paths outside this directory are ignored."""
        for batch in batched(files_df.select("path").toLocalIterator(), FILES_PER_PAGE):
            paths = {row.path for row in batch}
            for file in sorted(file for file in self.walk() if file.path in paths):
                if not self._store.delete(self._hadoop_path(file.path), False):
                    raise OSError(f"Could not remove {file.path}")
