"""File system operations missing from Spark's API. None of them deletes data."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

# Hadoop's URI scheme for files on a local disk or a mounted share.
MOUNTED = "file:"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


class ListedFile(NamedTuple):
    """A file's path, size and modification time."""

    path: str
    n_bytes: int
    modified_at: datetime

    @classmethod
    def of(cls, status: Any) -> ListedFile | None:
        """Create an instance from a Hadoop ``FileStatus``, or return None for a directory."""
        if not status.isFile():
            return None
        modified_at = datetime.fromtimestamp(
            status.getModificationTime() / 1000, timezone.utc
        )
        return cls(status.getPath().toString(), status.getLen(), modified_at)

    @classmethod
    def of_entry(cls, entry: os.DirEntry) -> ListedFile | None:
        """Create an instance from an ``os.DirEntry``, or return None if it is not a file."""
        if not entry.is_file():
            return None
        status = entry.stat()
        modified_at = datetime.fromtimestamp(
            status.st_mtime_ns // 10**6 / 1000, timezone.utc
        )
        return cls(MOUNTED + entry.path, status.st_size, modified_at)

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]


class FilePath:
    """A path whose file system is resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._parse = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._parse(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def with_suffix(self, suffix: str) -> FilePath:
        """Return a sibling path with ``suffix`` appended to the name."""
        return FilePath(self._spark, f"{self}{suffix}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def files(self) -> Iterator[ListedFile]:
        """Yield the files in this directory, using paginated listing where supported."""
        uri = self._files.makeQualified(self._path).toString()
        if uri.startswith(MOUNTED) and os.path.isdir(
            local_dir := uri.removeprefix(MOUNTED)
        ):
            # Hadoop would load the entire local listing and need several calls per file.
            with os.scandir(local_dir) as entries:
                yield from filter(None, map(ListedFile.of_entry, entries))
            return
        statuses = self._files.listStatusIterator(self._path)
        while statuses.hasNext():
            if file := ListedFile.of(statuses.next()):
                yield file

    def file_named(self, name: str) -> ListedFile | None:
        """Return the file called ``name`` in this directory, or None if there is no such file."""
        path = self._parse(f"{self}/{name}")
        return (
            ListedFile.of(self._files.getFileStatus(path))
            if self._files.exists(path)
            else None
        )

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file, which must not exist yet."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, target: FilePath) -> None:
        """Move to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")
