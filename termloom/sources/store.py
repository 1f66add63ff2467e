"""A directory of Parquet tables with atomic multi-table commits.

Data is always written to new directories. A commit publishes a versioned JSON manifest that lists
each table's directories. An interrupted run leaves no visible changes, and readers get snapshot
isolation. A store supports one writer at a time.

Rows are returned as written. If appended rows need to be aggregated or supersede earlier ones, the
job that owns the table resolves them with its own aggregation.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termloom.sources.paths import FilePath, escape_glob

Resolver = Callable[[DataFrame], DataFrame]

# Parquet options for a Bloom filter on one column, sized adaptively for each row group.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#{}": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#{}": "14",
    "parquet.bloom.filter.fpp#{}": "0.0001",
    "parquet.bloom.filter.max.bytes": str(8 << 20),
}


@dataclass
class _ManifestEntry:
    """A table's manifest entry: its schema, data directories and write options."""

    schema: dict[str, Any]
    folders: list[str]
    options: dict[str, str]


class Store:
    """A snapshot of the tables under ``root``, as of the latest commit when the store was opened.

    ``properties`` holds metadata committed with the tables, such as the last batch applied.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.version = self._newest_version()
        manifest = (
            json.loads(self._manifest(self.version).read_text()) if self.version else {}
        )
        self.properties: dict[str, Any] = manifest.get("properties", {})
        self._tables = {
            name: _ManifestEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Read a table, raising ``FileNotFoundError`` if it does not exist."""
        if name not in self:
            raise FileNotFoundError(f"the store at {self.root} has no table {name!r}")
        table = self._tables[name]
        paths = [escape_glob(f"{self.root}/{folder}") for folder in table.folders]
        return self.spark.read.schema(StructType.fromJson(table.schema)).parquet(*paths)

    def get(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist."""
        return self.read(name) if name in self else None

    def live_folders(self) -> list[str]:
        """Return the data directories in use. Others can be vacuumed once their readers finish."""
        return [
            f"{self.root}/{name}"
            for table in self._tables.values()
            for name in table.folders
        ]

    def _manifest(self, version: int) -> FilePath:
        return FilePath(self.spark, f"{self.root}/commits/{version:010d}.json")

    def _newest_version(self) -> int:
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        latest, step = 0, 1
        while step:
            if self._manifest(latest + step).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


class Update(Store):
    """A writable view of a store. It reads its own writes; other readers see them after commit."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._opened_with = self._as_json()

    def write(self, name: str, df: DataFrame, lookup_by: str | None = None) -> None:
        """Overwrite a table.

        Parquet Bloom filters are written for the ``lookup_by`` column, so point lookups can skip
        row groups with no matching values.
        """
        options = {
            key.format(lookup_by): value for key, value in _BLOOM_FILTER_OPTIONS.items()
        }
        self._tables[name] = _ManifestEntry(
            df.schema.jsonValue(), [], options if lookup_by else {}
        )
        self.append(name, df)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table without reading or rewriting existing data."""
        table = self._tables.setdefault(
            name, _ManifestEntry(df.schema.jsonValue(), [], {})
        )
        folder = f"{name}/{self.version + 1}-{uuid.uuid4().hex[:12]}"
        df.write.options(**table.options).parquet(f"{self.root}/{folder}")
        table.folders.append(folder)

    def compact(self, **resolvers: Resolver) -> None:
        """Compact each multi-directory table into one directory, applying its resolver if given."""
        for name, table in self._tables.items():
            if len(table.folders) > 1:
                df, table.folders = self.read(name), []
                self.append(name, resolvers[name](df) if name in resolvers else df)

    def commit(self) -> None:
        """Commit pending changes, if any. Fails if another writer has committed concurrently."""
        if self._as_json() != self._opened_with:
            manifest_path = self._manifest(self.version + 1)
            temp_path = manifest_path.with_suffix(f".draft-{uuid.uuid4().hex[:12]}")
            temp_path.write_text(self._as_json())
            temp_path.rename(manifest_path)

    def _as_json(self) -> str:
        tables = {name: asdict(table) for name, table in self._tables.items()}
        return json.dumps({"tables": tables, "properties": self.properties}, indent=1)


@contextmanager
def updating(spark: SparkSession, root: str) -> Iterator[Update]:
    """Open a transaction on the store at ``root`` and commit it if the block succeeds."""
    txn = Update(spark, root)
    yield txn
    txn.commit()


def read_resolved(
    store: Store, name: str, resolver: Resolver, compact: bool = False
) -> DataFrame:
    """Read a table and apply ``resolver``.

    With ``compact``, first compact the store, replacing the appended rows with the resolved ones.
    """
    if not compact:
        return resolver(store.read(name))
    with updating(store.spark, store.root) as txn:
        txn.compact(**{name: resolver})
    return resolver(txn.read(name))
