"""Read an arbitrarily large directory with one file per document.

Spark keeps a scan's entire file listing in memory and returns no row for an empty file. This module
iterates over files lazily, from the file system's paginated listing or a list of names, and reads
them in bounded batches. For a large directory, each batch is written before the next is listed.
"""

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit, substring_index

from termloom.runtime import new_scratch_path, setting
from termloom.sources.paths import MOUNTED, FilePath, ListedFile, escape_glob

FILES_PER_PART = 50_000

# Above this many paths, Spark launches a separate listing job just to validate them.
_FILE_COUNT_THRESHOLD = 32
_BATCH_BYTES = 8 << 20
_MAX_CONCURRENT_LOOKUPS = 16
_HIDDEN_PREFIXES = (".", "_")

Item = TypeVar("Item")


def read_folder(
    spark: SparkSession, folder: str, names: Iterable[str] | None = None
) -> DataFrame:
    """Read a directory's UTF-8 files, including empty ones, as ``file_name, text, modified_at``.

    If given, ``names`` must be distinct; only those that exist are read, without listing the
    directory. Subdirectories and names that start with ``.`` or ``_`` are skipped.
    """
    files = (
        FilePath(spark, folder).files()
        if names is None
        else _find_existing_files(spark, folder, names)
    )
    batches = _iter_batches(
        file for file in files if not file.name.startswith(_HIDDEN_PREFIXES)
    )
    first_batch = next(batches, [])
    docs_df = _read_part(spark, first_batch)
    if len(first_batch) < FILES_PER_PART:
        return docs_df
    scratch_path = new_scratch_path(spark, "folder")
    # Coalesce to avoid writing small files: Spark's reader creates a task per few dozen inputs.
    n_cores = spark.sparkContext.defaultParallelism
    docs_df.coalesce(n_cores).write.parquet(scratch_path)
    for batch in batches:
        _read_part(spark, batch).coalesce(n_cores).write.parquet(
            scratch_path, mode="append"
        )
    return spark.read.schema(docs_df.schema).parquet(scratch_path)


def _find_existing_files(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> Iterator[ListedFile]:
    """Yield the named files that exist. Lookups run concurrently to speed up remote access."""
    directory = FilePath(spark, folder)
    with ThreadPoolExecutor(_MAX_CONCURRENT_LOOKUPS) as pool:
        for batch in _iter_batches(name for name in names if "/" not in name):
            yield from filter(None, pool.map(directory.file_named, batch))


def _iter_batches(items: Iterator[Item]) -> Iterator[list[Item]]:
    while batch := list(islice(items, FILES_PER_PART)):
        yield batch


def _read_part(spark: SparkSession, files: list[ListedFile]) -> DataFrame:
    nonempty_files = [file for file in files if file.n_bytes]
    use_direct_read = len(nonempty_files) > _FILE_COUNT_THRESHOLD and nonempty_files[
        0
    ].path.startswith(MOUNTED)
    scan_df = (
        _read_mounted_files(spark, nonempty_files)
        if use_direct_read
        else _scan_binary_files(spark, nonempty_files)
    )
    docs_df = scan_df.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("content").cast("string").alias("text"),
        col("modificationTime").alias("modified_at"),
    )
    if empty_file_rows := [
        (file.name, "", file.modified_at) for file in files if not file.n_bytes
    ]:
        arrow_table = pa.table(
            [pa.array(column) for column in zip(*empty_file_rows)], docs_df.columns
        )
        docs_df = docs_df.union(spark.createDataFrame(arrow_table))
    modified_at_utc = convert_timezone(None, lit("UTC"), "modified_at")
    return docs_df.withColumn("modified_at", modified_at_utc)


def _scan_binary_files(spark: SparkSession, files: list[ListedFile]) -> DataFrame:
    """Read ``path, content, modificationTime`` from any file system using Spark's reader."""
    # Spark validates the paths in a separate listing job, with one task per path by default.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    ):
        return spark.read.format("binaryFile").load(
            [escape_glob(file.path) for file in files]
        )


def _read_mounted_files(spark: SparkSession, files: list[ListedFile]) -> DataFrame:
    """Like :func:`_scan_binary_files`, but read mounted files directly on the executors.

    This avoids validating and caching each file's status on the driver.
    """

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, n_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), 1):
                with open(path.removeprefix(MOUNTED), "rb", buffering=0) as file:
                    contents.append(file.readall())
                n_bytes += len(contents[-1])
                if n_bytes >= _BATCH_BYTES or end == len(batch):
                    batch_slice = batch[end - len(contents) : end]
                    yield batch_slice.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, n_bytes = [], 0

    paths, _, mtimes = zip(*files)
    paths_df = spark.createDataFrame(
        pa.table({"path": paths, "modificationTime": mtimes})
    )
    return paths_df.mapInArrow(
        read_contents, "path string, modificationTime timestamp, content binary"
    )
