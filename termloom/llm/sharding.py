"""Shuffle a corpus of any size into training shards with a two-pass external shuffle.

The first pass assigns rows to buckets by a seeded hash. The second loads one bucket at a time and
permutes it with Fisher-Yates. The concatenated buckets form a uniformly random permutation of the
corpus (Sanders, 1998), which is split into shards of equal size.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from termloom.llm.rows import KeyBloomFilter, get_columns, unfold
from termloom.runtime import materialize_with_metrics, shuffle_partition_count


def shuffle_into_shards(
    documents: DataFrame,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = 24 << 20,
    buckets_per_task: int = 64,
) -> DataFrame:
    """Randomly assign each row a 0-based ``shard`` and a contiguous 0-based ``slot`` within it.

    Shard row counts differ by at most one. A task holds about ``bucket_bytes`` of rows in memory.
    If there are more buckets than shuffle partitions, each task streams up to ``buckets_per_task``
    buckets, which limits the number of tasks and files. The order depends only on the rows, the
    seed and ``bucket_bytes``, so it is deterministic across task retries and clusters.

    All rows and columns are preserved, including nulls, except that existing ``shard`` and ``slot``
    columns are replaced. Duplicate rows are shuffled independently. With fewer rows than shards,
    the trailing shards are empty.
    """
    if min(n_shards, buckets_per_task) < 1:
        raise ValueError("there must be at least one shard, and one bucket per task")
    rows = documents.select(
        struct(*get_columns(documents, "shard", "slot")).alias("row")
    )
    keyed, n_bytes = _with_shuffle_keys(rows, seed)
    n_buckets = max(ceil(n_bytes / bucket_bytes), 1)
    per_task = min(
        max(n_buckets // shuffle_partition_count(rows.sparkSession), 1),
        buckets_per_task,
    )
    n_tasks = ceil(n_buckets / per_task)
    task_id = expr(f"int(bucket DIV {per_task})")
    keyed = keyed.withColumn("bucket", pmod("lot", lit(n_buckets)))

    # Only one row count per second-pass task is collected to the driver.
    task_counts = keyed.groupBy(task_id.alias("task")).count().toArrow()
    task_sizes = np.zeros(n_tasks + 1, np.int64)
    task_sizes[task_counts["task"].to_numpy() + 1] = task_counts["count"].to_numpy()
    task_starts = np.cumsum(task_sizes)
    shard_size, remainder = divmod(task_starts[-1], n_shards)
    shard_starts = np.arange(n_shards) * shard_size + np.minimum(
        np.arange(n_shards), remainder
    )

    def shuffle_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_assigned = 0
        for bucket_id, table in _iter_buckets(batches):
            rng = np.random.default_rng([seed % 2**64, bucket_id])
            # Arrival order is nondeterministic, so sort by the shuffle key before permuting.
            order = fisher_yates(np.argsort(table["lot"].to_numpy()).tolist(), rng)
            position = (
                task_starts[bucket_id // per_task] + n_assigned + np.arange(len(order))
            )
            n_assigned += len(order)
            shard = (np.searchsorted(shard_starts, position, "right") - 1).astype(
                np.int32
            )
            columns = [table["row"].take(order), shard, position - shard_starts[shard]]
            yield from pa.table(columns, ["row", "shard", "slot"]).to_batches(
                max_chunksize=1024
            )

    schema = (
        StructType([rows.schema["row"]]).add("shard", "integer").add("slot", "long")
    )
    partitioned = keyed.repartitionById(n_tasks, task_id)
    sorted_rows = (
        partitioned.sortWithinPartitions("bucket") if per_task > 1 else partitioned
    )
    return sorted_rows.mapInArrow(shuffle_buckets, schema).select(
        "row.*", "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new ``path`` and read it back.

    Reading a shard's files in part-number order yields its rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    stored = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    return stored.select(*get_columns(sharded))


def fisher_yates(items: list, rng: np.random.Generator) -> list:
    """Shuffle ``items`` in place with the Fisher-Yates algorithm and return the list."""
    swap_indices = rng.integers(np.arange(len(items)) + 1).tolist()
    for i in reversed(range(len(items))):
        items[i], items[swap_indices[i]] = items[swap_indices[i]], items[i]
    return items


def _iter_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Yield each bucket's ID and rows from batches that are sorted by ``bucket``."""

    def split_by_bucket(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        boundaries = np.flatnonzero(
            np.diff(batch["bucket"].to_numpy(), prepend=-1, append=-1)
        )
        return [batch[start:stop] for start, stop in pairwise(boundaries.tolist())]

    chunks = (chunk for batch in batches for chunk in split_by_bucket(batch))
    for bucket_id, bucket_chunks in groupby(
        chunks, lambda chunk: chunk["bucket"][0].as_py()
    ):
        yield bucket_id, pa.Table.from_batches(bucket_chunks)


def _with_shuffle_keys(rows: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Return each ``row`` with a seeded shuffle key (``lot``), and the total size in bytes.

    Duplicate rows would get the same hash, stay adjacent and skew a bucket. To avoid this, they are
    counted and then re-expanded, with the hash salted by the copy index.
    """
    metadata = to_json(col("row").withField("text", col("row.text").isNull()))
    row_hash = xxhash64("row.text", metadata)
    row_bytes = coalesce(octet_length("row.text"), lit(0)) + octet_length(metadata)
    counts, metrics = materialize_with_metrics(
        rows.groupBy(row_hash.alias("content")).agg(
            count("*").alias("n"), F.sum(row_bytes).alias("size")
        ),
        n_bytes=coalesce(F.sum("size"), lit(0)),
        n_repeated=count_if(col("n") > 1),
    )

    def with_key(df: DataFrame, salt: Column) -> DataFrame:
        return df.select(
            "row", xxhash64(lit(seed), row_hash, salt.cast("long")).alias("lot")
        )

    if not metrics["n_repeated"]:
        return with_key(rows, lit(0)), metrics["n_bytes"]
    duplicates, unique = KeyBloomFilter.of(counts.filter("n > 1"), "content").split(
        rows, row_hash
    )
    salted = with_key(unfold(duplicates.groupBy("row").count(), "count"), col("copy"))
    return with_key(unique, lit(0)).union(salted), metrics["n_bytes"]
