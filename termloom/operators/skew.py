"""Joins on skewed keys, such as common terms and best-selling products.

Both classes use the same strategy: broadcast the smaller side if its measured size allows,
otherwise shuffle both sides and salt the hot keys. Use :class:`KeyCounts` when the key counts are
needed anyway; :class:`Lookup` computes them only when a shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    floor,
    lit,
    log2,
    nvl2,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from termloom.functions.arrays import is_in
from termloom.runtime import (
    get_conf_bytes,
    cached,
    materialize_with_metrics,
    partition_by,
)

Attach = Callable[[DataFrame], DataFrame]

# Session config keys and their defaults.
BROADCAST_BYTES = ("spark.termloom.broadcastBytes", 64 << 20)
ROWS_PER_SALT = ("spark.termloom.rowsPerSalt", 10_000)

# Spark's broadcast threshold applies to compressed file sizes, whereas sizes here are in-memory.
_MEMORY_PER_FILE_BYTE = 8
_ROW_OVERHEAD_BYTES = 48
_SALTS_PER_TASK = 4
# Lookups with at most this many rows are pushed down to the scan as a filter.
_MAX_PUSHDOWN_ROWS = 10_000
_UNHASHABLE_TYPE_PATTERN = r"\b(map<|variant\b)"


def can_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether a table of this measured size is small enough to broadcast.

    Lowering or disabling Spark's own broadcast threshold also applies here.
    """
    threshold = get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
    return n_bytes < min(
        threshold * _MEMORY_PER_FILE_BYTE, _get_int_conf(spark, BROADCAST_BYTES)
    )


@dataclass(frozen=True)
class KeyCounts:
    """Row counts per join key, computed once and reused across joins.

    ``table`` holds the key and ``count``; ``n_bytes`` is its in-memory size. Rows with a null key
    never match and are counted only in ``null_rows``.
    """

    key: str
    table: DataFrame
    n_keys: int
    n_bytes: int
    largest: int
    null_rows: int

    @classmethod
    def of(cls, facts: DataFrame, key: str, at_least: int = 1) -> KeyCounts:
        """Count the rows of ``facts`` by ``key``, keeping keys with ``at_least`` rows or more."""
        counts = facts.groupBy(key).count().filter(col("count") >= at_least)
        return cls._build(
            key, *materialize_with_metrics(counts, **cls._figures(counts, key))
        )

    @classmethod
    def from_table(cls, table: DataFrame, key: str, count_col: str) -> KeyCounts:
        """Build from precomputed counts. The size estimate covers the whole input table."""
        counts = table.withColumnRenamed(count_col, "count")
        metrics = [expr.alias(name) for name, expr in cls._figures(counts, key).items()]
        return cls._build(
            key, counts.select(key, "count"), counts.agg(*metrics).first().asDict()
        )

    @property
    def is_small(self) -> bool:
        """Whether a table with a few numeric values per key can be broadcast."""
        return can_broadcast(self.table.sparkSession, self.n_bytes)

    def with_counts(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Add the key's ``count`` to each row using an ``inner`` or ``left`` join."""
        return self.attach(facts, self.table, "count", how)

    def attach(
        self, facts: DataFrame, lookup: DataFrame, count_col: str, how: str = "inner"
    ) -> DataFrame:
        """Run an ``inner`` or ``left`` :meth:`join` to a lookup with key counts in ``count_col``.

        If the lookup is too large to broadcast, its most frequent keys are still broadcast. These
        cover most rows of a long-tailed key such as terms, so only the remaining rows are shuffled.
        """
        if self.is_small or self.least_common_count > self.largest:
            return self.join(facts, lookup, how)
        is_common = col(count_col) >= self.least_common_count
        common_lookup = broadcast(lookup.filter(is_common))
        remaining_facts = facts.join(common_lookup, self.key, "left_anti")
        shuffled = self.rare.salted_join(
            remaining_facts, lookup.filter(~is_common), how
        )
        return facts.join(common_lookup, self.key).unionByName(shuffled)

    def join(
        self, facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``facts`` to ``lookup``, which has at most one row of a few numbers per counted key.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        """
        if self.is_small:
            return facts.join(broadcast(lookup), self.key, how)
        return self.salted_join(facts, lookup, how)

    def salted_join(
        self,
        facts: DataFrame,
        other: DataFrame,
        how: str = "inner",
        rows_per_salt: int = 0,
    ) -> DataFrame:
        """Run a shuffle join, salting hot keys in ``facts`` and replicating them in ``other``.

        ``rows_per_salt`` overrides the session config, for joins with a high fan-out.
        """
        plan = _SaltingPlan.of(self, rows_per_salt)
        return plan.join(plan.deal(facts), other, how)

    @contextmanager
    def joining(
        self, facts: DataFrame, how: str = "inner", times: int = 1
    ) -> Iterator[Attach]:
        """Yield a reusable :meth:`join` function for loops that shuffles ``facts`` at most once.

        Every broadcast passes through the driver, so the size limit applies to the total across
        all ``times`` iterations.
        """
        if can_broadcast(self.table.sparkSession, self.n_bytes * times):
            yield partial(self.join, facts, how=how)
            return
        plan = _SaltingPlan.of(self)
        join_keys = (self.key, "_salt")
        with cached(
            partition_by(plan.deal(facts), *join_keys).sortWithinPartitions(*join_keys)
        ) as salted:
            # A cached table's partitioning is visible to later plans only once it is materialized.
            salted.count()
            yield partial(plan.join, salted, how=how)

    @cached_property
    def least_common_count(self) -> int:
        """A count threshold such that all keys at or above it (possibly none) fit in a broadcast."""
        buckets = self.table.groupBy(floor(log2("count"))).agg(
            _estimate_total_bytes(self.table)
        )
        threshold, n_bytes = self.largest + 1, 0
        for exponent, bucket_bytes in sorted(buckets.collect(), reverse=True):
            n_bytes += bucket_bytes
            if can_broadcast(self.table.sparkSession, n_bytes):
                threshold = 2**exponent
        return threshold

    @property
    def rare(self) -> KeyCounts:
        """The key counts below :attr:`least_common_count`, for a separate :meth:`salted_join`."""
        threshold = self.least_common_count
        return replace(
            self,
            table=self.table.filter(col("count") < threshold),
            largest=threshold - 1,
        )

    @staticmethod
    def _figures(counts: DataFrame, key: str) -> dict[str, Column]:
        return {
            "n_keys": count(key),
            "n_bytes": _estimate_total_bytes(counts),
            "largest": F.expr(f"max(if(`{key}` IS NULL, 0, count))"),
            "null_rows": F.expr(f"sum(if(`{key}` IS NULL, count, 0))"),
        }

    @classmethod
    def _build(
        cls, key: str, counts: DataFrame, metrics: dict[str, int | None]
    ) -> KeyCounts:
        non_null_counts = counts.filter(f"`{key}` IS NOT NULL")
        return cls(
            key,
            non_null_counts,
            **{name: value or 0 for name, value in metrics.items()},
        )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with size metrics, for joining to a larger table."""

    table: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Materialize ``df`` and record its row count and estimated size."""
        table, metrics = materialize_with_metrics(
            df, n_rows=count("*"), n_bytes=_estimate_total_bytes(df)
        )
        return cls(table, metrics["n_rows"], metrics["n_bytes"] or 0)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return can_broadcast(self.table.sparkSession, self.n_bytes)

    @property
    def hinted(self) -> DataFrame:
        """The table with a broadcast or merge join hint, based on its size. For non-skewed keys."""
        return self.table.hint("broadcast" if self.is_small else "merge")

    def renamed(self, **names: str) -> Lookup:
        """Return a copy with columns renamed, specified as ``old="new"``."""
        return replace(self, table=self.table.withColumnsRenamed(names))

    def prune(self, scan: DataFrame, key: str) -> DataFrame:
        """Push down the lookup's string keys as a filter on ``scan`` if there are few enough.

        This is best-effort, so non-matching rows may remain.
        """
        if self.n_rows > _MAX_PUSHDOWN_ROWS:
            return scan
        values = self.table.select(key).dropna().collect()
        return scan.filter(is_in(key, [value for (value,) in values]))

    def prefilter(self, facts: DataFrame, key: str) -> DataFrame:
        """Drop unmatched rows from ``facts`` with a semi join, unless that requires a shuffle."""
        return self.join(facts, key, "left_semi") if self.is_small else facts

    def join(self, facts: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Join the lookup table to ``facts``, which may be skewed on ``key``."""
        if self.is_small:
            return facts.join(broadcast(self.table), key, how)
        return KeyCounts.of(facts, key).salted_join(facts, self.table, how)


@dataclass(frozen=True)
class _SaltingPlan:
    """The number of salt buckets (``_salts``) for each ``hot`` key, if there are any.

    Only the most frequent keys are salted, a few per task, which bounds the size of the broadcast
    hot-key table. Any other key has fewer rows than an average partition.
    """

    key: str
    hot: DataFrame | None

    @classmethod
    def of(cls, counts: KeyCounts, rows_per_salt: int = 0) -> _SaltingPlan:
        spark = counts.table.sparkSession
        rows_per_salt = rows_per_salt or _get_int_conf(spark, ROWS_PER_SALT)
        if counts.largest <= rows_per_salt:
            return cls(counts.key, None)
        max_salts = _SALTS_PER_TASK * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        hot_keys = (
            counts.table.filter(f"count > {rows_per_salt}")
            .orderBy(desc("count"), counts.key)
            .limit(max_salts)
            .select(
                counts.key,
                F.expr(f"least(ceil(count / {rows_per_salt}), {max_salts}) AS _salts"),
            )
        )
        return cls(counts.key, broadcast(hot_keys))

    def deal(self, facts: DataFrame) -> DataFrame:
        """Add a ``_salt`` column. Null keys never match, so they are spread across all partitions.

        Hashing the partition id spreads out duplicate rows. Unlike a random number, it stays the
        same when a task is retried.
        """
        hashable_cols = (
            f"`{name}`"
            for name, dtype in facts.dtypes
            if not re.search(_UNHASHABLE_TYPE_PATTERN, dtype)
        )
        row_hash = xxhash64(spark_partition_id(), *hashable_cols)
        salt = nvl2(self.key, pmod(row_hash, "_salts"), row_hash)
        return self._with_salts(facts).withColumn("_salt", salt).drop("_salts")

    def join(self, salted: DataFrame, other: DataFrame, how: str) -> DataFrame:
        """Join salted facts to ``other``, replicating each of its rows once per salt of its key."""
        exploded_salt = F.expr("explode(sequence(0L, _salts - 1))")
        replicated = (
            self._with_salts(other).withColumn("_salt", exploded_salt).drop("_salts")
        )
        return salted.join(replicated.hint("merge"), [self.key, "_salt"], how).drop(
            "_salt"
        )

    def _with_salts(self, df: DataFrame) -> DataFrame:
        if self.hot is None:
            return df.withColumn("_salts", lit(1))
        return df.join(self.hot, self.key, "left").fillna(1, ["_salts"])


def _get_int_conf(spark: SparkSession, option: tuple[str, int]) -> int:
    name, default = option
    return int(spark.conf.get(name, str(default)))


def _estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the size of ``df`` in a hash table."""
    size_exprs = [f"{_ROW_OVERHEAD_BYTES + 8 * len(df.columns)}L"]
    for field in df.schema:
        dtype, name = field.dataType, f"`{field.name}`"
        if isinstance(dtype, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(dtype, ArrayType) and isinstance(
            dtype.elementType, NumericType
        ):
            size_exprs.append(f"8L * coalesce(array_size({name}), 0)")
        elif not isinstance(dtype, AtomicType):
            size_exprs.append(f"2L * coalesce(octet_length(to_json({name})), 0)")
    return F.expr(f"sum({' + '.join(size_exprs)})")
