"""Row keys and Bloom filter joins that match a subset of rows without shuffling the full corpus."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from termloom.operators.skew import KeyCounts
from termloom.runtime import (
    materialize,
    materialize_as_table,
    materialize_bucketed_by_task,
    materialize_with_metrics,
    partition_by,
)

# Spark session config key and its default value.
BLOOM_FILTER_WORDS_CONFIG = ("spark.termloom.filterWords", 1 << 20)

_BITS_PER_KEY = 3
# At this fill ratio, the false positive rate is about 50%.
_MAX_FILL_RATIO = 0.8
_COPIES_PER_ROW = 1024


def get_columns(df: DataFrame, *exclude: str) -> list[Column]:
    """Return all columns not in ``exclude``, quoting names to handle special characters."""
    names = (name for name in df.columns if name.lower() not in exclude)
    return [col("`" + name.replace("`", "``") + "`") for name in names]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def document_key() -> Column:
    """Build a document key that handles null or duplicate ids and sorts by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def pack_documents(documents: DataFrame, key: Column | None = None) -> DataFrame:
    """Return each document's ``key``, with all of its columns nested in a ``document`` struct."""
    key = document_key() if key is None else key
    return documents.select(
        key.alias("key"), struct(*get_columns(documents)).alias("document")
    )


def unpack_documents(df: DataFrame, **fields: Column) -> DataFrame:
    """Flatten the struct created by :func:`pack_documents`, adding or replacing ``fields``."""
    document = col("document")
    for name, value in fields.items():
        document = document.withField(name, value)
    return df.select(document.alias("document")).select("document.*")


@dataclass(frozen=True)
class KeyBloomFilter:
    """Filter rows by approximate key membership without shuffling them.

    Keys are stored in a Bloom filter of ``n_words`` 64-bit ``words``, which is always safe to
    broadcast. If the measured fill ratio shows that it is saturated (``is_full``, at about 36
    million keys by default), a join is used instead: rows are materialized in place, only their
    key hashes are joined with ``hashes``, and matches are sent back to the originating task.
    """

    words: DataFrame
    n_words: int
    is_full: bool
    hashes: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: Column | str) -> KeyBloomFilter:
        """Build a filter from the keys of all rows."""
        config_key, default = BLOOM_FILTER_WORDS_CONFIG
        n_words = int(df.sparkSession.conf.get(config_key, str(default)))
        word_index, mask = _bloom_word_and_mask(key, n_words)
        word_masks = df.groupBy(word_index).agg(bit_or(mask).alias("bits"))
        words, metrics = materialize_with_metrics(
            word_masks, n_set=F.sum(bit_count("bits"))
        )
        is_full = (metrics["n_set"] or 0) > _MAX_FILL_RATIO * 64 * n_words
        return cls(
            words, n_words, is_full, df.select(xxhash64(key).alias("hash")).distinct()
        )

    def possible(self, df: DataFrame, key: Column | str) -> DataFrame:
        """Return all rows whose key is in the filter, possibly with false positives."""
        return self.split(df, key)[0]

    def split(
        self, df: DataFrame, key: Column | str, condition: Column | bool = True
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows into the :meth:`possible` matches that satisfy ``condition``, and the rest."""
        flag_col = unique_column_name(df, "is_possible")
        flagged = (self._joined if self.is_full else self._probed)(
            df, key, lit(condition), flag_col
        )
        return flagged.filter(col(flag_col)).drop(flag_col), flagged.filter(
            ~col(flag_col)
        ).drop(flag_col)

    def _probed(
        self, df: DataFrame, key: Column | str, condition: Column, flag_col: str
    ) -> DataFrame:
        word_index, mask = _bloom_word_and_mask(key, self.n_words)
        temp_cols = unique_column_name(df, "word"), unique_column_name(df, "bits")
        filter_index, filter_bits = map(col, temp_cols)
        joined = df.join(
            broadcast(self.words.toDF(*temp_cols)), word_index == filter_index, "left"
        )
        is_candidate = ((filter_bits.bitwiseAND(mask) == mask) & condition).eqNullSafe(
            True
        )
        return joined.withColumn(flag_col, is_candidate).drop(*temp_cols)

    def _joined(
        self, df: DataFrame, key: Column | str, condition: Column, flag_col: str
    ) -> DataFrame:
        key_hash = when(condition, xxhash64(key))
        row = struct(*get_columns(df))
        bucketed = materialize_bucketed_by_task(
            df.select(key_hash.alias("hash"), row.alias("row")), "task"
        )
        # Deduplicate hashes within each task, so a hot key produces at most one row per task.
        task_hashes = bucketed.select("task", "hash").dropna().distinct()
        matches = materialize(
            task_hashes.join(self.hashes.hint("merge"), "hash", "left_semi")
        )
        is_matched = bool_or(col("row").isNull()).over(
            Window.partitionBy("task", "hash")
        )
        return (
            bucketed.unionByName(
                partition_by(matches, "task"), allowMissingColumns=True
            )
            .withColumn(flag_col, is_matched)
            .filter(col("row").isNotNull())
            .select("row.*", flag_col)
        )


def bloom_left_join(
    df: DataFrame, lookup_df: DataFrame, key_counts: KeyCounts
) -> DataFrame:
    """Left join on ``key`` without shuffling the rows that a Bloom filter rules out.

    ``df`` is scanned twice; ``lookup_df`` should be materialized. Hot keys in ``key_counts`` are
    salted.
    """
    candidates, unmatched = KeyBloomFilter.of(lookup_df, "key").split(df, "key")
    return key_counts.salted_join(candidates, lookup_df, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def unfold(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by its positive count in ``count_col``, adding a 0-based ``copy`` index.

    Rows with a very large count are expanded across multiple tasks.
    """
    chunk_starts = sequence(lit(0), col(count_col) - 1, lit(_COPIES_PER_ROW))
    chunks = materialize_as_table(df.withColumn("copy", explode(chunk_starts)))
    repartitioned = chunks.filter("copy = 0").union(
        partition_by(chunks.filter("copy > 0"), "copy", count_col)
    )
    chunk_end = least(col("copy") + _COPIES_PER_ROW, count_col) - 1
    return repartitioned.withColumn("copy", explode(sequence("copy", chunk_end)))


def _bloom_word_and_mask(key: Column | str, n_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a key."""
    key_hash = xxhash64(key)
    positions = (
        shiftright(key_hash, 32 + 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    one = lit(1).cast("bigint")
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return pmod(key_hash, lit(n_words)), reduce(lambda a, b: a.bitwiseOR(b), bits)
