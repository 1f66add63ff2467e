"""Deduplicate identical texts within each language, so that each text is processed only once.

Counting uses digests only. Texts known to be unique are not shuffled, and the rest are deduplicated
within each task before the shuffle. Only built-in Spark operations are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from termloom.llm.rows import KeyBloomFilter
from termloom.operators.skew import KeyCounts
from termloom.runtime import materialize_as_table

_SOURCES_PER_ROW = 1024


@dataclass(frozen=True)
class DeduplicatedTexts:
    """The distinct texts of each language, with their occurrence counts per source.

    ``texts`` has ``lang``, ``text`` and ``copies``, an array of ``source, n_copies``. ``groups``
    lists every distinct ``lang, source`` pair.
    """

    texts: DataFrame
    groups: DataFrame

    @classmethod
    def of(
        cls, rows: DataFrame, sources_per_row: int = _SOURCES_PER_ROW
    ) -> DeduplicatedTexts:
        """Deduplicate rows of non-null ``lang, source, text``.

        If a text occurs in more than ``sources_per_row`` sources, they are split across rows.
        """
        rows = _with_digest(rows)
        source_counts = materialize_as_table(
            rows.groupBy("digest", "lang", "source").agg(count("*").alias("n_copies"))
        )
        duplicate_digests = materialize_as_table(
            source_counts.groupBy("digest")
            .agg(count("*").alias("n_sources"), F.sum("n_copies").alias("n_rows"))
            .filter("n_rows > 1")
        )
        source_bucket = pmod(
            xxhash64("source"), ceil(col("n_sources") / sources_per_row)
        )
        copies = (
            KeyCounts.from_table(duplicate_digests, "digest", "n_sources")
            .join(source_counts, duplicate_digests)
            .groupBy("digest", source_bucket)
            .agg(collect_list(struct("source", "n_copies")).alias("copies"))
            .select("digest", "copies")
        )
        candidates, unique = _split_duplicate_candidates(rows, duplicate_digests)
        texts = candidates.join(copies.hint("merge"), "digest", "left").unionByName(
            unique, True
        )
        single_copy = array(struct("source", lit(1).cast("bigint").alias("n_copies")))
        return cls(
            texts.select(
                "lang", "text", coalesce("copies", single_copy).alias("copies")
            ),
            source_counts.select("lang", "source").distinct(),
        )


def distinct_texts(documents: DataFrame) -> DataFrame:
    """Return the distinct ``lang, text`` rows without shuffling texts known to be unique."""
    rows = _with_digest(documents.select("lang", "text").filter("text IS NOT NULL"))
    candidates, unique = _split_duplicate_candidates(
        rows, rows.groupBy("digest").count().filter("count > 1")
    )
    return candidates.unionByName(unique).drop("digest")


def _with_digest(rows: DataFrame) -> DataFrame:
    hash_input = concat(to_json(array("lang")), "text")
    return rows.withColumn("digest", unhex(sha2(hash_input, 256)))


def _split_duplicate_candidates(
    rows: DataFrame, duplicate_digests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows with a Bloom filter into duplicate candidates (one per digest) and unique rows."""
    candidates, unique = KeyBloomFilter.of(duplicate_digests, "digest").split(
        rows, "digest"
    )
    return candidates.dropDuplicates(["digest"]), unique
