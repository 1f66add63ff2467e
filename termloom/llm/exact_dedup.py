"""Find exact duplicate texts in stages: by length, then by prefix hash, then by full digest.

Each stage considers only rows that the previous stage left in a group of two or more. Texts are
never shuffled, and only those that pass both cheap filters are re-read and hashed in full.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from termloom.llm.rows import KeyBloomFilter, get_columns
from termloom.operators.skew import KeyCounts
from termloom.runtime import materialize, materialize_as_table

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"
_ADDED_COLUMNS = ("keep_id", "group_size", "kept")


def collapse_spaces(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space. Null is treated as empty."""
    return regexp_replace(coalesce(text, lit("")), _IRREGULAR_WHITESPACE_PATTERN, " ")


def find_exact_duplicates(
    documents: DataFrame,
    normalize: Callable[[Column], Column] = collapse_spaces,
    prefix_chars: int = 256,
    with_digests: bool = False,
) -> DataFrame:
    """Group the documents whose texts are equal after ``normalize``.

    Returns every row without its ``text``, plus the group's smallest id (``keep_id``), its row
    count (``group_size``) and ``kept``. These replace input columns of the same names. Exactly one
    row per group is kept, even if the smallest id is duplicated; null ids sort last. Null and empty
    texts form one group, texts of any length are compared in full, and empty input returns no rows.

    ``with_digests`` also returns ``text_sha256``, the hex digest of every normalized text. The last
    stage then reuses these digests, so that no text is read or hashed twice.
    """
    texts = documents.select(
        struct(*get_columns(documents, "text", *_ADDED_COLUMNS)).alias("document"),
        "doc_id",
        "text",
    )

    def with_fingerprints(rows: DataFrame) -> DataFrame:
        text = normalize(coalesce("text", lit(""))).alias("text")
        length = octet_length("text")
        prefix_hash = xxhash64(length, left("text", lit(prefix_chars)))
        return rows.select("document", text).withColumns(
            {"length": length, "prefix": prefix_hash}
        )

    document = col("document")
    digest = sha2("text", 256)
    if with_digests:
        document = document.withField("text_sha256", digest)
    fingerprints = materialize_as_table(
        with_fingerprints(texts).withColumn("document", document).drop("text")
    )
    shared_lengths = KeyCounts.of(fingerprints, "length", at_least=2)
    same_length = shared_lengths.join(
        fingerprints.select("length", "prefix"), shared_lengths.table, "left_semi"
    )
    shared_prefixes = KeyCounts.of(same_length, "prefix", at_least=2)

    if with_digests:
        candidates = fingerprints
        digest = col("document.text_sha256")
    else:
        ids = fingerprints.select("prefix", "document.doc_id")
        bloom_filter = KeyBloomFilter.of(
            shared_prefixes.join(ids, shared_prefixes.table, "left_semi"), "doc_id"
        )
        candidates = with_fingerprints(bloom_filter.possible(texts, "doc_id"))
    hashed = candidates.select("document", "prefix", unhex(digest).alias("digest"))
    grouped = _group_by_digest(
        shared_prefixes.join(hashed, shared_prefixes.table, "left_semi")
    )

    unique = shared_prefixes.join(
        fingerprints, shared_prefixes.table, "left_anti"
    ).select("document.*", "document.doc_id", lit(1), lit(True))
    return grouped.union(unique)


def _group_by_digest(hashed: DataFrame) -> DataFrame:
    doc_id = col("document.doc_id")
    sort_key = struct(
        doc_id.isNull(), doc_id.alias("doc_id"), monotonically_increasing_id()
    )
    rows = materialize(hashed.select("document", "digest", sort_key.alias("place")))
    groups = rows.groupBy("digest").agg(
        F.min("place").alias("first"), count("*").alias("group_size")
    )
    return (
        KeyCounts.of(rows, "digest")
        .join(rows, groups)
        .selectExpr(
            "document.*",
            "first.doc_id AS keep_id",
            "group_size",
            "place = first AS kept",
        )
    )
