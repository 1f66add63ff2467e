"""Cluster near-duplicates with a Hamming join on MinHash signatures, verified on the full texts.

Documents with identical shingle sets are first collapsed into one node, so exact duplicates add no
comparisons. Only signatures are joined; texts are fetched and shuffled only for candidate pairs.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from termloom.llm.batches import map_texts
from termloom.llm.hamming_join import Buckets, attach_to_ends
from termloom.llm.kernels.minhash import MinHash
from termloom.llm.rows import KeyBloomFilter, document_key, pack_documents
from termloom.operators.graph import connected_components
from termloom.operators.ranking import top_k_per_group
from termloom.operators.skew import KeyCounts, Lookup
from termloom.runtime import materialize, materialize_as_table

_SKETCH_CHUNK_BYTES = 1 << 19


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), block_rows: int = 256
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id, n_shingles, component_id, kept`` per document.

    Words are split on ASCII whitespace, ignoring ASCII case. A text shorter than the shingle size
    forms a single shingle. Two documents are linked if their signatures are close and their full
    shingle sets meet the similarity threshold. All such pairs are found; :meth:`MinHash.recall`
    gives the probability that similar sets qualify. Each connected component is identified by its
    smallest id.

    Exactly one row per component is kept, even if that id is duplicated, and null ids sort last.
    Null, empty and blank texts are never linked, and long texts are not truncated. Other columns
    are ignored, and empty input returns no rows. ``block_rows`` only controls the tile size for
    comparisons within large buckets.
    """
    assignments = _assign_duplicate_groups(documents, minhash, block_rows)
    return assignments.select("key.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), block_rows: int = 256
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, preserving all columns."""
    duplicates = (
        _assign_duplicate_groups(documents, minhash, block_rows)
        .groupBy("key")
        .agg(count_if("kept").alias("n_kept"), count("*").alias("n_rows"))
        .filter("n_kept < n_rows")
    )
    duplicates = materialize(duplicates)
    has_words = col("document.text").rlike(r"[^\x20\x09-\x0D]")
    candidates, unmatched = KeyBloomFilter.of(duplicates, "key").split(
        pack_documents(documents), "key", has_words
    )
    # Rows with the same id and text share a key. Each task emits only one row per key.
    deduped = top_k_per_group(candidates, ["key"], [xxhash64(to_json("document"))], 1)
    retained = deduped.join(
        duplicates.filter("n_kept = 0").hint("merge"), "key", "left_anti"
    )
    return unmatched.union(retained.select(*unmatched.columns)).select("document.*")


def _assign_duplicate_groups(
    documents: DataFrame, minhash: MinHash, block_rows: int
) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``component_id`` and ``kept`` for every input row."""
    texts = documents.select(document_key().alias("key"), "text")
    schema = "n_shingles bigint, digest binary, sketch binary"
    sketched = texts.withColumn(
        "set", map_texts("text", minhash.sketch, schema, _SKETCH_CHUNK_BYTES)
    )
    rows = materialize_as_table(
        sketched.select("key", monotonically_increasing_id().alias("node"), "set.*")
    )
    # Identify each distinct shingle set by the key and row id of its first document.
    nodes = materialize_as_table(
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min(struct("key", "node", "sketch")).alias("first"),
            count("*").alias("n_rows"),
        )
        .select("digest", "first.*", "n_rows")
    )

    def fetch_shingles(node_ids: DataFrame) -> DataFrame:
        shingles = map_texts(
            "text", minhash.shingles, "array<bigint>", _SKETCH_CHUNK_BYTES
        )
        return _lookup_node_texts(node_ids, nodes, texts).select(
            "node", shingles.alias("shingles")
        )

    buckets = Buckets.of(nodes, minhash)
    star_edges = _confirmed(buckets.star_pairs(), nodes, texts, minhash)
    best_leader = F.max(struct("centrality", "a"))["a"].alias("label")
    labels = Lookup.of(star_edges.groupBy(col("b").alias("node")).agg(best_leader))
    other_edges = _confirmed(
        buckets.open_pairs(labels, block_rows, fetch_shingles), nodes, texts, minhash
    )
    components = connected_components(
        star_edges.select("a", "b").unionByName(other_edges)
    )

    row_key = struct("key", "node")
    linked = materialize(nodes.select("key", "node").join(components.hinted, "node"))
    min_keys = Lookup.of(linked.groupBy("component").agg(F.min(row_key).alias("first")))
    representatives = nodes.join(
        min_keys.join(linked.drop("key"), "component"), "node", "left"
    ).select("digest", coalesce("first", row_key).alias("first"))
    digest_counts = KeyCounts.from_table(nodes.drop("sketch"), "digest", "n_rows")
    canonical = coalesce("first", row_key)
    return digest_counts.join(rows.drop("sketch"), representatives, "left").select(
        "key",
        "n_shingles",
        canonical.key.doc_id.alias("component_id"),
        (canonical == row_key).alias("kept"),
    )


def _confirmed(
    pairs: DataFrame, nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the node pairs ``a, b`` whose full shingle sets meet the similarity threshold."""
    candidates = Lookup.of(pairs)
    if not candidates.n_rows:
        return candidates.table
    node_ids = candidates.table.select(explode(array("a", "b")).alias("node"))

    @arrow_udf("boolean")
    def are_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            minhash.are_similar(left.to_pylist(), right.to_pylist()), pa.bool_()
        )

    text_pairs = attach_to_ends(
        candidates.table, Lookup.of(_lookup_node_texts(node_ids, nodes, texts)), "text"
    )
    return materialize(
        text_pairs.filter(are_similar("text_a", "text_b")).select(*pairs.columns)
    )


def _lookup_node_texts(
    node_ids: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return ``node, text`` for ``node_ids``, possibly including Bloom filter false positives."""
    keys = KeyBloomFilter.of(node_ids, "node").possible(
        nodes.select("key", "node"), "node"
    )
    fetched = (
        KeyBloomFilter.of(keys, "key").possible(texts, "key").dropDuplicates(["key"])
    )
    return fetched.join(keys.hint("merge"), "key").select(
        "node", col("text").cast("binary")
    )
