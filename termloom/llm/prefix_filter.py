"""Prefix filtering for large groups of documents with similar signatures due to a shared passage.

With shingles in a global order, rarest first, the overlap of two sets is bounded by the length of
each set's suffix from their first common shingle (Xiao, Wang, Lin and Yu, 2008). Each set is
therefore indexed only by its prefix shingles, and only where the remaining suffix is long enough.
The filter has no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from termloom.operators.skew import KeyCounts, Lookup
from termloom.runtime import materialize_as_table, temporary_table

# Relax the bounds by this much so that floating-point rounding never excludes a pair.
_TOLERANCE = 1e-6


def build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Index ``node, shingles`` so that any pair meeting ``threshold`` shares a bucket.

    Returns ``bucket, node`` and the node's ``previous`` shingle (null for its first). Pairs of
    postings with the same previous shingle can be skipped, as they share an earlier bucket.
    """
    with temporary_table(sets) as stored_sets:
        postings = materialize_as_table(_extract_prefixes(stored_sets, threshold))
    bucket_stats = Lookup.of(
        postings.groupBy("bucket")
        .agg(
            count("*").alias("n_listings"),
            F.min("size").alias("least_size"),
            F.max("room").alias("most_room"),
        )
        .filter("n_listings > 1 AND least_size <= most_room")
    )
    pruned = bucket_stats.join(postings, "bucket").filter(
        "least_size <= room AND size <= most_room"
    )
    return materialize_as_table(pruned.select("bucket", "node", "previous"))


def _extract_prefixes(sets: DataFrame, threshold: float) -> DataFrame:
    """Return prefix postings with the set's ``size`` and the maximum size of a match (``room``)."""
    exploded = sets.select(
        "node", size("shingles").alias("size"), explode("shingles").alias("key")
    )
    # Skip shingles unique to one set: they sort first and cannot start an overlap.
    shared = KeyCounts.of(exploded, "key", at_least=2).with_counts(exploded)
    sorted_shingles = sort_array(collect_list(struct("count", "key"))).key.alias(
        "order"
    )

    def build_posting(shingle: Column, position: Column) -> Column:
        suffix_length = size("order") - position
        max_match_size = suffix_length * (1 + 1 / threshold) - col("size") + _TOLERANCE
        previous = get("order", position - 1).alias("previous")
        return struct(shingle.alias("bucket"), previous, max_match_size.alias("room"))

    last_prefix_idx = floor(size("order") - col("size") * threshold + _TOLERANCE)
    prefix = F.slice("order", 1, greatest(last_prefix_idx + 1, lit(0)).cast("int"))
    sorted_sets = shared.groupBy("node", "size").agg(sorted_shingles)
    return sorted_sets.select("node", "size", inline(transform(prefix, build_posting)))
