"""Self-join signatures on shared pigeonhole keys without materializing all pairs in a bucket.

A table of ``node, sketch`` is first filtered to buckets with two or more members. Candidate pairs
are then generated in two passes. The first pairs each member with its bucket's most central node,
which connects a cluster of near-duplicates in linear time. The second finds every close pair that
is still unconnected. Large buckets of non-duplicates, such as pages generated from one template,
are first split by a prefix filter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    struct,
)

from termloom.llm.batches import chunk_slices
from termloom.llm.kernels.minhash import MinHash
from termloom.llm.kernels.words import enumerate_groups
from termloom.llm.prefix_filter import build_prefix_index
from termloom.llm.rows import KeyBloomFilter
from termloom.operators.skew import KeyCounts, Lookup
from termloom.runtime import materialize, materialize_as_table

_PAIRS_PER_CHUNK = 1 << 17
# Maximum number of members outside a bucket's largest group before the prefix filter is used.
_CROWDED = 64


@dataclass(frozen=True)
class Buckets:
    """The ``members`` (``bucket, node``) of shared keys, with those nodes' ``sketches``."""

    minhash: MinHash
    members: DataFrame
    sizes: KeyCounts
    sketches: Lookup

    @classmethod
    def of(cls, nodes: DataFrame, minhash: MinHash) -> Buckets:
        """Generate the bucket keys of every ``node, sketch`` and keep those that collide."""
        sketches = nodes.select("node", "sketch")
        members = materialize_as_table(_find_key_collisions(sketches, minhash))
        member_sketches = Lookup.of(
            KeyBloomFilter.of(members, "node").possible(sketches, "node")
        )
        return cls(
            minhash,
            members,
            KeyCounts.of(members, "bucket", at_least=2),
            member_sketches,
        )

    def star_pairs(self) -> DataFrame:
        """Return close pairs of bucket leader ``a`` and member ``b``, with ``a``'s ``centrality``.

        The leader is the member whose buckets have the largest total size. Among edited copies this
        is the original, which may be the only text that is similar to all of them.
        """
        centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
        scored = self.sizes.join(self.members, self.sizes.table).select(
            "bucket", centrality, "node"
        )
        leaders = scored.groupBy("bucket").agg(
            expr("max(struct(centrality, node)) AS leader")
        )
        pairs = Lookup.of(
            self.sizes.join(self.members, leaders)
            .filter("node != leader.node")
            .selectExpr("leader.node AS a", "node AS b", "leader.centrality")
            .distinct()
        )
        minhash = self.minhash

        @arrow_udf("boolean")
        def are_close(left: pa.Array, right: pa.Array) -> pa.Array:
            sketches = minhash.unpack(pa.concat_arrays([left, right]))
            pair_idx = np.arange(len(left))
            return pa.array(
                np.isin(
                    pair_idx,
                    minhash.close_pairs(sketches, pair_idx, pair_idx + len(left)),
                )
            )

        sketch_pairs = attach_to_ends(pairs.table, self.sketches, "sketch")
        return sketch_pairs.filter(are_close("sketch_a", "sketch_b")).select(
            "a", "b", "centrality"
        )

    def open_pairs(
        self,
        labels: Lookup,
        block_rows: int,
        fetch_shingles: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return all close pairs ``a, b`` with different labels that may reach the threshold.

        ``labels`` (``node, label``) identifies nodes already known to be connected; a missing node
        is its own label. Sketches are compared within tasks, in tiles of two blocks of about
        ``block_rows`` members. Pairs within a bucket's largest group are never compared.

        A bucket with many members outside that group is oversized. Members of oversized buckets are
        re-bucketed by their rarest ``shingles``, which are loaded with ``fetch_shingles``.
        """
        label = coalesce("label", "node")
        labelled = labels.join(self.members, "node", "left")
        members = labelled.select("bucket", "node", array(label).alias("parties"))
        mixed_buckets = _find_mixed_buckets(members)
        is_oversized = col("n_others") > _CROWDED
        pairs = self._compare(
            members, mixed_buckets.filter(~is_oversized), block_rows, by_keys=True
        )
        oversized = Lookup.of(mixed_buckets.filter(is_oversized).select("bucket"))
        if not oversized.n_rows:
            return pairs

        shingle_sets = fetch_shingles(
            oversized.join(self.members, "bucket", "left_semi")
        )
        postings = labels.join(
            build_prefix_index(shingle_sets, self.minhash.threshold), "node", "left"
        )
        group_ids = array(label, coalesce("previous", "node"))
        members = postings.select("bucket", "node", group_ids.alias("parties"))
        prefix_pairs = self._compare(
            members, _find_mixed_buckets(members), block_rows, by_keys=False
        )
        return pairs.union(prefix_pairs).distinct()

    def _compare(
        self,
        members: DataFrame,
        mixed_buckets: DataFrame,
        block_rows: int,
        by_keys: bool,
    ) -> DataFrame:
        """Return the close pairs ``a < b`` in ``mixed_buckets`` that have no group in common.

        ``mixed_buckets`` comes from :func:`_find_mixed_buckets`.
        """
        buckets = Lookup.of(
            mixed_buckets.selectExpr(
                "bucket",
                "kind",
                "party",
                f"ceil(n_main / {block_rows}) AS main_blocks",
                f"ceil(n_others / {block_rows}) AS other_blocks",
            )
        )
        if not buckets.is_small:
            members = KeyBloomFilter.of(buckets.table, "bucket").possible(
                members, "bucket"
            )
        # Blocks outside the largest group are numbered first and paired with every block.
        # The largest group's blocks are paired only with those, never with each other.
        blocked = buckets.join(members, "bucket").selectExpr(
            "bucket",
            "node",
            "parties",
            "if(parties[kind] = party, other_blocks + pmod(xxhash64(node), main_blocks),"
            " pmod(xxhash64(node), other_blocks)) AS block",
            "other_blocks + if(parties[kind] = party, 0, main_blocks) AS n_partners",
        )
        tiles = (
            blocked.join(self.sketches.hinted, "node")
            .withColumn("partner", explode(sequence(lit(0), col("n_partners") - 1)))
            .selectExpr(
                "bucket",
                "least(block, partner) AS low",
                "greatest(block, partner) AS high",
                "struct(block, node, parties, sketch) AS member",
            )
            .repartition("bucket", "low", "high")
            .groupBy("bucket", "low", "high")
            .agg(collect_list("member").alias("members"))
        )
        return _compare_tiles(tiles, self.minhash, by_keys)


def attach_to_ends(pairs: DataFrame, values: Lookup, name: str) -> DataFrame:
    """Join the column ``name`` onto both nodes of each pair ``a, b``, as ``name_a, name_b``."""
    joined = pairs
    for endpoint in "ba":
        lookup = values.renamed(**{"node": endpoint, name: f"{name}_{endpoint}"})
        if lookup.is_small:
            joined = joined.join(lookup.hinted, endpoint)
        else:
            joined = KeyCounts.of(pairs, endpoint).salted_join(
                joined, lookup.table, rows_per_salt=256
            )
    return joined


def _find_key_collisions(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``bucket, node`` for every key shared by multiple nodes, plus a few false positives.

    Most keys are unique, so they are dropped right after a single sort. The range partitioning
    includes the node, which spreads a hot key over as many tasks as it needs.
    """

    def enumerate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = minhash.keys(minhash.unpack(batch["sketch"]))
            nodes = np.repeat(batch["node"].to_numpy(), keys.shape[1])
            yield pa.record_batch({"bucket": keys.ravel(), "node": nodes})

    def drop_unique_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Keep the first and last keys, which may have duplicates in an adjacent batch or task.
            repeats = np.concatenate(
                ([True], np.diff(batch["bucket"].to_numpy()) == 0, [True])
            )
            yield batch.filter(repeats[:-1] | repeats[1:])

    keys = sketches.mapInArrow(enumerate_keys, "bucket bigint, node bigint")
    sorted_keys = keys.repartitionByRange("bucket", "node").sortWithinPartitions(
        "bucket"
    )
    return sorted_keys.mapInArrow(drop_unique_keys, keys.schema)


def _find_mixed_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets in which no single group contains every member.

    ``parties`` holds a member's group id for each kind of grouping. Members of the same group need
    no comparison. Each bucket is returned with its largest group (``kind, party``), that group's
    size (``n_main``) and the number of remaining members (``n_others``).
    """
    return materialize(
        members.select("bucket", posexplode("parties").alias("kind", "party"))
        .groupBy("bucket", "kind", "party")
        .agg(count("*").alias("n_main"))
        .groupBy("bucket")
        .agg(
            F.max(struct("n_main", "kind", "party")).alias("main"),
            expr("sum(n_main) FILTER (WHERE kind = 0) - max(n_main) AS n_others"),
        )
        .filter("n_others > 0")
        .select("bucket", "main.*", "n_others")
    )


def _compare_tiles(tiles: DataFrame, minhash: MinHash, by_keys: bool) -> DataFrame:
    """Find close pairs per tile. With ``by_keys``, emit a pair only for its first shared key."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, group_lists, packed = batch["members"].flatten().flatten()
            block, node = (column.to_numpy() for column in columns)
            group_ids = group_lists.flatten().to_numpy().reshape(len(node), -1)
            bucket, low, high = (
                batch[name].to_numpy() for name in ("bucket", "low", "high")
            )
            sketches = minhash.unpack(packed)
            sizes = batch["members"].value_lengths().to_numpy()
            tile, n_preceding = enumerate_groups(sizes)
            is_diagonal = (low == high)[tile]
            for chunk in chunk_slices(n_preceding, _PAIRS_PER_CHUNK):
                member_idx, offset = enumerate_groups(n_preceding[chunk])
                right = chunk.start + member_idx
                left = right - offset - 1
                in_tile = is_diagonal[left] | (block[left] != block[right])
                is_candidate = in_tile & (group_ids[left] != group_ids[right]).all(
                    axis=1
                )
                left = left[is_candidate]
                right = right[is_candidate]
                close_idx = minhash.close_pairs(sketches, left, right)
                left, right = left[close_idx], right[close_idx]
                if by_keys:
                    signatures = (
                        sketches["signature"][left],
                        sketches["signature"][right],
                    )
                    is_first_key = minhash.is_first_key(*signatures, bucket[tile[left]])
                    left = left[is_first_key]
                    right = right[is_first_key]
                yield pa.record_batch(
                    list(np.sort([node[left], node[right]], axis=0)), ["a", "b"]
                )

    return tiles.mapInArrow(compare_batches, "a bigint, b bigint")
