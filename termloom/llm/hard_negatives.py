"""Mine hard negatives for contrastive training from labelled embeddings.

A hard negative has a different label from its anchor but scores nearly as high as a positive. Rows
that score even higher are likely to be mislabelled, so the target scores form a band below the
positive's. Anchors are compared with all rows in tiles of bounded size. Within a tile, bounds from
segment summaries prune the pairs to score, and only the top-k rows per band are emitted. The
pruning is lossless, so the result matches a brute-force search.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from termloom.llm.kernels.segments import (
    HIGHEST,
    LOWEST,
    SegmentSummaries,
    top_k_per_band,
)
from termloom.operators.ranking import top_k_per_group
from termloom.operators.skew import KeyCounts
from termloom.runtime import (
    materialize_as_table,
    materialize_with_metrics,
    partition_by,
)

_TILE_KEYS = ("anchor_block", "row_block")
_HIT_COLUMNS = ("anchor_id", "band", "vec_id", "score")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    band_percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    segment_lengths: Sequence[int] = (32, 8, 2),
    block_components: int = 1 << 21,
) -> DataFrame:
    """Mine training triplets for the anchor rows in a table of ``vec_id, embedding, label``.

    Components are quantized to ``floor(scale * x)``, and a row's score is its exact inner product
    with the anchor. Rows are ranked by descending score, then ascending id. An anchor's positives
    are the top ``n_positives`` other rows with the same label. For each positive, the negatives are
    the top ``n_negatives`` rows with a different label whose score is within ``band_percent`` of
    the positive's, inclusive; a positive with a score below zero therefore has none. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, with ``rank``
    starting at 1.

    A row is skipped if its id, label, vector or any component is null, or a component is not
    finite. Rows are deduplicated by id, keeping the smallest label and vector. Shorter and empty
    vectors are zero-padded. Other columns are used only by ``is_anchor``, and input without anchors
    returns no rows. A score that overflows 64 bits raises an error.

    ``segment_lengths`` sets the levels of the bounds, coarsest first, and ``block_components`` is
    the approximate number of components on each side of a tile. Neither affects the result.
    """
    if min(n_positives, n_negatives, block_components, *segment_lengths) < 1:
        raise ValueError(
            "counts, segment lengths and the size of a block must be at least 1"
        )
    blocked = _BlockedEmbeddings.of(
        _quantize_embeddings(embeddings, is_anchor, scale),
        segment_lengths,
        block_components,
    )
    score_order = [desc("score"), "vec_id"]

    # Request one extra hit, since an anchor may match itself.
    unbounded_bands = array(array(lit(LOWEST), lit(HIGHEST)))
    same_label_hits = blocked.search(
        blocked.anchors.withColumn("bands", unbounded_bands), True, n_positives + 1
    )
    positive_hits = same_label_hits.filter("vec_id != anchor_id")
    positives = materialize_as_table(
        top_k_per_group(
            positive_hits, ["anchor_id"], score_order, n_positives
        ).selectExpr(
            "anchor_id",
            "rank - 1 AS band",
            "vec_id AS positive_id",
            "score AS positive_score",
        )
    )

    band_list = collect_list(struct("band", _score_band(*band_percent).alias("ends")))
    bands = positives.groupBy("anchor_id").agg(
        sort_array(band_list).ends.alias("bands")
    )
    negative_hits = blocked.search(
        blocked.anchors.join(bands, "anchor_id"), False, n_negatives
    )
    negatives = top_k_per_group(
        negative_hits, ["anchor_id", "band"], score_order, n_negatives
    )
    return negatives.join(positives, ["anchor_id", "band"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


@dataclass(frozen=True)
class _BlockedEmbeddings:
    """Materialized ``rows`` and ``anchors``, with the block counts for hash-partitioning by id."""

    rows: DataFrame
    anchors: DataFrame
    n_row_blocks: int
    n_anchor_blocks: int
    segment_lengths: Sequence[int]

    @classmethod
    def of(
        cls, rows: DataFrame, segment_lengths: Sequence[int], block_components: int
    ) -> _BlockedEmbeddings:
        materialized, metrics = materialize_with_metrics(
            rows,
            materialize_as_table,
            n_rows=count("*"),
            n_anchors=count_if("is_anchor"),
            width=F.max(size("vector")),
        )
        anchors = materialized.filter("is_anchor").selectExpr(
            "vec_id AS anchor_id", "label", "vector"
        )
        block_rows = -(
            -block_components // max(metrics["width"] or 1, *segment_lengths, 1)
        )
        n_blocks = (1 + metrics[name] // block_rows for name in ("n_rows", "n_anchors"))
        candidates = materialized.drop("is_anchor")
        return cls(
            candidates, materialize_as_table(anchors), *n_blocks, segment_lengths
        )

    def search(self, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Return the top ``k`` rows per block for each of the anchors' score ``bands``."""

        def replicate_to_tiles(df: DataFrame, id_col: str, block_col: str) -> DataFrame:
            for name, n_blocks in zip(
                _TILE_KEYS, (self.n_anchor_blocks, self.n_row_blocks)
            ):
                all_blocks = explode(expr(f"sequence(0L, {n_blocks - 1}L)"))
                hashed_block = pmod(xxhash64(id_col), lit(n_blocks))
                df = df.withColumn(
                    name, hashed_block if name == block_col else all_blocks
                )
            return partition_by(df, *_TILE_KEYS)

        anchor_tiles = replicate_to_tiles(anchors, "anchor_id", "anchor_block").groupBy(
            *_TILE_KEYS
        )
        candidate_tiles = replicate_to_tiles(self.rows, "vec_id", "row_block").groupBy(
            *_TILE_KEYS
        )
        kernel = partial(_search_tile, self.segment_lengths, same_label, k)
        schema = ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
        return anchor_tiles.cogroup(candidate_tiles).applyInArrow(kernel, schema)


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Quantize valid embeddings, returning one ``vec_id, label, vector, is_anchor`` row per id."""
    components = col("embedding").cast("array<double>")
    valid_embeddings = embeddings.filter(
        forall(components, lambda x: F.abs(x) < float("inf"))
    )
    rows = valid_embeddings.select(
        col("vec_id").cast("bigint"),
        "label",
        transform(components, lambda x: floor(x * scale)).alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    ).dropna()
    if not KeyCounts.of(embeddings, "vec_id", at_least=2).n_keys:
        return rows
    min_row = F.min(struct("label", "vector", "is_anchor")).alias("first")
    return rows.groupBy("vec_id").agg(min_row).select("vec_id", "first.*")


def _score_band(low_percent: int, high_percent: int) -> Column:
    """Return the inclusive integer score bounds for the given percentages of ``positive_score``."""
    one_percent = col("positive_score").cast("decimal(19)") * expr("0.01BD")
    bounds = ceil(one_percent * low_percent), floor(one_percent * high_percent)
    return array(*bounds).cast("array<bigint>")


def _search_tile(
    segment_lengths: Sequence[int],
    same_label: bool,
    k: int,
    anchors: pa.Table,
    rows: pa.Table,
) -> pa.Table:
    if not len(anchors) or not len(rows):
        return pa.table({name: pa.array([], pa.int64()) for name in _HIT_COLUMNS})
    rows = rows.sort_by("vec_id")

    def concat_column(name: str) -> pa.Array:
        return pa.concat_arrays([*anchors[name].chunks, *rows[name].chunks])

    summaries = SegmentSummaries.of(
        _to_padded_matrix(concat_column("vector"), 0), segment_lengths
    )
    labels = np.split(
        concat_column("label").dictionary_encode().indices.to_numpy(), [len(anchors)]
    )
    # Pad anchors that have fewer bands with empty ranges, which no score can match.
    bands = _to_padded_matrix(anchors["bands"].combine_chunks(), (HIGHEST, LOWEST))
    queries = summaries[: len(anchors)]
    candidates = summaries[len(anchors) :]
    hits = top_k_per_band(queries, candidates, labels, same_label, bands, k)
    anchor_ids = anchors["anchor_id"].take(hits.query)
    row_ids = rows["vec_id"].take(hits.row)
    return pa.table([anchor_ids, hits.band, row_ids, hits.score], list(_HIT_COLUMNS))


def _to_padded_matrix(lists: pa.Array, fill_value: int | tuple[int, ...]) -> np.ndarray:
    """Convert lists of numbers, or of tuples shaped like ``fill_value``, to a padded matrix."""
    sizes = lists.value_lengths().to_numpy()
    shape = np.shape(fill_value)
    matrix = np.full((len(sizes), sizes.max(), *shape), fill_value, np.int64)
    values = pc.list_flatten(lists, recursive=True).to_numpy()
    matrix[np.arange(sizes.max()) < sizes[:, None]] = values.reshape(-1, *shape)
    return matrix
