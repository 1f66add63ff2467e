"""Nearest-neighbour search over dense unit vectors: exact, or approximate with an IVF index."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    explode,
    expr,
    lit,
    transform,
    xxhash64,
)

from termloom.functions import kernels
from termloom.functions.weights import SCORE_DECIMALS
from termloom.runtime import materialize, partition_by

TILE_ROWS = 16_384

_SAMPLE_PER_CELL = 32
_KMEANS_ITERATIONS = 5
# Only a fraction of the pairs in a region are scored, so its tiles can be larger by this factor.
_REGION_SCALE = 12
_TILE_KEYS = ("region", "row", "column")


def exact_knn_candidates(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return a superset of each query's ``k`` nearest neighbours as ``id, other, score``.

    Both inputs have columns ``id, vector``. Every query is compared with every candidate, so the
    cost is the product of the two row counts.
    """
    single_cell = {"region": lit(0), "cells": lit([0])}
    return _score_within_regions(
        *(df.withColumns(single_cell) for df in (queries, candidates)), k, TILE_ROWS
    )


def approximate_knn_candidates(
    vectors: DataFrame,
    k: int,
    n_probes: int,
    max_sample: int = 1 << 19,
    members: DataFrame | None = None,
) -> DataFrame:
    """Approximate :func:`exact_knn_candidates` of a table with itself, skipping most pairs.

    Uses an inverted file (IVF) index with about sqrt(n) cells. Each vector is assigned to its
    nearest centroid and searches the ``n_probes`` nearest cells exhaustively (Jégou, Douze and
    Schmid, 2011). Only centroid fitting uses a sample, of at most ``max_sample`` vectors. When
    sampling, a vector counts once for each ``member`` that its ``id`` has in ``members``.

    Nearby cells are grouped into regions, so a vector is shuffled once per region, not per probe.
    """
    if members is None:
        members = vectors.selectExpr("id", "id AS member")
    n_cells = min(math.isqrt(members.count()), max_sample // _SAMPLE_PER_CELL)
    if not n_cells:
        return exact_knn_candidates(vectors, vectors, k)
    hashed_members = members.withColumn("lot", xxhash64("member"))
    sampled_members = broadcast(
        hashed_members.orderBy("lot", "member").limit(n_cells * _SAMPLE_PER_CELL)
    )
    sort_keys = [("lot", "ascending"), ("member", "ascending")]
    sample = vectors.join(sampled_members, "id").toArrow().sort_by(sort_keys)
    centroids = _fit_spherical_kmeans(kernels.from_lists(sample["vector"]), n_cells)
    cells = kernels.nearest_rows("vector", centroids, n_probes, SCORE_DECIMALS)
    indexed = materialize(vectors.withColumn("cells", cells))

    tile_rows = _REGION_SCALE * TILE_ROWS
    region_centroids = _fit_spherical_kmeans(
        centroids, 3 * vectors.count() // tile_rows + 1
    )
    regions = kernels.top_products(centroids, region_centroids, 1, SCORE_DECIMALS)[0][
        :, 0
    ]

    def get_region(cell: Column) -> Column:
        return expr(f"array({', '.join(map(str, regions))})")[cell]

    def explode_by_region(df: DataFrame) -> DataFrame:
        exploded = df.withColumn(
            "region", explode(array_distinct(transform("cells", get_region)))
        )
        return exploded.withColumn(
            "cells", F.filter("cells", lambda x: get_region(x) == col("region"))
        )

    candidates = indexed.withColumn("cells", F.slice("cells", 1, 1))
    return _score_within_regions(
        explode_by_region(indexed), explode_by_region(candidates), k, tile_rows
    )


def _fit_spherical_kmeans(sample: np.ndarray, n_cells: int) -> np.ndarray:
    """Fit spherical k-means centroids, starting from the first vectors of a shuffled sample."""
    centroids = sample[:n_cells]
    for _ in range(_KMEANS_ITERATIONS):
        nearest, _ = kernels.top_products(sample, centroids, 1, SCORE_DECIMALS)
        sums = centroids.copy()
        np.add.at(sums, nearest[:, 0], sample)
        centroids = kernels.unit_rows(sums)
    return centroids


def _score_within_regions(
    queries: DataFrame, candidates: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Score queries against the candidates in matching ``cells`` of each ``region``.

    Each side is hash-partitioned into blocks of about ``tile_rows`` vectors, and every block is
    paired with every block of the other side. This bounds task memory regardless of cell skew.
    The number of regions is assumed to be small.
    """

    def count_blocks(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy("region").agg(
            expr(f"count(*) DIV {tile_rows} + 1 AS n_{axis}s")
        )

    grid_sizes = materialize(
        count_blocks(queries, "row").join(count_blocks(candidates, "column"), "region")
    )

    def group_by_tile(df: DataFrame, axis: str, other_axis: str) -> GroupedData:
        tiled = (
            df.join(broadcast(grid_sizes), "region")
            .withColumn(axis, expr(f"pmod(xxhash64(id), n_{axis}s)"))
            .withColumn(other_axis, expr(f"explode(sequence(0L, n_{other_axis}s - 1))"))
            .select(
                *(
                    col(name).alias(name)
                    for name in (*_TILE_KEYS, "cells", "id", "vector")
                )
            )
        )
        return partition_by(tiled, *_TILE_KEYS).groupBy(*_TILE_KEYS)

    tiles = group_by_tile(queries, "row", "column").cogroup(
        group_by_tile(candidates, "column", "row")
    )
    schema = f"id {dict(queries.dtypes)['id']}, other {dict(candidates.dtypes)['id']}, score double"
    return tiles.applyInArrow(kernels.best_matches(k, SCORE_DECIMALS), schema)
