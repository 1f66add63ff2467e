"""Recommend products from review history using a few dozen latent factors.

Reviewers are modelled as mixtures of factors, like documents in a topic model. No product pairs are
generated, so training is linear in the number of reviews and uses each reviewer's full history.

The result is identical to scoring every product for every reviewer. Products are bucketed (the
``shelf`` column) by descending vector norm. The first bucket sets each reviewer's score threshold,
and later buckets are scored only if their upper bound reaches it (based on Teflioudi, Gemulla and
Mykytiuk, 2015). Each task scores by matrix multiplication and emits only a reviewer's top results.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    lit,
    sqrt,
    transform,
    zip_with,
)

from termloom.functions import kernels, sparse
from termloom.functions.weights import SCORE_DECIMALS
from termloom.models.matrix import TermMatrix
from termloom.models.topics import fit_topics
from termloom.operators.ranking import ranking_order, top_k_per_group, with_row_index
from termloom.operators.skew import KeyCounts, Lookup
from termloom.runtime import materialize, partition_by

_SHELF_PRODUCTS = 4096
_TILE_AUTHORS = 16_384
_TILE_KEYS = ("shelf", "part")
# Scores this close may round to a tie, which is then broken by product ID.
_TIE_TOLERANCE = 2e-9


def recommend(
    reviews: DataFrame, k: int = 10, n_factors: int = 48, passes: int = 4
) -> DataFrame:
    """Recommend ``k`` products that each reviewer has not reviewed: ``reviewer_id, rank, asin``.

    A product's vector is the sum of its reviewers' factor mixtures, and a reviewer's preferences
    are the mean mixture of their products. The score is the product's share of each factor's
    reviews, weighted by those preferences.
    """
    pairs = materialize(
        reviews.selectExpr("reviewer_id", "asin AS term").dropna().distinct()
    )
    product_counts = KeyCounts.of(pairs, "term")
    reviewer_counts = KeyCounts.of(pairs, "reviewer_id")
    weights = product_counts.with_counts(pairs).selectExpr(
        "reviewer_id",
        "term",
        "count AS df",
        f"log1p({reviewer_counts.n_keys} / count) AS weight",
    )
    matrix = TermMatrix.of(weights, "reviewer_id")
    model, totals = fit_topics(matrix, n_factors, passes)
    model, totals = matrix.per_term(
        model, n_factors, partial(kernels.summed_mixes, totals)
    )
    preferences = Lookup.of(matrix.per_row(model, kernels.mean_term_mixes))
    shares = zip_with(
        "vector", lit(totals.tolist()), lambda value, total: value / total
    )
    product_factors = Lookup.of(model.select("term", shares.alias("shares")))

    by_norm = product_factors.table.withColumn("order", -_l2_norm("shares"))
    bucket = expr(f"place DIV {_SHELF_PRODUCTS}")
    products = with_row_index(by_norm, ["order", "term"], "place").withColumn(
        "shelf", bucket
    )
    seen = matrix.rows.selectExpr("reviewer_id", "terms AS seen")
    reviewers = materialize(
        preferences.table.join(seen, "reviewer_id").withColumn(
            "length", _l2_norm("vector")
        )
    )

    order = ranking_order("score", "term")
    first_pass = reviewers.withColumns(
        {"shelf": lit(0).cast("bigint"), "floor": lit(0.0)}
    )
    initial_hits = materialize(
        top_k_per_group(
            _score_candidate_products(first_pass, products, k),
            ["reviewer_id"],
            order,
            k,
        )
    )

    # Scores are non-negative, so a reviewer with fewer than k initial hits searches every bucket.
    threshold = (col("score") - _TIE_TOLERANCE).alias("floor")
    thresholds = Lookup.of(
        initial_hits.filter(col("rank") == k).select("reviewer_id", threshold)
    )
    second_pass = reviewers.join(thresholds.hinted, "reviewer_id", "left").fillna(
        0.0, ["floor"]
    )
    extra_hits = _score_candidate_products(
        materialize(_expand_to_candidate_buckets(second_pass, products, n_factors)),
        products,
        k,
    )
    top_hits = top_k_per_group(
        extra_hits.unionByName(initial_hits.drop("rank")), ["reviewer_id"], order, k
    )
    return top_hits.select("reviewer_id", "rank", col("term").alias("asin"))


def _l2_norm(vector: str) -> Column:
    return sqrt(sparse.total(transform(vector, lambda value: value * value)))


def _expand_to_candidate_buckets(
    reviewers: DataFrame, products: DataFrame, n_factors: int
) -> DataFrame:
    """Pair reviewers with each bucket after the first whose upper bound reaches their threshold."""
    factor_maxima = array(*(F.max(col("shares")[i]) for i in range(n_factors))).alias(
        "ceilings"
    )
    max_norm = F.max(-col("order")).alias("longest")
    bounds = materialize(
        products.filter("shelf > 0").groupBy("shelf").agg(max_norm, factor_maxima)
    )
    global_max_norm = bounds.agg(F.max("longest")).first()[0] or 0.0
    upper_bound = " + ".join(f"vector[{i}] * ceilings[{i}]" for i in range(n_factors))
    return (
        reviewers.filter(col("length") * global_max_norm >= col("floor"))
        .join(
            broadcast(bounds),
            expr(f"length * longest >= floor AND {upper_bound} >= floor"),
        )
        .drop("longest", "ceilings")
    )


def _score_candidate_products(
    reviewers: DataFrame, products: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` unseen products per reviewer and bucket: ``reviewer_id, term, score``.

    A bucket's reviewers are hashed into partitions of bounded size, and its products are
    replicated to each partition.
    """
    n_parts = expr(f"count(*) DIV {_TILE_AUTHORS} + 1 AS n_parts")
    partition_counts = broadcast(materialize(reviewers.groupBy("shelf").agg(n_parts)))
    salted = reviewers.join(partition_counts, "shelf").selectExpr(
        "shelf AS shelf",
        "pmod(xxhash64(reviewer_id), n_parts) AS part",
        "reviewer_id",
        "vector",
        "seen",
        "floor",
    )
    replicated = products.join(partition_counts, "shelf").selectExpr(
        "shelf AS shelf", "explode(sequence(0L, n_parts - 1)) AS part", "term", "shares"
    )
    left, right = (
        partition_by(side, *_TILE_KEYS).groupBy(*_TILE_KEYS)
        for side in (salted, replicated)
    )
    dtypes = dict(salted.dtypes + replicated.dtypes)
    schema = f"reviewer_id {dtypes['reviewer_id']}, term {dtypes['term']}, score double"
    return left.cogroup(right).applyInArrow(
        kernels.best_unseen(k, SCORE_DECIMALS), schema
    )
