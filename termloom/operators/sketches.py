"""Approximate aggregations using mergeable sketches.

Each task summarizes its rows in a fixed-size sketch, and only the sketches are shuffled. The cost
is therefore independent of both the number of distinct values and the size of the largest group.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    percentile_approx,
    posexplode_outer,
    spark_partition_id,
    when,
    xxhash64,
)

from termloom.functions import text
from termloom.operators.reviews import lowest_prices, product_categories
from termloom.operators.stopwords import Stopwords, mark_stopwords

# Merge large sketches in two stages so that no single task receives one from every other task.
_SKETCHES_PER_MERGE = 1000


def vocabulary_growth(
    tokenized: DataFrame, period_col: str, precision: int = 15
) -> DataFrame:
    """Return ``n_docs`` and approximate distinct ``period_terms`` and ``total_terms`` per period.

    Uses HyperLogLog with ``2 ** precision`` registers; the default has a standard error of 0.6%.
    The cumulative union is computed with a window over one sketch per period.
    """
    window = Window.orderBy(period_col).rowsBetween(Window.unboundedPreceding, 0)
    return (
        tokenized.select(
            period_col, posexplode_outer("tokens").alias("position", "term")
        )
        .groupBy(period_col)
        .agg(
            count_if(coalesce("position", lit(0)) == 0).alias("n_docs"),
            hll_sketch_agg("term", precision).alias("sketch"),
        )
        .select(
            period_col,
            "n_docs",
            hll_sketch_estimate("sketch").alias("period_terms"),
            hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias(
                "total_terms"
            ),
        )
    )


def frequent_words(
    documents: DataFrame, stopwords: Stopwords, support: float = 0.001
) -> DataFrame:
    """Find frequent lowercased words and return ``word, est_count, is_stopword``.

    Every word with a relative frequency of at least ``support`` is returned, and none below half of
    that. The frequent-items sketch has a maximum error of 3.5 divided by its number of counters,
    kept here below a quarter of ``support``. The cutoff is midway between the two bounds.
    """
    n_counters = math.ceil(14 / support)
    max_candidates = math.ceil(2 / support)
    sketch_sql = f"approx_top_k_accumulate(word, {n_counters})"
    estimate_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {max_candidates})"
    frequent = (
        documents.select(
            floor(spark_partition_id() / _SKETCHES_PER_MERGE).alias("part"),
            explode(text.extract_words(lower("text"))).alias("word"),
        )
        .groupBy("part")
        .agg(expr(sketch_sql).alias("sketch"), count("*").alias("n"))
        # Group by a constant because Spark fails when combining sketches over empty input.
        .groupBy(lit("all"))
        .agg(expr(estimate_sql).alias("candidates"), F.sum("n").alias("n_words"))
        .select("n_words", inline("candidates").alias("word", "est_count"))
        .filter(col("est_count") >= 0.75 * support * col("n_words"))
        .select("word", "est_count")
    )
    return mark_stopwords(frequent, "word", stopwords)


def distinct_authors(reviews: DataFrame, precision: int = 12) -> DataFrame:
    """Return exact ``n_reviews`` and approximate ``est_reviewers`` per product.

    The default precision has a standard error of 1.6%.
    """
    # Hash the id because the sketch skips empty strings, which are valid ids.
    author_hash = when(col("reviewer_id").isNotNull(), xxhash64("reviewer_id"))
    estimate = hll_sketch_estimate(hll_sketch_agg(author_hash, precision))
    return (
        reviews.filter(col("asin").isNotNull())
        .groupBy("asin")
        .agg(count("*").alias("n_reviews"), estimate.alias("est_reviewers"))
    )


def price_quantiles(products: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return priced ``n_products`` and approximate ``p10, p50, p90`` prices per category."""
    percentiles = (10, 50, 90)
    quantiles = percentile_approx(
        "price", [p / 100 for p in percentiles], round(1 / rank_error)
    )
    return (
        lowest_prices(products)
        .join(product_categories(products), "asin")
        .groupBy("category")
        .agg(
            count("*").alias("n_products"),
            *[
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )
