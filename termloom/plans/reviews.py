"""Queries over the parsed reviews and the product catalogue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.jobs import reviews as jobs
from termloom.operators import best_value, product_graph, review_text, reviews, sketches
from termloom.plans import inputs
from termloom.runtime import new_scratch_path

# Default keyword query for the reviews.
PRODUCT_QUERY = ("tunbrek", "vashnol", "mirkem")


def review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review count and mean rating per product."""
    return reviews.review_stats(_load_reviews(spark, data_dir))


def priced_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the priced catalogue rows of reviewed products to their review count and mean rating."""
    totals = reviews.review_totals(_load_reviews(spark, data_dir), "asin")
    return reviews.priced_product_stats(totals, _load_products(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most-reviewed priced products per category."""
    return reviews.top_per_category(
        _load_reviews(spark, data_dir), _load_products(spark, data_dir)
    )


def top_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most-reviewed priced products per month, with their previous month's rank."""
    return reviews.top_per_month(
        _load_reviews(spark, data_dir), _load_products(spark, data_dir)
    )


def top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 priced products by mean rating, smoothed for low rating counts."""
    return reviews.top_rated(
        _load_reviews(spark, data_dir), _load_products(spark, data_dir)
    )


def best_value_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's Pareto-optimal products by price, rating and review count."""
    return best_value.best_value(
        _load_reviews(spark, data_dir), _load_products(spark, data_dir)
    )


def rating_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review volume and mean rating for each of 10 price bands."""
    return reviews.rating_by_price_band(
        _load_reviews(spark, data_dir), _load_products(spark, data_dir)
    )


def review_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which products the ranking drops or duplicates, and why."""
    return reviews.coverage_audit(
        _load_reviews(spark, data_dir), _load_products(spark, data_dir)
    )


def product_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly review count and mean rating, with running totals."""
    return reviews.rating_history(_load_reviews(spark, data_dir))


def merge_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge reviews in yearly batches and return the stored per-product statistics."""
    reviews_df = _load_reviews(spark, data_dir)
    stats_path = new_scratch_path(spark, "review-stats")
    years = sorted(
        row[0] for row in reviews_df.select(F.year("loaded_at")).distinct().collect()
    )
    # For empty input, merge one empty batch so the table is still created.
    for year in years or [1970]:
        # Unlike a filter on year(), a range predicate is pushed down and skips other years' files.
        start, end = (
            f"make_timestamp_ntz({y}, 1, 1, 0, 0, 0)" for y in (year, year + 1)
        )
        batch_df = reviews_df.filter(f"loaded_at >= {start} AND loaded_at < {end}")
        jobs.merge_delivery(batch_df, str(year), stats_path)
    return jobs.stored_review_stats(spark, stats_path)


def search_products_by_reviews(
    spark: SparkSession, data_dir: str, words: Sequence[str] = PRODUCT_QUERY
) -> DataFrame:
    """Return the 10 priced products whose reviews best match a keyword query."""
    texts = inputs.load_review_texts(spark, data_dir)
    stopwords = inputs.load_stopwords(spark, data_dir)
    return review_text.search_products(
        texts, _load_products(spark, data_dir), stopwords, words
    )


def product_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top 10 keywords from each product's reviews."""
    texts = inputs.load_review_texts(spark, data_dir)
    stopwords = inputs.load_stopwords(spark, data_dir)
    return review_text.product_keywords(texts, stopwords)


def term_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating of the reviews containing each term."""
    texts = inputs.load_review_texts(spark, data_dir)
    stopwords = inputs.load_stopwords(spark, data_dir)
    return review_text.term_rating_profile(texts, stopwords)


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the 5 other products with the most shared reviewers."""
    return product_graph.top_co_reviewed(_load_reviews(spark, data_dir))


def product_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank over the catalogue's also-bought graph."""
    return product_graph.link_rank(_load_products(spark, data_dir))


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's mean rating, adjusted for reviewer bias."""
    return product_graph.bias_adjusted_ratings(_load_reviews(spark, data_dir))


def approx_reviewers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers per product."""
    return sketches.distinct_authors(_load_reviews(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper price quantiles per category."""
    return sketches.price_quantiles(_load_products(spark, data_dir))


def _load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "reviews")


def _load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "products")
