"""Streaming queries that process all available input and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from termloom.plans import inputs
from termloom.runtime import new_scratch_path
from termloom.streaming import corpus, reviews, search


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all news files and return the final word counts."""
    (news_path,) = inputs.paths(data_dir, "news_files")
    return corpus.stream_word_count(
        spark, news_path, new_scratch_path(spark, "word-counts")
    )


def stream_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all changes to the news corpus and return the final IDF table."""
    paths = inputs.paths(data_dir, "news_files", "news_changes", "stopwords")
    return corpus.stream_document_frequency(
        spark, *paths, new_scratch_path(spark, "frequencies")
    )


def stream_top_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reviews and return the ten most-reviewed products that have a price."""
    paths = inputs.paths(data_dir, "reviews", "products")
    return reviews.stream_top_reviewed_products(
        spark, *paths, new_scratch_path(spark, "top-products")
    )


def stream_daily_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily review counts and mean ratings per product, dropping duplicate and late rows."""
    (reviews_path,) = inputs.paths(data_dir, "reviews")
    return reviews.stream_daily_review_stats(
        spark, reviews_path, new_scratch_path(spark, "daily-reviews")
    )


def stream_query_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream news changes and return the alerts they trigger for the saved queries."""
    paths = inputs.paths(
        data_dir, "news_files", "news_changes", "query_files", "stopwords"
    )
    return search.stream_query_alerts(spark, *paths, new_scratch_path(spark, "alerts"))


def stream_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the saved queries and return their search results."""
    paths = inputs.paths(data_dir, "token_docs", "query_files")
    return search.stream_search_requests(
        spark, *paths, new_scratch_path(spark, "answers")
    )
