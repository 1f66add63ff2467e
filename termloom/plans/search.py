"""Named queries for keyword search and snippet selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termloom.jobs import search as jobs
from termloom.operators import search, snippets
from termloom.plans import inputs
from termloom.plans.inputs import NEWS_QUERY
from termloom.runtime import new_scratch_path

# Has a duplicate, a capitalised and an out-of-vocabulary word, so the two cosine scores differ.
UNNORMALIZED_QUERY = ("dorvane", "dorvane", "pelmith", "Sagrel", "qqzx")
# Default files for search_named_documents to rank.
NAMED_FILES = ("76.txt", "4448.txt", "1710.txt")

Words = Sequence[str]


def search_documents(
    spark: SparkSession, data_dir: str, words: Words = NEWS_QUERY
) -> DataFrame:
    """Return the top ten news files for a keyword query."""
    return jobs.search_documents(spark, *_corpus_paths(data_dir), words)


def search_with_snippets(
    spark: SparkSession, data_dir: str, words: Words = NEWS_QUERY
) -> DataFrame:
    """Write the top ten news files and their snippets to a single file and return the result."""
    output_path = new_scratch_path(spark, "hits")
    return jobs.search_with_snippets(
        spark, *_corpus_paths(data_dir), words, output_path
    )


def search_one_hot(
    spark: SparkSession, data_dir: str, words: Words = NEWS_QUERY
) -> DataFrame:
    """Clean, store and reload the news corpus, then return the top ten files by one-hot cosine."""
    store_path = new_scratch_path(spark, "cleaned")
    return jobs.search_one_hot(spark, *_corpus_paths(data_dir), words, store_path)


def search_named_documents(
    spark: SparkSession,
    data_dir: str,
    words: Words = NEWS_QUERY,
    names: Words = NAMED_FILES,
) -> DataFrame:
    """Clean and rank the given news files as a standalone corpus."""
    return jobs.search_named_documents(spark, *_corpus_paths(data_dir), words, names)


def search_labelled_documents(
    spark: SparkSession, data_dir: str, words: Words = NEWS_QUERY
) -> DataFrame:
    """Return the top ten editor-labelled news files, ranked as a standalone corpus."""
    (labels_path,) = inputs.paths(data_dir, "news_labels")
    return jobs.search_listed_documents(
        spark, *_corpus_paths(data_dir), words, labels_path
    )


def score_all_documents(
    spark: SparkSession, data_dir: str, words: Words = UNNORMALIZED_QUERY
) -> DataFrame:
    """Compute the keyword and one-hot cosine similarity of every news file."""
    return search.score_documents(*_load_corpus(spark, data_dir), words)


def search_corpus_lines(
    spark: SparkSession, data_dir: str, words: Words = NEWS_QUERY
) -> DataFrame:
    """Return the ten most relevant lines across the news corpus."""
    return search.search_lines(*_load_corpus(spark, data_dir), words)


def score_lines(
    spark: SparkSession, data_dir: str, words: Words = NEWS_QUERY
) -> DataFrame:
    """Score the relevance of every line, treating each file as a separate corpus."""
    return snippets.score_lines(*_load_corpus(spark, data_dir), words)


def best_line_per_doc(
    spark: SparkSession, data_dir: str, words: Words = NEWS_QUERY
) -> DataFrame:
    """Return the most relevant line of each non-empty news file."""
    news_df, key, stopwords = _load_corpus(spark, data_dir)
    return snippets.best_lines(news_df.filter(col("text") != ""), key, stopwords, words)


def central_line_per_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line of each news file that is most similar to the file's other lines."""
    return snippets.central_lines(*_load_corpus(spark, data_dir))


def _corpus_paths(data_dir: str) -> list[str]:
    return inputs.paths(data_dir, "news_files", "stopwords")


def _load_corpus(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, str, frozenset[str]]:
    return (
        inputs.load_news(spark, data_dir),
        "file_name",
        inputs.load_stopwords(spark, data_dir),
    )
