"""Input loaders shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators.corpus import tokenize
from termloom.operators.stopwords import Stopwords
from termloom.operators.tfidf import VectorSpace
from termloom.runtime import repartition_if_few_splits
from termloom.sources.files import read_corpus, read_stopwords, read_token_docs
from termloom.sources.tables import read_table, table_path

# Default keyword query for the news corpus.
NEWS_QUERY = ("dorvane", "pelmith", "sagrel")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    return read_table(spark, table_path(data_dir, name), name)


def paths(data_dir: str, *names: str) -> list[str]:
    """Return the paths of the given tables in the data directory."""
    return [table_path(data_dir, name) for name in names]


def load_stopwords(spark: SparkSession, data_dir: str) -> Stopwords:
    """Load the stopword list."""
    return read_stopwords(spark, table_path(data_dir, "stopwords"))


def load_news(
    spark: SparkSession, data_dir: str, with_times: bool = False
) -> DataFrame:
    """Load the news corpus as raw documents."""
    return read_corpus(spark, table_path(data_dir, "news_files"), with_times=with_times)


def load_news_tokens(
    spark: SparkSession, data_dir: str, with_times: bool = False
) -> DataFrame:
    """Load the news corpus and tokenize it for search."""
    return tokenize(
        load_news(spark, data_dir, with_times), load_stopwords(spark, data_dir)
    )


def build_news_space(spark: SparkSession, data_dir: str) -> VectorSpace:
    """Build the TF-IDF vector space for the news corpus."""
    return VectorSpace.of(load_news_tokens(spark, data_dir), "file_name")


def token_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pre-tokenized corpus."""
    return read_token_docs(spark, table_path(data_dir, "token_docs"))


def build_token_space(spark: SparkSession, data_dir: str) -> VectorSpace:
    """Build the TF-IDF vector space for the pre-tokenized corpus."""
    return VectorSpace.of(token_docs(spark, data_dir), "doc_id")


def load_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reviews, repartitioning if needed so that text processing uses all cores."""
    return repartition_if_few_splits(table(spark, data_dir, "reviews"))
