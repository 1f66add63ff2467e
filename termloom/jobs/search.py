"""Jobs that run keyword queries directly against a corpus.

``corpus`` is a directory of text files or a corpus table. ``stopwords`` is a file with one entry
per line. ``query`` is either a list of terms or a file with the terms on its first line.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs.corpus import clean_corpus
from termloom.operators import agreement, search, snippets
from termloom.operators.corpus import clean, tokenize_cleaned
from termloom.runtime import materialize
from termloom.sources.files import (
    Names,
    read_corpus,
    read_names,
    read_query,
    read_stopwords,
)
from termloom.sources.sinks import output_folder, read_back, write_ranking
from termloom.sources.tables import is_table, read_table

Query = str | Sequence[str]


def search_documents(
    spark: SparkSession, corpus: str, stopwords: str, query: Query, k: int = 10
) -> DataFrame:
    """Return the top ``k`` documents for a keyword query by TF-IDF cosine similarity."""
    documents = _materialize_corpus(spark, corpus)
    stop_list = read_stopwords(spark, stopwords)
    return search.search_documents(
        documents, "file_name", stop_list, read_query(spark, query), k
    )


def search_with_snippets(
    spark: SparkSession,
    corpus: str,
    stopwords: str,
    query: Query,
    output: str,
    k: int = 10,
    file_format: str = "json",
    replace: bool = False,
) -> DataFrame:
    """Write the top ``k`` documents, each with its most relevant line, to a single ranked file."""
    with output_folder(spark, output, replace) as staging_dir:
        documents = _materialize_corpus(spark, corpus)
        stop_list = read_stopwords(spark, stopwords)
        query_terms = read_query(spark, query)
        hits = snippets.search_with_snippets(
            documents, "file_name", stop_list, query_terms, k
        )
        write_ranking(hits, staging_dir, file_format)
    return read_back(hits, output, file_format)


def search_one_hot(
    spark: SparkSession,
    corpus: str,
    stopwords: str,
    query: Query,
    store: str,
    k: int = 10,
    replace: bool = False,
) -> DataFrame:
    """Write the cleaned corpus to ``store``, reload it and rank it against a one-hot query."""
    cleaned = clean_corpus(spark, corpus, stopwords, store, replace=replace)
    tokenized = tokenize_cleaned(cleaned, read_stopwords(spark, stopwords))
    return search.search_tokenized(tokenized, "file_name", read_query(spark, query), k)


def search_named_documents(
    spark: SparkSession, corpus: str, stopwords: str, query: Query, names: Sequence[str]
) -> DataFrame:
    """Clean and rank all the named files as a standalone corpus, by one-hot cosine similarity."""
    return _search_files(spark, corpus, stopwords, query, names, len(names))


def search_listed_documents(
    spark: SparkSession,
    corpus: str,
    stopwords: str,
    query: Query,
    name_list: str,
    k: int = 10,
) -> DataFrame:
    """Clean any number of listed files and return the top ``k`` by one-hot cosine similarity.

    ``name_list`` is a file with one name per line, or any table with a ``file_name`` column. The
    listed files form a standalone corpus. If ``corpus`` is a directory, no other files are read.
    """
    return _search_files(
        spark, corpus, stopwords, query, read_names(spark, name_list), k
    )


def compare_searches(
    spark: SparkSession, corpus: str, stopwords: str, queries: str, k: int = 10
) -> DataFrame:
    """Measure agreement between raw-text and cleaned-body search results for a table of queries."""
    documents = _materialize_corpus(spark, corpus)
    stop_list = read_stopwords(spark, stopwords)
    queries_df = read_table(spark, queries, "query_files")
    return agreement.compare_searches(documents, "file_name", stop_list, queries_df, k)


def _search_files(
    spark: SparkSession, corpus: str, stopwords: str, query: Query, names: Names, k: int
) -> DataFrame:
    stop_list = read_stopwords(spark, stopwords)
    cleaned = clean(read_corpus(spark, corpus, names), stop_list)
    tokenized = materialize(tokenize_cleaned(cleaned, stop_list))
    return search.search_tokenized(tokenized, "file_name", read_query(spark, query), k)


def _materialize_corpus(spark: SparkSession, corpus: str) -> DataFrame:
    """Read a corpus, materializing it unless it is already a table.

    A search scans the corpus several times, which is too slow on a directory of small files.
    """
    documents = read_corpus(spark, corpus)
    return documents if is_table(corpus) else materialize(documents.hint("rebalance"))
