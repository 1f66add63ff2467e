"""Jobs for corpus ingestion, word counts and cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from termloom.operators.changes import (
    newest_versions,
    get_initial_versions,
    get_latest_changes,
)
from termloom.operators.corpus import clean
from termloom.operators.term_stats import count_words
from termloom.sources.files import read_corpus, read_lines, read_stopwords
from termloom.sources.sinks import output_folder, read_back, write_rows
from termloom.sources.store import read_resolved, updating
from termloom.sources.tables import read_table


def word_count(
    spark: SparkSession,
    text: str,
    output: str,
    keep_empty: bool = True,
    file_format: str = "json",
    replace: bool = False,
) -> DataFrame:
    """Count the words in text files or a corpus table, and write the counts as text files."""
    with output_folder(spark, output, replace) as staging_dir:
        counts = count_words(read_lines(spark, text), keep_empty)
        write_rows(counts, staging_dir, file_format)
    return read_back(counts, output, file_format)


def ingest_corpus(
    spark: SparkSession, folder: str, output: str, replace: bool = False
) -> DataFrame:
    """Ingest a directory with one text file per document into a corpus table.

    Listing and opening many small files is slow, so ingest once and run all other jobs on the
    table. They detect it as a table if ``output`` ends in ``.parquet``. Empty files are skipped.
    """
    with output_folder(spark, output, replace) as staging_dir:
        n_bytes = octet_length("text").cast("bigint")
        documents = (
            read_corpus(spark, folder)
            .withColumn("n_bytes", n_bytes)
            .filter("n_bytes > 0")
        )
        write_rows(documents.hint("rebalance"), staging_dir)
    return read_back(documents, output)


def clean_corpus(
    spark: SparkSession,
    corpus: str,
    stopwords: str,
    output: str,
    names: Sequence[str] | None = None,
    append: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Write the cleaned body of every document, or only those in ``names``, keyed by file name.

    Rows from previous runs are preserved only if ``append`` is set.
    """
    if append and replace:
        raise ValueError("choose either append or replace")
    cleaned = clean(read_corpus(spark, corpus, names), read_stopwords(spark, stopwords))
    if append:
        cleaned.write.parquet(output, mode="append")
    else:
        with output_folder(spark, output, replace) as staging_dir:
            write_rows(cleaned, staging_dir)
    return read_back(cleaned, output)


def merge_cleaned_corpus(
    spark: SparkSession,
    corpus: str,
    changes: str,
    stopwords: str,
    store: str,
    compact: bool = False,
) -> DataFrame:
    """Merge a table of file inserts, updates and deletes into a stored cleaned corpus.

    The corpus table is read only to initialize an empty store. After that, only each file's latest
    change is cleaned and appended, if it supersedes the stored version. ``compact`` then rewrites
    the store without superseded versions.
    """
    stop_list = read_stopwords(spark, stopwords)
    with updating(spark, store) as txn:
        if "documents" not in txn:
            documents = read_corpus(spark, corpus, with_times=True)
            cleaned = clean(get_initial_versions(documents), stop_list)
            txn.write("documents", cleaned, lookup_by="file_name")
    with updating(spark, store) as txn:
        incoming_changes = read_table(spark, changes, "news_changes")
        latest_changes = get_latest_changes(incoming_changes, txn.read("documents"))
        txn.append("documents", clean(latest_changes, stop_list))
    current = read_resolved(txn, "documents", newest_versions, compact).filter(
        ~col("removed")
    )
    return current.select("file_name", "change_id", "cleaned")
