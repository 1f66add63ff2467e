"""Incrementally update word counts and document frequencies as files arrive and change.

The vocabulary is unbounded, so these aggregates are stored in tables rather than in streaming
state. Each micro-batch appends deltas without reading the totals; deltas are summed on read.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, lit

from termloom.functions.weights import idf
from termloom.operators.changes import (
    newest_versions,
    get_initial_versions,
    summed,
    get_affected_versions,
    get_latest_changes,
)
from termloom.operators.corpus import document_lines, tokenize
from termloom.operators.term_stats import count_words
from termloom.runtime import materialize, repartition_if_few_splits
from termloom.sources.files import read_corpus, read_stopwords
from termloom.sources.store import Update, updating
from termloom.sources.tables import is_table, stream_files, stream_table
from termloom.streaming import runner


def stream_word_count(
    spark: SparkSession,
    files: str,
    store: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """Incrementally update the ``counts`` table from new text files or corpus table part files."""

    def process_batch(batch_df: DataFrame, txn: Update) -> None:
        lines = (
            document_lines(repartition_if_few_splits(batch_df, "file_name"))
            if is_table(files)
            else repartition_if_few_splits(batch_df)
        )
        txn.append("counts", count_words(lines))

    if is_table(files):
        stream = stream_table(spark, files, "news_files", files_per_batch)
    else:
        stream = stream_files(spark, files, "text", "line string", files_per_batch)
    sum_by_word = partial(summed, key=["word"])
    result = runner.run_until_terminated(
        stream, store, process_batch, interval, compact, counts=sum_by_word
    )
    return sum_by_word(result.read("counts"))


def stream_document_frequency(
    spark: SparkSession,
    corpus: str,
    changes: str,
    stopwords: str,
    store: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """Incrementally update a corpus's IDF table as files are inserted, updated and deleted.

    The store tracks each file's version and distinct terms. A newer version decrements
    ``frequencies`` for the old terms and increments it for the new ones. ``corpus`` is read only to
    initialize an empty store.
    """
    stop_words = read_stopwords(spark, stopwords)

    def with_distinct_tokens(versions: DataFrame) -> DataFrame:
        return tokenize(versions, stop_words).withColumn(
            "tokens", array_distinct("tokens")
        )

    def process_batch(batch_df: DataFrame, txn: Update) -> None:
        stored_df = txn.read("documents")
        new_df = materialize(
            with_distinct_tokens(get_latest_changes(batch_df, stored_df))
        )
        old_df = newest_versions(get_affected_versions(new_df, stored_df))
        _update_corpus_stats(
            txn, _signed_tokens(new_df, 1).unionByName(_signed_tokens(old_df, -1))
        )
        txn.append("documents", new_df)

    with updating(spark, store) as txn:
        if "documents" not in txn:
            files = read_corpus(spark, corpus, with_times=True)
            txn.write(
                "documents",
                with_distinct_tokens(get_initial_versions(files)),
                lookup_by="file_name",
            )
            _update_corpus_stats(txn, _signed_tokens(txn.read("documents"), 1))
    stream = stream_table(spark, changes, "news_changes", files_per_batch)
    resolvers = {
        "documents": newest_versions,
        "frequencies": _resolve_document_frequencies,
    }
    result = runner.run_until_terminated(
        stream, store, process_batch, interval, compact, **resolvers
    )
    frequencies = _resolve_document_frequencies(result.read("frequencies"))
    return frequencies.withColumn("idf", idf(result.properties["n_docs"], col("df")))


def _resolve_document_frequencies(moves: DataFrame) -> DataFrame:
    return summed(moves, ["term"]).filter(col("df") > 0)


def _signed_tokens(versions: DataFrame, sign: int) -> DataFrame:
    return versions.filter(~col("removed")).select("tokens", lit(sign).alias("sign"))


def _update_corpus_stats(txn: Update, documents: DataFrame) -> None:
    """Increment or decrement the stored document frequencies and document count by ``sign``."""
    frequency_deltas = (
        documents.select(explode("tokens").alias("term"), "sign")
        .groupBy("term")
        .agg(F.sum("sign").alias("df"))
        .filter(col("df") != 0)
    )
    txn.append("frequencies", frequency_deltas)
    n_docs_delta = documents.agg(F.sum("sign")).first()[0] or 0
    txn.properties["n_docs"] = txn.properties.get("n_docs", 0) + n_docs_delta
