"""Match incoming documents against saved queries, and incoming queries against stored documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from termloom.functions.weights import comparable
from termloom.jobs.index import load_index, save_index
from termloom.jobs.vectors import fit_idf, load_idf
from termloom.operators.changes import deduplicate_new_records
from termloom.operators.corpus import tokenize
from termloom.operators.queries import keyword_vectors, one_hot_vectors
from termloom.operators.skew import Lookup
from termloom.operators.tfidf import VectorSpace
from termloom.sources.files import read_stopwords, read_token_docs
from termloom.sources.store import Store, Update, updating
from termloom.sources.tables import read_table, stream_table
from termloom.streaming import runner


def stream_query_alerts(
    spark: SparkSession,
    corpus: str,
    changes: str,
    queries: str,
    stopwords: str,
    store: str,
    threshold: float = 0.1,
    interval: str | None = None,
    files_per_batch: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """Append to ``alerts`` when an incoming document reaches ``threshold`` for a saved query.

    Documents are weighted using the IDF table of ``corpus``, which is stored on the first run.
    Saved queries are reloaded for each batch. Redelivered documents do not raise duplicate alerts.
    """
    if threshold <= 0:
        raise ValueError("the threshold must be positive")
    stop_words = read_stopwords(spark, stopwords)

    def process_batch(batch_df: DataFrame, txn: Update) -> None:
        new_changes = deduplicate_new_records(
            batch_df, txn.get("alerts"), "change_id", "loaded_at"
        )
        model = load_idf(txn)
        weights = model.spell_out(
            model.weigh_documents(tokenize(new_changes, stop_words))
        )
        alerts = (
            Lookup.of(keyword_vectors(read_table(txn.spark, queries, "query_files")))
            .join(weights, "term")
            .groupBy("change_id", "query_id", "file_name", "loaded_at")
            .agg(F.sum(col("unit_weight") * col("query_weight")).alias("score"))
            .filter(comparable("score") >= threshold)
        )
        txn.append("alerts", alerts)

    if "idf" not in Store(spark, store):
        fit_idf(spark, corpus, stopwords, store)
    stream = stream_table(spark, changes, "news_changes", files_per_batch).dropna(
        subset=["text"]
    )
    return (
        runner.run_until_terminated(stream, store, process_batch, interval, compact)
        .read("alerts")
        .drop("loaded_at")
    )


def stream_search_requests(
    spark: SparkSession,
    token_docs: str,
    queries: str,
    store: str,
    k: int = 10,
    interval: str | None = None,
    files_per_batch: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """Append each incoming query's top ``k`` documents to ``answers``, by one-hot cosine score.

    Documents are indexed on the first run. Each batch then reads only its query terms' postings.
    """

    def process_batch(batch_df: DataFrame, txn: Update) -> None:
        requests = batch_df.dropDuplicates(["query_id"])
        existing_answers = txn.get("answers")
        if existing_answers is not None:
            requests = requests.join(existing_answers, "query_id", "left_anti")
        index = load_index(txn)
        txn.append(
            "answers", index.search(requests, one_hot_vectors(requests, index.idf), k)
        )

    with updating(spark, store) as txn:
        if "postings" not in txn:
            vector_space = VectorSpace.of(read_token_docs(spark, token_docs), "doc_id")
            documents = vector_space.bags.select("doc_id", lit(False).alias("removed"))
            save_index(txn, documents, vector_space.postings, vector_space.model)
    stream = stream_table(spark, queries, "query_files", files_per_batch)
    return runner.run_until_terminated(
        stream, store, process_batch, interval, compact
    ).read("answers")
