"""Jobs that build, refresh and search a stored index.

The store contains ``postings``, ``idf``, ``documents`` and ``bags``, committed atomically.
Searches read term frequencies by term (postings), while a refresh reads them by file (bags of
words). The autocomplete table, ``completions``, can share this store or use a separate one.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from termloom.jobs.vectors import save_idf
from termloom.operators.changes import (
    VERSION_COLUMNS,
    get_initial_versions,
    get_latest_changes,
)
from termloom.operators.completions import lookup_completions, build_completion_table
from termloom.operators.corpus import tokenize, with_term_frequencies
from termloom.operators.index import (
    SearchIndex,
    postings_to_bags,
    build_inverted_index,
    merge_bags_by_key,
)
from termloom.operators.queries import keyword_vectors
from termloom.operators.skew import Lookup
from termloom.operators.tfidf import IdfModel, VectorSpace
from termloom.runtime import materialize, materialize_with_metrics
from termloom.sources.files import read_corpus, read_stopwords
from termloom.sources.store import Store, Update, updating
from termloom.sources.tables import read_table


def build_index(
    spark: SparkSession, corpus: str, stopwords: str, store: str
) -> DataFrame:
    """Build a corpus index from scratch, and return a per-term summary of the stored index."""
    docs = read_corpus(spark, corpus, with_times=True)
    tokenized = materialize(
        tokenize(get_initial_versions(docs), read_stopwords(spark, stopwords))
    )
    with updating(spark, store) as txn:
        space = VectorSpace.of(
            tokenized, "file_name", partial(_save_term_frequencies, txn)
        )
        save_index(txn, tokenized.select(*VERSION_COLUMNS), space.postings, space.model)
    return load_index(Store(spark, store)).term_summary()


def refresh_index(
    spark: SparkSession, changes: str, stopwords: str, store: str
) -> DataFrame:
    """Merge file inserts, updates and deletes into an index, and return its postings.

    Only each file's latest change is tokenized, if it supersedes the stored version. Other files
    reuse their stored term frequencies but are reweighted, since any change affects the IDF.
    """
    with updating(spark, store) as txn:
        incoming_changes = read_table(spark, changes, "news_changes")
        latest_changes = get_latest_changes(incoming_changes, txn.read("documents"))
        changed = materialize(
            tokenize(latest_changes, read_stopwords(spark, stopwords))
        )
        versions = Lookup.of(changed.select(*VERSION_COLUMNS))
        if versions.n_rows:
            old_bags = _load_term_frequencies(txn)
            bags = _replace_files(
                old_bags,
                versions,
                with_term_frequencies(changed["file_name", "tokens"]),
            )
            documents, metrics = materialize_with_metrics(
                _replace_files(txn.read("documents"), versions, versions.table),
                n_docs=count_if(~col("removed")),
            )
            persist_fn = partial(_save_term_frequencies, txn)
            space = VectorSpace.of_bags(
                bags, "file_name", metrics["n_docs"], persist_fn
            )
            save_index(txn, documents, space.postings, space.model)
    return Store(spark, store).read("postings")


def search_index(
    spark: SparkSession, queries: str, store: str, k: int = 10
) -> DataFrame:
    """Run a table of keyword queries against a stored index, reading only their terms' postings."""
    queries_df = read_table(spark, queries, "query_files")
    return load_index(Store(spark, store)).search(
        queries_df, keyword_vectors(queries_df), k
    )


def audit_index(
    spark: SparkSession, store: str, corpus: str, stopwords: str
) -> DataFrame:
    """Find files that are missing, stale or orphaned in a stored index."""
    tokenized = tokenize(read_corpus(spark, corpus), read_stopwords(spark, stopwords))
    return load_index(Store(spark, store)).audit(tokenized)


def build_completions(
    spark: SparkSession, corpus: str, stopwords: str, store: str, k: int = 10
) -> DataFrame:
    """Store an autocomplete table with the top ``k`` terms per prefix by document frequency."""
    tokenized = tokenize(read_corpus(spark, corpus), read_stopwords(spark, stopwords))
    completions = build_completion_table(IdfModel.fit(tokenized).table, k)
    with updating(spark, store) as txn:
        txn.write("completions", completions.orderBy("prefix", "rank"))
        txn.properties["n_completions"] = k
    return Store(spark, store).read("completions")


def complete_word(spark: SparkSession, store: str, prefix: str) -> DataFrame:
    """Look up completions for a prefix in a stored autocomplete table. Terms are lowercase."""
    snapshot = Store(spark, store)
    return lookup_completions(
        snapshot.read("completions"), prefix, snapshot.properties["n_completions"]
    )


def save_index(
    update: Update, documents: DataFrame, postings: DataFrame, model: IdfModel
) -> None:
    """Save an index. ``documents`` must have the key as its first column and a ``removed`` flag."""
    update.write("documents", documents)
    update.write("postings", build_inverted_index(postings, documents.columns[0]))
    save_idf(update, model)


def load_index(store: Store) -> SearchIndex:
    """Load the index from a store."""
    documents = store.read("documents")
    key_col = documents.columns[0]
    active_keys = documents.filter(~col("removed")).select(key_col)
    n_docs = store.properties["n_docs"]
    return SearchIndex(
        key_col, n_docs, active_keys, store.read("idf"), store.read("postings")
    )


def _save_term_frequencies(update: Update, weighed: DataFrame) -> DataFrame:
    update.write("bags", weighed)
    return update.read("bags")


def _load_term_frequencies(store: Store) -> DataFrame:
    """Load per-file term frequencies, falling back to the postings if ``bags`` is missing."""
    if "bags" in store:
        return merge_bags_by_key(store.read("bags"), "file_name")
    return postings_to_bags(store.read("postings"), "file_name")


def _replace_files(
    existing: DataFrame, changed_files: Lookup, new: DataFrame
) -> DataFrame:
    unchanged = existing.join(changed_files.hinted, "file_name", "left_anti")
    return unchanged.select(new.columns).unionByName(new)
