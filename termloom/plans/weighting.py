"""Named queries for term weighting and document vectorization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from termloom.jobs import index
from termloom.jobs import vectors as jobs
from termloom.operators import snippets, tfidf, vectors
from termloom.operators.changes import get_current_snapshot
from termloom.plans import inputs
from termloom.runtime import new_scratch_path


def idf_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of every term in the news corpus."""
    model = tfidf.IdfModel.fit(inputs.load_news_tokens(spark, data_dir))
    n_docs = lit(model.n_docs).cast("bigint").alias("n_docs")
    return model.table.select("term", "df", n_docs, "idf")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF per news file and term: raw, divided by sum of squares, and L2-normalized."""
    tokenized_df = inputs.load_news_tokens(spark, data_dir)
    model = tfidf.IdfModel.fit(tokenized_df)
    return model.spell_out(model.weigh_documents(tokenized_df)).drop("df", "idf")


def top_terms_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms of each news file by TF-IDF weight."""
    weights_df = inputs.build_news_space(spark, data_dir).weights
    return tfidf.top_terms(
        weights_df.select("file_name", "term", "weight"), ["file_name"]
    )


def line_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for every line, treating each file as a separate corpus."""
    news_df = inputs.load_news(spark, data_dir)
    stopwords = inputs.load_stopwords(spark, data_dir)
    return snippets.line_weights(news_df, "file_name", stopwords)


def vector_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2 norm of each tokenized document's TF-IDF vector."""
    tokenized_df = inputs.token_docs(spark, data_dir)
    return tfidf.vector_norms(
        tfidf.IdfModel.fit(tokenized_df).weigh_documents(tokenized_df)
    )


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sparse unit vectors of the tokenized corpus and expand them using their IDF table."""
    (token_docs_path,) = inputs.paths(data_dir, "token_docs")
    stored_tables = jobs.sparse_vectors(
        spark, token_docs_path, new_scratch_path(spark, "vectors")
    )
    return vectors.vector_entries(*stored_tables, "doc_id")


def dense_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return dense unit vectors of the tokenized corpus.

    The vocabulary is limited to the top 128 terms by document frequency.
    """
    (token_docs_path,) = inputs.paths(data_dir, "token_docs")
    vectors_df, _ = jobs.dense_vectors(
        spark, token_docs_path, new_scratch_path(spark, "vectors")
    )
    return vectors_df


def hashed_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit vectors of the tokenized corpus using feature hashing with 262,144 buckets."""
    return vectors.hashed_vectors(inputs.token_docs(spark, data_dir), "doc_id")


def vectorize_with_stored_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit vectors of incoming documents using the news corpus's stored IDF table."""
    news_path, changes_path, stopwords_path = inputs.paths(
        data_dir, "news_files", "news_changes", "stopwords"
    )
    store_path = new_scratch_path(spark, "idf")
    jobs.fit_idf(spark, news_path, stopwords_path, store_path)
    return jobs.vectorize_changes(spark, changes_path, stopwords_path, store_path)


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store an inverted index of the news corpus, and return a per-term summary."""
    paths = inputs.paths(data_dir, "news_files", "stopwords")
    return index.build_index(spark, *paths, new_scratch_path(spark, "index"))


def build_query_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the news autocomplete table: top ten terms per prefix by document count."""
    paths = inputs.paths(data_dir, "news_files", "stopwords")
    return index.build_completions(
        spark, *paths, new_scratch_path(spark, "completions")
    )


def refresh_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the news index, merge all changes into it and return the updated postings."""
    news_path, changes_path, stopwords_path = inputs.paths(
        data_dir, "news_files", "news_changes", "stopwords"
    )
    store_path = new_scratch_path(spark, "index")
    index.build_index(spark, news_path, stopwords_path, store_path)
    postings_df = index.refresh_index(spark, changes_path, stopwords_path, store_path)
    return postings_df.select("file_name", "term", "tf", "weight")


def audit_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the original news index and the corpus after all changes."""
    news_path, stopwords_path = inputs.paths(data_dir, "news_files", "stopwords")
    store_path = new_scratch_path(spark, "index")
    snapshot_path = new_scratch_path(spark, "news") + ".parquet"
    index.build_index(spark, news_path, stopwords_path, store_path)
    news_df, changes_df = (
        inputs.table(spark, data_dir, name) for name in ("news_files", "news_changes")
    )
    get_current_snapshot(news_df, changes_df).write.parquet(snapshot_path)
    return index.audit_index(spark, store_path, snapshot_path, stopwords_path)
