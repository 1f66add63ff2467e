"""Queries that run, check or evaluate all saved keyword queries in one batch."""

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs import index, search
from termloom.operators import batch_search as batch
from termloom.operators import evaluation, facets, phrases, queries, snippets, spelling
from termloom.operators.tfidf import IdfModel
from termloom.plans import inputs
from termloom.runtime import new_scratch_path


def query_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each word of each saved query is in the tokenized corpus's vocabulary."""
    return queries.mark_known_terms(
        _load_saved_queries(spark, data_dir), inputs.token_docs(spark, data_dir)
    )


def batch_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 news files per saved query."""
    tokenized = inputs.load_news_tokens(spark, data_dir)
    return batch.search_corpus(
        tokenized, "file_name", _load_saved_queries(spark, data_dir)
    )


def batch_search_with_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 news files per saved query, each with its most relevant line."""
    hits = batch_search(spark, data_dir).withColumnRenamed("score", "doc_score")
    news = inputs.load_news(spark, data_dir)
    stopwords = inputs.load_stopwords(spark, data_dir)
    return snippets.add_snippets(
        hits, _load_saved_queries(spark, data_dir), news, "file_name", stopwords
    )


def explain_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-term score contributions for the top 10 hits of each saved query."""
    space = inputs.build_news_space(spark, data_dir)
    saved_queries = _load_saved_queries(spark, data_dir)
    return batch.explain_hits(
        space, saved_queries, batch.search_keywords(space, saved_queries)
    )


def search_stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stored index and search it for the top 10 news files per saved query."""
    news_path, stopwords_path, queries_path = inputs.paths(
        data_dir, "news_files", "stopwords", "query_files"
    )
    index_path = new_scratch_path(spark, "index")
    index.build_index(spark, news_path, stopwords_path, index_path)
    return index.search_index(spark, queries_path, index_path)


def search_refreshed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all changes to a stored index, then return the top 10 news files per saved query."""
    news_path, changes_path, stopwords_path = inputs.paths(
        data_dir, "news_files", "news_changes", "stopwords"
    )
    index_path = new_scratch_path(spark, "index")
    index.build_index(spark, news_path, stopwords_path, index_path)
    index.refresh_index(spark, changes_path, stopwords_path, index_path)
    return index.search_index(spark, *inputs.paths(data_dir, "query_files"), index_path)


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the news files matching each saved query by section and month, with subtotals."""
    news = inputs.load_news_tokens(spark, data_dir, with_times=True)
    labels = inputs.table(spark, data_dir, "news_labels")
    return facets.facet_counts(
        news, "file_name", labels, _load_saved_queries(spark, data_dir)
    )


def approx_batch_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matching news files per saved query, pruning with score bounds."""
    tokenized = inputs.load_news_tokens(spark, data_dir)
    return batch.search_with_bounds(
        tokenized, "file_name", _load_saved_queries(spark, data_dir)
    ).drop("rank")


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 news files per saved query by BM25 score."""
    tokenized = inputs.load_news_tokens(spark, data_dir)
    return batch.search_bm25(
        tokenized, "file_name", _load_saved_queries(spark, data_dir)
    )


def best_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top tokenized document per saved query by one-hot cosine similarity."""
    space = inputs.build_token_space(spark, data_dir)
    return batch.search_one_hot(space, _load_saved_queries(spark, data_dir), k=1).drop(
        "rank"
    )


def feedback_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 tokenized documents per saved query using pseudo-relevance feedback."""
    return batch.search_with_feedback(
        inputs.build_token_space(spark, data_dir), _load_saved_queries(spark, data_dir)
    )


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the news files that contain a saved query as a phrase."""
    news = inputs.load_news(spark, data_dir)
    stopwords = inputs.load_stopwords(spark, data_dir)
    return phrases.phrase_matches(
        news, "file_name", _load_saved_queries(spark, data_dir), stopwords
    )


def suggest_query_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a spelling correction for each query word missing from the news vocabulary."""
    vocabulary = IdfModel.fit(inputs.load_news_tokens(spark, data_dir)).table
    stopwords = inputs.load_stopwords(spark, data_dir)
    return spelling.suggest_spelling(
        _load_saved_queries(spark, data_dir), vocabulary, stopwords
    )


def evaluate_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@10 and nDCG@10 for each saved query from the relevance judgments."""
    files = inputs.table(spark, data_dir, "news_files").select("file_name")
    grades = evaluation.pair_grades(
        inputs.table(spark, data_dir, "judgments"), files, "file_name"
    )
    hits = batch_search(spark, data_dir)
    metrics = evaluation.evaluate_ranking(
        hits, grades, _load_saved_queries(spark, data_dir), "file_name"
    )
    return metrics.withColumnsRenamed(
        {"precision": "precision_at_10", "ndcg": "ndcg_at_10"}
    )


def compare_search_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ranking agreement between the raw and cleaned news corpora for each saved query."""
    paths = inputs.paths(data_dir, "news_files", "stopwords", "query_files")
    return search.compare_searches(spark, *paths)


def _load_saved_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "query_files")
