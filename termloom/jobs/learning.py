"""Jobs that fit, save and apply models.

The three prediction jobs train on rows before ``cutoff`` (a date or timestamp in UTC) and score
the remaining rows. They train only if the ``model`` directory doesn't exist yet or ``retrain`` is
set, and always load the model from that directory for inference.
"""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from termloom.models import clusters, sections, topics
from termloom.models.ratings import RatingModel
from termloom.models.relevance import RelevanceModel
from termloom.operators.corpus import tokenize
from termloom.operators.evaluation import pair_grades
from termloom.operators.queries import tokenize_queries
from termloom.operators.skew import Lookup
from termloom.operators.tfidf import VectorSpace
from termloom.runtime import materialize
from termloom.sources.files import read_corpus, read_stopwords, read_token_docs
from termloom.sources.paths import FilePath
from termloom.sources.sinks import output_folder, read_back, write_rows
from termloom.sources.tables import read_table


def predict_ratings(
    spark: SparkSession, reviews: str, model: str, cutoff: str, retrain: bool = False
) -> DataFrame:
    """Predict the ratings of newly loaded reviews from their text."""
    reviews_df = read_table(spark, reviews, "reviews")
    is_train = _before("loaded_at", cutoff)
    _ensure_model(
        spark, model, retrain, lambda: RatingModel.fit(reviews_df.filter(is_train))
    )
    return RatingModel.load(spark, model).predict(reviews_df.filter(~is_train))


def classify_sections(
    spark: SparkSession,
    corpus: str,
    labels: str,
    stopwords: str,
    model: str,
    cutoff: str,
    retrain: bool = False,
) -> DataFrame:
    """Classify newly modified files into sections, training on editors' labels for older files."""
    docs = tokenize(
        read_corpus(spark, corpus, with_times=True), read_stopwords(spark, stopwords)
    )
    is_train = _before("modified_at", cutoff)
    train_df = docs.filter(is_train).join(
        read_table(spark, labels, "news_labels"), "file_name"
    )
    _ensure_model(spark, model, retrain, lambda: sections.fit(train_df))
    return sections.predict(
        PipelineModel.load(model), docs.filter(~is_train), "file_name"
    )


def rank_candidates(
    spark: SparkSession,
    corpus: str,
    queries: str,
    judgments: str,
    stopwords: str,
    model: str,
    cutoff: str,
    retrain: bool = False,
) -> DataFrame:
    """Score judged query-document pairs for newly modified files.

    The model is trained on the relevance grades of older files.
    """
    docs = read_corpus(spark, corpus, with_times=True)
    stop_list = read_stopwords(spark, stopwords)
    space = VectorSpace.of(tokenize(docs, stop_list), "file_name")
    query_tokens = tokenize_queries(
        read_table(spark, queries, "query_files"), stop_list
    )
    judgments_df = Lookup.of(query_tokens.select("query_id")).join(
        read_table(spark, judgments, "judgments"), "query_id"
    )
    pairs = materialize(pair_grades(judgments_df, docs.drop("text"), "file_name"))
    is_train = _before("modified_at", cutoff)
    train_df = pairs.filter(is_train)
    _ensure_model(
        spark, model, retrain, lambda: RelevanceModel.fit(space, query_tokens, train_df)
    )
    return RelevanceModel.load(spark, model).score(
        space, query_tokens, pairs.filter(~is_train)
    )


def cluster_documents(
    spark: SparkSession,
    token_docs: str,
    output: str,
    k: int = 20,
    replace: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Write cluster assignments (``documents``) and cluster sizes and top terms (``clusters``)."""
    with output_folder(spark, output, replace) as staging_dir:
        space = VectorSpace.of(read_token_docs(spark, token_docs), "doc_id")
        assignments = clusters.cluster_documents(space, k)
        write_rows(assignments, f"{staging_dir}/documents")
        summary = clusters.describe_clusters(
            space, read_back(assignments, f"{staging_dir}/documents")
        )
        write_rows(summary, f"{staging_dir}/clusters")
    return read_back(assignments, f"{output}/documents"), read_back(
        summary, f"{output}/clusters"
    )


def learn_topics(
    spark: SparkSession,
    corpus: str,
    stopwords: str,
    output: str,
    k: int = 16,
    replace: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Write top terms per topic (``topics``) and topic distributions per document (``mixes``)."""
    with output_folder(spark, output, replace) as staging_dir:
        tokenized = tokenize(
            read_corpus(spark, corpus), read_stopwords(spark, stopwords)
        )
        topic_terms, doc_topics = topics.learn_topics(
            VectorSpace.of(tokenized, "file_name"), k
        )
        write_rows(topic_terms, f"{staging_dir}/topics")
        write_rows(doc_topics, f"{staging_dir}/mixes")
    return read_back(topic_terms, f"{output}/topics"), read_back(
        doc_topics, f"{output}/mixes"
    )


def _before(column: str, cutoff: str) -> Column:
    return col(column) < lit(cutoff).cast("timestamp_ntz")


def _ensure_model(
    spark: SparkSession,
    path: str,
    retrain: bool,
    fit_fn: Callable[[], PipelineModel | RatingModel | RelevanceModel],
) -> None:
    if retrain or not FilePath(spark, path).exists():
        with output_folder(spark, path, replace=retrain) as staging_dir:
            fit_fn().save(staging_dir)
