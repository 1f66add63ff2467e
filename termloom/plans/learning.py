"""Queries that train and apply models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from termloom.jobs import learning as jobs
from termloom.models.latent import LatentSpace
from termloom.models.recommendations import recommend
from termloom.operators.queries import tokenize_queries
from termloom.plans import inputs
from termloom.runtime import new_scratch_path

# Models are trained only on records loaded or modified before these dates.
REVIEW_CUTOFF = "2023-01-01"
NEWS_CUTOFF = "2023-10-01"


def predict_rating_from_text(
    spark: SparkSession, data_dir: str, cutoff: str = REVIEW_CUTOFF
) -> DataFrame:
    """Predict the ratings of post-cutoff reviews from their text."""
    (reviews_path,) = inputs.paths(data_dir, "reviews")
    return jobs.predict_ratings(
        spark, reviews_path, new_scratch_path(spark, "rating-model"), cutoff
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: str = REVIEW_CUTOFF
) -> DataFrame:
    """Recommend 10 new products to each user with a review before the cutoff."""
    reviews = inputs.table(spark, data_dir, "reviews")
    return recommend(
        reviews.filter(col("loaded_at") < lit(cutoff).cast("timestamp_ntz"))
    )


def classify_news_section(
    spark: SparkSession, data_dir: str, cutoff: str = NEWS_CUTOFF
) -> DataFrame:
    """Predict the section of each post-cutoff news file, training on earlier editorial labels."""
    paths = inputs.paths(data_dir, "news_files", "news_labels", "stopwords")
    return jobs.classify_sections(
        spark, *paths, new_scratch_path(spark, "section-model"), cutoff
    )


def learn_search_ranking(
    spark: SparkSession, data_dir: str, cutoff: str = NEWS_CUTOFF
) -> DataFrame:
    """Score judged query-file pairs after the cutoff, training on older files' relevance grades."""
    paths = inputs.paths(
        data_dir, "news_files", "query_files", "judgments", "stopwords"
    )
    return jobs.rank_candidates(
        spark, *paths, new_scratch_path(spark, "relevance-model"), cutoff
    )


def cluster_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tokenized document to one of 20 topic clusters."""
    (docs_path,) = inputs.paths(data_dir, "token_docs")
    assignments, _ = jobs.cluster_documents(
        spark, docs_path, new_scratch_path(spark, "clusters")
    )
    return assignments


def topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic distribution of each news file, with each topic's top terms."""
    paths = inputs.paths(data_dir, "news_files", "stopwords")
    topics, doc_topics = jobs.learn_topics(
        spark, *paths, new_scratch_path(spark, "topics")
    )
    return doc_topics.join(broadcast(topics), "topic").select(
        "file_name", "topic", "share", "terms"
    )


def latent_semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 news files per saved query by latent semantic similarity."""
    saved_queries = inputs.table(spark, data_dir, "query_files")
    queries = tokenize_queries(saved_queries, inputs.load_stopwords(spark, data_dir))
    return _fit_news_latent_space(spark, data_dir).search(queries)


def learn_related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 nearest neighbors of each news term by word vector similarity."""
    return _fit_news_latent_space(spark, data_dir).related_terms()


def _fit_news_latent_space(spark: SparkSession, data_dir: str) -> LatentSpace:
    return LatentSpace.fit(inputs.build_news_space(spark, data_dir))
