"""Product search and keyword extraction based on review text.

All reviews of a product are treated as one document, but the text is never concatenated. Terms are
counted per review and summed by product and term, which spreads a hot product across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode, explode_outer

from termloom.operators.corpus import tokenize
from termloom.operators.queries import keyword_vector
from termloom.operators.ranking import ranking_order, top_k
from termloom.operators.reviews import (
    TOTAL_COLUMNS,
    avg_rating,
    lowest_prices,
    review_totals,
)
from termloom.operators.search import cosine_scores
from termloom.operators.stopwords import Stopwords
from termloom.operators.tfidf import IdfModel, top_terms
from termloom.runtime import materialize


def product_weights(reviews: DataFrame, stopwords: Stopwords) -> DataFrame:
    """Compute TF-IDF weights by ``asin`` and term. Products with no terms count towards the IDF."""
    texts = reviews.select("asin", col("review_text").alias("text")).filter(
        "asin IS NOT NULL"
    )
    postings = materialize(
        tokenize(texts, stopwords)
        .select("asin", explode_outer("tokens").alias("term"))
        .filter(col("term").isNotNull())
        .groupBy("asin", "term")
        .agg(count("*").alias("tf"))
    )
    n_products = texts.select("asin").distinct().count()
    return IdfModel.from_postings(postings, n_products).weigh(postings)


def product_keywords(
    reviews: DataFrame, stopwords: Stopwords, k: int = 10
) -> DataFrame:
    """Return each product's top ``k`` terms by TF-IDF: ``asin, rank, term, tf, weight``."""
    weights = product_weights(reviews, stopwords).select("asin", "term", "tf", "weight")
    return top_terms(weights, ["asin"], k)


def search_products(
    reviews: DataFrame,
    products: DataFrame,
    stopwords: Stopwords,
    words: Sequence[str],
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` priced products whose reviews best match a keyword query."""
    weights = product_weights(reviews, stopwords)
    scored_products = (
        review_totals(reviews, "asin")
        .join(lowest_prices(products), "asin")
        .join(
            cosine_scores(weights, ["asin"], score=keyword_vector(words)),
            "asin",
            "left",
        )
        .fillna(0.0, ["score"])
        .select("asin", "score", "n_reviews", avg_rating(), "price")
    )
    return top_k(scored_products, ranking_order("score", "asin"), k)


def term_rating_profile(reviews: DataFrame, stopwords: Stopwords) -> DataFrame:
    """Return ``n_reviews, avg_rating, n_products`` for each term in the rated reviews."""
    rated_reviews = reviews.filter("overall IS NOT NULL").select(
        "asin", "overall", col("review_text").alias("text")
    )
    review_terms = tokenize(rated_reviews, stopwords).select(
        "asin", "overall", explode(array_distinct("tokens")).alias("term")
    )
    return (
        review_totals(review_terms, "term", "asin")
        .groupBy("term")
        .agg(
            *[F.sum(name).alias(name) for name in TOTAL_COLUMNS],
            count("asin").alias("n_products")
        )
        .select("term", "n_reviews", avg_rating(), "n_products")
    )
