"""Phrase search: find documents that contain a query's terms consecutively and in order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, posexplode, size

from termloom.functions import arrays
from termloom.operators.corpus import tokenize
from termloom.operators.queries import tokenize_queries
from termloom.operators.skew import Lookup
from termloom.operators.stopwords import Stopwords


def phrase_matches(
    documents: DataFrame, key: str, queries: DataFrame, stopwords: Stopwords
) -> DataFrame:
    """Return ``n_matches`` and the term position ``first_pos`` per query and matching document.

    Both sides are tokenized the same way and joined on bigrams, which are far more selective than
    single terms. A phrase matches where all of its bigrams imply the same start position.
    """
    phrases = tokenize_queries(queries, stopwords)
    query_bigrams = _explode_bigrams(
        phrases.withColumn("n_pairs", size("tokens") - 1), "offset"
    )
    doc_bigrams = _explode_bigrams(
        tokenize(documents.select(key, "text"), stopwords), "position"
    )
    start = (col("position") - col("offset")).cast("bigint")
    return (
        Lookup.of(query_bigrams)
        .join(doc_bigrams, "pair")
        .groupBy("query_id", key, "n_pairs", start.alias("start"))
        .count()
        .filter(col("count") == col("n_pairs"))
        .groupBy("query_id", key)
        .agg(count("*").alias("n_matches"), F.min("start").alias("first_pos"))
    )


def _explode_bigrams(tokenized: DataFrame, position_col: str) -> DataFrame:
    bigrams = posexplode(arrays.adjacent_pairs("tokens")).alias(position_col, "pair")
    return tokenized.select(*tokenized.drop("tokens").columns, bigrams).withColumn(
        "pair", concat_ws(" ", "pair.first_term", "pair.second_term")
    )
