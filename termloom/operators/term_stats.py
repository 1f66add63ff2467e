"""Corpus-wide counts of words, terms and phrases.

All counts are grouped sums, which Spark partially aggregates before the shuffle, so even a very
frequent word shuffles only one row per task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    explode,
    explode_outer,
    inline,
    log10,
    when,
)

from termloom.functions import arrays, text
from termloom.operators.ranking import ranking_order, top_k_per_group, with_row_index
from termloom.operators.skew import Lookup
from termloom.runtime import materialize_with_metrics


def count_words(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Return case-sensitive word counts for the ``line`` column as ``word, count``.

    A leading or trailing separator produces an empty token, which is counted unless
    ``keep_empty`` is false.
    """
    words = text.split_words("line") if keep_empty else text.extract_words("line")
    return lines.select(explode(words).alias("word")).groupBy("word").count()


def vocabulary(tokenized: DataFrame) -> DataFrame:
    """Index the distinct terms in code point order, returning ``term, term_idx, n_occurrences``."""
    counts = (
        tokenized.select(explode_outer("tokens").alias("term"))
        .dropna()
        .groupBy("term")
        .agg(count("*").alias("n_occurrences"))
    )
    return with_row_index(counts, ["term"], "term_idx").select(
        "term", "term_idx", "n_occurrences"
    )


def audit_stopwords(documents: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Count the tokens matching each stopword, both as listed and with punctuation stripped.

    An entry with no hits is unused. An entry with only ``stripped_hits`` removes different words
    during cleaning than during search.
    """
    stopword_lookup = Lookup.of(
        stopwords.groupBy("word")
        .agg(count("*").alias("n_listed"))
        .withColumn("stripped", text.strip_stopword("word"))
        .withColumn("token", explode(array_distinct(array("word", "stripped"))))
    )
    tokens = documents.select(explode(text.search_tokens("text")).alias("token"))
    hit_counts = stopword_lookup.prefilter(tokens, "token").groupBy("token").count()
    agg_exprs = [
        F.sum(when(col("token") == col(column), col("count")).otherwise(0)).alias(alias)
        for column, alias in (("word", "listed_hits"), ("stripped", "stripped_hits"))
    ]
    return (
        stopword_lookup.table.join(hit_counts, "token", "left")
        .fillna(0, ["count"])
        .groupBy("word", "stripped", "n_listed")
        .agg(*agg_exprs)
    )


def frequent_phrases(tokenized: DataFrame, min_occurrences: int = 5) -> DataFrame:
    """Count bigrams and score them by pointwise mutual information.

    Bigrams below ``min_occurrences`` are omitted, but still count toward the totals for ``pmi``.
    """
    bigrams, metrics = materialize_with_metrics(
        tokenized.select(inline(arrays.adjacent_pairs("tokens")))
        .groupBy("first_term", "second_term")
        .agg(count("*").alias("n_occurrences")),
        total=F.sum("n_occurrences"),
    )
    is_frequent = col("n_occurrences") >= min_occurrences
    phrases = bigrams.filter(is_frequent)
    for column in ("first_term", "second_term"):
        marginal_counts = (
            bigrams.groupBy(column)
            .agg(
                F.sum("n_occurrences").alias(f"n_{column}"),
                bool_or(is_frequent).alias("used"),
            )
            .filter("used")
        )
        phrases = Lookup.of(marginal_counts.drop("used")).join(phrases, column)
    marginal_product = col("n_first_term").cast("double") * col("n_second_term")
    pmi = log10(col("n_occurrences") * float(metrics["total"] or 0) / marginal_product)
    return phrases.select(
        "first_term", "second_term", "n_occurrences", pmi.alias("pmi")
    )


def trending_terms(tokenized: DataFrame, period_col: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most overrepresented terms in each period relative to the whole corpus.

    The output has the period column, ``rank``, ``term``, ``period_df`` and ``score``. Counts are
    pre-aggregated, so each term's window partition has only one row per period.
    """
    period_sizes = Lookup.of(
        tokenized.groupBy(period_col).agg(count("*").alias("period_docs"))
    )
    n_docs = period_sizes.table.agg(F.sum("period_docs").cast("double")).scalar()
    counts = (
        tokenized.select(period_col, explode(array_distinct("tokens")).alias("term"))
        .groupBy(period_col, "term")
        .agg(count("*").alias("period_df"))
        .withColumn("df", F.sum("period_df").over(Window.partitionBy("term")))
    )
    lift = col("period_df") * n_docs / (col("period_docs").cast("double") * col("df"))
    score = (col("period_df") * log10(lift)).alias("score")
    scored = period_sizes.join(counts, period_col).select(
        period_col, "term", "period_df", score
    )
    return top_k_per_group(scored, [period_col], ranking_order("score", "term"), k)
