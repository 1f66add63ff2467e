"""Vectorize keyword queries.

A query consists of the words on the first line of its text, without lowercasing or removal of
stopwords and punctuation. Two weighting schemes are supported:

keyword
    Every word counts, including repeated and out-of-vocabulary words:
    ``qtf / sqrt(number of words)``. Repeated words can push a score above 1.
one-hot
    The distinct in-vocabulary words get equal weights, normalized to unit length.

Single-query functions take a list of words and return a dict. Batch functions take a DataFrame of
``query_id, text`` and return a DataFrame of ``query_id, term, query_weight``.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    size,
    sqrt,
)

from termloom.functions import arrays, text
from termloom.operators.corpus import tokenize
from termloom.operators.skew import Lookup
from termloom.operators.stopwords import Stopwords
from termloom.operators.tfidf import IdfModel


def keyword_vector(words: Sequence[str]) -> dict[str, float]:
    """Return the keyword vector for a single query."""
    return {word: qtf / math.sqrt(len(words)) for word, qtf in Counter(words).items()}


def one_hot_vector(words: Sequence[str], model: IdfModel) -> dict[str, float]:
    """Return the one-hot vector for a single query."""
    return keyword_vector(model.known(words))


def tokenize_queries(queries: DataFrame, stopwords: Stopwords) -> DataFrame:
    """Tokenize queries the same way as documents and return ``query_id, tokens``."""
    return tokenize(
        queries.select("query_id", text.first_line("text").alias("text")), stopwords
    )


def query_terms(queries: DataFrame) -> DataFrame:
    """Return one row per query and distinct word: ``query_id, n_words, term, qtf``."""
    return (
        queries.select(
            "query_id", text.split_on_whitespace(text.first_line("text")).alias("words")
        )
        .select(
            "query_id",
            size("words").alias("n_words"),
            inline(arrays.term_frequencies("words")),
        )
        .withColumnRenamed("tf", "qtf")
    )


def keyword_vectors(queries: DataFrame) -> DataFrame:
    """Return the keyword vectors for a batch of queries."""
    weight = col("qtf") / sqrt("n_words")
    return query_terms(queries).select("query_id", "term", weight.alias("query_weight"))


def one_hot_vectors(queries: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one-hot vectors for a batch of queries. ``vocabulary`` has one row per ``term``."""
    known_terms = query_terms(queries).join(vocabulary.select("term"), "term")
    weight = 1 / sqrt(count("*").over(Window.partitionBy("query_id")))
    return known_terms.select("query_id", "term", weight.alias("query_weight"))


def mark_known_terms(queries: DataFrame, tokenized: DataFrame) -> DataFrame:
    """Return each query's distinct terms with ``qtf``, corpus ``df`` and a ``one_hot`` flag."""
    terms = Lookup.of(query_terms(queries))
    doc_terms = tokenized.select(explode(array_distinct("tokens")).alias("term"))
    frequencies = terms.prefilter(doc_terms, "term").groupBy("term").count()
    doc_freq = coalesce("count", lit(0))
    return terms.table.join(frequencies, "term", "left").select(
        "query_id",
        "term",
        "qtf",
        doc_freq.alias("df"),
        (doc_freq > 0).cast("int").alias("one_hot"),
    )
