"""Learn the topics of a corpus by probabilistic latent semantic analysis (Hofmann, 1999).

Every expectation-maximisation pass covers all documents and terms. The term-topic counts remain
distributed, and only the per-topic totals are collected to the driver.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, coalesce, col, lit, posexplode

from termloom.functions import kernels
from termloom.functions.arrays import string_array
from termloom.models.clusters import fit_centroids, get_top_terms
from termloom.models.matrix import TermMatrix
from termloom.operators.tfidf import VectorSpace


def fit_topics(
    matrix: TermMatrix, k: int, passes: int, seed: int = 0
) -> tuple[DataFrame, np.ndarray]:
    """Fit a topic model and return the term-topic weights and per-topic totals.

    Initializing with a few clustering passes converges much faster than random initialization.
    """
    model, totals = fit_centroids(matrix, k, passes, seed)
    for _ in range(passes):
        model, totals = matrix.per_term(model, k, partial(kernels.topic_counts, totals))
    return model, totals


def learn_topics(
    space: VectorSpace, k: int = 16, n_terms: int = 10, passes: int = 4, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return the topics (``topic, terms``) and the document mixtures (key, ``topic, share``).

    Each document has one row per topic, and its shares sum to 1. Terms are weighted by TF-IDF, so
    generic terms do not need to be filtered out.
    """
    matrix = TermMatrix.of_corpus(space)
    model, totals = fit_topics(matrix, k, passes, seed)
    weights = matrix.unfold(model).select(
        "term", posexplode("vector").alias("topic", "weight")
    )
    topics = (
        space.bags.sparkSession.range(k)
        .select(col("id").cast("int").alias("topic"))
        .join(
            get_top_terms(weights.filter("weight > 0"), "topic", n_terms),
            "topic",
            "left",
        )
        .withColumn("terms", coalesce("terms", string_array([])))
    )
    mixtures = matrix.per_row(model, partial(kernels.topic_mixes, totals))
    mixture = coalesce("vector", array_repeat(lit(1 / k), k))
    documents = space.bags.select(space.key).join(mixtures, space.key, "left")
    return topics, documents.select(
        space.key, posexplode(mixture).alias("topic", "share")
    )
