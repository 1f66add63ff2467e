"""Cluster documents by topic with spherical k-means (Dhillon and Modha, 2001)."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, sort_array, struct

from termloom.functions import kernels
from termloom.functions.weights import array_argmax
from termloom.models.matrix import TermMatrix
from termloom.operators.skew import Lookup
from termloom.operators.tfidf import VectorSpace, top_terms

# Avoid stopping early: after random initialization, gains are small until the clusters form.
_MIN_ITERATIONS = 5


def fit_centroids(
    matrix: TermMatrix,
    k: int,
    max_iter: int = 15,
    seed: int = 0,
    tolerance: float = 0.01,
) -> tuple[DataFrame, np.ndarray]:
    """Return a model whose columns are the sums of each cluster's rows, and their L2 norms.

    A cluster's total cosine similarity to its centroid equals the norm of the sum of its rows.
    Iteration stops when the relative gain in the sum of these norms is at most ``tolerance``.
    """
    model = matrix.random_model(k, seed)
    norms = np.ones(k)
    for iteration in range(1, max_iter + 1):
        model, sq_norms = matrix.per_term(
            model, k, partial(kernels.cluster_sums, norms), power=2
        )
        previous_objective = norms.sum()
        norms = np.sqrt(sq_norms)
        if iteration >= _MIN_ITERATIONS and norms.sum() <= previous_objective * (
            1 + tolerance
        ):
            break
    return model, norms


def cluster_documents(space: VectorSpace, k: int = 20) -> DataFrame:
    """Assign each document a ``cluster`` from 0 to ``k - 1``; null if it has no positive weight."""
    matrix = TermMatrix.of_corpus(space)
    model, norms = fit_centroids(matrix, k)
    similarities = matrix.per_row(model, partial(kernels.centroid_cosines, norms))
    assignments = similarities.select(
        space.key, array_argmax("vector").alias("cluster")
    )
    return space.bags.select(space.key).join(assignments, space.key, "left")


def describe_clusters(
    space: VectorSpace, assignments: DataFrame, n_terms: int = 10
) -> DataFrame:
    """Return each cluster's ``n_docs`` and its centroid's top ``terms`` by descending weight."""
    members = Lookup.of(assignments.dropna())
    term_weights = (
        space.unit_weights.join(members.hinted, space.key)
        .groupBy("cluster", "term")
        .agg(F.sum("weight").alias("weight"))
    )
    sizes = members.table.groupBy("cluster").agg(count("*").alias("n_docs"))
    return sizes.join(get_top_terms(term_weights, "cluster", n_terms), "cluster")


def get_top_terms(weights: DataFrame, group_col: str, n_terms: int) -> DataFrame:
    """Collect each group's highest-weighted ``terms`` into a list from ``term, weight`` rows."""
    ranked = sort_array(collect_list(struct("rank", "term")))["term"]
    return (
        top_terms(weights, [group_col], n_terms)
        .groupBy(group_col)
        .agg(ranked.alias("terms"))
    )
