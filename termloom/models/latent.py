"""Latent semantic analysis: embed terms, documents and queries in one low-dimensional space.

Terms that co-occur in documents get similar vectors. A query can therefore match documents that
share none of its words, and a term's nearest neighbours can be used for query expansion.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from termloom.functions import kernels
from termloom.models.matrix import TermMatrix
from termloom.models.neighbours import exact_knn_candidates, approximate_knn_candidates
from termloom.operators.corpus import term_counts
from termloom.operators.ranking import ranking_order, top_k_per_group
from termloom.operators.tfidf import IdfModel, VectorSpace
from termloom.runtime import materialize

_OVERSAMPLING_DIMENSIONS = 8
# Eigenvalues below this fraction of the largest are treated as rounding noise.
_EPSILON = 1e-12


@dataclass(frozen=True)
class LatentSpace:
    """The leading right singular vectors of a corpus, and their singular values (``strengths``).

    The singular vectors are the product of the ``model`` table, which has a row for every term,
    and the small ``mixing`` matrix.
    """

    idf: IdfModel
    matrix: TermMatrix
    folded: DataFrame
    mixing: np.ndarray
    strengths: np.ndarray

    @classmethod
    def fit(
        cls, space: VectorSpace, rank: int = 48, passes: int = 3, seed: int = 0
    ) -> LatentSpace:
        """Fit by randomized subspace iteration (Halko, Martinsson and Tropp, 2011).

        The model is orthonormalized through its Gram matrix, so only that matrix is collected.
        """
        matrix = TermMatrix.of_corpus(space)
        dim = rank + _OVERSAMPLING_DIMENSIONS
        model = matrix.random_model(dim, seed)
        mixing = np.eye(dim)
        eigvals = np.ones(dim)
        for _ in range(passes):
            model, _ = matrix.per_term(model, dim, partial(kernels.power_step, mixing))
            gram = _gram_matrix(matrix.unfold(model), dim)
            eigvecs, eigvals, _ = np.linalg.svd(gram, hermitian=True)
            norms = np.where(eigvals > _EPSILON * eigvals[0], np.sqrt(eigvals), np.inf)
            mixing = eigvecs / norms
        return cls(space.model, matrix, model, mixing[:, :rank], eigvals[:rank] ** 0.25)

    @property
    def model(self) -> DataFrame:
        """The ``vector`` of every ``term``."""
        return self.matrix.unfold(self.folded)

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Find the ``k`` nearest documents for each tokenized query with an in-vocabulary term.

        Returns ``query_id``, ``rank``, the document key and ``score`` (cosine similarity).
        """
        query_matrix = TermMatrix.of(self.idf.weigh(term_counts(queries)), "query_id")
        candidates = exact_knn_candidates(
            self.embed(query_matrix), self.embed(self.matrix), k
        )
        hits = top_k_per_group(candidates, ["id"], ranking_order("score", "other"), k)
        return hits.toDF("query_id", "rank", self.matrix.key, "score")

    def related_terms(self, k: int = 5, n_probes: int | None = 12) -> DataFrame:
        """Return each term's ``k`` nearest neighbours as ``term, rank, related_term, similarity``.

        Searches the ``n_probes`` cells nearest to the term, or all terms if ``n_probes`` is None.
        """
        vector = kernels.unit_product("vector", self.mixing * self.strengths)
        terms = materialize(
            self.folded.select(col("term").alias("id"), vector.alias("vector"))
        )
        members = materialize(self.matrix.folds.toDF("id", "member"))
        if n_probes is None:
            candidates = exact_knn_candidates(terms, terms, k + 1)
        else:
            candidates = approximate_knn_candidates(
                terms, k + 1, n_probes, members=members
            )
        # Identical vectors are searched once. Keep k + 1 words each, as one may be the query term.
        order = ranking_order("score", "other")
        top_members = top_k_per_group(members, ["id"], ["member"], k + 1)
        expanded = (
            top_k_per_group(candidates, ["id"], order, k + 1)
            .join(
                top_members.selectExpr("id AS other", "member").hint("merge"), "other"
            )
            .selectExpr("id", "member AS other", "score")
        )
        neighbours = (
            top_k_per_group(expanded, ["id"], order, k + 1)
            .join(members.hint("merge"), "id")
            .filter("member != other")
        )
        nearest = top_k_per_group(
            neighbours.drop("rank"), ["id", "member"], order, k
        ).drop("id")
        return nearest.toDF("term", "rank", "related_term", "similarity")

    def embed(self, matrix: TermMatrix) -> DataFrame:
        """Project a matrix's rows to unit vectors in the latent space, as ``id, vector``."""
        step = partial(kernels.embeddings, self.mixing)
        model = self.folded if matrix is self.matrix else matrix.used_part(self.model)
        return materialize(matrix.per_row(model, step).toDF("id", "vector"))


def _gram_matrix(model: DataFrame, dim: int) -> np.ndarray:
    partials = model.select("vector").mapInArrow(
        kernels.gram_cells, "cell bigint, value double"
    )
    gram = np.zeros((dim, dim))
    for flat_idx, value in partials.groupBy("cell").sum("value").collect():
        gram.flat[flat_idx] = value
    return gram
