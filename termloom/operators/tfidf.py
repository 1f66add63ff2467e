"""Compute TF-IDF weights using one row per document.

A *weighted* document has a ``bag`` of ``term, tf, df`` entries sorted by term, and the L2 ``norm``
of its vector. Cosine similarities and normalized weights are derived from that row alone. Documents
too large for one row can be weighted as postings, a long format with one row per document and term.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    col,
    explode,
    inline_outer,
    lit,
    size,
    sqrt,
    transform,
)

from termloom.functions.arrays import is_in, let
from termloom.functions.weights import (
    idf,
    log_tf,
    safe_divide,
    sum_squares,
    lookup_term_weight,
)
from termloom.operators.corpus import with_term_frequencies
from termloom.operators.dictionary import TermDictionary
from termloom.operators.ranking import ranking_order, top_k_per_group
from termloom.operators.skew import KeyCounts
from termloom.runtime import (
    materialize_as_table,
    setting,
    shuffle_partition_count,
    temporary_table,
)

Keep = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class IdfModel:
    """The document count and per-term document frequencies of a corpus.

    The vocabulary grows with the corpus, so it is kept as a table. It is broadcast in full only if
    its measured size allows; otherwise frequent terms are broadcast and rare terms are joined.
    """

    n_docs: int
    terms: KeyCounts

    @classmethod
    def fit(cls, tokenized: DataFrame) -> IdfModel:
        """Count documents, including empty ones, and document frequencies in one pass."""
        # Append a null sentinel term to every document, so its frequency equals the corpus size.
        sentinel = lit(None).cast(tokenized.schema["tokens"].dataType.elementType)
        doc_terms = array_append(array_distinct("tokens"), sentinel)
        term_counts = KeyCounts.of(
            tokenized.select(explode(doc_terms).alias("term")), "term"
        )
        return cls(term_counts.null_rows, term_counts)

    @classmethod
    def from_postings(cls, postings: DataFrame, n_docs: int) -> IdfModel:
        """Fit on postings, which have one row per document and distinct term."""
        return cls(n_docs, KeyCounts.of(postings, "term"))

    @classmethod
    def from_table(cls, table: DataFrame, n_docs: int) -> IdfModel:
        """Restore a model from its stored :attr:`table`."""
        return cls(n_docs, KeyCounts.from_table(table, "term", "df"))

    @property
    def table(self) -> DataFrame:
        """The IDF table: ``term, df, idf``."""
        doc_freq = col("count")
        return self.terms.table.select(
            "term", doc_freq.alias("df"), idf(self.n_docs, doc_freq).alias("idf")
        )

    def known(self, words: Sequence[str]) -> list[str]:
        """Return the sorted, distinct words of a single query that are in the vocabulary."""
        return sorted(
            row.term for row in self.table.filter(is_in("term", words)).collect()
        )

    def weigh_documents(self, tokenized: DataFrame) -> DataFrame:
        """Replace ``tokens`` with a weighted ``bag`` and its ``norm``, dropping unknown terms."""
        return self.weigh_bags(with_term_frequencies(tokenized))

    def weigh_bags(self, bags: DataFrame) -> DataFrame:
        """Like :meth:`weigh_documents`, for rows that already have a ``bag`` of ``term, tf``."""
        return self.with_norms(self._dictionary.annotate(bags))

    def with_norms(self, bags: DataFrame) -> DataFrame:
        """Add the L2 ``norm`` of each ``bag``. Entries must already include ``df``."""
        squared_norm = aggregate(
            "bag", lit(0.0), lambda acc, x: acc + self.weight(x) ** 2
        )
        return bags.withColumn("norm", sqrt(squared_norm))

    def weight(self, entry: Column) -> Column:
        """Compute ``(1 + log10(tf)) * log10(N / df)`` for an entry of a weighted bag."""
        return log_tf(entry.tf) * idf(self.n_docs, entry.df)

    def unit_vector(self, element_fn: Callable[[Column, Column], Column]) -> Column:
        """Map ``element_fn(entry, unit_weight)`` over ``bag``. A zero vector has weights of 0."""

        def normalize(norm: Column) -> Column:
            return transform(
                "bag", lambda x: element_fn(x, safe_divide(self.weight(x), norm))
            )

        # Bind the norm once; otherwise Spark inlines it in the lambda and recomputes it per entry.
        return let(col("norm"), normalize)

    def cosine(self, query_weights: Mapping[str, float]) -> Column:
        """Compute the cosine score of a weighted document against a single query vector."""

        def add_product(acc: Column, entry: Column) -> Column:
            return acc + self.weight(entry) * lookup_term_weight(
                query_weights, entry.term
            )

        matched_entries = F.filter(
            "bag", lambda entry: entry.term.isin(list(query_weights))
        )
        return safe_divide(
            aggregate(matched_entries, lit(0.0), add_product), col("norm")
        )

    def spell_out(self, weighted: DataFrame) -> DataFrame:
        """Explode ``bag`` into postings as from :func:`with_normalized_weights`; drop ``norm``."""
        # With a plain inline, Spark adds a size filter that computes each document's weights twice.
        postings = weighted.select(*weighted.drop("bag").columns, inline_outer("bag"))
        postings = postings.filter("term IS NOT NULL")
        return _scale_weights(self._with_weights(postings), col("norm")).drop("norm")

    def weigh(self, postings: DataFrame) -> DataFrame:
        """Add ``df``, ``idf`` and ``weight`` to postings, dropping unknown terms."""
        with_counts = self.terms.with_counts(postings)
        return self._with_weights(
            with_counts.select(*postings.columns, col("count").alias("df"))
        )

    def _with_weights(self, postings: DataFrame) -> DataFrame:
        idf_col = idf(self.n_docs, col("df"))
        return postings.withColumns({"idf": idf_col, "weight": log_tf("tf") * idf_col})

    @cached_property
    def _dictionary(self) -> TermDictionary:
        return TermDictionary(self.table.drop("idf"), self.terms)


@dataclass(frozen=True)
class VectorSpace:
    """A TF-IDF weighted corpus, materialized once for reuse.

    ``bags`` is a stored table with the ``key``, weighted ``bag`` and ``norm`` of every document,
    including empty ones. Downstream operations need no further vocabulary lookups.
    """

    key: str
    bags: DataFrame
    model: IdfModel

    @classmethod
    def of(
        cls, tokenized: DataFrame, key: str, materialize: Keep = materialize_as_table
    ) -> VectorSpace:
        """Fit the IDF model in one scan, then weight and materialize the documents in a second."""
        model = IdfModel.fit(tokenized)
        weighted = model.weigh_documents(tokenized.select(key, "tokens"))
        return cls(key, materialize(weighted), model)

    @classmethod
    def of_bags(
        cls,
        bags: DataFrame,
        key: str,
        n_docs: int,
        materialize: Keep = materialize_as_table,
    ) -> VectorSpace:
        """Build a vector space from bags of ``term, tf``, evaluating the input only once.

        Empty bags may be omitted as long as ``n_docs`` includes them.
        """
        # Input partitions may be skewed. Cap files at half a task's rows so reads are balanced.
        rows_per_file = math.ceil(
            n_docs / shuffle_partition_count(bags.sparkSession) / 2
        )
        with ExitStack() as stack:
            with setting(
                bags.sparkSession,
                "spark.sql.files.maxRecordsPerFile",
                str(rows_per_file),
            ):
                staged_bags = stack.enter_context(
                    temporary_table(bags.select(key, "bag"))
                )
            terms = staged_bags.select(explode("bag.term").alias("term"))
            model = IdfModel.from_postings(terms, n_docs)
            return cls(key, materialize(model.weigh_bags(staged_bags)), model)

    def only(self, keys: DataFrame) -> VectorSpace:
        """Filter to the documents in ``keys``, preserving the weights from the full corpus."""
        return replace(self, bags=self.bags.join(keys, self.key, "left_semi"))

    @property
    def postings(self) -> DataFrame:
        """The document key with ``term, tf, df, idf, weight, sumsq_weight, unit_weight``."""
        return self.model.spell_out(self.bags)

    @property
    def weights(self) -> DataFrame:
        """The document key with ``term, tf, df, idf, weight``."""
        return self.postings.drop("sumsq_weight", "unit_weight")

    @property
    def unit_weights(self) -> DataFrame:
        """:attr:`weights` with every document vector L2-normalized."""
        return select_unit_weights(self.postings)


def with_normalized_weights(weights: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``sumsq_weight`` (weight / sum of squares) and ``unit_weight`` (weight / L2 norm).

    Zero vectors remain zero. Each window partition contains the distinct terms of one document.
    """
    norm = sqrt(sum_squares().over(Window.partitionBy(*key)))
    return _scale_weights(weights.withColumn("_norm", norm), col("_norm")).drop("_norm")


def select_unit_weights(normalized: DataFrame) -> DataFrame:
    """Keep ``unit_weight`` as the only ``weight``, so that every vector has norm 1 or 0."""
    scaled = normalized.withColumn("weight", col("unit_weight"))
    return scaled.drop("sumsq_weight", "unit_weight")


def to_unit_length(weights: DataFrame, key: Sequence[str]) -> DataFrame:
    """L2-normalize the ``weight`` of postings so that every vector has norm 1 or 0."""
    return select_unit_weights(with_normalized_weights(weights, key))


def vector_norms(weighted: DataFrame) -> DataFrame:
    """Replace the ``bag`` of weighted documents with ``n_terms`` and ``sum_squares``."""
    return weighted.select(
        *weighted.drop("bag", "norm").columns,
        size("bag").cast("bigint").alias("n_terms"),
        (col("norm") ** 2).alias("sum_squares"),
        "norm",
    )


def top_terms(weights: DataFrame, key: Sequence[str], k: int = 10) -> DataFrame:
    """Return the ``k`` highest-weighted terms of each vector, with their ``rank``."""
    return top_k_per_group(weights, key, ranking_order("weight", "term"), k)


def _scale_weights(weights: DataFrame, norm: Column) -> DataFrame:
    weight = col("weight")
    scaled = {
        "sumsq_weight": safe_divide(weight, norm * norm),
        "unit_weight": safe_divide(weight, norm),
    }
    return weights.withColumns(scaled)
