"""Expressions for term weighting and scoring."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    expr,
    lit,
    log,
    log10,
    map_from_arrays,
    transform,
    try_divide,
    try_element_at,
)

from termloom.functions.arrays import let, string_array

SCORE_DECIMALS = 9


def log_tf(tf: Column | str) -> Column:
    """Compute log-scaled term frequency: ``1 + log10(tf)``."""
    return 1 + log10(tf)


def idf(n_docs: Column | int, doc_freq: Column) -> Column:
    """Compute unsmoothed IDF, ``log10(N / df)``, which is 0 for a term found in every document."""
    return log10(n_docs / doc_freq)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide, returning 0 if either operand is zero or null so empty vectors keep their rows."""
    return coalesce(try_divide(dividend, divisor), lit(0.0))


def sum_squares(weight_col: str = "weight") -> Column:
    """Aggregate weights into a vector's squared L2 norm."""
    return F.sum(col(weight_col) * col(weight_col))


def comparable(score: Column | str) -> Column:
    """Round a score for comparison so that floating-point summation order does not break ties."""
    return F.round(score, SCORE_DECIMALS)


def array_argmax(scores: Column | str) -> Column:
    """Return the zero-based index of the highest score, or the first such index on ties."""
    return let(
        transform(scores, comparable),
        lambda rounded: (array_position(rounded, array_max(rounded)) - 1).cast("int"),
    )


def lookup_term_weight(vector: Mapping[str, float], term: Column | str) -> Column:
    """Look up the weight of ``term`` in a literal query vector, returning null if it is absent."""
    values = expr(
        f"CAST(array({', '.join(f'{x}D' for x in vector.values())}) AS array<double>)"
    )
    return try_element_at(map_from_arrays(string_array(vector), values), term)


def bm25(
    tf: Column,
    df: Column,
    n_docs: int,
    relative_length: Column,
    k1: float = 1.2,
    b: float = 0.75,
) -> Column:
    """Compute one term's BM25 score. ``relative_length`` is document length / mean length."""
    idf_weight = log(1 + (n_docs - df + 0.5) / (df + 0.5))
    return idf_weight * (k1 + 1) * tf / (tf + k1 * (1 - b + b * relative_length))
