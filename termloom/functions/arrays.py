"""Array expressions for per-document computations that avoid a shuffle."""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    arrays_zip,
    coalesce,
    expr,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def string_array(words: Iterable[str]) -> Column:
    """Build an array literal from a small, possibly empty, collection of strings."""
    return expr(
        f"CAST(array({', '.join(map(_string_literal, words))}) AS array<string>)"
    )


def contains_any(values: Column | str, words: Iterable[str]) -> Column:
    """Check whether an array contains any of a small set of words."""
    return arrays_overlap(values, string_array(words))


def compact(values: Column | str) -> Column:
    """Remove nulls from a string array, treating a null array as empty."""
    return array_compact(coalesce(values, string_array([])))


def term_frequencies(tokens_col: str) -> Column:
    """Count an array column of non-null tokens into ``array<struct<term, tf>>``, sorted by term."""
    # Find the boundaries between runs of equal tokens. As in let(), a one-element array binds a
    # name.
    boundaries = "filter(sequence(0, size(sorted)), i -> NOT get(sorted, i) <=> get(sorted, i - 1))"
    entry = "named_struct('term', sorted[stop - 1], 'tf', bigint(stop - edges[i]))"
    entries = f"transform(slice(edges, 2, size(edges)), (stop, i) -> {entry})"
    term_counts = f"transform(array({boundaries}), edges -> {entries})[0]"
    return expr(
        f"transform(array(sort_array(`{tokens_col}`)), sorted -> {term_counts})[0]"
    )


def sum_by_key(pairs_col: str) -> Column:
    """Sum the values of an ``array<struct<key, value>>`` column per key, sorted by key."""
    is_boundary = (
        "i IN (0, size(sorted)) OR NOT get(sorted, i).key <=> get(sorted, i - 1).key"
    )
    boundaries = f"filter(sequence(0, size(sorted)), i -> {is_boundary})"
    total = "aggregate(slice(sorted, edges[i] + 1, stop - edges[i]), 0D, (n, x) -> n + x.value)"
    entry = f"named_struct('key', sorted[stop - 1].key, 'value', {total})"
    entries = f"transform(slice(edges, 2, size(edges)), (stop, i) -> {entry})"
    sums = f"transform(array({boundaries}), edges -> {entries})[0]"
    return expr(f"transform(array(sort_array(`{pairs_col}`)), sorted -> {sums})[0]")


def group_by_key(entries: Column) -> Column:
    """Group an array of structs into one sorted array per ``key``, their non-null first field."""

    def split_groups(ordered: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return ~get(ordered, i).key.eqNullSafe(get(ordered, i - 1).key)

        def slice_groups(bounds: Column) -> Column:
            ends = F.slice(bounds, 2, size(bounds))
            return transform(
                ends, lambda end, i: F.slice(ordered, bounds[i] + 1, end - bounds[i])
            )

        return let(F.filter(sequence(lit(0), size(ordered)), is_boundary), slice_groups)

    return let(sort_array(entries), split_groups)


def adjacent_pairs(tokens_col: str) -> Column:
    """Return the bigrams of a token array as ``array<struct<first_term, second_term>>``."""
    n_pairs = greatest(size(tokens_col) - 1, lit(0))
    return arrays_zip(
        F.slice(tokens_col, 1, n_pairs).alias("first_term"),
        F.slice(tokens_col, 2, n_pairs).alias("second_term"),
    )


def is_in(column: str, words: Collection[str]) -> Column:
    """Check whether a string column equals one of ``words``."""
    return expr(_build_in_predicate(f"`{column}`", words))


def without(column: str, words: Collection[str]) -> Column:
    """Remove ``words`` from an array column, preserving order and duplicates."""
    return expr(f"filter(`{column}`, word -> NOT {_build_in_predicate('word', words)})")


def each_without(column: str, words: Collection[str]) -> Column:
    """Apply :func:`without` to each inner array of a nested array column."""
    filtered = f"filter(part, word -> NOT {_build_in_predicate('word', words)})"
    return expr(f"transform(`{column}`, part -> {filtered})")


def _build_in_predicate(operand: str, words: Collection[str]) -> str:
    # A SQL string needs a single JVM call, whereas Column.isin makes several calls per word.
    literals = ", ".join(_string_literal(word) for word in sorted(set(words)))
    return f"({operand} IN ({literals}))" if words else "false"


def _string_literal(word: str) -> str:
    return "'" + "".join(c if c.isalnum() else f"\\U{ord(c):08X}" for c in word) + "'"
