"""Per-row text metrics that use only built-in Spark expressions.

No metric costs more than sorting the text's words, so very long texts are not truncated. Arguments
must not be null, and arrays that are expensive to compute should be separate columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    arrays_zip,
    coalesce,
    concat,
    find_in_set,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    when,
    zip_with,
)

from termloom.functions.arrays import let

# In Java regular expressions, the whitespace class is ASCII-only.
WORD_PATTERN = r"\S+"
# Characters that are typical of markup, tables and spam.
SYMBOLS = "#*$%&|<>"
# A character belongs to the first class that matches it. Common classes come first because each
# class is removed from the text before the next is matched.
CHARACTER_CLASSES = {
    "lowercase": r"\p{Ll}",
    "space": r"[\s\p{Z}]",
    "uppercase": r"\p{Lu}",
    "uncased": r"[\p{L}\p{M}]",
    "digit": r"\p{N}",
    "symbol": rf"[{SYMBOLS}\p{{S}}]",
    "punctuation": r"\p{P}",
    "other": r"(?s).",
}

_LETTER_TOKEN_PATTERN = r"[\p{L}\p{M}]+"


def words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def extract_letter_tokens(text: Column) -> Column:
    """Extract lowercased runs of letters and combining marks, i.e. words without punctuation."""
    return regexp_extract_all(lower(text), lit(_LETTER_TOKEN_PATTERN), 0)


def count_symbols(text: Column) -> Column:
    """Count the characters that are in :data:`SYMBOLS`."""
    return regexp_count(text, lit(f"[{SYMBOLS}]"))


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank, LF-separated lines that duplicate an earlier line."""
    non_blank = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(non_blank, lambda lines: size(lines) - size(array_distinct(lines)))


def word_ngrams(tokens: Column, n: int) -> Column:
    """Return all word n-grams, encoded so that distinct n-grams are distinct strings."""
    n_ngrams = greatest(size(tokens) - n + 1, lit(0))
    shifted = (F.slice(tokens, offset + 1, n_ngrams) for offset in range(n))
    return arrays_zip(*shifted).cast("array<string>")


def sort_ngrams(ngrams: Column) -> Column:
    """Sort :func:`word_ngrams` as ``text, start`` structs; null if there are no duplicates."""
    starts = sequence(lit(1), size(ngrams))
    indexed = arrays_zip(ngrams.alias("text"), starts.alias("start"))
    return when(size(array_distinct(ngrams)) < size(ngrams), sort_array(indexed))


def count_repeated_words(ngrams: Column, n: int) -> Column:
    """Count the words covered by duplicate n-grams, including their first occurrences.

    ``ngrams`` must be the output of :func:`sort_ngrams`.
    """

    def is_duplicate(gram: Column, i: Column) -> Column:
        return (gram.text == get(ngrams, i - 1).text) | (
            gram.text == get(ngrams, i + 1).text
        )

    def coverage(starts: Column) -> Column:
        # Count each n-gram's words up to the next start; least() ignores the null after the last.
        lengths = transform(
            starts, lambda pos, i: least(get(starts, i + 1) - pos, lit(n))
        )
        return total(lengths)

    return coalesce(
        let(sort_array(F.filter(ngrams, is_duplicate).start), coverage), lit(0)
    )


def class_histogram(text: Column) -> Column:
    """Return an array of character counts, one per class in :data:`CHARACTER_CLASSES`."""

    def lengths(rest: Column, patterns: Sequence[str]) -> Column:
        if not patterns:
            return array(length(rest))
        stripped = regexp_replace(rest, patterns[0] + "+", "")
        return array_prepend(
            let(stripped, lambda x: lengths(x, patterns[1:])), length(rest)
        )

    # Remove plain spaces together with the first class to save one regex match per word.
    first_pattern, *other_patterns = CHARACTER_CLASSES.values()
    n_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))

    def to_counts(sizes: Column) -> Column:
        spaces, *rest = (sizes[i] - sizes[i + 1] for i in range(len(other_patterns)))
        return let(
            n_spaces, lambda n: array(length(text) - sizes[0] - n, spaces + n, *rest)
        )

    remainder = regexp_replace(text, f"[ {first_pattern}]+", "")
    return let(let(remainder, lambda x: lengths(x, other_patterns)), to_counts)


def word_histogram(tokens: Column, vocabulary: Column) -> Column:
    """Count each ``vocabulary`` word in ``tokens`` and append the out-of-vocabulary count.

    The vocabulary must consist of distinct letter tokens.
    """

    def count_tokens(vocab_csv: Column) -> Column:
        return let(
            transform(tokens, lambda token: find_in_set(token, vocab_csv)), count_ids
        )

    def count_ids(token_ids: Column) -> Column:
        def to_counts(starts: Column) -> Column:
            counts = transform(vocabulary, lambda _, i: starts[i + 1] - starts[i] - 1)
            return array_append(counts, size(token_ids) - total(counts))

        # Add one sentinel per ID so that every ID has a non-empty run after sorting.
        sentinels = sequence(lit(1), size(vocabulary) + 1)
        sorted_ids = sort_array(concat(array_remove(token_ids, 0), sentinels))
        bounds = let(
            sorted_ids, lambda x: transform(sentinels, lambda i: array_position(x, i))
        )
        return let(bounds, to_counts)

    return let(array_join(vocabulary, ","), count_tokens)


def total(counts: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(counts, lit(0).cast("bigint"), lambda acc, x: acc + x)


def normalize_histogram(counts: Column) -> Column:
    """Normalize a histogram to sum to 1; null if its total is zero."""

    def normalize(bins: Column) -> Column:
        return let(total(bins), lambda n: when(n > 0, transform(bins, lambda x: x / n)))

    return let(counts, normalize)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance between two :func:`normalize_histogram` outputs.

    The distance is 0 for identical distributions and 1 for those with disjoint support.
    """

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    contributions = zip_with(
        left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2
    )
    return sqrt(F.abs(aggregate(contributions, lit(0.0), lambda acc, x: acc + x)))
