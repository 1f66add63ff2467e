"""Expressions that split text into lines, words and terms."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    exists,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
)

from termloom.functions.arrays import let, string_array

# Java regex patterns. A word character is a Unicode letter or number, or an underscore.
LINE_PATTERN = r"(?!\z)([^\r\n]*+)(?:\r\n|\r|\n|\z)"
FIRST_LINE_PATTERN = r"\A[^\r\n]*"
WORD_PATTERN = r"[\p{L}\p{N}_]+"
WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}_]+"
NON_WHITESPACE_PATTERN = r"[^\s\p{Z}]+"
# Matches runs of word characters, keeping re-file, u.s, and/or, 1,000 and 10:30 as single tokens.
# The lookahead skips single-character tokens. Possessive quantifiers prevent stack overflows on
# long tokens.
SEARCH_TOKEN_PATTERN = (
    r"[\p{L}\p{N}_](?=[-./]?[\p{L}\p{N}_]|[,:][0-9])"
    r"[\p{L}\p{N}_]*+(?:[-./][\p{L}\p{N}_]++|[,:][0-9][\p{L}\p{N}_]*+)*+"
)
BODY_PUNCTUATION_PATTERN = r"[^\p{L}\p{N}_\s\p{Z}|]"
STOPWORD_PUNCTUATION_PATTERN = r"[^\p{L}\p{N}_\s]"


def split_lines(text: Column | str) -> Column:
    """Split on CRLF, CR or LF. The final line ending is optional, and ``""`` yields no lines."""
    return regexp_extract_all(text, lit(LINE_PATTERN), 1)


def first_line(text: Column | str) -> Column:
    """Return the text before the first line ending."""
    return regexp_extract(text, FIRST_LINE_PATTERN, 0)


def split_words(line: Column | str) -> Column:
    """Split on runs of non-word characters. Leading or trailing separators yield empty strings."""
    return split(line, WORD_SEPARATOR_PATTERN, -1)


def extract_words(text: Column | str) -> Column:
    """Extract all maximal runs of word characters."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def split_on_whitespace(text: Column | str) -> Column:
    """Split on whitespace, including Unicode spaces, without producing empty tokens."""
    return regexp_extract_all(text, lit(NON_WHITESPACE_PATTERN), 0)


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~text.rlike(NON_WHITESPACE_PATTERN)


def normalize(text: Column | str) -> Column:
    """Lowercase and remove ASCII apostrophes, so that ``Don't`` becomes ``dont``."""
    return replace(lower(text), lit("'"))


def search_tokens(text: Column | str) -> Column:
    """Extract normalized tokens longer than one character, in order."""
    return regexp_extract_all(normalize(text), lit(SEARCH_TOKEN_PATTERN), 0)


def contains_any_substring(text: Column | str, words: Iterable[str]) -> Column:
    """Build a cheap substring prefilter that matches every text with a token in ``words``."""
    terms = string_array(sorted(set(words)))
    return let(
        normalize(text),
        lambda normalized: exists(terms, lambda t: normalized.contains(t)),
    )


def body(
    text: Column | str, head_lines: int = 1, tail_lines: int = 1, label_len: int = 9
) -> Column:
    """Extract the body of a news file by position.

    The defaults drop the excerpt line, the comment line and the nine-character label (``text``
    followed by five spaces).
    """

    def join_body_lines(lines: Column) -> Column:
        n_body_lines = greatest(size(lines) - head_lines - tail_lines, lit(0))
        return array_join(F.slice(lines, head_lines + 1, n_body_lines), "\n ")

    return substr(let(split_lines(text), join_body_lines), lit(label_len + 1))


def strip_punctuation(text: Column | str) -> Column:
    """Keep only word characters, whitespace and pipes: ``re-file`` becomes ``refile``."""
    return regexp_replace(text, BODY_PUNCTUATION_PATTERN, "")


def strip_stopword(word: Column | str) -> Column:
    """Remove punctuation from a stopword so that it can match stripped text."""
    return regexp_replace(word, STOPWORD_PUNCTUATION_PATTERN, "")


def strip_stopwords(words: Iterable[str]) -> set[str]:
    """Remove punctuation from a Python collection of stopwords, like :func:`strip_stopword`."""
    return {re.sub(r"[^\w \t\n\v\f\r]", "", word) for word in words}
