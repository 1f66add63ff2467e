"""Turn raw documents into lines, tokens and term counts.

A document table has a ``text`` column, and a tokenized one has ``tokens``, a non-null array with no
null elements. All other columns are passed through. Nothing here shuffles, unless the stopwords
are provided as a DataFrame.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    inline,
    inline_outer,
    lit,
    lower,
    posexplode_outer,
    size,
    sort_array,
    try_element_at,
    when,
)

from termloom.functions import arrays, text
from termloom.operators.stopwords import (
    Stopwords,
    remove_stopwords,
    without_punctuation,
)

# The labels that start the first, second and last line of a news file are followed by five spaces.
_LABEL_SEPARATOR = " " * 5


def document_lines(documents: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per line: zero-based ``line_no``, ``line`` and ``n_lines``."""
    other_cols = documents.drop("text").columns
    return (
        documents.select(*other_cols, text.split_lines("text").alias("lines"))
        .withColumn("n_lines", size("lines").cast("bigint"))
        # A plain explode would make Spark add a size filter that splits every text a second time.
        .select(
            *other_cols, posexplode_outer("lines").alias("line_no", "line"), "n_lines"
        )
        .filter(col("line_no").isNotNull())
    )


def validate_layout(documents: DataFrame) -> DataFrame:
    """Replace ``text`` with ``n_lines`` and a ``status`` naming the first failed layout check.

    Cleaning strips by position, so it removes body words from any file that is not ``ok``.
    """

    def is_missing_label(position: int, label: str) -> Column:
        return ~try_element_at("lines", lit(position)).startswith(
            label + _LABEL_SEPARATOR
        )

    status = (
        when(size("lines") < 3, "too_short")
        .when(is_missing_label(1, "excerpt"), "no_excerpt")
        .when(is_missing_label(2, "text"), "no_text")
        .when(is_missing_label(-1, "comment"), "no_comment")
        .otherwise("ok")
    )
    return (
        documents.withColumn("lines", text.split_lines(_text_or_empty()))
        .withColumns({"n_lines": size("lines").cast("bigint"), "status": status})
        .drop("text", "lines")
    )


def tokenize(documents: DataFrame, stopwords: Stopwords) -> DataFrame:
    """Replace ``text`` with its search terms. Stopwords are matched exactly as listed."""
    return _with_tokens(documents, text.search_tokens(_text_or_empty()), stopwords)


def clean(documents: DataFrame, stopwords: Stopwords) -> DataFrame:
    """Replace ``text`` with ``cleaned``: the body's words without punctuation, joined by spaces.

    Punctuation is also stripped from stopwords, so listing ``we'll`` removes ``well``.
    """
    words = text.split_on_whitespace(
        text.strip_punctuation(text.body(lower(_text_or_empty())))
    )
    return (
        _with_tokens(documents, words, without_punctuation(stopwords))
        .withColumns(
            {
                "cleaned": array_join("tokens", " "),
                "n_tokens": size("tokens").cast("bigint"),
            }
        )
        .drop("tokens")
    )


def tokenize_cleaned(cleaned: DataFrame, stopwords: Stopwords) -> DataFrame:
    """Tokenize stored :func:`clean` output, removing stopwords again in case the list has grown."""
    documents = cleaned.drop("n_tokens").withColumnRenamed("cleaned", "text")
    return _with_tokens(
        documents, text.split_on_whitespace("text"), without_punctuation(stopwords)
    )


def drop_null_tokens(pretokenized: DataFrame) -> DataFrame:
    """Remove null tokens from a pre-tokenized corpus. Every other token is kept as a term."""
    return pretokenized.withColumn("tokens", arrays.compact("tokens"))


def with_token_count(tokenized: DataFrame) -> DataFrame:
    """Add ``n_tokens``, the document's token count including duplicates."""
    return tokenized.withColumn("n_tokens", size("tokens").cast("bigint"))


def distinct_terms(tokenized: DataFrame) -> DataFrame:
    """Replace ``tokens`` with the sorted set ``terms`` and its size ``n_terms``."""
    return (
        tokenized.withColumn("terms", sort_array(array_distinct("tokens")))
        .withColumn("n_terms", size("terms").cast("bigint"))
        .drop("tokens")
    )


def with_term_frequencies(tokenized: DataFrame) -> DataFrame:
    """Replace ``tokens`` with ``bag``: each distinct ``term``, sorted, with its count ``tf``."""
    return tokenized.withColumn("bag", arrays.term_frequencies("tokens")).drop("tokens")


def bags_of_words(tokenized: DataFrame) -> DataFrame:
    """Replace ``tokens`` with ``bag`` (terms with their counts), ``n_terms`` and ``n_tokens``."""
    bags = tokenized.withColumn("bag", arrays.term_frequencies("tokens"))
    return with_token_count(
        bags.withColumn("n_terms", size("bag").cast("bigint"))
    ).drop("tokens")


def term_counts(tokenized: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``tokens`` into postings: one row per distinct ``term``, with its count ``tf``.

    With ``keep_empty``, a document without terms keeps one row in which both columns are null.
    """
    inline_fn = inline_outer if keep_empty else inline
    return tokenized.select(
        *tokenized.drop("tokens").columns, inline_fn(arrays.term_frequencies("tokens"))
    )


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _with_tokens(
    documents: DataFrame, tokens: Column, stopwords: Stopwords
) -> DataFrame:
    return remove_stopwords(
        documents.withColumn("tokens", tokens).drop("text"), stopwords
    )
