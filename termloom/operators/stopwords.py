"""Flag and remove stopwords using a list of any size.

An in-memory list is embedded in the query plan as a literal, which avoids a shuffle. A list too
large for that is supplied as a table of distinct ``word`` values and joined. Both strategies
produce the same results.
"""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    transform,
)

from termloom.functions import arrays, text
from termloom.operators.skew import Lookup
from termloom.runtime import materialize

Stopwords = Collection[str] | Lookup


def without_punctuation(stopwords: Stopwords) -> Stopwords:
    """Strip punctuation from stopwords so they match punctuation-stripped text."""
    if not isinstance(stopwords, Lookup):
        return text.strip_stopwords(stopwords)
    return Lookup.of(
        stopwords.table.select(text.strip_stopword("word").alias("word")).distinct()
    )


def mark_stopwords(df: DataFrame, column: str, stopwords: Stopwords) -> DataFrame:
    """Add an ``is_stopword`` flag indicating whether the value of ``column`` is a stopword."""
    if not isinstance(stopwords, Lookup):
        return df.withColumn("is_stopword", arrays.is_in(column, stopwords))
    flags = stopwords.table.toDF(column).withColumn("is_stopword", lit(True))
    return (
        replace(stopwords, table=flags)
        .join(df, column, "left")
        .fillna(False, "is_stopword")
    )


def remove_stopwords(
    df: DataFrame, stopwords: Stopwords, by_line: bool = False
) -> DataFrame:
    """Remove stopwords from the ``tokens`` array (an array of arrays if ``by_line`` is set)."""
    if not isinstance(stopwords, Lookup):
        remove_fn = arrays.each_without if by_line else arrays.without
        return df.withColumn("tokens", remove_fn("tokens", stopwords))

    def drop_stopwords(tokens: Column) -> Column:
        return F.filter(
            tokens, lambda token: ~array_contains("_held", token).eqNullSafe(True)
        )

    with_ids = materialize(df.withColumn("_row", monotonically_increasing_id()))
    distinct_tokens = array_distinct(flatten("tokens") if by_line else "tokens")
    words = with_ids.select("_row", explode(distinct_tokens).alias("word"))
    matches = stopwords.join(words, "word", "left_semi")
    row_stopwords = matches.groupBy("_row").agg(collect_list("word").alias("_held"))
    filtered = (
        transform("tokens", drop_stopwords)
        if by_line
        else drop_stopwords(col("tokens"))
    )
    return (
        with_ids.join(row_stopwords, "_row", "left")
        .withColumn("tokens", filtered)
        .select(*df.columns)
    )
