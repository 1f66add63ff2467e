"""Suggest spelling corrections for out-of-vocabulary query words."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    lower,
    sequence,
    substr,
    xxhash64,
)

from termloom.operators.queries import query_terms
from termloom.operators.ranking import top_k_per_group
from termloom.operators.skew import Lookup
from termloom.operators.stopwords import Stopwords, mark_stopwords


def suggest_spelling(
    queries: DataFrame,
    vocabulary: DataFrame,
    stopwords: Stopwords,
    max_distance: int = 2,
) -> DataFrame:
    """Return ``query_id, word, suggestion, distance, df`` per query and out-of-vocabulary word.

    ``vocabulary`` has columns ``term, df``. The suggestion is the term with the smallest edit
    distance to the lowercased word, with ties broken by highest document frequency. It is null
    if no term is within ``max_distance``.
    """
    words = mark_stopwords(query_terms(queries), "term", stopwords).filter(
        "NOT is_stopword"
    )
    known = vocabulary.join(words, "term", "left_semi")
    unknown = words.join(known, "term", "left_anti").select(
        "query_id", col("term").alias("word")
    )
    candidates = _join_within_edit_distance(
        unknown.select("word").distinct(), vocabulary, max_distance
    )
    suggestions = top_k_per_group(
        candidates, ["word"], ["distance", desc("df"), "term"], 1
    )
    return unknown.join(suggestions, "word", "left").select(
        "query_id", "word", col("term").alias("suggestion"), "distance", "df"
    )


def _join_within_edit_distance(
    words: DataFrame, vocabulary: DataFrame, max_distance: int
) -> DataFrame:
    """Match words to all terms within ``max_distance`` edits using an equi-join.

    If a term is split into ``max_distance + 1`` segments, at least one appears unchanged in any
    matching word, shifted by at most ``max_distance`` positions. Terms are therefore indexed by
    segment signature and probed with each word's candidate substrings. Levenshtein distance is
    computed only for pairs that share a signature.
    """

    def explode_range_around(center: Column) -> Column:
        return explode(sequence(center - max_distance, center + max_distance))

    def segment_offset(segment_idx: Column) -> Column:
        return floor(segment_idx * col("length") / (max_distance + 1)).cast("int")

    segment_indices = explode(sequence(lit(0), lit(max_distance)))
    segment_start = segment_offset(col("piece"))
    segment_length = segment_offset(col("piece") + 1) - segment_start

    def segment_signature(column: str, position: Column) -> Column:
        segment = substr(column, position + 1, segment_length)
        return xxhash64("length", "piece", segment).alias("signature")

    probes = (
        words.withColumn("lowered", lower("word"))
        .withColumn("length", explode_range_around(length("lowered")))
        .withColumn("piece", segment_indices)
        .withColumn("position", explode_range_around(segment_start))
        .filter(
            (col("length") > 0)
            & col("position").between(0, length("lowered") - segment_length)
        )
        .select("word", "lowered", segment_signature("lowered", col("position")))
        .distinct()
    )
    term_signatures = (
        vocabulary.withColumn("length", length("term"))
        .withColumn("piece", segment_indices)
        .select("term", "df", segment_signature("term", segment_start))
    )
    return (
        Lookup.of(probes)
        .join(term_signatures, "signature")
        .select(
            "word",
            "term",
            "df",
            levenshtein("lowered", "term", max_distance).alias("distance"),
        )
        .filter(col("distance") >= 0)
    )
