"""Filter documents by their divergence from per-language reference distributions.

Prose has a stable distribution of letters, spaces and punctuation, and of the language's most
common words. All-caps text, symbol spam, menus and keyword lists do not. After basic length and
repetition checks, both histograms are compared with the language's reference by Jensen-Shannon
distance. No labels are needed, and all steps are built-in Spark expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    length,
    lit,
    percentile,
    size,
    sort_array,
    sqrt,
    struct,
    substring_index,
    to_json,
    try_divide,
    when,
    zip_with,
)

from termloom.llm import text_measures as measures
from termloom.llm.copies import distinct_texts
from termloom.llm.rows import get_columns, unique_column_name
from termloom.operators.ranking import top_k_per_group
from termloom.operators.skew import Lookup

# Total vote weight per text, split across its words. Integer votes sum exactly in any order.
_VOTE_SCALE = 1 << 24
# Character class proportions are quantized to this many steps.
_QUANTIZATION_STEPS = 500


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated n-grams of ``repeat_window`` words.

    A histogram is checked only if it covers at least ``guard_chars`` characters or ``guard_words``
    words, and the reference was fitted on at least ``guard_texts`` texts. Its distance is limited
    to ``max_class_distance`` or ``max_word_distance``, with an allowance for the sampling noise
    expected at its size.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    guard_chars: int = 100
    guard_words: int = 50
    guard_texts: int = 10
    max_class_distance: float = 0.2
    max_word_distance: float = 0.3

    def __post_init__(self) -> None:
        if min(self.repeat_window, self.guard_chars, self.guard_words) < 1:
            raise ValueError("the window and the guards on length must be at least 1")


@dataclass(frozen=True)
class LanguageReferences:
    """Per-language reference histograms, as a ``table`` that can be saved and reused.

    Its columns are ``lang``, ``n_texts``, ``class_shares``, ``common_words`` and ``word_shares``.
    The last entry of ``word_shares`` is the proportion of all other words.
    """

    table: DataFrame

    @classmethod
    def fit(cls, documents: DataFrame, n_common: int = 32) -> LanguageReferences:
        """Fit references on all ``lang, text`` rows, treating a null language as its own group.

        Every distinct text containing a letter has equal weight, so heavily duplicated or very
        long texts cannot skew a reference. Character classes use the median proportion, which is
        robust to outliers, and words use the mean. Ties between words are broken alphabetically.
        """
        feature = col("mark")
        is_word = ~feature.contains(":")
        # Only words are cut to the top k; every other feature gets its own ranking group.
        vote_counts = _count_votes(distinct_texts(documents)).withColumn(
            "contest", when(~is_word, feature)
        )
        top_features = top_k_per_group(
            vote_counts, ["lang", "contest"], [desc("votes"), feature], n_common
        )
        parsed_features = top_features.withColumns(
            {
                "topic": when(is_word, "word").otherwise(
                    substring_index(feature, ":", 1)
                ),
                "choice": substring_index(feature, ":", -1),
            }
        )

        def when_topic(topic: str, column: str) -> Column:
            return when(col("topic") == topic, col(column))

        medians = (
            percentile(when_topic(name, "choice").cast("double"), 0.5, col("votes"))
            for name in measures.CHARACTER_CLASSES
        )
        entry = when(
            when_topic("word", "rank") <= n_common, struct("rank", "choice", "votes")
        )
        top_words = sort_array(collect_list(entry))
        other_votes = F.sum(when_topic("all words", "votes")) - measures.total(
            top_words.votes
        )
        table = parsed_features.groupBy("lang").agg(
            F.sum(when_topic("texts", "votes")).alias("n_texts"),
            measures.normalize_histogram(array(*map(ceil, medians))).alias(
                "class_shares"
            ),
            top_words.choice.alias("common_words"),
            measures.normalize_histogram(
                array_append(top_words.votes, other_votes)
            ).alias("word_shares"),
        )
        return cls(table)


def apply_quality_rules(
    documents: DataFrame,
    references: LanguageReferences | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Evaluate each ``text``, without truncation, against the reference for its ``lang``.

    References are fitted on ``documents`` if not provided. Returns all input rows and columns, plus
    the following, which replace input columns of the same name:

    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``
        Counts from :mod:`termloom.llm.text_measures`. Null text is treated as empty, so all are 0.
    ``base_failed``
        Whether the text is too short or too repetitive.
    ``class_distance, word_distance``
        Null if a minimum sample size is not met, or the language has no reference.
    ``kept``
        Whether the base rules pass and neither distance exceeds its threshold.

    The result depends only on text and language, so ids may be null and duplicate rows get the same
    result. A distance exactly at its threshold passes. Empty input returns no rows.
    """
    table = (references or LanguageReferences.fit(documents)).table
    join_key, reference_col, metrics_col = (
        unique_column_name(documents, x) for x in ("key", "usual", "measured")
    )
    valid_references = table.filter(col("n_texts") >= rules.guard_texts)
    # Encode the language as JSON to make the join key null-safe.
    language = to_json(array("lang"))
    lookup = Lookup.of(
        valid_references.select(
            language.alias(join_key), struct("*").alias(reference_col)
        )
    )
    reference = col(reference_col)
    metrics = col(metrics_col)
    df = lookup.join(documents.withColumn(join_key, language), join_key, "left")
    df = _with_text_metrics(
        df, metrics_col, reference.common_words, rules.repeat_window
    )

    n_words = metrics.counts.n_words
    n_repeated = metrics.counts.n_repeat_words
    failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    class_distance, is_class_outlier = _compare(
        metrics.classes,
        reference.class_shares,
        rules.guard_chars,
        rules.max_class_distance,
    )
    word_distance, is_word_outlier = _compare(
        metrics.words, reference.word_shares, rules.guard_words, rules.max_word_distance
    )
    result_columns = {
        **{
            name: metrics.counts[name]
            for name in df.select(f"{metrics_col}.counts.*").columns
        },
        "base_failed": failed,
        "kept": ~(failed | is_class_outlier | is_word_outlier),
        "class_distance": class_distance,
        "word_distance": word_distance,
    }
    return df.withColumns(result_columns).drop(join_key, reference_col, metrics_col)


def _count_votes(texts: DataFrame) -> DataFrame:
    """Sum ``votes`` by ``lang, mark`` over all texts that contain a letter.

    ``mark`` is a feature key: either a word or ``topic:choice``, such as a character class and its
    proportion. Plain strings can be exploded and aggregated in generated code, which keeps the
    per-word cost low.
    """

    def encode_class_share(name: Column, share: Column) -> Column:
        return concat_ws(":", name, F.round(share * _QUANTIZATION_STEPS))

    text, feature, n_tokens = map(col, ("text", "mark", "n_runs"))
    shares = measures.normalize_histogram(measures.class_histogram(text))
    classes = zip_with(
        lit(list(measures.CHARACTER_CLASSES)), shares, encode_class_share
    )
    features = when(
        n_tokens > 0, concat("runs", "classes", lit(["texts:", "all words:"]))
    )
    token_weight = ceil(_VOTE_SCALE / n_tokens)
    votes = (
        when(~feature.contains(":"), token_weight)
        .when(feature == "all words:", token_weight * n_tokens)
        .otherwise(1)
    )
    return (
        texts.select(
            "lang",
            measures.extract_letter_tokens(text).alias("runs"),
            classes.alias("classes"),
        )
        .withColumn("n_runs", size("runs"))
        .select("lang", n_tokens, explode(features).alias("mark"))
        .groupBy("lang", feature)
        .agg(F.sum(votes).alias("votes"))
    )


def _with_text_metrics(
    df: DataFrame, output_col: str, common_words: Column, ngram_size: int
) -> DataFrame:
    """Add a struct with each text's ``counts`` and its ``classes`` and ``words`` histograms.

    Each large array is computed in its own projection. Spark generates code for those, but falls
    back to interpreted evaluation for expressions inside or passed to a higher-order function.
    """
    text, columns = coalesce("text", lit("")), get_columns(df)

    def add_temp_column(base_name: str, value: Column) -> Column:
        nonlocal df
        temp_col = unique_column_name(df, base_name)
        df = df.withColumn(temp_col, value)
        return col(temp_col)

    words = add_temp_column("words", measures.words(text))
    ngrams = add_temp_column("windows", measures.word_ngrams(words, ngram_size))
    sorted_ngrams = add_temp_column("ordered", measures.sort_ngrams(ngrams))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": measures.count_symbols(text),
        "n_dup_lines": measures.count_duplicate_lines(text),
        "n_repeat_words": measures.count_repeated_words(sorted_ngrams, ngram_size),
    }
    metrics = struct(
        struct(*(value.cast("bigint").alias(x) for x, value in counts.items())).alias(
            "counts"
        ),
        measures.class_histogram(text).alias("classes"),
        measures.word_histogram(
            measures.extract_letter_tokens(text), common_words
        ).alias("words"),
    )
    # The generator blocks predicate pushdown, so downstream filters do not recompute the metrics.
    exploded_metrics = explode(array(add_temp_column("figures", metrics))).alias(
        output_col
    )
    return df.select(*columns, exploded_metrics)


def _compare(
    histogram: Column, reference: Column, min_count: int, max_distance: float
) -> tuple[Column, Column]:
    """Return a histogram's distance from its reference, and whether it exceeds the threshold."""
    sample_size = measures.total(histogram)
    distance = measures.jensen_shannon_distance(
        measures.normalize_histogram(histogram), reference
    )
    # Expected divergence in bits due to sampling noise alone, by the chi-square approximation.
    noise = try_divide(size(histogram) - 1, 8 * math.log(2) * sample_size)
    valid_distance = when(sample_size >= min_count, distance)
    return valid_distance, (
        valid_distance > sqrt(max_distance**2 + noise)
    ).eqNullSafe(True)
