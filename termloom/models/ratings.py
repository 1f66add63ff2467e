"""Predict a review's rating from all of its words using ridge regression.

A prediction is the global mean plus a weighted mean of the effects of the review's terms. A term's
``weight`` measures how significantly its reviews' ratings differ from the mean, so uninformative
terms have little influence. Predictions are computed row-wise, so a training pass shuffles only
per-term sums and rare terms.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    avg,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    sort_array,
    sqrt,
    stddev_pop,
)

from termloom.functions import text
from termloom.functions.weights import comparable, safe_divide
from termloom.operators.dictionary import TermDictionary
from termloom.operators.skew import KeyCounts
from termloom.runtime import materialize, materialize_with_metrics
from termloom.sources.paths import FilePath

LOWEST, HIGHEST = 1.0, 5.0

# A term gets half weight when its mean rating is this many standard errors from the global mean.
_HALF_WEIGHT_ERRORS = 3.5
_MIN_WEIGHT = 1e-3


@dataclass(frozen=True)
class RatingModel:
    """The global ``mean`` rating and the per-term parameters: ``term, df, weight, effect``."""

    mean: float
    terms: DataFrame

    @classmethod
    def fit(
        cls, reviews: DataFrame, passes: int = 3, penalty: float = 0.5
    ) -> RatingModel:
        """Fit on deduplicated reviews whose rating is in the valid range.

        Each pass updates every term's effect by the weighted mean residual of its reviews
        (Andersen and Kak, 1984).
        """
        rated = reviews.filter(col("overall").between(LOWEST, HIGHEST))
        examples, metrics = materialize_with_metrics(
            _with_distinct_terms(rated, "overall"),
            mean=avg("overall"),
            spread=stddev_pop("overall"),
        )
        mean = metrics["mean"] or (LOWEST + HIGHEST) / 2
        examples = examples.select((col("overall") - mean).alias("offset"), "bag")
        postings = examples.select("offset", inline("bag"))

        doc_freq = count("*").alias("df")
        z_score = F.sum("offset") / sqrt(count("*") + 5) / (metrics["spread"] or 1.0)
        weight = z_score**4 / (z_score**4 + _HALF_WEIGHT_ERRORS**4) + _MIN_WEIGHT
        terms = postings.groupBy("term").agg(
            doc_freq, weight.alias("weight"), lit(0.0).alias("effect")
        )
        terms = materialize(terms)

        counts = KeyCounts.from_table(terms, "term", "df")
        weight_share = expr("weight / total_weight")
        residual = expr("offset - pull / total_weight")
        effect = F.sum(weight_share * (col("effect") + residual)) / (
            F.sum(weight_share) + penalty
        )
        for _ in range(passes):
            terms = materialize(
                _with_totals(examples, TermDictionary(terms, counts))
                # A plain inline would make Spark add a size filter that looks every term up twice.
                .select("offset", "pull", "total_weight", inline_outer("bag"))
                .filter("term IS NOT NULL")
                .groupBy("term")
                .agg(doc_freq, F.max("weight").alias("weight"), effect.alias("effect"))
            )
        return cls(mean, terms)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        """Load a model written by :meth:`save`."""
        mean = float(FilePath(spark, f"{path}/mean.txt").read_text())
        return cls(mean, spark.read.parquet(f"{path}/terms"))

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.terms.write.parquet(f"{path}/terms")
        FilePath(self.terms.sparkSession, f"{path}/mean.txt").write_text(
            repr(self.mean)
        )

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Return one ``predicted`` rating per ``review_id``, clipped to the valid range."""
        dictionary = TermDictionary(
            self.terms, KeyCounts.from_table(self.terms, "term", "df")
        )
        rating = comparable(
            self.mean + safe_divide(F.sum("pull"), F.sum("total_weight"))
        )
        clipped = greatest(lit(LOWEST), least(lit(HIGHEST), rating)).alias("predicted")
        return (
            _with_totals(_with_distinct_terms(reviews), dictionary)
            .groupBy("review_id")
            .agg(clipped)
        )


def _with_distinct_terms(reviews: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate reviews and return each with a ``bag`` of its distinct terms."""
    deduplicated = reviews.select(
        "review_id", "summary", "review_text", *extra_cols
    ).distinct()
    words = array_distinct(
        text.search_tokens(concat_ws("\n", "summary", "review_text"))
    )
    bag = arrays_zip(sort_array(words).alias("term"))
    return deduplicated.select("review_id", *extra_cols, bag.alias("bag"))


def _with_totals(bags: DataFrame, dictionary: TermDictionary) -> DataFrame:
    """Annotate each ``bag`` and add ``total_weight`` and the weighted sum of effects (``pull``)."""

    def sum_over_bag(value_expr: str) -> Column:
        return expr(f"aggregate(bag, 0D, (so_far, entry) -> so_far + {value_expr})")

    totals = {
        "total_weight": sum_over_bag("entry.weight"),
        "pull": sum_over_bag("entry.weight * entry.effect"),
    }
    return dictionary.annotate(bags).withColumns(totals)
