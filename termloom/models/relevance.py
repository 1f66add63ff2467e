"""Learn a relevance score for standing queries from graded relevance judgments.

Training has two stages. First, each query gets a profile of the terms whose document weights covary
with the grade. Then a regression over all queries combines the profile match with the match on the
query's own terms.

Each judged document is shuffled to its query as a single row, which avoids a row per term per pair.
Queries with many judgments are partitioned by term, so each task learns part of the profile.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
)

from termloom.functions import kernels
from termloom.operators.corpus import distinct_terms
from termloom.operators.skew import Lookup
from termloom.operators.tfidf import VectorSpace
from termloom.runtime import materialize, materialize_as_table, partition_by

_FEATURES = ["cosine", "coverage", "profile_match"]
# Grades are weak evidence for rare terms. Profile weights are halved at this document frequency.
_HALF_WEIGHT_DF = 5
_ENTRIES_PER_PART = 2_000_000
_PARTITION_KEYS = ("query_id", "part")


@dataclass(frozen=True)
class RelevanceModel:
    """Query ``profiles`` (``query_id, term, profile_weight``) and the fitted scoring regression."""

    profiles: DataFrame
    blend: PipelineModel

    @classmethod
    def fit(
        cls, space: VectorSpace, queries: DataFrame, grades: DataFrame
    ) -> RelevanceModel:
        """Fit on tokenized ``queries`` and ``grades`` (one row per judged query-document pair)."""
        pairs = _with_covariance_weight(
            materialize(grades.select("query_id", space.key, "grade").dropna())
        )
        matches = materialize_as_table(_matches(space, pairs, queries, None))
        profiles = matches.filter("term IS NOT NULL").select(
            "query_id", "term", "profile_weight"
        )

        examples = _with_features(pairs, matches, space.key).select("grade", *_FEATURES)
        # Add one all-zero example (no match, not relevant) as a prior, so the model can be fitted
        # even without any grades.
        prior = grades.sparkSession.sql(
            "SELECT " + ", ".join("0" for _ in examples.columns)
        )
        stages = [
            VectorAssembler(inputCols=_FEATURES, outputCol="features"),
            LinearRegression(labelCol="grade", predictionCol="score", regParam=0.001),
        ]
        return cls(
            profiles, Pipeline(stages=stages).fit(materialize(examples.union(prior)))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RelevanceModel:
        """Load a model written by :meth:`save`."""
        return cls(
            spark.read.parquet(f"{path}/profiles"), PipelineModel.load(f"{path}/blend")
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.profiles.write.parquet(f"{path}/profiles")
        self.blend.save(f"{path}/blend")

    def score(
        self, space: VectorSpace, queries: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Return a ``score`` per ``query_id`` and document key; higher is more relevant."""
        pairs = candidates.select("query_id", space.key, lit(0.0).alias("pull"))
        features = _with_features(
            pairs, _matches(space, pairs, queries, self.profiles), space.key
        )
        return self.blend.transform(features).select("query_id", space.key, "score")


def _with_covariance_weight(grades: DataFrame) -> DataFrame:
    """Add each pair's covariance weight (``pull``): ``(grade - mean) / n_pairs`` per query."""
    query_stats = grades.groupBy("query_id").agg(
        avg("grade").alias("mean"), count("*").alias("n_pairs")
    )
    weight = (col("grade") - col("mean")) / col("n_pairs")
    return (
        Lookup.of(query_stats)
        .join(grades, "query_id")
        .select(*grades.columns, weight.alias("pull"))
    )


def _matches(
    space: VectorSpace, pairs: DataFrame, queries: DataFrame, profiles: DataFrame | None
) -> DataFrame:
    """Compute each pair's partial features per term partition.

    If ``profiles`` is None, the profiles are learned and returned as additional rows.
    """
    key = space.key
    pair_lookup = Lookup.of(pairs.select("query_id", space.key, "pull"))
    query_terms = distinct_terms(queries).select(
        "query_id", "n_terms", explode("terms").alias("term")
    )
    term_weights = query_terms.withColumn("profile_weight", lit(0.0))
    if profiles is not None:
        term_weights = term_weights.unionByName(profiles, allowMissingColumns=True)

    sizes = space.bags.select(key, size("bag").alias("size")).join(
        pair_lookup.hinted, key
    )
    partition_counts = Lookup.of(
        sizes.select("query_id", "size")
        .union(term_weights.selectExpr("query_id", "1"))
        .groupBy("query_id")
        .agg(expr(f"sum(size) DIV {_ENTRIES_PER_PART} + 1 AS n_parts"))
    )

    def get_partition(term: Column) -> Column:
        return pmod(xxhash64(term), "n_parts")

    # Reduce shuffle size by using plain arrays instead of structs, and counts instead of weights.
    documents = (
        partition_counts.join(space.bags.join(pair_lookup.hinted, key), "query_id")
        .withColumn("part", expr("explode(sequence(0L, n_parts - 1))"))
        .withColumn(
            "bag",
            F.filter("bag", lambda entry: get_partition(entry.term) == col("part")),
        )
        .select(*_PARTITION_KEYS, key, "pull", "norm", "bag.term", "bag.tf", "bag.df")
        .withColumn("tf", col("tf").cast("array<int>"))
    )
    weighted = (
        partition_by(documents, *_PARTITION_KEYS)
        .sortWithinPartitions(*_PARTITION_KEYS)
        .withColumn("bag", arrays_zip("term", "tf", "df"))
        .withColumn("weights", space.model.unit_vector(lambda _, weight: weight))
        .selectExpr(
            *_PARTITION_KEYS,
            f"`{key}`",
            "pull",
            "term AS terms",
            "df AS dfs",
            "weights",
        )
    )
    terms = partition_counts.join(term_weights, "query_id").withColumn(
        "part", get_partition(col("term"))
    )
    dtypes = dict(term_weights.dtypes + pair_lookup.table.dtypes)
    terms = terms.withColumn("query_id", col("query_id").cast(dtypes["query_id"])).drop(
        "n_parts"
    )
    columns = ("query_id", key, *_FEATURES, "term", "profile_weight")
    schema = ", ".join(f"`{name}` {dtypes.get(name, 'double')}" for name in columns)
    kernel = kernels.profile_matches(key, _HALF_WEIGHT_DF, learning=profiles is None)
    cogrouped = weighted.groupBy(*_PARTITION_KEYS).cogroup(
        partition_by(terms, *_PARTITION_KEYS).groupBy(*_PARTITION_KEYS)
    )
    return cogrouped.applyInArrow(kernel, schema)


def _with_features(pairs: DataFrame, matches: DataFrame, key: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _FEATURES)
    features = matches.filter("term IS NULL").groupBy("query_id", key).agg(*sums)
    return pairs.join(features.hint("merge"), ["query_id", key], "left").fillna(
        0.0, _FEATURES
    )
