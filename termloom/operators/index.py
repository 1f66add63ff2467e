"""An inverted TF-IDF index that serves queries without reading the corpus."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    inline,
    least,
    sort_array,
    struct,
    when,
)

from termloom.functions.weights import idf
from termloom.operators.batch_search import top_k_hits, with_zero_scores
from termloom.operators.corpus import term_counts
from termloom.operators.skew import Lookup


def build_inverted_index(postings: DataFrame, key: str) -> DataFrame:
    """Partition and sort postings, with their ``weight`` and ``unit_weight``, for storage.

    Range partitioning by term and key lets readers locate a term through file statistics, and
    spreads a very common term across several files instead of one huge one.
    """
    return (
        postings.select("term", key, "tf", "weight", "unit_weight")
        .repartitionByRange("term", key)
        .sortWithinPartitions("term")
    )


def postings_to_bags(postings: DataFrame, key: str) -> DataFrame:
    """Group postings into a ``bag`` of ``term, tf`` for each document that has any.

    This reverses :func:`build_inverted_index`.
    """
    bag = sort_array(collect_list(struct("term", "tf")))
    return postings.repartition(key).groupBy(key).agg(bag.alias("bag"))


def merge_bags_by_key(weighted_bags: DataFrame, key: str) -> DataFrame:
    """Return one ``bag`` of ``term, tf`` per key from a stored table of weighted bags.

    Bags with a duplicate key, including null, are merged. The others are not shuffled.
    """
    entries = arrays_zip(col("bag.term").alias("term"), col("bag.tf").alias("tf"))
    bags = weighted_bags.select(key, entries.alias("bag"))
    duplicate_keys = Lookup.of(
        bags.groupBy(col(key).alias("_shared")).count().filter("count > 1")
    )
    is_duplicate = col(key).eqNullSafe(col("_shared"))
    postings = bags.join(duplicate_keys.hinted, is_duplicate, "left_semi").select(
        key, inline("bag")
    )
    return bags.join(duplicate_keys.hinted, is_duplicate, "left_anti").union(
        postings_to_bags(postings, key)
    )


@dataclass(frozen=True)
class SearchIndex:
    """The tables of an index over ``n_docs`` documents, identified by ``key``.

    ``keys`` lists the documents, ``idf`` has ``term, df, idf``, and ``postings`` has ``term``, the
    key, ``tf``, ``weight`` and ``unit_weight``.
    """

    key: str
    n_docs: int
    keys: DataFrame
    idf: DataFrame
    postings: DataFrame

    def term_summary(self) -> DataFrame:
        """Return ``df, total_tf, idf`` and the maximum and sum of unit weights for each term."""
        return self.postings.groupBy("term").agg(
            count("*").alias("df"),
            F.sum("tf").alias("total_tf"),
            idf(self.n_docs, count("*")).alias("idf"),
            F.max("unit_weight").alias("max_weight"),
            F.sum("unit_weight").alias("sum_weight"),
        )

    def audit(self, tokenized: DataFrame) -> DataFrame:
        """Reconcile the index with a corpus, returning the key, ``status`` and term diff counts.

        A document is ``missing`` (corpus only), ``orphaned`` (index only), ``stale`` or ``ok``.
        The counts cover terms that were added, dropped or changed frequency. Both sides are
        shuffled once, by document.
        """
        key = self.key
        old = col("old")
        new = col("new")
        # A row with a null term represents the document itself, so empty documents are included.
        indexed = self.postings.select(key, "term", "tf").unionByName(self.keys, True)
        current = term_counts(tokenized.select(key, "tokens"), keep_empty=True)
        combined = indexed.selectExpr(
            key, "term", "coalesce(tf, 1) AS old", "0L AS new"
        ).union(current.selectExpr(key, "term", "0L", "coalesce(tf, 1)"))
        diff_conditions = {
            "n_added": old == 0,
            "n_dropped": new == 0,
            "n_recounted": (old != new) & (least(old, new) > 0),
        }
        is_term = col("term").isNotNull()
        status = (
            when(F.sum(old) == 0, "missing")
            .when(F.sum(new) == 0, "orphaned")
            .when(bool_or(is_term & (old != new)), "stale")
            .otherwise("ok")
        )
        counts = [
            count_if(is_term & condition).alias(name)
            for name, condition in diff_conditions.items()
        ]
        return (
            combined.repartition(key)
            .groupBy(key, "term")
            .agg(F.sum(old).alias("old"), F.sum(new).alias("new"))
            .groupBy(key)
            .agg(status.alias("status"), *counts)
        )

    def search(
        self, queries: DataFrame, query_vectors: DataFrame, k: int = 10
    ) -> DataFrame:
        """Return each query's top ``k`` documents by cosine similarity, including zero scores."""
        query_lookup = Lookup.of(query_vectors)
        scores = (
            query_lookup.join(query_lookup.prune(self.postings, "term"), "term")
            .groupBy("query_id", self.key)
            .agg(F.sum(col("unit_weight") * col("query_weight")).alias("score"))
        )
        return top_k_hits(with_zero_scores(scores, queries, self.keys, k), self.key, k)
