"""Measure agreement between two searches over their full rankings as well as their top hits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    desc,
    stddev_pop,
    struct,
    try_divide,
)

from termloom.functions.weights import comparable
from termloom.operators.batch_search import cosine_scores
from termloom.operators.corpus import clean, tokenize, tokenize_cleaned
from termloom.operators.queries import query_terms
from termloom.operators.ranking import top_k_per_group
from termloom.operators.running import SUM, with_running_aggregate
from termloom.operators.skew import KeyCounts, Lookup
from termloom.operators.stopwords import Stopwords
from termloom.operators.tfidf import VectorSpace
from termloom.runtime import materialize, materialize_as_table


def compare_searches(
    documents: DataFrame,
    key: str,
    stopwords: Stopwords,
    queries: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Compare searches over ``raw`` texts and ``cleaned`` bodies with :func:`compare_rankings`.

    Only the raw search weights terms by their frequency in the query. Scores are not normalized by
    query length, since that would not affect the ranking.
    """
    terms = Lookup.of(query_terms(queries))
    # Broadcastable queries are scored in one pass, so the weighted bags need not be materialized.
    persist = (lambda bags: bags) if terms.is_small else materialize_as_table

    def compute_scores(tokenized: DataFrame, query_weight: str) -> DataFrame:
        vectors = terms.table.selectExpr(
            "query_id", "term", f"{query_weight} AS query_weight"
        )
        # The tokens are read twice: to fit the IDF and to compute the weights.
        tokens = materialize(tokenized.select(key, "tokens"))
        return cosine_scores(VectorSpace.of(tokens, key, persist), vectors)

    raw = compute_scores(tokenize(documents, stopwords), "qtf")
    cleaned = compute_scores(
        tokenize_cleaned(clean(documents, stopwords), stopwords), "1"
    )
    return compare_rankings(queries, key, k, raw=raw, cleaned=cleaned)


def compare_rankings(
    queries: DataFrame, key: str, k: int, **searches: DataFrame
) -> DataFrame:
    """Compare two named tables of ``query_id``, key and ``score``, returning one row per query.

    A hit is a document with a positive score. The result has each side's hit count (``n_<name>``),
    the shared hit count (``n_both``), the number in both top ``k`` lists (``top_overlap``), and the
    rank correlation within the shared hits (``spearman``). Tied hits get their mean rank, and the
    correlation is null if all shared hits are tied on either side.
    """
    first, second = sides = list(searches)
    left, right = (
        scores.select("query_id", key, comparable("score").alias(side)).filter(
            col(side) > 0
        )
        for side, scores in searches.items()
    )
    hits = materialize(left.join(right, ["query_id", key], "full"))
    is_shared = col(first).isNotNull() & col(second).isNotNull()
    counts = hits.groupBy("query_id").agg(
        *(count(side).alias(f"n_{side}") for side in sides),
        count_if(is_shared).alias("n_both"),
    )

    def get_top_hits(side: str) -> DataFrame:
        return top_k_per_group(
            hits.dropna(subset=side), ["query_id"], [desc(side), key], k
        )

    shared_top_hits = get_top_hits(first).join(
        get_top_hits(second), ["query_id", key], "left_semi"
    )
    overlaps = shared_top_hits.groupBy("query_id").agg(count("*").alias("top_overlap"))

    ranked = shared = hits.filter(is_shared)
    for side in sides:
        ranked = _with_mean_ranks(ranked, shared, side)
    stddev_product = stddev_pop(f"{first}_rank") * stddev_pop(f"{second}_rank")
    spearman = try_divide(covar_pop(f"{first}_rank", f"{second}_rank"), stddev_product)
    return (
        queries.select("query_id")
        .join(counts, "query_id", "left")
        .join(overlaps, "query_id", "left")
        .fillna(0)
        .join(
            ranked.groupBy("query_id").agg(spearman.alias("spearman")),
            "query_id",
            "left",
        )
    )


def _with_mean_ranks(df: DataFrame, hits: DataFrame, score_col: str) -> DataFrame:
    """Add ``<score_col>_rank``, each row's rank among its query's ``hits``, averaged over ties.

    Tied scores are aggregated first, and queries that match much of the corpus are
    range-partitioned for ranking.
    """
    tie_key = struct("query_id", score_col)
    tie_counts = KeyCounts.of(hits.withColumn("tie", tie_key), "tie")
    group_sizes = tie_counts.table.select("*", "tie.*")
    ranks = with_running_aggregate(
        group_sizes, "n_lower", SUM, col("count"), ["query_id"], [score_col]
    ).selectExpr("tie", f"coalesce(n_lower, 0) + (count + 1) / 2 AS {score_col}_rank")
    return tie_counts.join(df.withColumn("tie", tie_key), ranks).drop("tie")
