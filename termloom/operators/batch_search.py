"""Run a table of search queries as a single batch.

Queries are joined to documents on shared terms, so the cost scales with the number of matches, not
queries times documents. Results have ``query_id``, ``rank``, the document key and ``score``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    inline_outer,
    lit,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from termloom.functions.arrays import sum_by_key
from termloom.functions.weights import bm25, comparable, log_tf, safe_divide
from termloom.operators.corpus import with_term_frequencies
from termloom.operators.dictionary import TermHashTable
from termloom.operators.queries import keyword_vectors, one_hot_vectors, query_terms
from termloom.operators.ranking import ranking_order, top_k, top_k_per_group
from termloom.operators.search import keyword_scores
from termloom.operators.skew import KeyCounts, Lookup
from termloom.operators.tfidf import IdfModel, VectorSpace, to_unit_length, top_terms
from termloom.runtime import materialize, materialize_as_table, materialize_with_metrics


def cosine_scores(space: VectorSpace, vectors: DataFrame) -> DataFrame:
    """Compute the cosine ``score`` of every query-document pair that shares a term.

    If the query vectors are small enough to broadcast, scores are summed within each document's
    row, so ranking shuffles only each task's top hits. Otherwise they are joined to the postings.
    """
    key = space.key
    query_lookup = Lookup.of(vectors.select("query_id", "term", "query_weight"))
    if not query_lookup.is_small:
        score = F.sum(col("unit_weight") * col("query_weight")).alias("score")
        return (
            query_lookup.join(space.postings, "term")
            .groupBy("query_id", key)
            .agg(score)
        )

    def multiply_weights(entry: Column) -> Column:
        value = space.model.weight(entry) * entry.query_weight
        return struct(entry.query_id.alias("key"), value.alias("value"))

    return (
        TermHashTable.of(query_lookup.table)
        .annotate(space.bags)
        .withColumn("products", transform("bag", multiply_weights))
        .select(
            key, "norm", inline_outer(sum_by_key("products")).alias("query_id", "dot")
        )
        .filter("dot IS NOT NULL")
        .select("query_id", key, safe_divide(col("dot"), col("norm")).alias("score"))
    )


def top_k_hits(scores: DataFrame, key: str, k: int) -> DataFrame:
    """Rank the top ``k`` documents per query."""
    return top_k_per_group(scores, ["query_id"], ranking_order("score", key), k)


def with_zero_scores(
    scores: DataFrame, queries: DataFrame, keys: DataFrame, k: int
) -> DataFrame:
    """Add zero scores so that unmatched documents are eligible for each query's top ``k``.

    Ties are broken by ascending key, so only the ``k`` smallest ``keys`` are needed.
    """
    (key,) = keys.columns
    smallest_keys = keys.orderBy(key).limit(k).agg(collect_list(key)).scalar()
    zeros = queries.select(
        "query_id", explode(smallest_keys).alias(key), lit(0.0).alias("score")
    )
    eligible = (
        top_k_hits(scores, key, k)
        .drop("rank")
        .unionByName(zeros)
        .repartition("query_id")
    )
    return eligible.groupBy("query_id", key).agg(F.max("score").alias("score"))


def search_keywords(space: VectorSpace, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` documents per query by keyword cosine, including zero scores."""
    return _search(space, queries, keyword_vectors(queries), k)


def search_corpus(
    tokenized: DataFrame, key: str, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Search a corpus once, like :func:`search_keywords` but without materializing the bags."""
    model = IdfModel.fit(tokenized)
    space = VectorSpace(
        key, model.weigh_documents(tokenized.select(key, "tokens")), model
    )
    scores = cosine_scores(space, keyword_vectors(queries))
    return top_k_hits(
        with_zero_scores(scores, queries, tokenized.select(key), k), key, k
    )


def search_one_hot(space: VectorSpace, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` documents per query by one-hot cosine, including zero scores."""
    return _search(space, queries, one_hot_vectors(queries, space.model.table), k)


def search_with_bounds(
    tokenized: DataFrame,
    key: str,
    queries: DataFrame,
    k: int = 10,
    n_common: int = 1 << 14,
) -> DataFrame:
    """Return each query's top ``k`` documents with a positive keyword cosine, pruning by bounds.

    A plain search looks up every term of every document in the vocabulary to compute the norms.
    Here only the ``n_common`` most frequent terms are looked up; any other term's IDF lies between
    theirs and that of a unique term. This gives lower and upper bounds on each score, and a
    document is scored exactly only if its upper bound reaches the ``k``-th highest lower bound.
    ``n_common`` therefore affects performance but not results.
    """
    term_counts = with_term_frequencies(tokenized.select(key, "tokens"))
    bags, metrics = materialize_with_metrics(
        term_counts, materialize_as_table, n_docs=count("*")
    )
    postings = bags.select(key, inline("bag"))
    model = IdfModel.from_postings(postings, metrics["n_docs"])
    # Attach the IDF to the few query terms to avoid joining the postings with the vocabulary.
    query_lookup = Lookup.of(
        keyword_vectors(queries).join(model.table.drop("df"), "term")
    )
    score_bounds = materialize(
        query_lookup.join(postings, "term")
        .groupBy("query_id", key)
        .agg(F.sum(log_tf("tf") * col("idf") * col("query_weight")).alias("dot"))
        .filter("dot > 0")
        .join(_norm_bounds(postings, key, model, n_common), key)
        .selectExpr("*", "dot / longest AS score", "try_divide(dot, shortest) AS most")
    )
    thresholds = (
        top_k_hits(score_bounds, key, k)
        .filter(col("rank") == k)
        .selectExpr("query_id", "score bar")
    )
    is_pruned = coalesce(comparable("most") < comparable("bar"), lit(False))
    candidates = Lookup.of(
        Lookup.of(thresholds).join(score_bounds, "query_id", "left").filter(~is_pruned)
    )
    weighted = model.weigh_bags(bags.join(candidates.hinted, key, "left_semi"))
    score = safe_divide(col("dot"), col("norm")).alias("score")
    return top_k_hits(
        weighted.join(candidates.hinted, key).select("query_id", key, score), key, k
    )


def search_bm25(
    tokenized: DataFrame, key: str, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` documents per query by BM25, among those containing a query term.

    BM25 needs only the query terms' postings and the document lengths, so the corpus is scanned
    once and all other terms are dropped before the first shuffle.
    """
    terms = query_terms(queries).select("query_id", "term")
    # Query terms are never empty, so an empty sentinel token gives exactly one row per document.
    term_filter = Lookup.of(
        terms.select(explode(array("term", lit(""))).alias("term")).distinct()
    )
    tokens = tokenized.withColumn("length", size("tokens")).select(
        key, "length", explode(array_append("tokens", "")).alias("term")
    )
    doc_length = when(col("term") == "", col("length"))
    postings, metrics = materialize_with_metrics(
        term_filter.join(tokens, "term")
        .groupBy(key, "length", "term")
        .agg(count("*").alias("tf")),
        n_docs=count(doc_length),
        mean_length=avg(doc_length),
    )
    postings = postings.filter(col("term") != "")
    query_lookup = Lookup.of(terms.join(KeyCounts.of(postings, "term").table, "term"))
    relative_length = safe_divide(col("length"), lit(metrics["mean_length"] or 0.0))
    term_score = bm25(col("tf"), col("count"), metrics["n_docs"], relative_length)
    scores = (
        query_lookup.join(postings, "term")
        .groupBy("query_id", key)
        .agg(F.sum(term_score).alias("score"))
    )
    return top_k_hits(scores, key, k)


def search_with_feedback(
    space: VectorSpace,
    queries: DataFrame,
    k: int = 10,
    feedback_weight: float = 0.75,
    n_terms: int = 20,
) -> DataFrame:
    """Search, expand each query from its hits, and search again (Rocchio feedback).

    The mean unit vector of the top ``k`` hits, scaled by ``feedback_weight``, is added to the
    one-hot query vector, which is then truncated to its ``n_terms`` highest-weighted terms. Only
    documents with a positive cosine count as hits.
    """

    def get_hits(vectors: DataFrame) -> DataFrame:
        return top_k_hits(
            cosine_scores(space, vectors).filter(comparable("score") > 0), space.key, k
        )

    original = Lookup.of(one_hot_vectors(queries, space.model.table)).table
    hit_weight = feedback_weight / count("*").over(Window.partitionBy("query_id"))
    initial_hits = Lookup.of(
        get_hits(original).select("query_id", space.key, hit_weight.alias("share"))
    )
    feedback = (
        space.only(initial_hits.hinted)
        .unit_weights.join(initial_hits.hinted, space.key)
        .select(
            "query_id", "term", (col("weight") * col("share")).alias("query_weight")
        )
    )
    combined = (
        original.unionByName(feedback)
        .groupBy("query_id", "term")
        .agg(F.sum("query_weight").alias("weight"))
    )
    expanded = to_unit_length(top_terms(combined, ["query_id"], n_terms), ["query_id"])
    return get_hits(
        expanded.select("query_id", "term", col("weight").alias("query_weight"))
    )


def more_like_this(
    space: VectorSpace, words: Sequence[str], n_hits: int = 10, k: int = 5
) -> DataFrame:
    """Find the ``k`` most similar other documents for each of a keyword query's top ``n_hits``.

    Each hit's vector is used as a query, so ``query_id`` holds the key of the hit.
    """
    key = space.key
    top_hits = top_k(keyword_scores(space, words), ranking_order("score", key), n_hits)
    seeds = Lookup.of(top_hits.select(key))
    vectors = space.only(seeds.hinted).unit_weights.select(
        col(key).alias("query_id"), "term", col("weight").alias("query_weight")
    )
    queries = seeds.table.toDF("query_id")
    similar = with_zero_scores(
        cosine_scores(space, vectors), queries, space.bags.select(key), k + 1
    )
    return top_k_hits(similar.filter(col("query_id") != col(key)), key, k)


def explain_hits(space: VectorSpace, queries: DataFrame, hits: DataFrame) -> DataFrame:
    """Break down each keyword hit into one row per query term: ``term, tf, df, contribution``.

    A hit's contributions sum to its score. A term with ``df`` 0 is out of vocabulary.
    """
    key = space.key
    hit_lookup = Lookup.of(hits.select("query_id", "rank", space.key))
    query_weights = keyword_vectors(queries).join(
        space.model.table.drop("idf"), "term", "left"
    )
    doc_weights = space.only(hit_lookup.hinted).unit_weights.select(
        key, "term", "tf", "weight"
    )
    return (
        hit_lookup.table.join(query_weights, "query_id")
        .join(doc_weights, [key, "term"], "left")
        .withColumn("contribution", col("query_weight") * col("weight"))
        .fillna(0, ["tf", "df", "contribution"])
        .select("query_id", "rank", key, "term", "tf", "df", "contribution")
    )


def _search(
    space: VectorSpace, queries: DataFrame, vectors: DataFrame, k: int
) -> DataFrame:
    scores = with_zero_scores(
        cosine_scores(space, vectors), queries, space.bags.select(space.key), k
    )
    return top_k_hits(scores, space.key, k)


def _norm_bounds(
    postings: DataFrame, key: str, model: IdfModel, n_common: int
) -> DataFrame:
    """Return lower (``shortest``) and upper (``longest``) bounds on each document's norm."""
    common_terms, metrics = materialize_with_metrics(
        model.table.orderBy("idf", "term").limit(n_common), rarest=F.max("idf")
    )

    def compute_norm(default_idf: float) -> Column:
        return sqrt(F.sum((log_tf("tf") * coalesce("idf", lit(default_idf))) ** 2))

    min_idf = metrics["rarest"] or 0.0
    max_idf = math.log10(max(model.n_docs, 1))
    return (
        postings.join(broadcast(common_terms), "term", "left")
        .groupBy(key)
        .agg(
            compute_norm(min_idf).alias("shortest"),
            compute_norm(max_idf).alias("longest"),
        )
    )
