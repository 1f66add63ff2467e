"""Evaluate a ranking against relevance judgments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, log2

from termloom.functions.weights import safe_divide
from termloom.operators.ranking import top_k_per_group


def pair_grades(judgments: DataFrame, documents: DataFrame, key: str) -> DataFrame:
    """Return one row per judged query and known document, with its highest ``grade``, if any.

    The columns of ``documents`` are passed through.
    """
    grades = judgments.groupBy("query_id", key).agg(F.max("grade").alias("grade"))
    return grades.join(documents, key)


def evaluate_ranking(
    hits: DataFrame, grades: DataFrame, queries: DataFrame, key: str, k: int = 10
) -> DataFrame:
    """Compute ``n_judged``, ``precision`` and ``ndcg`` over each query's top ``k`` hits.

    Unjudged hits have zero gain. The ideal ranking consists of the query's ``k`` highest grades.
    """
    graded = grades.select("query_id", key, "grade").filter(col("grade").isNotNull())
    dcg = F.sum(col("grade") / log2(col("rank") + 1))
    ideal_dcg = (
        top_k_per_group(graded, ["query_id"], [desc("grade")], k)
        .groupBy("query_id")
        .agg(dcg.alias("ideal_gain"))
    )
    hit_metrics = (
        hits.filter(col("rank") <= k)
        .join(graded, ["query_id", key])
        .groupBy("query_id")
        .agg(
            count("*").alias("n_judged"),
            count_if(col("grade") > 0).alias("n_relevant"),
            dcg.alias("gain"),
        )
    )
    return (
        queries.join(hit_metrics, "query_id", "left")
        .join(ideal_dcg, "query_id", "left")
        .select(
            "query_id",
            coalesce("n_judged", lit(0)).alias("n_judged"),
            safe_divide(col("n_relevant"), lit(k)).alias("precision"),
            safe_divide(col("gain"), col("ideal_gain")).alias("ndcg"),
        )
    )
