"""Compute facet counts by section and month for the documents that match a query."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    grouping_id,
    lit,
    to_date,
    trunc,
)

from termloom.operators.queries import query_terms
from termloom.operators.skew import Lookup

_LEVELS = ["section_month", "section", "month", "total"]


def facet_counts(
    tokenized: DataFrame, key: str, labels: DataFrame, queries: DataFrame
) -> DataFrame:
    """Count the documents with any (``n_any``) and all (``n_all``) of each query's distinct terms.

    Counts are aggregated at four ``level``s: by ``section`` (from ``labels``) and ``month`` (from
    ``modified_at``), by each alone, and in total. A query without matches gets only a zero total.
    """
    n_words = count("*").over(Window.partitionBy("query_id")).alias("n_words")
    query_lookup = Lookup.of(query_terms(queries).select("query_id", "term", n_words))
    month = trunc(to_date("modified_at"), "month").alias("month")
    doc_terms = tokenized.select(
        key, month, explode(array_distinct("tokens")).alias("term")
    )
    matches = (
        query_lookup.join(doc_terms, "term")
        .repartition(key)
        .groupBy(key, "month", "query_id", "n_words")
        .count()
        .join(labels.select(key, "section"), key, "left")
    )
    grouping_sets = [
        ["query_id", *facets]
        for facets in (["section", "month"], ["section"], ["month"], [])
    ]
    counts = matches.groupingSets(grouping_sets, "query_id", "section", "month").agg(
        lit(_LEVELS)[grouping_id().cast("int")].alias("level"),
        count("*").alias("n_any"),
        count_if(col("count") == col("n_words")).alias("n_all"),
    )
    return (
        queries.select("query_id")
        .join(counts, "query_id", "left")
        .fillna({"level": "total", "n_any": 0, "n_all": 0})
        .select("query_id", "level", "section", "month", "n_any", "n_all")
    )
