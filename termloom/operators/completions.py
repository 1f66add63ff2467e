"""Autocomplete a query prefix to the matching terms with the highest document frequency.

A prefix is stored only if it can narrow the candidates: it is a single character, or the prefix one
character shorter matches several terms. This keeps the table small regardless of term length. Any
other prefix is served from the rows of a shorter one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    least,
    left,
    length,
    lit,
    sequence,
    struct,
)

from termloom.operators.ranking import Order, top_k, top_k_per_group
from termloom.operators.running import MAX, with_running_aggregate


def build_completion_table(vocabulary: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` terms per ``prefix`` with ``rank``, from distinct ``term, df`` rows."""
    terms = vocabulary.select("term", "df", left("term", lit(1)).alias("initial"))
    term_entry = struct("term", "df")
    # A term shares its longest common prefix with one of its two neighbours in sorted order.
    adjacent_terms = with_running_aggregate(
        terms, "previous", MAX, term_entry, ["initial"], ["term"]
    )
    char_matches = expr(
        "zip_with(split(term, ''), split(previous.term, ''), (a, b) -> a <=> b)"
    )
    first_mismatch = coalesce(array_position(char_matches, False), lit(1))
    prefix_lengths = sequence(lit(1), least("depth", length("term")).cast("int"))
    prefixes = (
        adjacent_terms.select(
            inline(array(term_entry, "previous")), first_mismatch.alias("depth")
        )
        .filter("term != ''")
        .groupBy("term", "df")
        .agg(F.max("depth").alias("depth"))
        .withColumn("size", explode(prefix_lengths))
        .select(left("term", "size").alias("prefix"), "term", "df")
    )
    return top_k_per_group(prefixes, ["prefix"], _document_frequency_order(), k)


def lookup_completions(table: DataFrame, prefix: str, k: int = 10) -> DataFrame:
    """Look up ``rank, term, df`` for any non-empty prefix in :func:`build_completion_table` output.

    Both predicates are pushed down to the scan, which reads little if the table is sorted by prefix.
    """
    candidates = table.filter(
        (col("prefix") <= prefix) & col("term").startswith(prefix)
    )
    return top_k(
        candidates.select("term", "df").distinct(), _document_frequency_order(), k
    )


def _document_frequency_order() -> Order:
    return [desc("df"), "term"]
