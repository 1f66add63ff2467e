"""Build sparse, dense and feature-hashed TF-IDF vectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    desc,
    inline,
    lit,
    map_from_arrays,
    pmod,
    struct,
    transform,
    xxhash64,
)

from termloom.functions.arrays import group_by_key, let, term_frequencies
from termloom.operators.corpus import with_term_frequencies
from termloom.operators.dictionary import TermDictionary, TermHashTable
from termloom.operators.ranking import top_k, with_row_index
from termloom.operators.skew import KeyCounts
from termloom.operators.tfidf import IdfModel


def sparse_vectors(tokenized: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Return one sparse unit vector per document and the IDF table mapping indices to terms.

    ``vector`` is an ``array<struct<term_idx, weight>>`` sorted by index, and is empty for a
    document without terms. The table has ``term, df, idf, term_idx``, indexed in code point order.
    """
    model = IdfModel.fit(tokenized)
    idf_table = with_row_index(model.table, ["term"], "term_idx")
    dictionary = TermDictionary(idf_table.drop("idf"), model.terms)
    weighted = model.with_norms(
        dictionary.annotate(with_term_frequencies(tokenized.select(key, "tokens")))
    )

    def to_sparse_entry(entry: Column, weight: Column) -> Column:
        return struct(entry.term_idx.alias("term_idx"), weight.alias("weight"))

    return (
        weighted.select(key, model.unit_vector(to_sparse_entry).alias("vector")),
        idf_table,
    )


def vector_entries(vectors: DataFrame, idf_table: DataFrame, key: str) -> DataFrame:
    """Explode :func:`sparse_vectors` output into rows of ``term, term_idx, idf, weight``."""
    index_counts = KeyCounts.from_table(idf_table, "term_idx", "df")
    entries = index_counts.attach(
        vectors.select(key, inline("vector")), idf_table, "df"
    )
    return entries.select(key, "term", "term_idx", "idf", "weight")


def _keep(
    tokenized: DataFrame, key: str, width: int = 128
) -> tuple[DataFrame, DataFrame]:
    """Build dense unit vectors over the top ``width`` terms by document frequency.

    Returns the vectors and a table of ``term_idx, term, df, idf``. The table has at most ``width``
    rows, so it is broadcast and the documents are not shuffled.
    """
    model = IdfModel.fit(tokenized)
    top_terms = top_k(model.table, [desc("df"), "term"], width)
    dimensions = top_terms.select(
        (col("rank") - 1).alias("term_idx"), "term", "df", "idf"
    )
    bags = TermHashTable.of(dimensions.drop("idf")).annotate(
        with_term_frequencies(tokenized.select(key, "tokens"))
    )
    weight_map = map_from_arrays(
        "bag.term_idx", model.unit_vector(lambda _, weight: weight)
    )

    def to_dense(weights: Column) -> Column:
        zeros = array_repeat(lit(0.0), min(width, model.terms.n_keys))
        return transform(zeros, lambda zero, idx: coalesce(weights[idx], zero))

    vector = let(weight_map, to_dense).alias("vector")
    return model.with_norms(bags).select(key, vector), dimensions


def hashed_vectors(tokenized: DataFrame, key: str, width: int = 1 << 18) -> DataFrame:
    """Return feature-hashed, L2-normalized TF-IDF weights as ``bucket, terms, tf, weight``.

    No vocabulary is required. Terms that collide in a bucket are treated as one term. Merging and
    weighting happen within each document's row, so the documents are not shuffled.
    """

    def hash_bucket(term: Column) -> Column:
        return pmod(xxhash64(term), lit(width)).cast("int")

    def key_by_bucket(entry: Column) -> Column:
        return struct(hash_bucket(entry.term).alias("key"), entry.alias("entry"))

    def merge_bucket(group: Column) -> Column:
        tf = aggregate(group.entry.tf, lit(0).cast("bigint"), lambda acc, x: acc + x)
        return struct(
            group[0].key.alias("term"), tf.alias("tf"), group.entry.term.alias("terms")
        )

    model = IdfModel.fit(
        tokenized.select(transform("tokens", hash_bucket).alias("tokens"))
    )
    bag = transform(
        group_by_key(transform(term_frequencies("tokens"), key_by_bucket)), merge_bucket
    )
    postings = model.spell_out(
        model.weigh_bags(tokenized.select(key, bag.alias("bag")))
    )
    bucket = col("term").alias("bucket")
    weight = col("unit_weight").alias("weight")
    return postings.select(key, bucket, "terms", "tf", weight)
