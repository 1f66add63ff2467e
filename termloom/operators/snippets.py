"""Select a representative line from each document as its search result snippet.

Line weights use the line's own document as the corpus. Documents are therefore partitioned by key
once, before the text is exploded, and later windows and aggregations need no further shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, transform, when

from termloom.functions import text
from termloom.functions.kernels import line_centrality
from termloom.functions.weights import comparable, array_argmax, idf, log_tf
from termloom.operators.corpus import document_lines, term_counts, tokenize
from termloom.operators.queries import keyword_vector, keyword_vectors
from termloom.operators.ranking import ranking_order, top_k_per_group
from termloom.operators.search import cosine_scores, search_documents, with_texts
from termloom.operators.skew import Lookup
from termloom.operators.stopwords import Stopwords, remove_stopwords
from termloom.operators.tfidf import to_unit_length
from termloom.runtime import materialize, partition_by


def line_weights(documents: DataFrame, key: str, stopwords: Stopwords) -> DataFrame:
    """Compute TF-IDF weights per line: the key and ``line_no, term, tf, lf, line_idf, weight``.

    ``lf`` is the number of lines in the document that contain the term.
    """
    lines = document_lines(partition_by(documents.select(key, "text"), key))
    return (
        _compute_line_weights(lines, key, stopwords)
        .filter(col("term").isNotNull())
        .drop("n_lines")
    )


def score_lines(
    documents: DataFrame, key: str, stopwords: Stopwords, words: Sequence[str]
) -> DataFrame:
    """Score each line by cosine similarity to a query: the key, ``line_no`` and ``line_score``.

    If a document contains no query word, its lines score 0 without being tokenized.
    """
    return _score_lines(
        partition_by(documents.select(key, "text"), key), key, stopwords, words
    )


def best_lines(
    documents: DataFrame, key: str, stopwords: Stopwords, words: Sequence[str]
) -> DataFrame:
    """Replace ``text`` with the most relevant line: ``line_no``, ``line`` and ``line_score``.

    Ties go to the earlier line. Empty documents get a null ``line_no`` and ``line``, and score 0.
    """
    scores = score_lines(documents, key, stopwords, words)
    return _with_best_line(documents, scores, [key])


def search_with_snippets(
    documents: DataFrame,
    key: str,
    stopwords: Stopwords,
    words: Sequence[str],
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` documents for a keyword query, each with its most relevant line."""
    hits = search_documents(documents, key, stopwords, words, k)
    hit_docs = materialize(
        with_texts(hits.withColumnRenamed("score", "doc_score"), documents, key)
    )
    hit_docs = hit_docs.repartition(max(k, 1), key)
    return _with_best_line(
        hit_docs, _score_lines(hit_docs, key, stopwords, words), [key]
    )


def add_snippets(
    hits: DataFrame,
    queries: DataFrame,
    documents: DataFrame,
    key: str,
    stopwords: Stopwords,
) -> DataFrame:
    """Add the most relevant line to each hit for a batch of queries.

    Each document is split and weighted once, regardless of how many queries match it.
    """
    hits_lookup = Lookup.of(hits)
    hit_docs = Lookup.of(
        documents.select(key, "text").join(hits_lookup.hinted, key, "left_semi")
    )
    query_weights = hits_lookup.table.select("query_id", key).join(
        keyword_vectors(queries), "query_id"
    )
    scores = (
        to_unit_length(line_weights(hit_docs.table, key, stopwords), [key, "line_no"])
        .join(query_weights, [key, "term"])
        .groupBy("query_id", key, "line_no")
        .agg(F.sum(col("weight") * col("query_weight")).alias("line_score"))
    )
    hits_with_text = hit_docs.join(hits_lookup.table, key).select(*hits.columns, "text")
    return _with_best_line(hits_with_text, scores, ["query_id", key])


def central_lines(
    documents: DataFrame,
    key: str,
    stopwords: Stopwords,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Return each non-empty document's most central line: ``line_no, line, centrality``.

    Centrality is PageRank over the document's lines, with edges weighted by cosine similarity
    (LexRank; Erkan and Radev, 2004). All iterations run in the task that read the document, with
    no shuffle.
    """
    with_lines = documents.filter(col("text") != "").select(
        key, text.split_lines("text").alias("lines")
    )
    tokenized = with_lines.withColumn("tokens", transform("lines", text.search_tokens))
    return (
        remove_stopwords(tokenized, stopwords, by_line=True)
        .withColumn("values", line_centrality("tokens", iterations, damping))
        .withColumn("line_no", array_argmax("values"))
        .withColumns(
            {"line": get("lines", "line_no"), "centrality": get("values", "line_no")}
        )
        .select(key, "line_no", "line", "centrality")
    )


def _score_lines(
    partitioned_docs: DataFrame, key: str, stopwords: Stopwords, words: Sequence[str]
) -> DataFrame:
    flagged_docs = partitioned_docs.withColumn(
        "matches", text.contains_any_substring("text", words)
    )
    lines = document_lines(flagged_docs).withColumn(
        "line", when(col("matches"), col("line"))
    )
    weights = _compute_line_weights(lines, key, stopwords)
    return cosine_scores(weights, [key, "line_no"], line_score=keyword_vector(words))


def _compute_line_weights(
    lines: DataFrame, key: str, stopwords: Stopwords
) -> DataFrame:
    """Compute TF-IDF weights per line. A line with no terms keeps one row with a null weight."""
    line_texts = lines.select(key, "line_no", "n_lines", col("line").alias("text"))
    return (
        term_counts(tokenize(line_texts, stopwords), keep_empty=True)
        .withColumn("lf", count("*").over(Window.partitionBy(key, "term")))
        .withColumn("line_idf", idf(col("n_lines"), col("lf")))
        .withColumn("weight", log_tf("tf") * col("line_idf"))
    )


def _with_best_line(
    documents: DataFrame, scores: DataFrame, group_cols: list[str]
) -> DataFrame:
    positive_scores = scores.filter(comparable("line_score") > 0)
    top_lines = top_k_per_group(
        positive_scores, group_cols, ranking_order("line_score", "line_no"), 1
    ).drop("rank")
    line_no = when(col("text") != "", coalesce("line_no", lit(0)))
    return documents.join(top_lines, group_cols, "left").select(
        *documents.drop("text").columns,
        line_no.alias("line_no"),
        get(text.split_lines("text"), line_no).alias("line"),
        coalesce("line_score", lit(0.0)).alias("line_score"),
    )
