"""Tests for keyword search, snippets and query spelling correction."""

import random

import numpy as np
import pytest

from termloom.jobs import search as search_jobs
from termloom.operators import batch_search, snippets, spelling
from termloom.operators.tfidf import IdfModel, VectorSpace
from termloom.plans import saved_queries, sql
from termloom.plans import search as search_plans
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    make_df,
    read_records,
    run_sql,
    settings,
    write_files,
    write_table,
)

SCHEMA = "name string, text string"


@pytest.mark.usefixtures("any_scale")
def test_hits_include_best_matching_line(spark):
    files = {
        "e": "Sunny\nweather",
        "d": "The a.",
        "c": "Lawsuit filed.",
        "b": "Lawsuit filed.",
        "a": "The court opens.\n\nTrial, trial evidence!\nCourt trial\n",
    }
    documents = make_df(spark, SCHEMA, files.items())
    keywords = ["lawsuit", "trial", "evidence"]
    hits = snippets.search_with_snippets(documents, "name", ["the"], keywords)
    expected = [
        (1, "a", 0.590063479, 2, "Trial, trial evidence!", 0.798786090),
        (2, "b", 0.408248290, 0, "Lawsuit filed.", 0.0),
        (3, "c", 0.408248290, 0, "Lawsuit filed.", 0.0),
        (4, "d", 0.0, 0, "The a.", 0.0),
        (5, "e", 0.0, 0, "Sunny", 0.0),
    ]
    assert_rows_equal(hits, expected)


@pytest.mark.usefixtures("any_scale")
def test_spelling_suggestions_match_brute_force(spark):
    rng = random.Random(2)

    def random_words(alphabet, n):
        return {"".join(rng.choices(alphabet, k=rng.randint(1, 8))) for _ in range(n)}

    doc_freq = {
        term: rng.randint(1, 3)
        for term in sorted(random_words("abcé𠮷", 150))
        if len(term) > 1
    }
    query_words = sorted(random_words("abcÉ𠮷", 300))
    stopwords = {"a"}
    expected = []
    for word in set(query_words) - set(doc_freq) - stopwords:
        distance, _, term = min(
            (brute_force.edit_distance(word.lower(), t), -doc_freq[t], t)
            for t in doc_freq
        )
        expected.append(
            (
                1,
                word,
                *((term, distance, doc_freq[term]) if distance <= 2 else [None] * 3),
            )
        )

    queries = make_df(
        spark,
        "query_id bigint, text string",
        [(1, " ".join(query_words * 2) + "\nzzz")],
    )
    vocabulary = make_df(spark, "term string, df bigint", doc_freq.items())
    assert_rows_equal(
        spelling.suggest_spelling(queries, vocabulary, stopwords), expected
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_central_lines_match_dense_matrix_pagerank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    stopwords = brute_force.load_stopwords(data_dir)
    expected = []
    for file in read_records(data_dir, "news_files"):
        lines = brute_force.split_lines(file["text"])
        if not lines:
            continue
        adjacency = brute_force.cosine_matrix(
            {i: brute_force.terms(line, stopwords) for i, line in enumerate(lines)}
        )
        adjacency[adjacency.sum(axis=1) == 0] = 1
        transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
        scores = np.full(len(lines), 1 / len(lines))
        for _ in range(20):
            scores = 0.15 / len(lines) + 0.85 * scores @ transition_matrix
        best_idx = int(scores.round(9).argmax())
        expected.append(
            (file["file_name"], best_idx, lines[best_idx], float(scores[best_idx]))
        )
    assert_rows_equal(search_plans.central_line_per_doc(spark, data_dir), expected)


def test_approximate_search_has_high_recall_and_exact_scores(spark, large_sample):
    _, exact_rows = run_sql(large_sample, sql.equivalent_sql("batch_search"))
    expected = {
        (query, name): score for query, _, name, score in exact_rows if score > 0
    }
    rows = saved_queries.approx_batch_search(spark, large_sample).collect()
    actual = {(query, name): score for query, name, score in rows}
    common_pairs = expected.keys() & actual.keys()
    assert len(actual) == len(expected)
    assert len(common_pairs) >= 0.97 * len(expected)
    assert all(actual[pair] == pytest.approx(expected[pair]) for pair in common_pairs)


@pytest.mark.parametrize("n_common, most_weighed", [(1, 160), (2000, 10)])
def test_score_bounds_prune_candidates_without_losing_hits(
    spark, monkeypatch, n_common, most_weighed
):
    """The top documents have more distinct terms than the other matches, but no repeated terms."""
    token_lists = [["kw", *(f"a{i}-{n}" for n in range(12))] for i in range(10)]
    token_lists += [["kw", *[f"b{i}-{n}" for n in range(10)] * 10] for i in range(150)]
    token_lists += [[f"c{i}"] for i in range(3000)]
    corpus = make_df(spark, "id bigint, tokens array<string>", enumerate(token_lists))
    queries = make_df(spark, "query_id bigint, text string", [(1, "kw")])
    expected = batch_search.search_keywords(
        VectorSpace.of(corpus, "id"), queries
    ).collect()

    weighted_counts = []
    weigh_bags = IdfModel.weigh_bags

    def spy_weigh_bags(model, bags):
        weighted_counts.append(bags.count())
        return weigh_bags(model, bags)

    monkeypatch.setattr(IdfModel, "weigh_bags", spy_weigh_bags)
    assert_rows_equal(
        batch_search.search_with_bounds(corpus, "id", queries, n_common=n_common),
        expected,
    )
    assert (
        sorted(row.id for row in expected) == list(range(10))
        and sum(weighted_counts) <= most_weighed
    )


def test_large_vocabulary_does_not_rescan_text(spark, sample, capsys):
    with settings(spark, {"spark.termloom.broadcastBytes": "20000"}):
        search_plans.search_documents(spark, sample).explain("formatted")
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "text:string" not in plan


def test_folder_and_table_inputs_return_same_hits(spark, tmp_path):
    texts = {
        "a": "head\ntext     oak elm\ntail",
        "b": "head\ntext     elm ash\ntail",
        "c": "",
    }
    folder = write_files(tmp_path / "corpus", texts)
    table = write_table(tmp_path / "corpus.parquet", "news_files", texts.items())
    search_args = write_files(tmp_path / "stopwords", {"list": "the"}), ["elm"]

    def collect_hits(corpus_path):
        snippet_hits = search_jobs.search_with_snippets(
            spark, corpus_path, *search_args, f"{corpus_path}-hits"
        )
        named_hits = search_jobs.search_named_documents(
            spark, corpus_path, *search_args, ["a", "c"]
        )
        return snippet_hits.collect() + named_hits.collect()

    assert len(expected := collect_hits(table)) == 5
    assert_rows_equal(collect_hits(folder), expected)
