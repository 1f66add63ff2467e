"""Tests for TF-IDF weights and vectors."""

import math

import pytest

from termloom.operators import tfidf, vectors
from termloom.operators.corpus import term_counts
from termloom.plans import weighting
from tests import brute_force
from tests.helpers import assert_rows_equal, make_df

SCHEMA = "id bigint, tokens array<string>"


@pytest.mark.usefixtures("any_scale")
def test_raw_and_normalized_weights(spark):
    corpus = [
        (1, ["oak", "elm", "ash"]),
        (2, ["oak", "elm", "elm", "fir"]),
        (3, ["yew", "bay"]),
    ]
    space = tfidf.VectorSpace.of(make_df(spark, SCHEMA, corpus), "id")
    doc_weights = (
        tfidf.with_normalized_weights(space.weights, ["id"]).filter("id = 2").drop("id")
    )
    expected = [
        ("elm", 2, 2, 0.176091259, 0.229100010, 0.736325373, 0.410721500),
        ("oak", 1, 2, 0.176091259, 0.176091259, 0.565955724, 0.315689493),
        ("fir", 1, 1, 0.477121255, 0.477121255, 1.533463425, 0.855364246),
    ]
    assert_rows_equal(doc_weights, expected)
    assert_rows_equal(space.postings.filter("id = 2").drop("id"), expected)


def test_document_with_only_zero_idf_terms_has_zero_vector(spark):
    space = tfidf.VectorSpace.of(
        make_df(spark, SCHEMA, [(1, ["all"]), (2, ["all", "own"])]), "id"
    )
    weights = space.unit_weights.select("id", "term", "weight")
    assert_rows_equal(weights, [(1, "all", 0.0), (2, "all", 0.0), (2, "own", 1.0)])
    assert_rows_equal(space.bags.filter("norm > 0").select("id"), [(2,)])


def test_empty_corpus_produces_empty_model(spark):
    empty_corpus = make_df(spark, SCHEMA, [])
    model = tfidf.IdfModel.fit(empty_corpus)
    assert model.n_docs == 0
    assert model.weigh(term_counts(empty_corpus)).count() == 0


@pytest.mark.usefixtures("any_scale")
def test_every_document_gets_a_sparse_vector(spark):
    corpus = make_df(spark, SCHEMA, [(1, ["b", "a"]), (2, [])])
    documents, idf = vectors.sparse_vectors(corpus, "id")
    assert_rows_equal(
        documents, [(1, [(0, math.sqrt(0.5)), (1, math.sqrt(0.5))]), (2, [])]
    )
    assert_rows_equal(idf, [("a", 1, math.log10(2), 0), ("b", 1, math.log10(2), 1)])


def test_dense_vectors_are_returned_with_term_index(spark):
    corpus = make_df(
        spark, SCHEMA, [(1, ["z", "c"]), (2, ["z", "a"]), (3, ["b"]), (4, [])]
    )
    documents, term_index = vectors._keep(corpus, "id", width=2)
    assert_rows_equal(term_index.select("term_idx", "term"), [(0, "z"), (1, "a")])
    two_term_vector = [1 / math.sqrt(5), 2 / math.sqrt(5)]
    assert_rows_equal(
        documents,
        [(1, [1.0, 0.0]), (2, two_term_vector), (3, [0.0, 0.0]), (4, [0.0, 0.0])],
    )


def test_hashed_vectors_match_brute_force_with_same_buckets(spark, large_sample):
    rows = weighting.hashed_tfidf_vectors(spark, large_sample).collect()
    bucket_by_term = {term: row.bucket for row in rows for term in row.terms}
    n_buckets = 1 << 18
    assert all(0 <= bucket < n_buckets for bucket in bucket_by_term.values())
    assert len(set(bucket_by_term.values())) >= 0.95 * n_buckets * (
        1 - math.exp(-len(bucket_by_term) / n_buckets)
    )

    documents = brute_force.token_docs(large_sample)
    hashed_docs = {
        doc_id: [bucket_by_term[token] for token in tokens]
        for doc_id, tokens in documents.items()
    }
    expected = []
    for doc_id, vector in brute_force.unit_vectors(hashed_docs).items():
        for bucket, weight in vector.items():
            tokens = [
                token for token in documents[doc_id] if bucket_by_term[token] == bucket
            ]
            expected.append((doc_id, bucket, sorted(set(tokens)), len(tokens), weight))
    assert any(len(row.terms) > 1 for row in rows)
    assert_rows_equal(rows, expected)
