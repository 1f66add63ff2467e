"""Map-side term weighting gives the same weights at any vocabulary size without shuffling bags."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termloom.models.ratings import RatingModel
from termloom.operators import batch_search, vectors
from termloom.operators.corpus import term_counts
from termloom.operators.dictionary import TermHashTable
from termloom.operators.index import postings_to_bags
from termloom.operators.tfidf import IdfModel, VectorSpace
from termloom.plans import weighting
from termloom.runtime import materialize_as_table
from tests.helpers import (
    assert_rows_equal,
    executed_plan_nodes,
    make_df,
    settings,
    shuffle_row_counts,
)

SCHEMA = "id bigint, tokens array<string>"
# Broadcast limits that fit all terms, only the common terms, and no terms.
BROADCAST_CONFIGS = [
    {"spark.termloom.broadcastBytes": n_bytes} for n_bytes in ("9999999", "5000", "1")
]


def generate_texts():
    """Generate token lists, each with about 25 of 40 common terms and up to two rare terms."""
    rng = random.Random(0)
    rare_terms_by_doc = [
        [f"rare{rng.randrange(400)}" for _ in range(i % 3)] for i in range(300)
    ]
    return [
        [f"common{rng.randrange(40)}" for _ in range(40)] + rare_terms
        for rare_terms in rare_terms_by_doc
    ]


TEXTS = generate_texts()
DOC_FREQUENCIES = Counter(term for text in TEXTS for term in set(text))
N_RARE_POSTINGS = sum(
    df for term, df in DOC_FREQUENCIES.items() if term.startswith("rare")
)


def expected_bag_and_norm(text):
    bag = [
        (term, tf, DOC_FREQUENCIES[term])
        for term, tf in sorted(Counter(text).items())
        if term in DOC_FREQUENCIES
    ]
    weights = [(1 + math.log10(tf)) * math.log10(len(TEXTS) / df) for _, tf, df in bag]
    return bag, math.hypot(*weights)


@pytest.fixture(scope="module")
def corpus(spark):
    return materialize_as_table(make_df(spark, SCHEMA, enumerate(TEXTS)))


@pytest.mark.parametrize("budget", BROADCAST_CONFIGS)
def test_weights_are_independent_of_broadcast_limit(spark, corpus, budget):
    edge_cases = [
        (None, TEXTS[2]),
        (1, TEXTS[1]),
        (1, TEXTS[5]),
        (-1, []),
        (-2, ["unknown", "", "É"]),
    ]
    rows = [
        *enumerate(TEXTS),
        *edge_cases,
        (-3, [*DOC_FREQUENCIES, *map(str, range(20_000))]),
    ]
    with settings(spark, budget):
        weighted = IdfModel.fit(corpus).weigh_documents(make_df(spark, SCHEMA, rows))
        assert_rows_equal(
            weighted, [(doc_id, *expected_bag_and_norm(text)) for doc_id, text in rows]
        )
    assert not spark.catalog.listTables()


def test_small_vocabulary_is_not_joined_or_copied_into_rows(corpus):
    model = IdfModel.fit(corpus)
    nodes = executed_plan_nodes(model.spell_out(model.weigh_documents(corpus)))
    assert not any(
        operator in node.nodeName()
        for node in nodes
        for operator in ("Exchange", "Join")
    )
    assert not any("slots" in node.output().toString() for node in nodes)


def test_large_vocabulary_shuffles_only_rare_postings(spark, corpus):
    with settings(spark, BROADCAST_CONFIGS[1]):
        documents, _ = vectors.sparse_vectors(corpus, "id")
        shuffle_counts = shuffle_row_counts(documents)
        nodes = executed_plan_nodes(documents)
    # Two shuffles join rare postings to rare terms; a third routes them back to their documents.
    assert len(shuffle_counts) == 3 and 0 < max(shuffle_counts) <= N_RARE_POSTINGS
    scan_outputs = [
        node.output().toString() for node in nodes if "Scan parquet" in node.nodeName()
    ]
    assert [
        sum(name in columns for columns in scan_outputs) for name in ("entries", "rare")
    ] == [1, 1]


def test_tfidf_weights_shuffle_only_input_texts(spark, sample):
    node_names = [
        node.nodeName()
        for node in executed_plan_nodes(weighting.tfidf_weights(spark, sample))
    ]
    assert "Window" not in node_names and node_names.count("Exchange") == 1


def test_search_scans_stored_bags_once_and_skips_vocabulary(spark, corpus):
    queries = make_df(spark, "query_id bigint, text string", [(1, "common1 rare7")])
    nodes = executed_plan_nodes(
        batch_search.search_keywords(VectorSpace.of(corpus, "id"), queries)
    )
    scan_outputs = [
        node.output().toString() for node in nodes if node.nodeName().startswith("Scan")
    ]
    assert [
        sum(name in columns for columns in scan_outputs) for name in ("bag#", "count#")
    ] == [1, 0]


def test_norm_is_computed_once_per_vector(spark):
    # Recomputing the norm for every entry would take ten billion operations.
    terms = [f"term{i}" for i in range(100_000)]
    documents, _ = vectors.sparse_vectors(
        make_df(spark, SCHEMA, [(1, terms), (2, [])]), "id"
    )
    weights = documents.selectExpr(
        "id", "size(vector)", "array_distinct(vector.weight)"
    )
    assert_rows_equal(weights, [(1, len(terms), [len(terms) ** -0.5]), (2, 0, [])])


QUERY_VECTORS = {
    1: {"common1": 0.6, "common2": 0.8},
    2: {"common2": 0.5, "common7": 0.5, "unknown": 0.5, TEXTS[2][-1]: 0.5},
    3: {"unknown": 1.0},
    None: {"common1": 0.8, "common3": 0.6},
}


@pytest.mark.parametrize("budget", BROADCAST_CONFIGS[::2])
def test_cosine_scores_match_for_hash_lookup_and_join(spark, corpus, budget):
    expected = Counter()
    for doc_id, text in enumerate(TEXTS):
        bag, norm = expected_bag_and_norm(text)
        for query_id, vector in QUERY_VECTORS.items():
            for term, tf, df in (entry for entry in bag if entry[0] in vector):
                weight = (1 + math.log10(tf)) * math.log10(len(TEXTS) / df)
                expected[query_id, doc_id] += weight * vector[term] / norm
    rows = [
        (query_id, *entry)
        for query_id, vector in QUERY_VECTORS.items()
        for entry in vector.items()
    ]
    query_weights = make_df(
        spark, "query_id bigint, term string, query_weight double", rows
    )
    space = VectorSpace.of(corpus, "id")
    with settings(spark, budget):
        actual = batch_search.cosine_scores(space, query_weights)
        assert_rows_equal(actual, [(*pair, score) for pair, score in expected.items()])


def test_single_batch_search_shuffles_only_top_k_per_task(spark, corpus):
    queries = make_df(
        spark, "query_id bigint, text string", [(1, "common1 common2"), (2, "unknown")]
    )
    hits = batch_search.search_corpus(corpus, "id", queries, k=3)
    assert max(shuffle_row_counts(hits)) <= 3 * (corpus.rdd.getNumPartitions() + 3)
    assert not any(
        "slots" in node.output().toString() for node in executed_plan_nodes(hits)
    )
    assert_rows_equal(
        hits, batch_search.search_keywords(VectorSpace.of(corpus, "id"), queries, k=3)
    )


@pytest.mark.parametrize("budget", BROADCAST_CONFIGS)
def test_hash_collisions_are_merged_map_side(spark, corpus, budget):
    terms = make_df(spark, "term string", [(term,) for term in DOC_FREQUENCIES])
    bucket_by_term = dict(
        terms.selectExpr("term", "pmod(xxhash64(term), 128)").collect()
    )
    bucket_counts = [Counter(bucket_by_term[term] for term in text) for text in TEXTS]
    df, n_docs, expected = (
        Counter(b for counts in bucket_counts for b in counts),
        len(TEXTS) + 1,
        [],
    )
    for doc_id, counts in enumerate(bucket_counts):
        weights = {
            b: (1 + math.log10(tf)) * math.log10(n_docs / df[b])
            for b, tf in counts.items()
        }
        for bucket, weight in weights.items():
            bucket_terms = sorted(
                {term for term in TEXTS[doc_id] if bucket_by_term[term] == bucket}
            )
            expected += [
                (
                    doc_id,
                    bucket,
                    bucket_terms,
                    counts[bucket],
                    weight / math.hypot(*weights.values()),
                )
            ]
    assert any(len(row[2]) > 1 for row in expected)
    with settings(spark, budget):
        actual = vectors.hashed_vectors(
            corpus.union(make_df(spark, SCHEMA, [(-1, [])])), "id", 128
        )
        assert_rows_equal(actual, expected)
        assert bool(shuffle_row_counts(actual)) == (budget != BROADCAST_CONFIGS[0])


@pytest.mark.parametrize("budget", BROADCAST_CONFIGS)
def test_reweighting_scans_stored_postings_once(spark, corpus, budget):
    postings = term_counts(corpus)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    bags = postings_to_bags(postings.mapInArrow(count_rows, postings.schema), "id")
    with settings(spark, budget):
        space = VectorSpace.of_bags(bags, "id", len(TEXTS))
    assert_rows_equal(
        space.bags,
        [(doc_id, *expected_bag_and_norm(text)) for doc_id, text in enumerate(TEXTS)],
    )
    assert_rows_equal(space.model.table.select("term", "df"), DOC_FREQUENCIES.items())
    assert rows_read.value == DOC_FREQUENCIES.total()


@pytest.mark.parametrize("budget", BROADCAST_CONFIGS[:2])
def test_rating_model_fits_and_predicts_map_side(spark, budget):
    rows = [
        (review_id, None, " ".join(text), 1.0 + review_id % 5)
        for review_id, text in enumerate(TEXTS)
    ]
    schema = "review_id bigint, summary string, review_text string, overall double"
    reviews = make_df(spark, schema, [*rows, rows[0], (-1, None, None, 3.0)])
    with settings(spark, budget):
        model = RatingModel.fit(reviews, passes=2, penalty=0.5)
        predictions = model.predict(reviews)
        assert max(shuffle_row_counts(predictions)) < DOC_FREQUENCIES.total() / 10

    weights, effects = dict(
        model.terms.select("term", "weight").collect()
    ), dict.fromkeys(DOC_FREQUENCIES, 0.0)
    totals = [sum(weights[term] for term in set(text)) for text in TEXTS]
    feature_vectors = [
        {term: weights[term] / total for term in text}
        for text, total in zip(TEXTS, totals)
    ]

    def predict_rating(features):
        return 3.0 + sum(value * effects[term] for term, value in features.items())

    for _ in range(2):
        weighted_targets, feature_sums = Counter(), Counter()
        for (*_, overall), features in zip(rows, feature_vectors):
            residual = overall - predict_rating(features)
            weighted_targets.update(
                {
                    term: value * (effects[term] + residual)
                    for term, value in features.items()
                }
            )
            feature_sums.update(features)
        effects = {
            term: weighted_targets[term] / (feature_sums[term] + 0.5)
            for term in DOC_FREQUENCIES
        }
    assert_rows_equal(model.terms.select("term", "effect"), effects.items())
    assert_rows_equal(
        predictions, [*enumerate(map(predict_rating, feature_vectors)), (-1, 3.0)]
    )


def test_multi_column_hash_table_is_not_copied_into_rows(spark):
    terms = make_df(spark, "term string, df bigint, effect double", [("0", 2, 0.5)])
    bags = spark.range(2).selectExpr("array(struct(string(id) AS term)) AS bag")
    actual = TermHashTable.of(terms).probe(bags)
    assert_rows_equal(actual, [([("0", 2, 0.5)],), ([("1", None, None)],)])
    assert not any(
        "_slots" in node.schema().fieldNames() for node in executed_plan_nodes(actual)
    )
