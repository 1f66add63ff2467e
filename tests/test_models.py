"""ML models: accuracy on held-out data and valid output on edge cases."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations, islice, product
from statistics import fmean

import numpy as np
import pytest
from termloom.jobs import learning as jobs
from termloom.models import clusters, neighbours, topics
from termloom.models.latent import LatentSpace
from termloom.models.matrix import TermMatrix
from termloom.models.ratings import RatingModel
from termloom.models.recommendations import recommend
from termloom.models.relevance import RelevanceModel
from termloom.operators.skew import Lookup
from termloom.operators.tfidf import VectorSpace
from termloom.plans import learning
from termloom.plans.inputs import build_news_space, paths
from tests import brute_force
from tests.helpers import assert_rows_equal, make_df, read_records, shuffle_row_counts

REVIEW_CUTOFF = datetime.fromisoformat(learning.REVIEW_CUTOFF)


def load_max_grades(data_dir):
    grades = {}
    for row in read_records(data_dir, "judgments"):
        pair = row["query_id"], row["file_name"]
        if row["grade"] is not None:
            grades[pair] = max(row["grade"], grades.get(pair, 0))
    return grades


def test_predicted_ratings_outperform_mean_baseline(spark, sample):
    reviews = {row["review_id"]: row for row in read_records(sample, "reviews")}
    test_ids = {
        key for key, row in reviews.items() if row["loaded_at"] >= REVIEW_CUTOFF
    }
    ratings = {
        key: row["overall"]
        for key, row in reviews.items()
        if 1 <= (row["overall"] or 0) <= 5
    }
    rows = learning.predict_rating_from_text(spark, sample).collect()
    assert sorted(row.review_id for row in rows) == sorted(test_ids)
    assert all(1 <= row.predicted <= 5 for row in rows)
    mean = fmean(ratings[key] for key in ratings.keys() - test_ids)
    errors = [
        (pred - ratings[key], mean - ratings[key])
        for key, pred in rows
        if key in ratings
    ]
    model_error, baseline_error = (math.hypot(*column) for column in zip(*errors))
    assert model_error < 0.7 * baseline_error


@pytest.mark.parametrize("tables, accuracy", [("sample", 0.5), ("large_sample", 0.85)])
def test_predicted_sections_match_held_out_labels(spark, request, tables, accuracy):
    data_dir = request.getfixturevalue(tables)
    labels = {
        row["file_name"]: row["section"]
        for row in read_records(data_dir, "news_labels")
    }
    rows = learning.classify_news_section(spark, data_dir).collect()
    assert (
        fmean(section == labels[name] for name, section in rows if labels.get(name))
        > accuracy
    )


def test_learned_ranking_pairwise_accuracy_on_held_out_grades(spark, large_sample):
    grades = load_max_grades(large_sample)
    by_query = defaultdict(list)
    for query_id, name, score in learning.learn_search_ranking(
        spark, large_sample
    ).collect():
        if (query_id, name) in grades:
            by_query[query_id].append((grades[query_id, name], score))
    pairs = [
        pair for scored in by_query.values() for pair in combinations(sorted(scored), 2)
    ]
    assert fmean(low[1] < high[1] for low, high in pairs if low[0] != high[0]) > 0.8


def test_saved_model_is_reused_until_retrained(spark, tmp_path, awkward):
    def predict_sections(cutoff, **options):
        inputs = paths(awkward, "news_files", "news_labels", "stopwords")
        predictions_df = jobs.classify_sections(
            spark, *inputs, f"{tmp_path}/model", cutoff, **options
        )
        return dict(predictions_df.collect())

    assert set(predict_sections("2000-01-01").values()) == {None}
    assert set(predict_sections("2023-10-01").values()) == {None}
    retrained = predict_sections("2023-10-01", retrain=True)
    assert retrained["76 (copy).txt"] == "courts"
    assert retrained["00.txt"] in ("courts", "arts")


def test_models_predict_with_empty_training_set(spark, awkward):
    predictions_df = learning.predict_rating_from_text(
        spark, awkward, cutoff="1900-01-01"
    )
    assert_rows_equal(predictions_df, [(key, 3.0) for key in range(1, 11)])
    scores = learning.learn_search_ranking(
        spark, awkward, cutoff="1900-01-01"
    ).collect()
    assert len(scores) == 6
    assert all(math.isfinite(row.score) for row in scores)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    train = defaultdict(set)
    held_out = defaultdict(set)
    for row in read_records(data_dir, "reviews"):
        if None not in (row["reviewer_id"], row["asin"]):
            split = train if row["loaded_at"] < REVIEW_CUTOFF else held_out
            split[row["reviewer_id"]].add(row["asin"])
    popular = [
        asin
        for asin, _ in Counter(a for seen in train.values() for a in seen).most_common()
    ]
    recommendations = defaultdict(dict)
    for reviewer_id, rank, asin in learning.recommend_products(
        spark, data_dir
    ).collect():
        recommendations[reviewer_id][asin] = rank
    model_hits = baseline_hits = 0
    for reviewer_id, seen in train.items():
        baseline = list(islice((asin for asin in popular if asin not in seen), 10))
        assert sorted(recommendations[reviewer_id].values()) == list(
            range(1, len(baseline) + 1)
        )
        assert not seen & recommendations[reviewer_id].keys()
        model_hits += len(held_out[reviewer_id] & recommendations[reviewer_id].keys())
        baseline_hits += len(held_out[reviewer_id] & set(baseline))
    assert recommendations.keys() == train.keys()
    assert model_hits >= baseline_hits * (1.3 if tables == "sample" else 1)


def test_clusters_are_cohesive_and_summary_lists_top_terms(
    spark, tmp_path, large_sample
):
    documents = brute_force.token_docs(large_sample)
    vectors = {
        key: vector
        for key, vector in brute_force.unit_vectors(documents).items()
        if vector
    }

    def sum_by_cluster(assignments):
        totals = defaultdict(Counter)
        for key, vector in vectors.items():
            totals[assignments[key]].update(vector)
        return totals

    def cohesion(assignments):
        return sum(
            math.hypot(*total.values())
            for total in sum_by_cluster(assignments).values()
        )

    (token_docs_path,) = paths(large_sample, "token_docs")
    assignments_df, summary_df = jobs.cluster_documents(
        spark, token_docs_path, f"{tmp_path}/out"
    )
    actual = dict(assignments_df.collect())
    assert actual.keys() == documents.keys()
    assert {
        key for key, cluster in actual.items() if cluster is not None
    } == vectors.keys()
    assert cohesion(actual) > 1.5 * cohesion(
        {key: i % 20 for i, key in enumerate(sorted(vectors))}
    )
    sizes = Counter(actual.values())
    totals = sum_by_cluster(actual)
    top_terms = {
        cluster: [
            term for _, term in sorted((-round(w, 9), t) for t, w in total.items())[:10]
        ]
        for cluster, total in totals.items()
    }
    assert_rows_equal(
        summary_df,
        [(cluster, sizes[cluster], top_terms[cluster]) for cluster in totals],
    )


def test_dominant_topics_predict_section_labels(spark, large_sample):
    labels = {
        row["file_name"]: row["section"]
        for row in read_records(large_sample, "news_labels")
    }
    topic_distributions = defaultdict(dict)
    section_counts = defaultdict(Counter)
    for name, topic, share, terms in learning.topic_model(
        spark, large_sample
    ).collect():
        assert len(terms) == 10
        topic_distributions[name][topic] = share
    assert len(topic_distributions) == len(read_records(large_sample, "news_files"))
    for name, distribution in topic_distributions.items():
        assert sum(distribution.values()) == pytest.approx(1)
        if labels.get(name):
            section_counts[max(distribution, key=distribution.get)][labels[name]] += 1
    majority_count = sum(max(counts.values()) for counts in section_counts.values())
    assert majority_count > 0.45 * sum(
        counts.total() for counts in section_counts.values()
    )


def test_latent_search_finds_documents_judged_relevant(spark, large_sample):
    grades = load_max_grades(large_sample)
    hits = learning.latent_semantic_search(spark, large_sample)[
        "query_id", "file_name"
    ].collect()
    assert fmean(grades[hit] for hit in hits if hit in grades) > 1.5 * fmean(
        grades.values()
    )


def test_latent_space_relates_cooccurring_terms(spark):
    topic_words = [["oak", "elm", "ash", "fir"], ["cod", "eel", "ray", "dab", "gar"]]
    documents = [
        list(pair) for words in topic_words for pair in combinations(words, 2)
    ] + [[]]
    corpus_df = make_df(spark, "id bigint, tokens array<string>", enumerate(documents))
    latent = LatentSpace.fit(VectorSpace.of(corpus_df, "id"), rank=2)
    gram = brute_force.cosine_matrix(dict(enumerate(documents)))[:-1, :-1]
    np.fill_diagonal(gram, 1)
    assert latent.strengths**2 == pytest.approx(np.linalg.eigvalsh(gram)[::-1][:2])

    related_df = latent.related_terms(k=3).filter("term = 'oak'").select("related_term")
    assert_rows_equal(related_df, [("elm",), ("ash",), ("fir",)])
    queries = [(6, ["elm"]), (7, ["oak"]), (8, ["zzz"]), (9, [])]
    hits_df = latent.search(
        make_df(spark, "query_id bigint, tokens array<string>", queries), k=6
    )
    assert_rows_equal(hits_df.select("query_id", "id"), product([6, 7], range(6)))


@pytest.mark.usefixtures("large_scale")
@pytest.mark.parametrize(
    "query",
    [
        learning.cluster_documents,
        learning.topic_model,
        learning.latent_semantic_search,
        learning.learn_related_terms,
        learning.learn_search_ranking,
    ],
)
def test_models_return_finite_values_on_edge_case_corpus(spark, awkward, query):
    rows = query(spark, awkward).collect()
    assert rows
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


@pytest.fixture(scope="module")
def twins(spark):
    """Build a vector space of over 34,000 terms, each with a document frequency of at most two."""
    rows = [
        (i, [f"{i // 2}-{word}" for word in [*range(3400), f"own{i}"]])
        for i in range(20)
    ]
    return VectorSpace.of(make_df(spark, "id bigint, tokens array<string>", rows), "id")


def test_rare_terms_have_related_terms_and_search_hits(spark, twins):
    latent = LatentSpace.fit(twins, rank=10)
    related = latent.related_terms(k=1).collect()
    assert len(related) == 34_020
    assert all(
        row.term.split("-")[0] == row.related_term.split("-")[0] for row in related
    )
    queries_df = make_df(
        spark, "query_id bigint, tokens array<string>", [(1, ["9-99"]), (2, ["0-own0"])]
    )
    hits_df = latent.search(queries_df, k=2).select("query_id", "id")
    assert_rows_equal(hits_df, [(1, 18), (1, 19), (2, 0), (2, 1)])


def test_single_document_terms_contribute_to_latent_space(spark):
    documents = {
        i: [f"common{i % 2}", *(f"own{i}-{j}" for j in range(i + 1))] for i in range(6)
    }
    corpus_df = make_df(spark, "id bigint, tokens array<string>", documents.items())
    latent = LatentSpace.fit(VectorSpace.of(corpus_df, "id"), rank=2)
    gram = brute_force.cosine_matrix(documents)
    np.fill_diagonal(gram, 1)
    assert latent.strengths**2 == pytest.approx(np.linalg.eigvalsh(gram)[::-1][:2])


def test_latent_search_fetches_only_query_term_vectors(spark, monkeypatch):
    documents = [(i, [f"word{i}", f"word{i + 1}"]) for i in range(200)]
    space = VectorSpace.of(
        make_df(spark, "id bigint, tokens array<string>", documents), "id"
    )
    latent = LatentSpace.fit(space, rank=2, passes=1)
    vector_counts = {}
    per_row = TermMatrix.per_row

    def spy_per_row(matrix, model_df, *args):
        vector_counts[matrix.key] = model_df.count()
        return per_row(matrix, model_df, *args)

    monkeypatch.setattr(TermMatrix, "per_row", spy_per_row)
    queries_df = make_df(
        spark, "query_id bigint, tokens array<string>", [(1, ["word0", "word7", "zzz"])]
    )
    assert latent.search(queries_df).count() == 10
    assert vector_counts["query_id"] == 2


def test_rare_terms_determine_clusters_and_topics(twins):
    _, topics_df = topics.learn_topics(twins, k=8, passes=2)
    dominant_topics = {
        row.id: row.topic
        for row in sorted(topics_df.collect(), key=lambda row: row.share)
    }
    for assignments in (
        dict(clusters.cluster_documents(twins).collect()),
        dominant_topics,
    ):
        assert all(assignments[i] == assignments[i ^ 1] for i in range(20))
        assert len(set(assignments.values())) >= 4


def test_tiled_knn_candidates_include_nearest_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 64)
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(300, 48)), 3, axis=0) + rng.normal(
        0, 0.5, (900, 48)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = make_df(
        spark, "id bigint, vector array<double>", enumerate(vectors.tolist())
    )
    pairs = {
        row[:2]
        for row in neighbours.exact_knn_candidates(vectors_df, vectors_df, 3).collect()
    }
    nearest = np.argsort(-vectors @ vectors.T)[:, 1:3]
    assert all(
        (i, j) in pairs
        for i, neighbour_ids in enumerate(nearest)
        for j in neighbour_ids
    )


def test_rating_model_learns_from_thousands_of_terms(spark):
    rows = [(i, f"word{i % 3000}", None, 1.0 + 4 * (i % 2)) for i in range(30_000)]
    schema = "review_id bigint, summary string, review_text string, overall double"
    model = RatingModel.fit(make_df(spark, schema, rows))
    predictions = model.predict(make_df(spark, schema, rows[:3000])).collect()
    assert fmean(abs(rating - 1 - 4 * (i % 2)) < 1 for i, rating in predictions) > 0.95


def test_relevance_model_learns_from_hundreds_of_rare_terms(spark):
    documents = [(i, [f"word{i % 300}"]) for i in range(900)]
    space = VectorSpace.of(
        make_df(spark, "id bigint, tokens array<string>", documents), "id"
    )
    queries_df = make_df(
        spark, "query_id bigint, tokens array<string>", [(1, ["other"])]
    )
    grades_df = make_df(
        spark, "query_id long, id long, grade int", [(1, i, i % 2) for i in range(900)]
    )
    model = RelevanceModel.fit(space, queries_df, grades_df.filter("id < 600"))
    scores = model.score(space, queries_df, grades_df.filter("id >= 600")).collect()
    assert len(scores) == 300 and all(round(row.score) == row.id % 2 for row in scores)


def test_relevance_shuffles_one_row_per_doc_and_is_partition_invariant(
    spark, monkeypatch, large_scale
):
    documents = [(i, [f"word{(i * j) % 50}" for j in range(40)]) for i in range(300)]
    space = VectorSpace.of(
        make_df(spark, "id bigint, tokens array<string>", documents), "id"
    )
    queries_df = make_df(
        spark, "query_id bigint, tokens array<string>", [(1, ["word3"]), (2, ["no"])]
    )
    grades_df = make_df(
        spark, "query_id long, id long, grade int", [(1, i, i % 2) for i in range(300)]
    )
    scores_df = RelevanceModel.fit(space, queries_df, grades_df).score(
        space, queries_df, grades_df
    )
    assert max(shuffle_row_counts(scores_df)) == 300
    monkeypatch.setattr("termloom.models.relevance._ENTRIES_PER_PART", 1000)
    assert_rows_equal(
        RelevanceModel.fit(space, queries_df, grades_df).score(
            space, queries_df, grades_df
        ),
        scores_df,
    )


def test_recommendations_use_all_products_in_long_review_histories(spark):
    rows = [
        (f"{group}{user}", f"{group}{i}")
        for group in "abc"
        for user in "12"
        for i in range(400)
    ]
    rows += [("new", "c7"), ("new", "c8")]
    recommendations_df = recommend(
        make_df(spark, "reviewer_id string, asin string", rows), k=398
    )
    expected = [(f"c{i}",) for i in range(400) if i not in (7, 8)]
    assert_rows_equal(
        recommendations_df.filter("reviewer_id = 'new'").select("asin"), expected
    )


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    lookups, original_lookup_of = {}, Lookup.of

    def spy_lookup_of(df):
        lookups[tuple(df.columns)] = lookup = original_lookup_of(df)
        return lookup

    monkeypatch.setattr(Lookup, "of", spy_lookup_of)
    rng = np.random.default_rng(0)
    pairs = {
        (f"a{i}", f"p{j}")
        for i in range(300)
        for j in rng.integers(150, size=1 + i % 5)
    }
    pairs |= {("avid", f"p{j}") for j in range(148)}
    actual_df = recommend(
        make_df(spark, "reviewer_id string, asin string", sorted(pairs)), 5, 8, 1
    )

    user_factors = lookups["reviewer_id", "vector"].table.collect()
    item_factors = lookups["term", "shares"].table.collect()
    expected = []
    for reviewer_id, user_vec in user_factors:
        ranked = sorted(
            (-round(np.dot(user_vec, item_vec), 9), asin)
            for asin, item_vec in item_factors
        )
        unseen = [asin for _, asin in ranked if (reviewer_id, asin) not in pairs]
        expected += [
            (reviewer_id, rank, asin) for rank, asin in enumerate(unseen[:5], 1)
        ]
    assert_rows_equal(actual_df, expected)


def test_recommendations_do_not_depend_on_block_sizes(spark, monkeypatch):
    rng = np.random.default_rng(1)
    pairs = {
        (f"a{i}", f"p{j % 90}")
        for i in range(200)
        for j in rng.zipf(1.3, size=1 + i % 5)
    }
    pairs |= {("avid", f"p{j}") for j in range(88)}
    reviews_df = make_df(spark, "reviewer_id string, asin string", sorted(pairs))
    expected = recommend(reviews_df, 5, 8, 1).collect()
    monkeypatch.setattr("termloom.models.recommendations._SHELF_PRODUCTS", 7)
    monkeypatch.setattr("termloom.models.recommendations._TILE_AUTHORS", 50)
    assert_rows_equal(recommend(reviews_df, 5, 8, 1), expected)
