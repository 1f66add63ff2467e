"""Test SVM solver convergence and quality classifier accuracy on held-out labels."""

import numpy as np
import pytest

from termloom.llm import quality, queries
from termloom.llm.kernels.svm import Examples, margins
from termloom.llm.quality import QualityModel
from tests.helpers import make_df, read_records
from tests.llm.corpora import (
    is_held_out,
    random_words,
    make_documents_df,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def test_parallel_block_coordinate_descent_closes_duality_gap():
    rng = np.random.default_rng(0)
    ratios = rng.normal(size=30)
    labels = rng.choice([-1.0, 1.0], 60)
    features = [rng.choice(30, 6, replace=False) for _ in labels]
    blocks = [Examples(features[i::3], labels[i::3]) for i in range(3)]
    weights, duals = np.zeros(31), [np.zeros(20)] * 3
    for _ in range(150):
        order = rng.permutation(20)
        updates = [
            block.descend(ratios, weights, dual, 1.0, 3, order)
            for block, dual in zip(blocks, duals)
        ]
        weight_deltas, duals = zip(*updates)
        weights = weights + sum(weight_deltas)
    hinge_loss = np.maximum(1 - labels * margins(features, ratios, weights), 0).sum()
    l2_penalty = weights @ weights / 2
    assert hinge_loss + l2_penalty == pytest.approx(np.sum(duals) - l2_penalty, 1e-3)


def test_predicts_held_out_labels(spark, large_sample):
    predictions = {
        row.doc_id: row for row in queries.quality_scores(spark, large_sample).collect()
    }
    assert len(predictions) == len(read_records(large_sample, "documents"))
    assert all(
        row.held_out == is_held_out(doc_id) for doc_id, row in predictions.items()
    )
    assert all(
        0 <= x.score <= 1 and x.predicted == (x.score >= 0.3)
        for x in predictions.values()
    )
    held_out = [
        row
        for row in read_records(large_sample, "labels")
        if is_held_out(row["doc_id"])
    ]
    for label in (0, 1):
        correct = [
            predictions[x["doc_id"]].predicted == label
            for x in held_out
            if x["quality"] == label
        ]
        assert np.mean(correct) > 0.9


def test_handles_edge_case_rows_across_multiple_blocks(spark):
    def make_text(i):
        return (" " if i % 2 else "!! ").join(random_words(i, 40))

    rows = [(i, make_text(i)) for i in range(200)] + [
        (1, make_text(1)),
        (None, "x"),
        (900, None),
    ]
    labels = [(i, i % 2) for i in range(200)] + [
        (2, 0),
        (None, 1),
        (900, 0),
        (5, None),
        (7, 9),
    ]
    documents = with_clashing_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "1 AS label"
    )
    model = QualityModel.fit(
        documents, make_df(spark, LABELS_SCHEMA, labels), 150, block_bytes=20_000
    )

    unseen_texts = [
        make_text(1001),
        make_text(1002),
        " ".join(random_words(0, 100_000)),
        None,
        "",
        " ",
    ]
    scored = (
        make_documents_df(spark, list(enumerate(unseen_texts)))
        .select(model.score("text"))
        .collect()
    )
    good_score, bad_score, long_text_score, *empty_scores = (row[0] for row in scored)
    assert bad_score < 0.2 and min(good_score, long_text_score) > 0.5
    assert len(set(empty_scores)) == 1 and 0 <= empty_scores[0] <= 1


def test_executor_and_driver_aggregation_produce_same_model(spark, monkeypatch):
    rows = [(i, (" " if i % 2 else "!! ").join(random_words(i, 40))) for i in range(60)]
    documents = make_documents_df(spark, rows)
    labels = make_df(spark, LABELS_SCHEMA, [(i, i % 2) for i, _ in rows])
    to_arrow = type(documents).toArrow
    collected_bytes = []

    def spy_to_arrow(df):
        collected_bytes.append((result := to_arrow(df)).nbytes)
        return result

    def fit(max_collected_blocks):
        collected_bytes.clear()
        monkeypatch.setattr(quality, "_GATHERED_BLOCKS", max_collected_blocks)
        return QualityModel.fit(documents, labels, rounds=2, block_bytes=8_000), max(
            collected_bytes
        )

    monkeypatch.setattr(type(documents), "toArrow", spy_to_arrow)
    (driver_model, driver_agg_bytes), (executor_model, executor_agg_bytes) = fit(
        100
    ), fit(1)
    assert executor_agg_bytes < 9 << 20 < driver_agg_bytes
    assert driver_model.weights.any() and np.array_equal(
        driver_model.weights, executor_model.weights
    )
    assert (driver_model.slope, driver_model.intercept) == (
        executor_model.slope,
        executor_model.intercept,
    )


def test_model_without_training_data_returns_neutral_score(spark):
    documents = make_documents_df(spark, [(1, "some text")])
    model = QualityModel.fit(documents, make_df(spark, LABELS_SCHEMA, []), rounds=1)
    assert documents.select(model.score("text")).first()[0] == 0.5
    assert make_documents_df(spark, []).select(model.score("text")).collect() == []
