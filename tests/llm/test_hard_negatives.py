"""Test hard negative mining against a brute-force reference, and the score bounds for pruning."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from termloom.llm import queries, sql
from termloom.llm.hard_negatives import mine_hard_negatives
from termloom.llm.kernels.segments import (
    HIGHEST,
    LOWEST,
    SegmentSummaries,
    top_k_per_band,
)
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpora import run_sql, with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<double>, label string"


def brute_force(rows, anchor_interval):
    valid = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for anchor in (vec_id for vec_id in valid if vec_id % anchor_interval == 0):
        query, label = valid[anchor]
        scores = {
            i: sum(a * b for a, b in zip(query, valid[i][0]))
            for i in valid
            if i != anchor
        }
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if valid[i][1] == label][:5]:
            low, high = 30 * scores[positive], 90 * scores[positive]
            negatives = [
                i
                for i in ranked
                if valid[i][1] != label and low <= 100 * scores[i] <= high
            ]
            for rank, negative in enumerate(negatives[:10], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def test_training_triples_match_sql_reference(spark, sample):
    result = queries.training_triples(queries.read(spark, sample, "embeddings"))
    columns, expected = run_sql(sample, sql.TRAINING_TRIPLES)
    assert result.columns == columns and expected
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("block_components", [300, 1 << 20])
def test_handles_ties_and_duplicate_vectors_at_any_block_size(spark, block_components):
    rng = random.Random(0)
    vectors = [[rng.randint(-3, 3) / 256 for _ in range(7)] for _ in range(900)]
    rows = [(i - 50, vectors[i * (i % 3 > 0)], rng.choice("aaabc")) for i in range(900)]
    result = mine_hard_negatives(
        make_df(spark, SCHEMA, rows),
        col("vec_id") % 6 == 0,
        segment_lengths=(4, 2),
        block_components=block_components,
    )
    assert_rows_equal(result, list(brute_force(rows, 6)))


def test_handles_edge_case_rows(spark):
    unit = 1 / 256
    rows = [
        *[(0, [unit, 0.0], "a")] * 2,
        # Positive examples with positive, zero and negative scores.
        *[(1, [10 * unit], "a"), (2, [], "a"), (3, [-0.1 * unit, 5.0], "a")],
        # Negatives at and outside both bounds of a score band, plus a very long vector.
        *[(10 + n, [n * unit, 1.0], "b") for n in (-1, 0, 2, 3, 9, 10)],
        (21, [5 * unit] + [1e-3] * 5_000, "b"),
        *[
            (30 + i, [5 * unit, x], "b")
            for i, x in enumerate([None, math.nan, -math.inf])
        ],
        *[(40, None, "b"), (41, [5 * unit], None), (None, [5 * unit], "b")],
        (100, [1e6, -1e6], "an anchor without positives"),
        (200, [math.inf], "a"),
    ]
    embeddings = with_clashing_columns(make_df(spark, SCHEMA, rows + [(1, [1.0], "b")]))
    result = queries.training_triples(
        embeddings.selectExpr("*", "1 AS vector", "2 AS is_anchor")
    )
    expected = list(brute_force(rows, 100))
    assert [row[1:4] for row in expected] == [
        (1, 1, 19),
        (1, 2, 21),
        (1, 3, 13),
        (2, 1, 10),
    ]
    assert_rows_equal(result, expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], "no anchor")], [(0, [], "a"), (1, [], "a")]]
)
def test_returns_empty_when_no_triples_exist(spark, rows):
    assert queries.training_triples(make_df(spark, SCHEMA, rows)).collect() == []


@pytest.mark.parametrize("size", [3, 10**8])
def test_score_bounds_hold_and_tighten_at_each_level(size):
    vectors = np.random.default_rng(0).integers(-size, size, (40, 61))
    vectors[:5] = vectors[:5, :1]
    summaries, (a, b) = SegmentSummaries.of(vectors, (64, 16, 4, 1)), np.indices(
        (40, 40)
    ).reshape(2, -1)
    scores = summaries.scores(summaries, a, b)
    gaps = []
    assert (scores == (vectors @ vectors.T).ravel()).all()
    for level in range(4):
        lower, upper = summaries.bounds(summaries, level, a, b)
        assert ((lower <= scores) & (scores <= upper)).all()
        gaps.append((upper - lower).mean())
    assert gaps == sorted(gaps, reverse=True)


def test_prunes_most_pairs_for_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 30, (50, 64))[np.arange(8000) % 50] + rng.normal(
        0, 9, (8000, 64)
    )
    vectors = vectors.astype(np.int64)
    n_scored = []
    original_scores = SegmentSummaries.scores

    def spy_scores(self, other, left_indices, right_indices):
        n_scored.append(len(left_indices))
        return original_scores(self, other, left_indices, right_indices)

    monkeypatch.setattr(SegmentSummaries, "scores", spy_scores)
    summaries = SegmentSummaries.of(vectors, (32, 8, 2))
    labels = np.zeros(8000)
    bands = np.full((20, 1, 2), (LOWEST, HIGHEST))
    hits = top_k_per_band(
        summaries[:20], summaries, (labels[:20], labels), True, bands, 5
    )
    expected = np.argsort(-(vectors[:20] @ vectors.T), kind="stable")[:, :5]
    assert (hits.row.reshape(20, 5) == expected).all()
    assert sum(n_scored) < 0.1 * 20 * 8000


def test_score_raises_on_int64_overflow():
    summaries = SegmentSummaries.of(np.array([[1 << 40]]), [1])
    indices = np.array([0])
    with pytest.raises(OverflowError):
        summaries.scores(summaries, indices, indices)
