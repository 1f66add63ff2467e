"""Test balanced sampling, inclusion probabilities and per-source targets for source mixing."""

import random
from collections import Counter

import numpy as np
import pytest

from termloom.llm import queries
from termloom.llm.kernels.cube import (
    draw_balanced_sample,
    run_flight_phase,
    run_landing_phase,
    find_undecided_units,
)
from termloom.llm.mixing import apply_mix, plan_mix
from termloom.sources.tables import table_path
from tests.helpers import assert_rows_equal, make_df, read_records
from tests.llm.corpora import has_clashing_columns, with_clashing_columns

SCHEMA = "doc_id bigint, text string, source string"


def make_size_histogram(sizes):
    return np.array([sorted(sizes, reverse=True), np.ones(len(sizes))], float)


@pytest.mark.parametrize(
    "sizes",
    [
        np.random.default_rng(0).pareto(1.2, 3000).round(),
        [7] * 500,
        [0] * 50,
        [900] + [1] * 40,
    ],
)
def test_flight_phase_preserves_total_size_and_count(sizes):
    balancing_vars = make_size_histogram(sizes)
    probs = np.full(len(sizes), 0.37)
    updated_probs = run_flight_phase(probs, balancing_vars, 2, np.random.default_rng(1))
    assert len(find_undecided_units(updated_probs)) <= 2
    assert balancing_vars @ updated_probs == pytest.approx(balancing_vars @ probs)
    assert set(
        run_landing_phase(updated_probs, balancing_vars, 0, np.random.default_rng(2))
    ) == {0, 1}


def test_preserves_inclusion_probabilities_across_unit_sizes():
    balancing_vars = make_size_histogram([1.05**i for i in range(120)])
    probs = np.linspace(0.1, 0.9, 120)
    samples = [
        draw_balanced_sample(probs, balancing_vars, 10, np.random.default_rng(i))
        for i in range(150)
    ]
    bias_by_size = (np.mean(samples, axis=0) - probs).reshape(6, 20).mean(axis=1)
    assert np.abs(bias_by_size).max() < 0.03


@pytest.mark.parametrize("n_units", [3, 9, 14, 60])
def test_heavy_tailed_sample_is_within_one_percent_of_target_when_feasible(n_units):
    for seed in range(200):
        rng = np.random.default_rng(seed)
        balancing_vars = make_size_histogram(
            np.minimum(20 * rng.pareto(0.7, n_units), 20_000).round() + 1
        )
        probs = np.full(n_units, rng.uniform(0.05, 0.95))
        target = balancing_vars[0] @ probs
        subset_sums = np.zeros(1)
        for size in balancing_vars[0]:
            subset_sums = np.union1d(subset_sums, subset_sums + size)
        tolerance = max(np.abs(subset_sums - target).min(), 0.01 * target)
        selected = draw_balanced_sample(probs, balancing_vars, 0.005 * target, rng)
        assert (
            set(selected) <= {0, 1}
            and abs(balancing_vars[0] @ selected - target) <= tolerance + 1e-6
        )


def test_landing_phase_depends_on_seed():
    balancing_vars = make_size_histogram(range(60, 140, 10))
    probs = np.full(8, 0.4)
    samples = [
        draw_balanced_sample(probs, balancing_vars, 1.5, np.random.default_rng(seed))
        for seed in range(200)
    ]
    assert np.abs(np.mean(samples, axis=0) - probs).max() < 0.3


def test_oversized_document_is_balanced_across_all_blocks(spark):
    rows = [(i, "w " * (1 + i % 20), "ab"[i % 2]) for i in range(800)]
    rows += [(-1, "w " * 4000, "a"), (-2, "w " * 4400, "b")]
    plan = plan_mix(
        make_df(spark, SCHEMA, rows), {"a": 1, "b": 4}, block_rows=32
    ).collect()
    for source in "ab":
        source_rows = [row for row in plan if row.source == source]
        assert sum(row.size * row.repeats for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.01
        )


def test_source_mix_is_within_one_percent_of_targets(spark, sample):
    documents = {row["doc_id"]: row for row in read_records(sample, "documents")}
    actual = queries.source_mix(spark, sample).collect()
    sizes = {
        doc_id: len(row["text"].encode().split()) for doc_id, row in documents.items()
    }
    assert {row.doc_id: row.size for row in actual} == sizes and len(actual) == len(
        sizes
    )

    sources = sorted({row["source"] for row in documents.values()})
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    for source, weight in weights.items():
        source_rows = [row for row in actual if row.source == source]
        assert source_rows[0].target == pytest.approx(
            sum(sizes.values()) * weight / sum(weights.values())
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.01
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)


def test_skewed_source_is_balanced_across_blocks_regardless_of_partitioning(
    spark, large_scale
):
    rng = random.Random(2)
    rows = [
        (i, "w " * rng.randint(1, 60), "hot" if i % 4 else "cold") for i in range(1200)
    ]
    documents = make_df(spark, SCHEMA, rows)
    weights = {"hot": 1, "cold": 1}
    plan = plan_mix(documents, weights, block_rows=64).collect()
    assert_rows_equal(plan_mix(documents.repartition(5), weights, block_rows=64), plan)
    for source in weights:
        source_rows = [row for row in plan if row.source == source]
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert sum(row.size * row.repeats for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=10
        )
        assert sum(row.repeats for row in source_rows) == pytest.approx(
            sampling_rate * len(source_rows), abs=4
        )


def test_handles_edge_case_rows_and_cascading_repeat_caps(spark):
    rows = [
        (1, "w " * 10, "a"),
        *[(2, "w " * 9_000, "b")] * 2,
        (None, "w " * 81_990, None),
        (3, None, "c"),
        (4, "", "c"),
    ]
    documents = with_clashing_columns(make_df(spark, SCHEMA, rows))
    plan = plan_mix(documents, [5, 3, 1, 1])
    assert_rows_equal(
        plan.select("doc_id", "size", "n_rows", "source_size", "target", "repeats"),
        [
            (1, 10, 1, 10, 30.0, 3),
            (2, 9_000, 2, 18_000, 54_000.0, 3),
            (3, 0, 1, 0, 0.0, 0),
            (4, 0, 1, 0, 0.0, 0),
            (None, 81_990, 1, 81_990, 45_970.0, 1),
        ],
    )
    mixed = apply_mix(documents, plan)
    actual = mixed.collect()
    assert mixed.columns == documents.columns and all(map(has_clashing_columns, actual))
    assert Counter(row.doc_id for row in actual) == {1: 3, 2: 6, None: 1}


def test_sources_with_only_duplicate_rows_meet_targets(spark, tmp_path, large_scale):
    rows = [(1, "one two", "a")] * 2_000 + [(None, "one two", "b")] * 1_500
    documents = with_clashing_columns(make_df(spark, SCHEMA, rows))
    mixed = apply_mix(documents, plan_mix(documents, [5, 2])).collect()
    assert Counter(row.source for row in mixed) == {"a": 2_500, "b": 1_000}
    assert all(map(has_clashing_columns, mixed))

    documents.write.parquet(table_path(tmp_path, "documents"))
    report = queries.source_mix(spark, str(tmp_path)).groupBy("source", "taken").count()
    assert_rows_equal(
        report, [("a", 2, 1_500), ("a", 4, 500), ("b", 0, 500), ("b", 2, 1_000)]
    )


def test_handles_empty_input(spark):
    assert plan_mix(make_df(spark, SCHEMA, []), [1]).collect() == []
