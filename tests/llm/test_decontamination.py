"""Test the FM-index against a linear scan, and the overlap report against reference SQL."""

import random

import numpy as np
import pyarrow as pa
import pytest

from termloom.llm import queries, sql
from termloom.llm.decontamination import (
    BenchmarkNgrams,
    decontaminate,
    find_benchmark_overlap,
)
from termloom.llm.kernels.fm_index import FmIndex
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpora import (
    has_clashing_columns,
    run_sql,
    make_documents_df,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("seed", range(5))
def test_fm_index_finds_all_occurrences(seed):
    rng = random.Random(seed)
    text = rng.choices(range(3 + seed), k=400) + [1] * 70 + [0, 0]
    index = FmIndex(np.array(text), sample_rate=1 + 3 * seed)
    patterns = [rng.choices(range(1, 3 + seed), k=rng.randint(1, 6)) for _ in range(60)]
    lengths = np.array(list(map(len, patterns)))
    ranges = index.search(np.concatenate(patterns), lengths.cumsum(), lengths)
    for pattern, low, high in zip(patterns, *ranges):
        expected = [
            i for i in range(len(text)) if text[i : i + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(low, high))) == expected


def make_phrases(items, window):
    item_ids = list(map(str, range(len(items))))
    texts = list(map(" ".join, items))
    return BenchmarkNgrams.of(pa.table({"item_id": item_ids, "text": texts}), window)


@pytest.mark.parametrize("window", range(1, 11))
def test_seed_prefilter_has_no_false_negatives(window):
    rng = random.Random(window)
    items = [rng.choices("ab", k=rng.randrange(16)) for _ in range(40)]
    texts = [rng.choices("aaabbbc", k=rng.randrange(40)) for _ in range(30)]
    ngrams = make_phrases(items, window)
    for text in texts:
        expected_hits = {
            (str(item_id), pos + offset)
            for item_id, item in enumerate(items)
            for size in [min(window, len(item))]
            for start in range(len(item) - size + 1)
            for pos in range(len(text))
            if text[pos : pos + size] == item[start : start + size]
            for offset in range(size)
        }
        (actual,) = ngrams.find_in(pa.array([" ".join(text)])).to_pylist()
        positions = {
            i
            for x in actual["spans"]
            for i in range(x["first_word"], x["last_word"] + 1)
        }
        assert set(actual["item_ids"]) == {item_id for item_id, _ in expected_hits}
        assert positions == {pos for _, pos in expected_hits}


def test_uncontaminated_shard_is_searched_for_seeds_only(monkeypatch):
    rng = random.Random(0)
    words = list(map(str, range(200)))
    ngrams = make_phrases([rng.choices(words, k=100) for _ in range(100)], 10)
    original_search = FmIndex.search
    pattern_counts = []

    def search_spy(index, symbols, ends, lengths):
        pattern_counts.append(len(ends))
        return original_search(index, symbols, ends, lengths)

    monkeypatch.setattr(FmIndex, "search", search_spy)
    ngrams.find_in(pa.array([" ".join(rng.choices(words, k=5_000))]))
    assert (len(ngrams.ends), sum(pattern_counts)) == (9_100, 2_000)


def test_report_matches_reference_sql(spark, sample):
    columns, expected = run_sql(sample, sql.BENCHMARK_OVERLAP)
    result = queries.benchmark_overlap(spark, sample)
    assert result.columns == columns and any(row[-1] for row in expected)
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 600, "block_bytes": 20}])
def test_edge_case_rows_across_shard_and_block_sizes(spark, sizes):
    items = [(10, "a b c d"), (9, "C, d; E"), (9, "C, d; E"), (2, "Ünï")]
    items += [(None, "z z z"), (4, None), (5, "?")]
    rows = [
        (1, "é A-b c d e, x b c d"),
        *[(2, "x Ünï ünï")] * 2,
        (3, "x a b"),
        (4, "c d"),
        (None, "b c d"),
        (5, None),
        (6, ""),
        (7, "z " * 50_000),
    ]
    documents = with_clashing_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "0 AS spans"
    )
    actual = find_benchmark_overlap(
        documents, make_df(spark, ITEMS_SCHEMA, items), 3, **sizes
    ).collect()
    assert all(map(has_clashing_columns, actual))
    assert_rows_equal(
        [
            (row.doc_id, row.n_words, row.n_hit, row.item_ids, row.spans)
            for row in actual
        ],
        [
            (1, 10, 8, ["10", "9"], [(2, 11), (15, 20)]),
            *[(2, 3, 1, ["2"], [(2, 5)])] * 2,
            (3, 3, 0, [], []),
            (4, 2, 0, [], []),
            (None, 3, 3, ["10"], [(0, 5)]),
            (5, 0, 0, [], []),
            (6, 0, 0, [], []),
            (7, 50_000, 50_000, [], [(0, 99_999)]),
        ],
    )


def test_removes_spans_or_drops_documents_based_on_overlap_ratio(spark):
    rows = [(1, "é, a b c! and more text"), (2, "a b c d"), (3, "clean"), (4, None)]
    documents = make_documents_df(spark, rows)
    benchmark = make_df(spark, ITEMS_SCHEMA, [(1, "a b c")])
    assert_rows_equal(decontaminate(documents, benchmark), rows[2:])
    cleaned_df = decontaminate(documents, benchmark, max_hit_share=0.5)
    assert_rows_equal(cleaned_df, [(1, "é, ! and more text"), *rows[2:]])


def test_empty_inputs(spark):
    documents = make_documents_df(spark, [(1, "a")])
    benchmark = make_df(spark, ITEMS_SCHEMA, [(1, "a")])
    assert_rows_equal(decontaminate(documents, benchmark.limit(0)), [(1, "a")])
    assert decontaminate(documents.limit(0), benchmark).collect() == []
