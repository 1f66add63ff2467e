"""Test the pipeline end to end on a synthetic corpus with a case for each stage."""

from collections import Counter

import pytest

import corpus_pipeline
from termloom.sources.tables import table_path
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpora import has_clashing_columns, random_words, with_clashing_columns

SCHEMA = "doc_id bigint, text string, lang string, source string"
LEAKED_TEXT = " ".join(random_words("leak", 12))


def write_inputs(spark, data_dir, rows):
    documents = with_clashing_columns(make_df(spark, SCHEMA, rows))
    documents.write.parquet(table_path(data_dir, "documents"))
    benchmark = make_df(spark, "item_id bigint, text string", [(1, LEAKED_TEXT)])
    benchmark.write.parquet(table_path(data_dir, "benchmark"))
    return documents


def run_and_collect(spark, data_dir, rows):
    documents = write_inputs(spark, data_dir, rows)
    result = corpus_pipeline.run(spark, str(data_dir))
    assert result.columns == [*documents.columns, "shard", "slot"]
    return result.collect()


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_rows = [
        (i, " ".join(random_words(i, 100)), "en", "a" if i < 25 else None)
        for i in range(70)
    ]
    dirty_rows = [
        (100, "1234 !!", "en", "a"),
        (101, None, None, None),
        (102, "", "en", "a"),
        clean_rows[0],
        (103, clean_rows[1][1].upper(), None, "a"),
        (None, clean_rows[2][1] + " and more", "en", "a"),
        (104, " ".join(random_words(104, 30_000)) + f" {LEAKED_TEXT}.", "en", "a"),
    ]
    actual = run_and_collect(spark, tmp_path, clean_rows + dirty_rows)

    assert {tuple(row[:4]) for row in actual} <= set(clean_rows)
    assert all(map(has_clashing_columns, actual))
    # The word budget, equivalent to 70 documents, is split 5:2 between the sources.
    assert Counter(row.doc_id for row in actual if row.source) == dict.fromkeys(
        range(25), 2
    )
    assert len({row.doc_id for row in actual if not row.source}) == 20
    assert len({(row.shard, row.slot) for row in actual}) == 70
    assert {row.shard for row in actual} == set(range(24))


@pytest.mark.parametrize(
    "stage, n_kept",
    [
        ("language_id", [2, 1, 0, 0, 1]),
        ("near_dedup", [1, 0, 1, 1, 1]),
        ("decontamination", [2, 1, 1, 1, 0]),
        ("mixing", [2, 1, 0, 0, 1]),
        ("sharding", [2, 1, 1, 1, 1]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, stage, n_kept):
    rows = [
        (1, "a repeated row", "en", "a"),
        (None, "a repeated row", None, "a"),
        (None, None, None, None),
        (1, "", "en", None),
        (2, " ".join(random_words(2, 30_000)) + f" {LEAKED_TEXT}", "en", "a"),
    ]
    documents = write_inputs(spark, tmp_path, [rows[0], *rows])
    actual = dict(corpus_pipeline.STAGES)[stage](
        spark, documents, str(tmp_path)
    ).collect()
    assert_rows_equal(
        [row[:4] for row in actual], list(Counter(dict(zip(rows, n_kept))).elements())
    )
    assert all(map(has_clashing_columns, actual))


def test_unlabelled_corpus_warns_and_retains_documents_with_letters(spark, tmp_path):
    documents = make_df(
        spark, SCHEMA, [(1, "some words", None, "a"), (2, "1234", None, "a")]
    )
    with pytest.warns(UserWarning, match="no text had a language"):
        filtered_df = corpus_pipeline.identify_languages(
            spark, documents, str(tmp_path)
        )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


@pytest.mark.filterwarnings("ignore:no text had a language")
def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert run_and_collect(spark, tmp_path, []) == []
