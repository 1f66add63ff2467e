"""Tests for comparing search results over raw texts and cleaned bodies."""

from pathlib import Path
from urllib.parse import urlparse

from termloom.operators.agreement import compare_searches
from termloom.runtime import get_scratch_dir
from tests.helpers import assert_rows_equal, make_df

SCHEMA = "name string, text string"


def make_news_text(body, excerpt=""):
    return f"{excerpt}\n{' ' * 9}{body}\n."


FILES = [
    ("a", make_news_text("the sun sea")),
    ("a", make_news_text("the sun sea")),
    ("b", make_news_text("sun rain rain", excerpt="fog")),
    ("c", None),
    ("d", ""),
    (None, make_news_text("sun")),
]
EXPECTED_NO_OVERLAP_ROWS = [
    (2, 1, 0, 0, 0, None),
    (3, 0, 0, 0, 0, None),
    (4, 0, 0, 0, 0, None),
]


def run_comparison(documents):
    query_rows = enumerate(["sun", "fog", "", None], 1)
    queries = make_df(
        documents.sparkSession, "query_id bigint, text string", query_rows
    )
    return compare_searches(documents, "name", {"the"}, queries).collect()


def test_each_search_scans_input_once_without_materializing_bags(spark):
    rows_read = spark.sparkContext.accumulator(0)
    scratch_dir = Path(urlparse(get_scratch_dir(spark)).path)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    tables_before = set(scratch_dir.glob("table-*"))
    run_comparison(make_df(spark, SCHEMA, FILES).mapInArrow(count_rows, SCHEMA))
    assert rows_read.value == 2 * len(FILES)
    assert set(scratch_dir.glob("table-*")) == tables_before


def test_scores_duplicate_unnamed_and_empty_files_per_row(spark):
    expected = [(1, 6, 6, 5, 5, 1.0), *EXPECTED_NO_OVERLAP_ROWS]
    assert_rows_equal(run_comparison(make_df(spark, SCHEMA, FILES)), expected)


def test_scores_files_by_name_when_queries_exceed_broadcast_limit(spark, large_scale):
    expected = [(1, 3, 3, 2, 2, 1.0), *EXPECTED_NO_OVERLAP_ROWS]
    assert_rows_equal(run_comparison(make_df(spark, SCHEMA, FILES)), expected)
