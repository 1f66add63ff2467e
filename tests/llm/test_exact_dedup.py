"""Test that exact deduplication by progressive refinement matches grouping by the full text."""

from hashlib import sha256

from termloom.llm import queries, sql
from termloom.llm.exact_dedup import find_exact_duplicates
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    has_clashing_columns,
    run_sql,
    make_documents_df,
    with_clashing_columns,
)


def test_report_matches_reference_sql(spark, sample):
    columns, expected = run_sql(sample, sql.EXACT_DUPLICATES)
    result = queries.exact_duplicates(spark, sample)
    assert result.columns == columns
    assert_rows_equal(result, expected)


def test_edge_case_rows(spark, any_scale):
    long_text = "word " * 200_000
    rows = [
        (7, "a b"),
        (3, "a \t\r\n b"),
        (3, "a\x0bb"),
        (None, "a b"),
        (4, " a b"),
        (5, "a\xa0b"),
        (6, "b a"),
        (9, None),
        (8, ""),
        (10, "  "),
        (11, long_text + "x"),
        (12, long_text + "y"),
        (13, long_text + " y"),
        (None, "alone"),
    ]
    documents = with_clashing_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "0 AS kept"
    )
    actual = find_exact_duplicates(documents).collect()
    assert all(map(has_clashing_columns, actual))
    assert_rows_equal(
        [(row.doc_id, row.keep_id, row.group_size, row.kept) for row in actual],
        [
            (3, 3, 4, True),
            *[(doc_id, 3, 4, False) for doc_id in (3, 7, None)],
            (8, 8, 2, True),
            (9, 8, 2, False),
            (12, 12, 2, True),
            (13, 12, 2, False),
            *[(doc_id, doc_id, 1, True) for doc_id in (4, 5, 6, 10, 11, None)],
        ],
    )


def test_digests_use_normalized_text_and_do_not_affect_grouping(spark):
    rows = [
        (1, "a  b"),
        (2, "a\nb"),
        (3, "a c"),
        (4, None),
        (None, ""),
        (5, "é"),
        (5, "é"),
    ]
    normalized = ["a b", "a b", "a c", "", "", "é", "é"]
    documents = make_documents_df(spark, rows)
    clashing_df = documents.selectExpr("*", "0 AS text_sha256")
    result = find_exact_duplicates(clashing_df, prefix_chars=1, with_digests=True)
    digests = [
        (row[0], sha256(text.encode()).hexdigest())
        for row, text in zip(rows, normalized)
    ]
    assert_rows_equal(result.select("doc_id", "text_sha256"), digests)
    assert_rows_equal(result.drop("text_sha256"), find_exact_duplicates(documents))


def test_empty_input(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []
