"""Compare the named queries with their SQL equivalents and check their physical plans."""

import pytest

from termloom.plans import sql
from termloom.plans.catalog import named_queries
from tests.helpers import assert_rows_equal, run_sql, settings

QUERIES = named_queries()


def assert_matches_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    columns, expected = run_sql(data_dir, sql.equivalent_sql(name))
    assert expected
    assert result_df.columns == columns
    assert_rows_equal(result_df, expected)
    return result_df


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_sample_data(spark, sample, capsys, name):
    plan = capture_plan(assert_matches_sql(spark, sample, name), capsys)
    for slow_node in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert slow_node not in plan


@pytest.mark.usefixtures("large_scale")
@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_edge_cases_with_salted_joins(spark, awkward, name):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_matches_sql(spark, awkward, name)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample, capsys):
    plan = capture_plan(QUERIES["top_rated_products"](spark, sample), capsys)
    assert "ReadSchema: struct<asin:string,overall:double>" in plan
    assert "ReadSchema: struct<asin:string,price:double>" in plan
    assert "IsNotNull(price)" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["bag_of_words", "score_lines", "line_tfidf_weights"])
def test_per_document_queries_shuffle_only_once(spark, sample, capsys, name):
    assert capture_plan(QUERIES[name](spark, sample), capsys).count(") Exchange") == 1
