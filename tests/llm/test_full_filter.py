"""Test that a saturated Bloom filter neither causes full-row shuffles nor changes results."""

import pytest
from pyspark.sql.functions import col

from termloom.llm.exact_dedup import find_exact_duplicates
from termloom.llm.line_dedup import remove_repeated_lines
from termloom.llm.near_dedup import drop_near_duplicates
from termloom.llm.rows import KeyBloomFilter
from termloom.llm.sharding import shuffle_into_shards
from tests.helpers import assert_rows_equal, executed_plan_nodes, settings
from tests.llm.corpora import (
    has_clashing_columns,
    random_words,
    make_documents_df,
    with_clashing_columns,
)

SINGLE_WORD_FILTER_CONF = {"spark.termloom.filterWords": "1"}
TEXTS = [" ".join(random_words(i, 60)) for i in range(80)]


@pytest.fixture
def tiny_filter(spark):
    with settings(spark, SINGLE_WORD_FILTER_CONF):
        yield


def test_split_shuffles_only_hashes_and_has_no_false_positives(spark, tiny_filter):
    df = spark.range(0, 9_000, 1, 5).selectExpr(
        "id", "if(id % 3 = 0, 0, id) key", "'x' text"
    )
    bloom_filter = KeyBloomFilter.of(spark.range(0, 9_000, 10), "id")
    matched_df, unmatched_df = bloom_filter.split(df, "key", col("id") < 8_000)
    assert bloom_filter.is_full
    assert_rows_equal(matched_df, df.filter("key % 10 = 0 AND id < 8000"))
    assert_rows_equal(unmatched_df, df.filter("key % 10 > 0 OR id >= 8000"))
    shuffle_outputs = [
        node.output().toString()
        for node in executed_plan_nodes(matched_df)
        if node.nodeName() == "Exchange"
    ]
    assert not any("row#" in columns for columns in shuffle_outputs)


def test_finds_all_exact_duplicates_and_repeated_lines(spark, tiny_filter):
    documents = with_clashing_columns(
        make_documents_df(spark, list(enumerate(TEXTS * 2)))
    )
    actual = find_exact_duplicates(documents).collect()
    assert all(map(has_clashing_columns, actual))
    assert_rows_equal(
        [(row.doc_id, row.keep_id) for row in actual], [(i, i % 80) for i in range(160)]
    )
    deduplicated_df = remove_repeated_lines(documents, min_chars=50).select(
        "doc_id", "text"
    )
    assert_rows_equal(deduplicated_df, list(enumerate(TEXTS + [""] * 80)))


def test_drops_all_near_duplicates(spark, tiny_filter):
    rows = [*enumerate(TEXTS + [f"{text} more" for text in TEXTS]), (None, None)]
    assert_rows_equal(
        drop_near_duplicates(make_documents_df(spark, rows)), rows[:80] + rows[-1:]
    )


def test_saturated_filter_does_not_affect_sharding_of_duplicate_rows(spark):
    documents = make_documents_df(
        spark, [*enumerate(TEXTS), *enumerate(TEXTS), (None, None)]
    )
    expected = shuffle_into_shards(documents, 3).collect()
    with settings(spark, SINGLE_WORD_FILTER_CONF):
        assert_rows_equal(shuffle_into_shards(documents, 3), expected)
