"""Test the tokenization, batching, span replacement, Bloom filter and skew handling helpers."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, spark_partition_id

from termloom.llm.batches import chunk_slices, use_small_batches
from termloom.llm.kernels.words import TextBuffer, Words
from termloom.llm.rows import KeyBloomFilter, bloom_left_join, unfold
from termloom.llm.spans import replace_spans
from termloom.operators.skew import KeyCounts
from tests.helpers import assert_rows_equal, make_df, settings


def test_word_ids_and_hashes_depend_on_all_bytes():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aab\0é  \n", k=rng.randrange(80))) for _ in range(300)
    ]
    texts += [
        None,
        "",
        "x" * 999 + "a " + "x" * 999 + "b",
        "12345678abcdefgh abcdefgh12345678",
    ]
    expected = [(text or "").encode().split() for text in texts]
    tokens = [word for doc_words in expected for word in doc_words]

    words = Words.of(TextBuffer.of(pa.array(texts)))
    word_ids, vocabulary = words.encode()
    assert words.counts.tolist() == list(map(len, expected))
    assert vocabulary.take(word_ids).to_pylist() == tokens
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


def test_chunks_respect_size_limit_unless_single_item_exceeds_it():
    chunks = chunk_slices(np.array([3, 3, 20, 1, 0, 5, 2]), 6)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_sets_small_arrow_batch_size_unless_already_configured(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    use_small_batches(session)
    assert session.conf.get(config_key) == str(4 << 20)
    session.conf.set(config_key, "32m")
    use_small_batches(session)
    assert session.conf.get(config_key) == "32m"


def test_overlapping_spans_are_replaced_once(spark):
    spans = [{"start": 6, "end": 7}, {"start": 1, "end": 4}, {"start": 2, "end": 3}]
    rows = [("0é😀3456", spans), ("plain", []), (None, [])]
    df = make_df(spark, "text string, spans array<struct<start: int, end: int>>", rows)
    replaced = df.select(replace_spans(col("text"), col("spans"), "#"))
    assert [row[0] for row in replaced.collect()] == ["0#45#", "plain", None]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000)
    bloom = KeyBloomFilter.of(df.filter("id % 10 = 0"), "id")
    matched_ids = {row.id for row in bloom.possible(df, "id").collect()}
    assert matched_ids >= set(range(0, 50_000, 10)) and len(matched_ids) < 5_050
    assert bloom.split(df, "id")[1].count() == 50_000 - len(matched_ids)
    n_low_ids = sum(key < 100 for key in matched_ids)
    assert [x.count() for x in bloom.split(df, "id", df.id < 100)] == [
        n_low_ids,
        50_000 - n_low_ids,
    ]


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_unfold_spreads_high_count_row_across_partitions(spark):
    counts = {"once": 1, "full": 1_024, "hot": 30_000}
    copies = unfold(make_df(spark, "name string, n bigint", counts.items()), "n")
    assert_rows_equal(
        copies, [(name, n, copy) for name, n in counts.items() for copy in range(n)]
    )
    assert max_partition_rows(copies) < 10_000


def test_bloom_left_join_spreads_skewed_key_across_partitions(spark, large_scale):
    skewed_df = spark.range(0, 9_000, 1, 30).selectExpr("if(id % 3 = 0, id, 1) AS key")
    lookup_df = make_df(spark, "key bigint, decision string", [(1, "cut")])
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = bloom_left_join(
            skewed_df, lookup_df, KeyCounts.of(skewed_df, "key", at_least=2)
        )
        assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", "left"))
        assert max_partition_rows(joined_df) < 3_000
