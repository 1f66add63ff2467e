"""The external shuffle preserves all rows, balances shards and randomizes row order."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from termloom.llm import queries
from termloom.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from termloom.runtime import shuffle_partition_count
from tests.helpers import assert_rows_equal, read_records, settings
from tests.llm.corpora import (
    has_clashing_columns,
    make_documents_df,
    with_clashing_columns,
)


def assert_shards_balanced_and_contiguous(rows, n_shards):
    base_size, remainder = divmod(len(rows), n_shards)
    expected_slots = [
        (s, slot)
        for s in range(n_shards)
        for slot in range(base_size + (s < remainder))
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(
        tuple(fisher_yates([0, 1, 2], rng)) for _ in range(6000)
    )
    assert len(permutation_counts) == 6 and all(
        880 < n < 1120 for n in permutation_counts.values()
    )


def test_report_sizes_and_checksums_match_texts(spark, sample):
    actual = queries.training_shards(spark, sample).collect()
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_records(sample, "documents")
    }
    expected = [
        (i, len(text) + 8, zlib.crc32(text), "rows") for i, text in texts.items()
    ]
    assert_rows_equal([row[:4] for row in actual], expected)
    assert_shards_balanced_and_contiguous(actual, 24)


def test_order_is_random_and_reproducible_by_seed(spark, tmp_path):
    documents = make_documents_df(spark, [(i, f"text {i}") for i in range(2000)])

    def get_shuffled_ids(df, seed):
        rows = shuffle_into_shards(df, 7, seed, bucket_bytes=5000).collect()
        assert_shards_balanced_and_contiguous(rows, 7)
        return [
            row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))
        ]

    baseline_ids = get_shuffled_ids(documents, 0)
    assert (
        baseline_ids
        == get_shuffled_ids(documents.repartition(3), 0)
        != get_shuffled_ids(documents, -1)
    )
    assert abs(np.corrcoef(baseline_ids, range(2000))[0, 1]) < 0.08

    write_shards(
        shuffle_into_shards(documents, 7, bucket_bytes=5000), str(tmp_path / "out")
    )
    files = sorted(tmp_path.glob("out/shard=*/part-*"))
    assert [
        i for file in files for i in pq.read_table(file)["doc_id"].to_pylist()
    ] == baseline_ids


def test_streaming_multiple_buckets_per_task_preserves_order(spark):
    documents = make_documents_df(spark, [(i, f"text {i}") for i in range(1000)])

    def run_shuffle(buckets_per_task):
        sharded = shuffle_into_shards(documents, 5, 0, 700, buckets_per_task)
        rows = sharded.selectExpr("*", "spark_partition_id() AS task").collect()
        assert_shards_balanced_and_contiguous(rows, 5)
        return [(row.doc_id, row.shard, row.slot) for row in rows], len(
            {row.task for row in rows}
        )

    # Use small Arrow batches so that buckets start and end mid-batch.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        (baseline, n_baseline_tasks), (streamed, n_streamed_tasks) = run_shuffle(
            1
        ), run_shuffle(64)
    assert streamed == baseline
    assert (
        n_streamed_tasks <= min(n_baseline_tasks, 2 * shuffle_partition_count(spark))
        and n_baseline_tasks > 40
    )


def test_handles_edge_case_rows_and_hot_key(spark):
    rows = (
        [(1, "hot")] * 3000
        + [(None, None)] * 2
        + [(2, ""), (2, None), (3, "long " * 20_000)]
    )
    documents = with_clashing_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "'old' AS shard"
    )
    sharded = shuffle_into_shards(documents, 4, bucket_bytes=100_000)
    actual = sharded.selectExpr("*", "spark_partition_id() AS task").collect()
    assert_rows_equal([(row.doc_id, row.text) for row in actual], rows)
    assert all(map(has_clashing_columns, actual))
    assert_shards_balanced_and_contiguous(actual, 4)
    assert max(Counter(row.task for row in actual).values()) < 600


def test_handles_empty_input(spark, tmp_path):
    sharded = shuffle_into_shards(make_documents_df(spark, []), 3)
    assert write_shards(sharded, str(tmp_path / "out")).collect() == []
