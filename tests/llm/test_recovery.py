"""Results are unchanged after executor loss. All test data is synthetic."""

import pytest

from termloom.llm.chat import format_conversations
from termloom.llm.exact_dedup import find_exact_duplicates
from termloom.llm.hard_negatives import mine_hard_negatives
from termloom.llm.line_dedup import remove_repeated_lines
from termloom.llm.mixing import apply_mix, plan_mix
from termloom.llm.near_dedup import drop_near_duplicates
from termloom.llm.sharding import shuffle_into_shards
from termloom.llm.source_divergence import audit_sources
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpora import random_words


def mix(documents):
    return apply_mix(documents, plan_mix(documents, (5, 2, 1), block_rows=16))


def shard(documents):
    return shuffle_into_shards(documents, 4, bucket_bytes=10_000)


def chat(documents):
    turns = documents.selectExpr(
        "source AS conv_id", "doc_id AS turn", "'assistant' role", "text"
    )
    return format_conversations(turns, part_bytes=5_000)


def audit(documents):
    return audit_sources(documents.selectExpr("*", "'en' AS lang"), tile_terms=1000)


def mine(documents):
    embedding_expr = "transform(sequence(1, 8), i -> sin(i * doc_id)) AS embedding"
    embeddings = documents.selectExpr(
        "doc_id AS vec_id", embedding_expr, "source AS label"
    )
    return mine_hard_negatives(
        embeddings, embeddings.vec_id % 20 == 0, block_components=3000
    )


def simulate_executor_loss(spark):
    """Unregister all shuffle outputs and remove all cached blocks."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "operator",
    [remove_repeated_lines, find_exact_duplicates, drop_near_duplicates]
    + [mix, shard, chat, audit, mine],
)
def test_recomputes_same_result_after_executor_loss(spark, tmp_path, operator):
    texts = [
        " ".join(random_words(i % 70, 60) + ["edited"] * (i % 3)) for i in range(240)
    ]
    rows = [(i, text, "aabc"[i % 4]) for i, text in enumerate(texts)]
    documents = make_df(
        spark, "doc_id bigint, text string, source string", rows + rows[:9]
    )
    documents.write.parquet(f"{tmp_path}/documents")

    result = operator(spark.read.parquet(f"{tmp_path}/documents"))
    simulate_executor_loss(spark)
    first_run = result.collect()
    simulate_executor_loss(spark)
    assert first_run
    assert_rows_equal(result, first_run)
