"""Scalability helpers: salted joins, top-k, row indexing and checkpoints."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import repeat, spark_partition_id

from termloom import runtime
from termloom.operators import ranking
from termloom.operators.skew import KeyCounts, Lookup
from tests.helpers import assert_rows_equal, executed_plan_nodes, settings


@pytest.fixture
def facts(spark):
    """Build a skewed fact table: a third of the rows share a key and a third have null keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    return spark.range(6000).selectExpr(key_expr, "id")


@pytest.fixture
def labels(spark):
    return spark.range(0, 600, 2).selectExpr(
        "id AS key", "concat('label ', id) AS label"
    )


@pytest.mark.usefixtures("any_scale")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_joins_match_standard_join(facts, labels, how):
    expected = facts.join(labels, "key", how).collect()
    assert_rows_equal(KeyCounts.of(facts, "key").join(facts, labels, how), expected)
    assert_rows_equal(Lookup.of(labels).join(facts, "key", how), expected)


@pytest.mark.usefixtures("large_scale")
def test_salting_distributes_hot_and_null_keys(spark, facts, labels):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = Lookup.of(labels).join(facts, "key", "left")
        sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(sizes) < sum(sizes) / 4


@pytest.mark.parametrize("how", ["inner", "left"])
def test_frequent_keys_are_broadcast_when_counts_exceed_size_limit(
    spark, facts, capsys, how
):
    counts = KeyCounts.of(facts, "key")
    with settings(spark, {"spark.termloom.broadcastBytes": "1000"}):
        joined_df = counts.with_counts(facts, how)
    joined_df.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
    assert_rows_equal(joined_df, facts.join(facts.groupBy("key").count(), "key", how))


@pytest.mark.usefixtures("large_scale")
@pytest.mark.parametrize("rows_per_salt", ["2", "10000"])
def test_iterative_join_shuffles_only_lookup_table(
    spark, facts, labels, capsys, rows_per_salt
):
    counts = KeyCounts.of(facts, "key")
    with settings(spark, {"spark.termloom.rowsPerSalt": rows_per_salt}):
        with counts.joining(facts) as join_lookup:
            join_lookup(labels).explain()
            assert_rows_equal(join_lookup(labels), facts.join(labels, "key"))
    plan_above_cache, _ = capsys.readouterr().out.split("InMemoryTableScan")
    assert "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache


def test_lookup_is_broadcast_only_when_size_is_within_threshold(spark, labels):
    lookup = Lookup.of(labels.withColumn("label", repeat("label", 100)))
    assert lookup.n_bytes > 300 * 700
    assert lookup.is_small
    with settings(spark, {"spark.termloom.broadcastBytes": "100000"}):
        assert not lookup.is_small
    for threshold, can_broadcast in {"1MB": True, "10k": False, "-1": False}.items():
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert lookup.is_small == can_broadcast


def test_top_k_per_group_applies_limit_before_shuffle(facts, capsys):
    ranking.top_k_per_group(facts, ["key"], ["id"], 3).explain()
    _, plan_before_shuffle = capsys.readouterr().out.split("Exchange")
    assert "WindowGroupLimit" in plan_before_shuffle


def test_row_index_is_consecutive_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = spark.range(1000).selectExpr("CAST(id AS STRING) AS name")
        indexed_df = ranking.with_row_index(df, ["name"], "position")
        assert indexed_df.select(spark_partition_id()).distinct().count() > 1
        assert_rows_equal(
            indexed_df,
            [(name, i) for i, name in enumerate(sorted(map(str, range(1000))))],
        )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (runtime.new_scratch_path(spark, "x") for _ in range(2))
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())


def test_materialize_writes_to_checkpoint_dir(spark):
    scratch_dir = Path(runtime.get_scratch_dir(spark).removeprefix("file:"))
    existing_paths = set(scratch_dir.iterdir())
    materialized_df, metrics = runtime.materialize_with_metrics(
        spark.range(10), total=F.sum("id")
    )
    assert set(scratch_dir.iterdir()) - existing_paths
    assert (materialized_df.count(), metrics) == (10, {"total": 45})


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("times, is_broadcast", [(1, True), (10, False)])
def test_broadcast_limit_is_shared_across_iterations(
    spark, facts, labels, times, is_broadcast
):
    counts = KeyCounts.of(facts, "key")
    conf = {"spark.termloom.broadcastBytes": str(3 * counts.n_bytes)}
    with settings(spark, conf), counts.joining(facts, times=times) as join_lookup:
        node_names = {
            node.nodeName() for node in executed_plan_nodes(join_lookup(labels))
        }
        assert ("BroadcastExchange" in node_names) == is_broadcast
        assert_rows_equal(join_lookup(labels), facts.join(labels, "key"))
