"""Running aggregates and the operators and jobs that use them, with groups spanning partitions."""

import random
from datetime import datetime, timedelta
from itertools import product

import pandas as pd
import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from termloom.jobs.history import corpus_as_of, merge_history
from termloom.jobs.index import build_completions, complete_word
from termloom.operators import running
from termloom.operators.agreement import compare_rankings
from termloom.operators.best_value import pareto_frontier
from termloom.sources.store import Store
from tests.helpers import assert_rows_equal, make_df, write_files, write_table

pytestmark = pytest.mark.usefixtures("many_ranges")


def test_running_sum_splits_skewed_group_across_partitions(spark):
    df = spark.range(6000).selectExpr("id", "if(id % 10 = 0, id % 70, -1) AS party")
    result_df = running.with_running_aggregate(
        df, "before", running.SUM, col("id"), ["party"], ["id"]
    )
    window = "PARTITION BY party ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    assert_rows_equal(result_df, df.selectExpr("*", f"sum(id) OVER ({window})"))
    partition_counts = (
        result_df.groupBy(spark_partition_id()).agg(count("before")).collect()
    )
    assert max(n_rows for _, n_rows in partition_counts) < 3000


def test_pareto_frontier_matches_pairwise_comparison(spark):
    def dominates(a, b):
        return (
            a != b and a[0] == b[0] and a[1] >= b[1] and a[2] <= b[2] and a[3] >= b[3]
        )

    rng = random.Random(0)
    offers = {("lone", 2**40, 0.0, 1.0)}
    for _ in range(900):
        n_reviews = rng.randint(1, 40)
        rating = rng.randint(2, 10) / 2
        # Price rises with review count and rating so that many offers are Pareto-optimal.
        price = float(n_reviews // 3 + 2 * rating + rng.randrange(3))
        offers.add((rng.choice("aaab"), n_reviews, price, rating))
    expected = [
        offer
        for offer in offers
        if not any(dominates(other, offer) for other in offers)
    ]
    assert 100 < len(expected) < len(offers) / 2
    schema = "category string, n_reviews bigint, price double, rating double"
    assert_rows_equal(pareto_frontier(make_df(spark, schema, offers)), expected)
    assert pareto_frontier(make_df(spark, schema, [])).collect() == []


def test_rank_correlations_with_ties_match_pandas(spark):
    rng = random.Random(1)
    old = {(1, i): rng.randrange(30) / 8 for i in range(400)} | {
        (2, 0): 1.0,
        (2, 1): 1.0,
    }
    new = {
        hit: score + rng.randrange(9) for hit, score in old.items() if hit[1] % 7 < 6
    }
    new |= {(3, 0): 2.0}
    schema = "query_id bigint, id bigint, score double"
    rankings = {
        name: make_df(spark, schema, [(*hit, score) for hit, score in scores.items()])
        for name, scores in (("old", old), ("new", new))
    }
    hits = (
        pd.DataFrame({"old": old, "new": new})
        .loc[1]
        .sort_index()
        .where(lambda x: x > 0)
    )
    top_ids = [set(hits[column].nlargest(50).index) for column in hits]
    spearman = float(hits.dropna().rank().corr().old.new)
    metrics = (
        *map(int, hits.count()),
        len(hits.dropna()),
        len(top_ids[0] & top_ids[1]),
        spearman,
    )
    assert_rows_equal(
        compare_rankings(spark.range(1, 5).toDF("query_id"), "id", 50, **rankings),
        [
            (1, *metrics),
            (2, 2, 2, 2, 2, None),
            (3, 0, 1, 0, 0, None),
            (4, 0, 0, 0, 0, None),
        ],
    )


def test_autocomplete_handles_indexed_and_unindexed_prefixes(spark, tmp_path):
    long_word = "x" * 50_000
    texts = {
        "a": f"Sea seal sunny 𠮷田 𠮷川 {long_word}",
        "b": "seal the seat",
        "c": "",
    }
    corpus_path = write_table(tmp_path / "corpus.parquet", "news_files", texts.items())
    stopwords_path = write_files(tmp_path / "stopwords", {"list": "the"})
    store_path = f"{tmp_path}/store"
    completions_df = build_completions(
        spark, corpus_path, stopwords_path, store_path, k=2
    )
    indexed_prefixes = {
        "s",
        "se",
        "sea",
        "seal",
        "seat",
        "su",
        "x",
        "𠮷",
        "𠮷田",
        "𠮷川",
    }
    assert {row.prefix for row in completions_df.collect()} == indexed_prefixes

    expected = {
        "se": ["seal", "sea"],
        "sunn": ["sunny"],
        "xxx": [long_word],
        "sunk": [],
        "": [],
    }
    for prefix, terms in expected.items():
        assert [
            row.term
            for row in sorted(complete_word(spark, store_path, prefix).collect())
        ] == terms


def day_to_timestamp(day_offset):
    return datetime(2024, 1, 1) + timedelta(day_offset)


def replay_change_events(events):
    """Build the version history by replaying ``(change_id, file_name, text, time)`` events."""
    sorted_events = sorted(
        events, key=lambda event: -1 if event[0] is None else event[0]
    )
    deduplicated = {
        (name, time): (change_id, text) for change_id, name, text, time in sorted_events
    }
    versions, open_versions = [], {}
    for (name, time), (change_id, text) in sorted(deduplicated.items()):
        if name in open_versions and open_versions[name][-1] != text:
            open_versions.pop(name)[4] = time
        if name not in open_versions and text is not None:
            version_number = 1 + sum(version[0] == name for version in versions)
            open_versions[name] = [name, version_number, change_id, time, None, text]
            versions.append(open_versions[name])
    return versions


def test_late_arriving_changes_correct_stored_history(spark, tmp_path):
    rng = random.Random(2)
    store_path = f"{tmp_path}/store"
    files = [
        ("hot", "one", day_to_timestamp(30)),
        ("calm", "", day_to_timestamp(5)),
        ("idle", "one", day_to_timestamp(1)),
    ]
    corpus_path = write_table(tmp_path / "corpus.parquet", "news_files", files)
    payloads = list(product(["hot"] * 8 + ["calm", "new"], ["one", "two", "", None]))
    changes = [
        (i, *rng.choice(payloads), day_to_timestamp(rng.randrange(90)))
        for i in range(200)
    ]
    initial_events = [(None, *file) for file in files]

    for n_changes in (100, 200):
        batch = changes[:n_changes] + changes[:5]
        batch_path = write_table(
            tmp_path / f"{n_changes}.parquet", "news_changes", batch
        )
        expected = replay_change_events(initial_events + batch)
        assert_rows_equal(
            merge_history(spark, corpus_path, batch_path, store_path), expected
        )
    version = Store(spark, store_path).version
    assert_rows_equal(
        merge_history(spark, "unread.parquet", batch_path, store_path), expected
    )
    assert Store(spark, store_path).version == version

    as_of = expected[len(expected) // 2][3]
    active_versions = [x for x in expected if x[3] <= as_of < (x[4] or datetime.max)]
    snapshot_df = corpus_as_of(
        spark, store_path, str(as_of), f"{tmp_path}/past.parquet"
    )
    assert_rows_equal(
        snapshot_df,
        [(name, text, start) for name, _, _, start, _, text in active_versions],
    )
