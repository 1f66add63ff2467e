"""Tests that streaming results are independent of batching, arrival order and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from termloom.operators.changes import summed, get_affected_versions
from termloom.plans.sql import equivalent_sql
from termloom.sources.store import Store, Update, updating
from termloom.sources.tables import stream_table, table_path
from termloom.streaming import corpus, reviews, runner, search
from tests.awkward_tables import TABLES
from tests.helpers import (
    assert_rows_equal,
    make_df,
    run_sql,
    settings,
    write_files,
    write_table,
)

# (job, streaming source table, all input tables in argument order)
STREAMS = [
    (corpus.stream_word_count, "news_files", "news_files"),
    (
        corpus.stream_document_frequency,
        "news_changes",
        "news_files news_changes stopwords",
    ),
    (reviews.stream_top_reviewed_products, "reviews", "reviews products"),
    (reviews.stream_daily_review_stats, "reviews", "reviews"),
    (
        search.stream_query_alerts,
        "news_changes",
        "news_files news_changes query_files stopwords",
    ),
    (search.stream_search_requests, "query_files", "token_docs query_files"),
]


@pytest.mark.parametrize(
    "job, streamed, inputs", STREAMS, ids=[s[0].__name__ for s in STREAMS]
)
def test_results_are_independent_of_batching_and_restarts(
    spark, tmp_path, awkward, job, streamed, inputs
):
    source_dir = tmp_path / "inbox.parquet"
    store_path = f"{tmp_path}/store"
    paths = {name: table_path(awkward, name) for name in inputs.split()} | {
        streamed: str(source_dir)
    }
    for new_parts in ([2], [1, 0]):
        for part in new_parts:
            write_table(
                source_dir / f"{part}.parquet", streamed, TABLES[streamed][part::3]
            )
        result = job(spark, *paths.values(), store_path, files_per_batch=1)
    assert Store(spark, store_path).properties["batch"] == 2
    _, expected = run_sql(awkward, equivalent_sql(job.__name__))
    assert_rows_equal(result, expected)

    assert_rows_equal(job(spark, *paths.values(), store_path, compact=True), expected)
    tables = [
        folder.split("/")[-2] for folder in Store(spark, store_path).live_folders()
    ]
    assert len(tables) == len(set(tables))


@pytest.mark.parametrize("job, streamed, inputs", STREAMS[:4])
def test_micro_batch_does_not_read_stored_aggregates(
    spark, tmp_path, monkeypatch, awkward, job, streamed, inputs
):
    source_dir = tmp_path / "inbox.parquet"
    tables_read = []
    paths = {name: table_path(awkward, name) for name in inputs.split()} | {
        streamed: str(source_dir)
    }

    def spy_read(txn, name):
        tables_read.append(name)
        return Store.read(txn, name)

    monkeypatch.setattr(Update, "read", spy_read)
    for part in range(2):
        tables_read.clear()
        write_table(source_dir / f"{part}.parquet", streamed, TABLES[streamed][part::2])
        job(spark, *paths.values(), f"{tmp_path}/store")
    assert not {"counts", "frequencies", "totals", "daily"} & set(tables_read)


def test_changed_file_lookup_avoids_full_scan(spark, tmp_path):
    names_df = spark.range(0, 40_000, 1, 20).selectExpr(
        "md5(string(id)) AS file_name", "id"
    )
    with updating(spark, str(tmp_path)) as txn:
        txn.write("documents", names_df.filter("id < 300"), lookup_by="file_name")
        for batch in (names_df, names_df.filter("id > 39700")):
            txn.append("documents", batch)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        versions = get_affected_versions(
            names_df.filter("id BETWEEN 5000 AND 5019"), txn.read("documents")
        )
        assert sorted(row.id for row in versions.collect()) == list(range(5000, 5020))
    leaves = versions._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        node
        for node in map(leaves.apply, range(leaves.size()))
        if "parquet" in node.nodeName()
    ]
    assert (
        0
        < sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
        < 40_000 / 8
    )


def test_compaction_preserves_sums(spark, tmp_path):
    for batch_id in range(9):
        deltas = make_df(
            spark,
            "word string, n bigint",
            [("all", batch_id - 2), (str(batch_id % 2), 1)],
        )
        with updating(spark, str(tmp_path)) as txn:
            txn.append("sums", deltas)
            if batch_id == 5:
                txn.compact(sums=lambda df: summed(df, ["word"]))
    store = Store(spark, str(tmp_path))
    assert_rows_equal(
        summed(store.read("sums"), ["word"]), [("all", 18), ("0", 5), ("1", 4)]
    )
    assert len(store.live_folders()) == 4 and store.read("sums").count() == 3 + 3 * 2


def test_newly_priced_product_is_ranked_without_new_reviews(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    products_path = tmp_path / "products.parquet"
    batches = [
        ("aaaabbc", "bc", ("b", 2)),
        ("cc", "bc", ("c", 3)),
        ("b", "abc", ("a", 4)),
    ]
    for batch_id, (reviewed_asins, priced_asins, expected_top) in enumerate(batches):
        write_table(
            source_dir / f"{batch_id}.parquet",
            "reviews",
            [{"asin": x} for x in reviewed_asins],
        )
        write_table(products_path, "products", [(asin, 1.0) for asin in priced_asins])
        paths = map(str, (source_dir, products_path, tmp_path / "store"))
        ranking = reviews.stream_top_reviewed_products(spark, *paths, k=1)
        assert_rows_equal(ranking.select("asin", "n_reviews"), [expected_top])


def test_word_counts_accumulate_across_new_text_files(spark, tmp_path):
    for name, content in {"1.txt": "a b\r\nb", "2.txt": "b c."}.items():
        source_dir = write_files(tmp_path / "inbox", {name: content})
        counts = corpus.stream_word_count(spark, source_dir, f"{tmp_path}/store")
    assert_rows_equal(counts, [("a", 1), ("b", 3), ("c", 1), ("", 1)])


def test_late_reviews_are_preserved_in_side_table(spark, tmp_path, awkward):
    reviews.stream_daily_review_stats(
        spark, table_path(awkward, "reviews"), str(tmp_path)
    )
    late_reviews = (
        Store(spark, str(tmp_path)).read("late").select("review_id", "review_text")
    )
    assert_rows_equal(late_reviews, [(4, "end"), (9, "tunbrek")])


def keep(batch, update):
    update.append("words", batch)


def delete_checkpoint_commit(store_path):
    """Delete Spark's commit log to simulate a crash between the store and checkpoint commits."""
    for commit_file in (store_path / "progress" / "commits").iterdir():
        commit_file.unlink()


def test_replayed_batch_preserves_aggregation_state(spark, tmp_path, awkward):
    paths = f"{tmp_path}/inbox", table_path(awkward, "products"), f"{tmp_path}/store"
    write_table(tmp_path / "inbox" / "0.parquet", "reviews", TABLES["reviews"][:3])
    reviews.stream_top_reviewed_products(spark, *paths)
    delete_checkpoint_commit(tmp_path / "store")
    write_table(tmp_path / "inbox" / "1.parquet", "reviews", TABLES["reviews"][3:])
    _, expected = run_sql(awkward, equivalent_sql("stream_top_reviewed_products"))
    assert_rows_equal(reviews.stream_top_reviewed_products(spark, *paths), expected)


def test_batch_is_committed_exactly_once_across_failures(spark, tmp_path):
    def fail_before_commit(batch, update):
        keep(batch, update)
        raise InterruptedError

    write_table(tmp_path / "inbox" / "0.parquet", "stopwords", [("a",)])
    stream = stream_table(spark, f"{tmp_path}/inbox", "stopwords")
    store_path = f"{tmp_path}/store"
    with pytest.raises(StreamingQueryException):
        runner.run_until_terminated(stream, store_path, fail_before_commit)
    assert_rows_equal(
        runner.run_until_terminated(stream, store_path, keep).read("words"), [("a",)]
    )

    delete_checkpoint_commit(tmp_path / "store")
    assert_rows_equal(
        runner.run_until_terminated(stream, store_path, keep).read("words"), [("a",)]
    )


def test_running_query_processes_new_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    stream = stream_table(spark, f"{tmp_path}/inbox", "stopwords")
    store_path = f"{tmp_path}/store"
    assert (
        runner.run_until_terminated(stream, store_path, keep).read("words").count() == 0
    )
    query = runner.start(stream, store_path, keep, interval="100 milliseconds")
    try:
        for word in "ab":
            write_table(tmp_path / word, "stopwords", [(word,)])
            (tmp_path / word).rename(tmp_path / "inbox" / word)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(Store(spark, store_path).read("words"), [("a",), ("b",)])
