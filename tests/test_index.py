"""Check which data is read when building, refreshing and searching a stored index."""

import json
import math
from collections import Counter
from datetime import datetime

import pytest

from termloom.jobs import index
from termloom.sources.store import Store
from tests.helpers import assert_rows_equal, write_table

EARLIER = datetime(2024, 1, 1)
LATER = datetime(2024, 2, 1)
FILES = [("a", "the sun sun sea"), ("b", "sea wind"), ("c", "rain")]
CHANGES = [("b", "sun snow"), ("c", None)]
CURRENT_BAGS = [("a", [("sun", 2), ("sea", 1)]), ("b", [("sun", 1), ("snow", 1)])]


def run_index_build(spark, base_dir, files):
    corpus = write_table(
        base_dir / "news.parquet", "news_files", [(*f, EARLIER) for f in files]
    )
    stopwords = write_table(base_dir / "stopwords.parquet", "stopwords", [("the",)])
    return index.build_index(spark, corpus, stopwords, f"{base_dir}/store")


def run_index_refresh(spark, base_dir, files, first_id=0):
    rows = [(change_id, *file, LATER) for change_id, file in enumerate(files, first_id)]
    changes = write_table(
        base_dir / f"changes-{first_id}.parquet", "news_changes", rows
    )
    return index.refresh_index(
        spark, changes, f"{base_dir}/stopwords.parquet", f"{base_dir}/store"
    )


def corrupt_files(*paths):
    # Deliberately corrupt these files so that any scan of them fails.
    for path in paths:
        path.write_bytes(b"not Parquet")


def expected_postings(bags, n_docs):
    df = Counter(term for _, bag in bags for term, _ in bag)
    for name, bag in bags:
        weights = [
            (1 + math.log10(tf)) * math.log10(n_docs / df[term]) for term, tf in bag
        ]
        for (term, tf), weight in zip(bag, weights):
            yield term, name, tf, weight, weight / (math.hypot(*weights) or 1)


def test_build_reads_corpus_once(spark, tmp_path, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_read_corpus = index.read_corpus

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_corpus_spy(*args, **kwargs):
        corpus_df = original_read_corpus(*args, **kwargs)
        return corpus_df.mapInArrow(count_rows, corpus_df.schema)

    monkeypatch.setattr(index, "read_corpus", read_corpus_spy)
    assert run_index_build(spark, tmp_path, FILES).count() == 4
    assert rows_read.value == len(FILES)


def test_refresh_does_not_read_old_postings(spark, tmp_path):
    run_index_build(spark, tmp_path, FILES)
    corrupt_files(*tmp_path.glob("store/postings/*/part-*"))
    assert_rows_equal(
        run_index_refresh(spark, tmp_path, CHANGES), expected_postings(CURRENT_BAGS, 2)
    )


def test_search_after_refresh_does_not_read_corpus_or_old_postings(spark, tmp_path):
    run_index_build(spark, tmp_path, FILES)
    corrupt_files(tmp_path / "news.parquet", *tmp_path.glob("store/postings/*/part-*"))
    run_index_refresh(spark, tmp_path, CHANGES)
    queries = write_table(
        tmp_path / "queries.parquet", "query_files", [(1, "snow"), (2, None)]
    )
    assert_rows_equal(
        index.search_index(spark, queries, f"{tmp_path}/store"),
        [(1, 1, "b", 1.0), (1, 2, "a", 0.0), (2, 1, "a", 0.0), (2, 2, "b", 0.0)],
    )


def test_refresh_backfills_missing_bags_from_postings(spark, tmp_path):
    run_index_build(spark, tmp_path, FILES)
    manifest = json.loads((tmp_path / "store/commits/0000000001.json").read_text())
    manifest["tables"].pop("bags")
    (tmp_path / "store/commits/0000000002.json").write_text(json.dumps(manifest))
    assert_rows_equal(
        run_index_refresh(spark, tmp_path, CHANGES), expected_postings(CURRENT_BAGS, 2)
    )
    assert "bags" in Store(spark, f"{tmp_path}/store")


@pytest.mark.usefixtures("any_scale")
def test_refresh_merges_stored_vectors_with_duplicate_or_null_names(spark, tmp_path):
    named_files = [
        ("a", "sun sea"),
        ("a", "sun sun"),
        ("b", "fog"),
        ("b", "fog"),
        ("c", None),
        ("d", ""),
    ]
    run_index_build(spark, tmp_path, [*named_files, (None, "wind"), (None, "sea")])
    bags = [("a", [("sea", 1), ("sun", 1), ("sun", 2)]), ("b", [("snow", 1)])]
    null_name_bag = [("sea", 1), ("wind", 1)]
    inserted_bag = [("hail", 1)]
    assert_rows_equal(
        run_index_refresh(spark, tmp_path, [("b", "snow"), (None, "hail")]),
        expected_postings([*bags, (None, null_name_bag), (None, inserted_bag)], 8),
    )
    assert_rows_equal(
        run_index_refresh(spark, tmp_path, [("d", None)], first_id=2),
        expected_postings([*bags, (None, null_name_bag + inserted_bag)], 7),
    )


def test_empty_index_supports_insert_then_delete(spark, tmp_path):
    run_index_build(spark, tmp_path, [])
    assert_rows_equal(
        run_index_refresh(spark, tmp_path, [("a", "sun")]), [("sun", "a", 1, 0.0, 0.0)]
    )
    assert_rows_equal(run_index_refresh(spark, tmp_path, [("a", None)], first_id=1), [])
