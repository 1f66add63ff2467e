"""Tests for readers, output folders and the snapshot store."""

import gzip
import os
import threading
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from termloom.jobs.corpus import ingest_corpus
from termloom.operators.changes import newest_versions
from termloom.plans import corpus, saved_queries, search
from termloom.sources import files, folders, sinks
from termloom.sources.paths import FilePath
from termloom.sources.store import Store, read_resolved, updating
from tests.helpers import (
    assert_rows_equal,
    executed_plan_nodes,
    make_df,
    settings,
    shuffle_row_counts,
    write_files,
    write_table,
)


def test_read_corpus_preserves_file_names_and_contents(spark, tmp_path):
    names = [
        "a.txt",
        "b c.txt",
        "d+e.txt",
        "f%20g.txt",
        "É.TXT",
        "[1]*.txt",
        "plain.gz",
        "k=v",
    ]
    visible_files = {name: f"{name}\r\n𠮷\r\n" for name in names} | {
        "empty %41+é [2]": ""
    }
    hidden_files = {".hidden": "x", "_meta": "x", "_a=b": "x"}
    folder = write_files(tmp_path, visible_files | hidden_files)
    assert_rows_equal(files.read_corpus(spark, folder), visible_files.items())
    selected_docs = files.read_corpus(
        spark, folder, ["[1]*.txt", "f%20g.txt", "missing"]
    )
    assert_rows_equal(
        selected_docs.select("file_name"), [("[1]*.txt",), ("f%20g.txt",)]
    )
    assert len(selected_docs.inputFiles()) == 2
    assert files.read_corpus(spark, folder, ["missing"]).count() == 0


def test_large_folder_is_listed_and_read_in_batches(spark, tmp_path, monkeypatch):
    contents = {f"{i}.txt": "text" * (i % 4) for i in range(25)}
    folder = write_files(tmp_path, contents)
    write_files(tmp_path / "subfolder", {"inner.txt": "no document"})
    listed_files = []
    progress = []
    list_files = FilePath.files
    read_part = folders._read_part

    def spy_list_files(path):
        return (listed_files.append(file) or file for file in list_files(path))

    def spy_read_part(session, part):
        progress.append((len(listed_files), len(part)))
        return read_part(session, part)

    monkeypatch.setattr(folders, "FILES_PER_PART", 10)
    monkeypatch.setattr(FilePath, "files", spy_list_files)
    monkeypatch.setattr(folders, "_read_part", spy_read_part)
    assert_rows_equal(files.read_corpus(spark, folder), contents.items())
    assert progress == [(10, 10), (20, 10), (25, 5)]


def test_large_mounted_folder_is_read_only_by_executors(spark, tmp_path, monkeypatch):
    contents = {f"[{i}] %41+É.txt": "𠮷\r\n" * (i % 9) for i in range(60)}
    folder = write_files(tmp_path, contents | {".hidden": "x", "_meta": "x"})
    with monkeypatch.context() as patch:
        patch.setattr(
            "termloom.sources.paths.ListedFile.of",
            lambda _: pytest.fail("slow listing"),
        )
        patch.setattr(folders, "_BATCH_BYTES", 100, raising=False)
        documents = files.read_corpus(spark, folder, with_times=True)
        rows = documents.collect()
    assert not documents.inputFiles()
    assert_rows_equal([row[:2] for row in rows], contents.items())

    for module in ("paths", "folders"):
        monkeypatch.setattr(f"termloom.sources.{module}.MOUNTED", "elsewhere:")
    assert_rows_equal(files.read_corpus(spark, folder, with_times=True), rows)


def test_large_folder_is_staged_in_few_files_per_batch(spark, tmp_path, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    contents = {f"{i}.txt": "text" for i in range(6 * parallelism)}
    monkeypatch.setattr(folders, "FILES_PER_PART", 3 * parallelism)
    monkeypatch.setattr(folders, "MOUNTED", "elsewhere:")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        documents = files.read_corpus(spark, write_files(tmp_path, contents))
    assert len(documents.inputFiles()) <= 2 * parallelism
    assert_rows_equal(documents, contents.items())


@pytest.mark.usefixtures("any_scale")
def test_read_corpus_accepts_file_names_as_dataframe(spark, tmp_path, monkeypatch):
    contents = {f"{i}.txt": "text" * (i % 4) for i in range(30)}
    folder = write_files(tmp_path / "corpus", contents)
    table = write_table(tmp_path / "corpus.parquet", "news_files", contents.items())
    selected_names = [*contents][::2]
    write_files(
        tmp_path,
        {"names": "\r\n".join([*selected_names, "0.txt", "missing", "", "../names"])},
    )
    names_df = files.read_names(spark, f"{tmp_path}/names").union(
        spark.sql("SELECT string(NULL)")
    )
    monkeypatch.setattr(folders, "FILES_PER_PART", 10)
    monkeypatch.setattr(
        FilePath, "files", lambda _: pytest.fail("the folder was listed")
    )
    for path in (folder, table):
        assert_rows_equal(
            files.read_corpus(spark, path, names_df),
            [(x, contents[x]) for x in selected_names],
        )


def test_named_files_are_looked_up_concurrently(spark, tmp_path, monkeypatch):
    contents = dict.fromkeys("abcd", "text")
    barrier = threading.Barrier(len(contents), timeout=20)
    file_named = FilePath.file_named

    def blocking_file_named(path, name):
        barrier.wait()
        return file_named(path, name)

    monkeypatch.setattr(FilePath, "file_named", blocking_file_named)
    assert (
        files.read_corpus(spark, write_files(tmp_path, contents), [*contents]).count()
        == 4
    )


def test_large_gzip_among_small_files_is_repartitioned(spark, tmp_path):
    lines_by_file = {f"{i}.json": ["plain"] for i in range(2 * os.cpu_count())}
    lines_by_file |= {
        "small.json.gz": ["packed"] * 5,
        "huge.json.gz": list(map(str, range(40_000))),
    }
    contents = {
        name: "\n".join(lines).encode() for name, lines in lines_by_file.items()
    }
    compressed = {
        name: gzip.compress(contents[name]) for name in contents if name.endswith(".gz")
    }
    folder = write_files(tmp_path, contents | compressed)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        dump = files.read_named_dump(spark, folder)
        assert shuffle_row_counts(files.read_lines(spark, folder)) == [40_000]
        scans = [
            node
            for node in executed_plan_nodes(dump)
            if node.nodeName().startswith("Scan")
        ]
        assert sum(scan.metrics().apply("numFiles").value() for scan in scans) == len(
            lines_by_file
        )
        assert (
            dump.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
            < 10_000
        )
        expected = [
            (i, name, line)
            for name, lines in lines_by_file.items()
            for i, line in enumerate(lines)
        ]
        assert_rows_equal(files.read_numbered_dump(spark, folder), expected)


def test_with_times_returns_modification_time_for_empty_files(spark, tmp_path):
    folder = write_files(tmp_path, {"full": "text", "empty %41+": ""})
    os.utime(tmp_path / "empty %41+", (86_400, 86_400))
    empty_docs = files.read_corpus(spark, folder, with_times=True).filter("text = ''")
    assert empty_docs.collect() == [("empty %41+", "", datetime(1970, 1, 2))]


def test_ingest_skips_empty_files(spark, tmp_path):
    folder = write_files(tmp_path / "in", {"full": "text", "empty": ""})
    assert_rows_equal(
        ingest_corpus(spark, folder, f"{tmp_path}/out"), [("full", "text", 4)]
    )


def test_read_stopwords_strips_only_line_endings(spark, tmp_path):
    write_files(tmp_path, {"stopwords": "the\r\nOf \r\n\r\nwe'll\nthe"})
    assert files.read_stopwords(spark, f"{tmp_path}/stopwords") == {
        "the",
        "Of ",
        "",
        "we'll",
    }


@pytest.mark.parametrize(
    "query",
    [
        corpus.tokenize_corpus,
        corpus.clean_corpus,
        corpus.approx_frequent_words,
        search.central_line_per_doc,
        search.search_with_snippets,
        saved_queries.suggest_query_spelling,
    ],
)
def test_results_are_unchanged_when_stopwords_exceed_memory_limit(
    spark, awkward, monkeypatch, request, query
):
    expected = query(spark, awkward).collect()
    monkeypatch.setattr(files, "STOPWORDS_IN_MEMORY", 2)
    request.getfixturevalue("large_scale")
    assert expected
    assert_rows_equal(query(spark, awkward), expected)


@pytest.mark.parametrize(
    "content, words",
    [(" a\tB,\xa0a\r\nnext", ["a", "B,", "a"]), ("\nnext", []), ("", [])],
)
def test_read_query_uses_only_first_line(spark, tmp_path, content, words):
    write_files(tmp_path, {"query": content})
    assert files.read_query(spark, f"{tmp_path}/query") == words


def test_lines_are_numbered_across_splits(spark, tmp_path):
    content = "".join(f"{i}\n" for i in range(2000))
    compressed = gzip.compress(content.encode())
    folder = write_files(tmp_path, {"a +%.json": content, "b.json.gz": compressed})
    expected = [
        (i, name, str(i)) for name in ("a +%.json", "b.json.gz") for i in range(2000)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert_rows_equal(files.read_numbered_dump(spark, folder), expected)
        filtered_lines = files.read_numbered_dump(spark, folder).filter("line = '1500'")
        assert_rows_equal(filtered_lines.select("line_id"), [(1500,), (1500,)])


@pytest.mark.parametrize("file_format", sinks.FORMAT_OPTIONS)
def test_ranking_is_written_as_single_sorted_file(spark, tmp_path, file_format):
    rows = [(3, None, 0.1), (1, "", None), (2, ' a,"b"\\ 𠮷  ', 1e-12)]
    ranking = make_df(spark, "rank int, line string, score double", rows).repartition(3)
    sinks.write_ranking(ranking, f"{tmp_path}/out", file_format)
    assert len(list(tmp_path.glob("out/part-*"))) == 1
    assert sinks.read_back(ranking, f"{tmp_path}/out", file_format).collect() == sorted(
        rows
    )


def test_overwriting_output_requires_replace_and_keeps_backup(spark, tmp_path):
    output = write_files(tmp_path / "out", {"old": "precious"})
    with pytest.raises(FileExistsError), sinks.output_folder(spark, output):
        pytest.fail("no work may start")
    with pytest.raises(InterruptedError), sinks.output_folder(
        spark, output, replace=True
    ) as staging_dir:
        write_files(Path(staging_dir), {"half": ""})
        raise InterruptedError
    assert [file.name for file in tmp_path.glob("out/*")] == ["old"]

    with sinks.output_folder(spark, output + "/", replace=True) as folder:
        write_files(Path(folder), {"new": ""})
    assert [file.name for file in tmp_path.glob("out/*")] == ["new"]
    assert [file.read_text() for file in tmp_path.glob("out.replaced-*/old")] == [
        "precious"
    ]


def test_aborted_transaction_leaves_store_unchanged(spark, tmp_path):
    root = str(tmp_path)
    with updating(spark, root) as txn:
        txn.write("a", spark.range(1))
        txn.append("b", spark.range(1))
    with pytest.raises(InterruptedError), updating(spark, root) as txn:
        txn.write("a", spark.range(5))
        txn.append("b", spark.range(5))
        txn.properties["done"] = True
        raise InterruptedError
    store = Store(spark, root)
    assert (store.read("a").count(), store.read("b").count(), store.properties) == (
        1,
        1,
        {},
    )
    with pytest.raises(FileNotFoundError):
        store.read("c")


def test_store_reads_latest_commit_and_rejects_conflicting_commit(spark, tmp_path):
    root = str(tmp_path)
    for version in range(1, 12):
        with updating(spark, root) as txn:
            txn.properties["number"] = version
        assert Store(spark, root).properties == {"number": version}
    with pytest.raises(FileExistsError), updating(spark, root) as stale_txn:
        stale_txn.properties["number"] = 0
        with updating(spark, root) as concurrent_txn:
            concurrent_txn.properties["number"] = 12
    assert Store(spark, root).properties == {"number": 12}


def test_appends_do_not_rewrite_existing_rows_until_compaction(spark, tmp_path):
    cumulative_rows, expected = [0], {}
    for batch_id, (start, end) in enumerate(
        [(0, 50_000), *((i, i + 70) for i in range(0, 450, 50))]
    ):
        with updating(spark, str(tmp_path)) as txn:
            columns = (
                "string(id) AS file_name",
                f"{batch_id} AS changed_at",
                "int(NULL) AS change_id",
            )
            txn.append(
                "t", spark.range(start, end, numPartitions=1).selectExpr(*columns)
            )
            txn.append("log", spark.range(batch_id, batch_id + 1, numPartitions=1))
        expected |= dict.fromkeys(map(str, range(start, end)), batch_id)
        cumulative_rows.append(
            sum(pq.read_metadata(f).num_rows for f in tmp_path.glob("t/*/part-*"))
        )
    assert [b - a for a, b in pairwise(cumulative_rows)] == [50_000, *[70] * 9]

    before = Store(spark, str(tmp_path))
    for compact in (False, True):
        current = read_resolved(before, "t", newest_versions, compact)
        assert dict(current.drop("change_id").collect()) == expected
    after = Store(spark, str(tmp_path))
    assert (len(before.live_folders()), len(after.live_folders())) == (20, 2)
    assert (before.read("t").count(), after.read("t").count()) == (
        cumulative_rows[-1],
        50_000,
    )
    assert_rows_equal(after.read("log"), spark.range(10))
