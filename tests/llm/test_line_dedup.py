"""Test winnowing-based line deduplication against a brute-force comparison of line positions."""

import random
from collections import defaultdict
from itertools import combinations

from termloom.llm import line_dedup
from termloom.llm.line_dedup import remove_repeated_lines
from termloom.llm.queries import repeated_lines
from tests.helpers import assert_rows_equal, read_records
from tests.llm.corpora import (
    has_clashing_columns,
    make_documents_df,
    with_clashing_columns,
)


def brute_force(texts, min_lines, min_chars):
    documents = [text.split("\n") for text in texts]
    positions, deleted = defaultdict(list), set()
    for doc_index, lines in enumerate(documents):
        for i, line in enumerate(lines):
            positions[line].append((doc_index, i))
    for (first_doc, i), (later_doc, j) in (
        x for group in positions.values() for x in combinations(group, 2)
    ):
        run = []
        for a, b in zip(documents[first_doc][i:], documents[later_doc][j:]):
            if a != b:
                break
            run.append(a)
        if len(run) >= min_lines or sum(map(len, run)) >= min_chars:
            deleted |= {(later_doc, j + offset) for offset in range(len(run))}
    return [
        "\n".join(line for i, line in enumerate(lines) if (doc_index, i) not in deleted)
        for doc_index, lines in enumerate(documents)
    ]


def test_removes_duplicate_runs_and_preserves_other_lines(spark, any_scale):
    rng = random.Random(1)
    lines = [*"abcdefg", "a line of 23 characters", "another, of 21 or so.", "x" * 40]
    weights = [30, 8, 8, 5, 5, 5, 5, 3, 3, 1]
    texts = [
        "\n".join(rng.choices(lines, weights, k=rng.randint(1, 14))) for _ in range(70)
    ]
    result = remove_repeated_lines(
        make_documents_df(spark, list(enumerate(texts))), 4, 40
    )
    expected = brute_force(texts, 4, 40)
    assert 10 < sum(a != b for a, b in zip(texts, expected)) < 65
    assert_rows_equal(result.select("doc_id", "text"), list(enumerate(expected)))


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    rows = [
        (1, "one\ntwo\nthree"),
        (1, "one\ntwo\nthree"),
        (2, "own\n one\r\n\ntwo\t\nthree\n\nend"),
        (None, "one\ntwo\nthree"),
        (3, "one\ntwo"),
        (4, None),
        (5, ""),
        (6, "\n\n\n"),
        (7, "\n\n\n"),
        (8, long_text),
        (9, f"before\n{long_text}\nafter"),
    ]
    documents = with_clashing_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "'old' AS removed"
    )
    result = remove_repeated_lines(documents)
    actual = result.collect()
    assert result.columns == [*documents.columns, "n_lines", "n_removed"]
    assert all(map(has_clashing_columns, actual))
    assert_rows_equal(
        [
            (row.doc_id, row.text, row.n_lines, row.n_removed, row.removed)
            for row in actual
        ],
        [
            *[(1, "one\ntwo\nthree", 3, 0, [])] * 2,
            (2, "own\nend", 7, 5, [(1, 6)]),
            (None, "", 3, 3, [(0, 3)]),
            (3, "one\ntwo", 2, 0, []),
            (4, None, 0, 0, []),
            (5, "", 0, 0, []),
            (6, "\n\n\n", 4, 0, []),
            (7, "\n\n\n", 4, 0, []),
            (8, long_text, 20_000, 0, []),
            (9, "before\nafter", 20_002, 20_000, [(1, 20_001)]),
        ],
    )


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_repeated_lines_removes_boilerplate_and_preserves_single_brace(spark, tmp_path):
    # These pages and their boilerplate are synthetic test data.
    notice = "All rights reserved by the makers of this made-up page."
    cases = [
        (f"first\n{notice}\nif (a) {{\n}}\nHome\nNews\nTop", None),
        (f"{notice}\nsecond", "second"),
        ("while (b) {\n}\nthird\nHome\nNews\nTop", "while (b) {\n}\nthird"),
        ("fourth\nNews\nTop\nfifth\nfourth", None),
        (" clean\r\n\nTop speed\n", None),
    ]
    rows = [(i, text) for i, (text, _) in enumerate(cases)]
    expected = [(i, cleaned or text) for i, (text, cleaned) in enumerate(cases)]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        repeated_lines(spark, str(tmp_path)).select("doc_id", "text"), expected
    )


def test_repeated_lines_matches_brute_force_with_fewer_fingerprints_than_lines(
    spark, sample, monkeypatch
):
    def normalize_lines(text):
        return "\n".join(
            filter(None, (line.strip(" \t\v\f\r") for line in text.split("\n")))
        )

    fingerprint_dfs = []
    original_shared = line_dedup._shared
    monkeypatch.setattr(
        line_dedup,
        "_shared",
        lambda df: fingerprint_dfs.append(df) or original_shared(df),
    )
    actual = [
        normalize_lines(row.text)
        for row in sorted(repeated_lines(spark, sample).collect())
    ]
    documents = sorted(
        (row["doc_id"], row["text"]) for row in read_records(sample, "documents")
    )
    texts = [normalize_lines(text) for _, text in documents]
    assert actual == brute_force(texts, 3, 50) and actual != texts
    assert fingerprint_dfs[0].count() < sum(text.count("\n") + 1 for text in texts)
