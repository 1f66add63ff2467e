"""Test near-duplicate clustering against an all-pairs Jaccard comparison of shingle sets."""

import random
from collections import Counter
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from termloom.llm import hamming_join, near_dedup, queries
from termloom.llm.near_dedup import MinHash, drop_near_duplicates, find_near_duplicates
from tests.helpers import assert_rows_equal, read_records
from tests.llm.corpora import (
    has_clashing_columns,
    random_words,
    make_documents_df,
    with_clashing_columns,
)


def brute_force(rows, n):
    shingles = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        starts = range(max(len(words) - n + 1, bool(words)))
        shingles[doc_id] = {b" ".join(words[i : i + n]) for i in starts}
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if left and 4 * len(left) <= 5 * len(right) and 4 * len(right) <= 5 * len(left):
            overlap = len(left & right)
            if 5 * overlap >= 4 * (len(left) + len(right) - overlap):
                low, high = sorted((component_ids[a], component_ids[b]))
                component_ids = {
                    i: low if c == high else c for i, c in component_ids.items()
                }
    return [(i, len(shingles[i]), c, i == c) for i, c in component_ids.items()]


def apply_random_edits(words, n_edits, seed):
    edit_positions = set(random.Random(seed).sample(range(0, len(words), 3), n_edits))
    return " ".join(
        f"{word}-{seed}" if i in edit_positions else word
        for i, word in enumerate(words)
    )


@pytest.fixture
def n_candidates(monkeypatch):
    """Record the number of candidate pairs passed to each exact verification call."""
    counts = []
    original_confirmed = near_dedup._confirmed

    def spy_confirmed(pairs, *args):
        counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", spy_confirmed)
    return counts


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(bits=2, chunks=4, chunk_size=9, chunk_errors=2)]
)
def test_signatures_within_max_distance_share_a_join_key(minhash):
    sketches = minhash.unpack(
        minhash.sketch(pa.array(["some text"] * 300)).field("sketch")
    ).copy()
    rng = np.random.default_rng(0)
    # Worst case: spread the mismatches as evenly as possible across chunks.
    for signature in sketches["signature"][1:]:
        positions = rng.permuted(
            np.arange(minhash.n_hashes).reshape(minhash.chunks, -1), axis=1
        )
        signature[rng.permutation(positions).T.ravel()[: minhash.max_distance]] ^= 1
    keys = minhash.keys(sketches)
    assert (keys == keys[0]).any(axis=1).all()


def test_signatures_estimate_jaccard_similarity():
    minhash = MinHash(shingle_words=1)
    pair = range(90), range(10, 100)
    texts = [
        " ".join(f"{i}-{word}" for word in words) for i in range(400) for words in pair
    ]
    signatures = minhash.unpack(minhash.sketch(pa.array(texts)).field("sketch"))[
        "signature"
    ]
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(126 * 0.2, abs=0.8)
    assert distances.std() == pytest.approx((126 * 0.2 * 0.8) ** 0.5, abs=0.6)
    assert minhash.recall(0.8) > 0.999


def test_near_duplicates_match_brute_force(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_records(sample, "documents")]
    assert_rows_equal(queries.near_duplicates(spark, sample), brute_force(rows, 2))


def test_handles_chains_and_dense_clusters_near_threshold_with_small_tiles(
    spark, large_scale, monkeypatch
):
    monkeypatch.setattr(hamming_join, "_CROWDED", 6)
    rng = random.Random(3)
    words = random_words(0, 400)
    boilerplate = random_words(1, 22)
    chain = [" ".join(words[i : i + 100]) for i in (0, 11, 22, 33, 44, 56, 67, 78)]
    cluster = [
        " ".join(boilerplate + rng.choices("abcdef", k=rng.randint(4, 7)))
        for _ in range(90)
    ]
    texts = chain + cluster
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = brute_force(rows, 2)
    assert 5 < sum(row[-1] for row in expected) < 80
    result = find_near_duplicates(
        make_documents_df(spark, rows), MinHash(shingle_words=2), block_rows=8
    )
    assert_rows_equal(result, expected)


def test_dense_clusters_need_few_comparisons_per_document(spark, n_candidates):
    """Variants match only their original, so the cluster missing its original stays unlinked."""
    linked = random_words(4, 300)
    unlinked = random_words(5, 300)
    texts = [
        apply_random_edits(words, 12, seed)
        for words in (linked, unlinked)
        for seed in range(300)
    ]
    rows = [*enumerate(texts), (600, " ".join(linked))]
    result = find_near_duplicates(
        make_documents_df(spark, rows), MinHash(shingle_words=2)
    )
    assert_rows_equal(result, brute_force(rows, 2))
    assert sum(n_candidates) < 3 * len(rows)


def test_comparisons_scale_linearly_for_templated_pages(spark, monkeypatch):
    leader_comparisons = Counter()
    tile_comparisons = Counter()
    attach_to_ends = hamming_join.attach_to_ends
    compare_tiles = hamming_join._compare_tiles

    def spy_attach_to_ends(pairs, *args):
        leader_comparisons[n_pages] += pairs.count()
        return attach_to_ends(pairs, *args)

    def spy_compare_tiles(tiles, *args):
        tile_comparisons[n_pages] += sum(
            comb(n, 2) for (n,) in tiles.selectExpr("size(members)").collect()
        )
        return compare_tiles(tiles, *args)

    monkeypatch.setattr(hamming_join, "attach_to_ends", spy_attach_to_ends)
    monkeypatch.setattr(hamming_join, "_compare_tiles", spy_compare_tiles)
    for n_pages in (1000, 2000):
        pages = [
            random_words("template", 150) + random_words(i, 30) for i in range(n_pages)
        ]
        duplicates = {n_pages + i: i for i in range(0, n_pages, 50)}
        rows = [(i, " ".join(words)) for i, words in enumerate(pages)]
        rows += [
            (duplicate_id, " ".join(pages[i][:-10]))
            for duplicate_id, i in duplicates.items()
        ]
        result = find_near_duplicates(
            make_documents_df(spark, rows), MinHash(shingle_words=2)
        )
        assert (
            dict(result.filter("NOT kept").select("doc_id", "component_id").collect())
            == duplicates
        )
    total_comparisons = leader_comparisons + tile_comparisons
    assert (
        total_comparisons[2000] <= 2.5 * total_comparisons[1000]
        and tile_comparisons[2000] < 2000
    )


def test_handles_edge_case_rows(spark):
    long_words = random_words(6, 100_000)
    rows = [
        *[(2, "Only Three words")] * 2,
        (None, "only  three\nWORDS"),
        (2, "another text under that id"),
        (3, "É"),
        (4, "é"),
        *[(5, None)] * 2,
        (6, ""),
        (7, " \t"),
        (9, " ".join(long_words)),
        (8, " ".join(long_words[:90_000])),
        (10, " ".join(long_words[:50_000])),
    ]
    documents = with_clashing_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(documents)
    actual = deduplicated_df.collect()
    assert deduplicated_df.columns == documents.columns and all(
        map(has_clashing_columns, actual)
    )
    expected = [row for row in rows[1:] if row[0] not in (None, 9)]
    assert_rows_equal([row[:2] for row in actual], expected)


def test_duplicate_rows_are_reduced_before_shuffle(spark):
    other_rows = [(i, " ".join(random_words(i, 20))) for i in range(2, 50)] + [
        (50, " ")
    ] * 3
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [(1, "the same row")] * 3_000 + other_rows)
    )
    assert_rows_equal(deduplicated_df, [(1, "the same row"), *other_rows])
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString().splitlines()
    assert any("WindowGroupLimit" in node and "Partial" in node for node in plan)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
