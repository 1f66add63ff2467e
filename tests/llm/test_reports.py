"""Check reports end to end against Python, using synthetic data with ties, nulls and duplicates."""

import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from termloom.llm import queries
from termloom.sources.tables import table_path
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpora import (
    is_held_out,
    random_words,
    make_documents_df,
    with_clashing_columns,
)

PASSAGE = random_words("passage", 14)
ITEMS = [
    (10, " ".join(PASSAGE)),
    (9, " ".join(PASSAGE[2:13]).upper()),
    (3, "Ça va"),
    (4, None),
]
TEXTS = [
    None,
    "",
    " ",
    "\t\n",
    "a b",
    "a \r\n b",
    "a b ",
    "A b",
    "a\xa0b",
    "a b",
    "ça va, Ça-va",
]
TEXTS += [
    " ".join(random_words(n, 5) + PASSAGE[:n] + random_words(-n, 5))
    for n in range(8, 15)
]
TEXTS += [" ".join(random_words("long", 40_000) + [suffix]) for suffix in "xyx"]
TEXTS += [" ".join(random_words(i % 50, 20, n_distinct=30)) for i in range(60)]
DOCUMENTS = list(zip(random.Random(0).sample(range(-50, 500), len(TEXTS)), TEXTS))


def write_input_tables(spark, data_dir, labels):
    tables = {
        "documents": with_clashing_columns(make_documents_df(spark, DOCUMENTS)),
        "benchmark": make_df(spark, "item_id bigint, text string", ITEMS),
        "labels": make_df(spark, "doc_id bigint, quality int", labels),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(data_dir, name))
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    labels = [(doc_id, doc_id % 2) for doc_id, _ in DOCUMENTS]
    return write_input_tables(spark, tmp_path_factory.mktemp("reports"), labels)


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_exact_duplicates(spark, folder):
    groups = defaultdict(list)
    for doc_id, text in DOCUMENTS:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    expected = [
        (doc_id, min(ids), len(ids), doc_id == min(ids), digest(text))
        for text, ids in groups.items()
        for doc_id in ids
    ]
    assert_rows_equal(queries.exact_duplicates(spark, folder), expected)


def test_benchmark_overlap(spark, folder):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    items = [
        (str(item_id), tokenize(text)) for item_id, text in ITEMS if tokenize(text)
    ]
    ngrams = [
        (item_id, tokens[i : i + 10])
        for item_id, tokens in items
        for i in range(max(len(tokens) - 9, 1))
    ]
    expected = []
    for doc_id, text in DOCUMENTS:
        tokens, matched_positions, matched_ids = tokenize(text), set(), set()
        for item_id, ngram in ngrams:
            for start in range(len(tokens)):
                if tokens[start : start + len(ngram)] == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
        ids_digest = digest(",".join(sorted(matched_ids)))
        expected.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                len(matched_ids),
                ids_digest,
                bool(matched_positions),
            )
        )
    assert_rows_equal(queries.benchmark_overlap(spark, folder), expected)


def test_training_shards(spark, folder):
    actual = queries.training_shards(spark, folder).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in DOCUMENTS]
    assert_rows_equal(
        [row[:3] for row in actual],
        [(i, len(x) + 8, zlib.crc32(x)) for i, x in encoded],
    )
    shard_sizes = Counter(
        position % queries.N_SHARDS for position in range(len(DOCUMENTS))
    )
    expected_slots = [
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    ]
    assert_rows_equal([(row.shard, row.slot) for row in actual], expected_slots)


def test_quality_scores_ignore_held_out_labels(spark, folder, tmp_path):
    flipped_labels = [
        (doc_id, (doc_id + is_held_out(doc_id)) % 2) for doc_id, _ in DOCUMENTS
    ]
    baseline = queries.quality_scores(spark, folder).collect()
    assert_rows_equal(
        queries.quality_scores(
            spark, write_input_tables(spark, tmp_path, flipped_labels)
        ),
        baseline,
    )
    assert_rows_equal(
        [row[:2] for row in baseline], [(i, is_held_out(i)) for i, _ in DOCUMENTS]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in baseline
    )
