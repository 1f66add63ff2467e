"""Test the forward algorithm against exhaustive segmentation, and held-out language ID accuracy."""

import math
import random
import re
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from termloom.llm import queries
from termloom.llm.kernels.lattice import PieceTrie, expected_counts, log_likelihoods
from termloom.llm.language_id import LanguageModel, filter_by_language, load_pieces
from tests.helpers import make_df, read_records
from tests.llm.corpora import (
    has_clashing_columns,
    is_held_out,
    make_documents_df,
    with_clashing_columns,
)

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"bab", b" abba"]
LABELLED_SCHEMA = "lang string, text string"


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def test_lattice_sums_over_all_segmentations():
    rng, trie = random.Random(0), PieceTrie(PIECES)
    words = [bytes(rng.choices(b"ab", k=rng.randint(1, 9))) for _ in range(80)]
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 3).T
    likelihoods = []
    piece_counts = np.zeros(len(PIECES))
    for count, word in enumerate(words):
        paths = {
            tuple(x): probabilities[x].prod(axis=0) for x in segmentations(b" " + word)
        }
        likelihoods.append(sum(paths.values()))
        for path, probability in paths.items():
            np.add.at(
                piece_counts, list(path), count * probability[0] / likelihoods[-1][0]
            )
    assert log_likelihoods(pa.array(words), trie, probabilities) == pytest.approx(
        np.log(likelihoods)
    )
    actual = expected_counts(
        pa.array(words), np.arange(len(words)), trie, probabilities[:, 0]
    )
    assert actual == pytest.approx(piece_counts)


def forward(word, log_probs):
    """Return a word's log-likelihood over all segmentations, given per-piece ``log_probs``."""
    word, log_alpha, max_piece_len = b" " + word, [0.0], max(map(len, log_probs))
    for end in range(1, len(word) + 1):
        starts = [
            i
            for i in range(max(end - max_piece_len, 0), end)
            if word[i:end] in log_probs
        ]
        log_alpha.append(
            np.logaddexp.reduce([log_alpha[i] + log_probs[word[i:end]] for i in starts])
        )
    return log_alpha[-1]


def test_lattice_scores_long_words_without_truncation():
    rng, pieces = random.Random(1), load_pieces()
    alphabets = "ab", "etaoinshr", "детьми", "的一是不了𠮷"
    words = ["".join(rng.choices(letters, k=10_000)).encode() for letters in alphabets]
    words += [b"a" * 40_000, b"a"]
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(pieces)), 2).T
    log_probs = dict(zip(pieces, np.log(probabilities)))
    trie = PieceTrie(pieces)
    expected = np.array([forward(word, log_probs) for word in words])
    assert log_likelihoods(pa.array(words), trie, probabilities) == pytest.approx(
        expected, 1e-12
    )

    piece_counts = expected_counts(
        pa.array(words), np.ones(len(words)), trie, probabilities[:, 0]
    )
    assert piece_counts @ list(map(len, pieces)) == pytest.approx(
        sum(len(word) + 1 for word in words)
    )


def test_distinguishes_hundreds_of_languages_and_picks_first_on_ties(spark):
    words = ["".join(letters) for letters in combinations(ascii_lowercase, 2)][:300]
    labelled = [
        (f"l{i:03}", f"{word} " * 20) for i, word in enumerate([*words, words[0]])
    ]
    df = make_df(spark, LABELLED_SCHEMA, labelled)
    pieces = [bytes([byte]) for byte in range(256)]
    model = LanguageModel.fit(df, pieces, iterations=1)
    predictions = dict(df.select("lang", model.identify("text").lang).collect())
    assert predictions == {lang: lang for lang, _ in labelled} | {"l300": "l000"}


def test_document_languages_match_model_and_ignore_held_out_labels(
    spark, sample, tmp_path
):
    documents = queries.read(spark, sample, "documents")
    model = queries.fit_language_model(documents)
    relabelled = when(queries.is_held_out(), "other").otherwise(col("lang"))
    documents.withColumn("lang", relabelled).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = {
        row.doc_id: row
        for row in queries.document_languages(spark, str(tmp_path)).collect()
    }

    log_probs = dict(zip(load_pieces(), np.log(model.probabilities)))
    rows_with_letters = [
        row
        for row in read_records(sample, "documents")
        if any(map(str.isalpha, row["text"]))
    ]
    for row in sorted(rows_with_letters, key=lambda row: len(row["text"]))[:30]:
        words = re.findall(rb"[a-z\x80-\xff]+", row["text"].lower().encode())
        log_joint = model.log_priors + sum(forward(word, log_probs) for word in words)
        posterior = np.exp(log_joint - np.logaddexp.reduce(log_joint))[
            : len(model.languages)
        ]
        assert (
            predictions[row["doc_id"]].lang_pred == model.languages[posterior.argmax()]
        )
        assert predictions[row["doc_id"]].score == pytest.approx(posterior.max())


def test_filters_out_unseen_scripts_and_gibberish(spark, sample):
    rng = random.Random(2)
    gibberish = ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(30)]
    unknown_texts = [
        "今天天气很好，我们一起去公园散步。",
        "Погода была хорошая.",
        " ".join(gibberish),
    ]
    documents = queries.read(spark, sample, "documents")
    high_quality_df = documents.join(
        queries.read(spark, sample, "labels").filter("quality = 1"), "doc_id"
    )
    unknown_df = make_documents_df(spark, [(-1, text) for text in unknown_texts])
    combined_df = high_quality_df.select(unknown_df.columns).union(unknown_df)
    model = queries.fit_language_model(documents)
    retained_ids = [
        row.doc_id for row in filter_by_language(combined_df, model).collect()
    ]
    assert (
        -1 not in retained_ids and len(retained_ids) >= 0.99 * high_quality_df.count()
    )


def test_predicts_languages_of_held_out_documents(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in read_records(sample, "documents")}
    predictions = queries.document_languages(spark, sample).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )


def test_handles_edge_case_rows(spark):
    labelled = [
        *[("en", "The weather was fine and they went out with the children.")] * 2,
        ("en", "Do you know where they went?"),
        ("ru", "Погода была хорошая, и они пошли гулять с детьми."),
        ("xx", "1234"),
        ("xx", None),
        (None, "sans étiquette"),
    ]
    model = LanguageModel.fit(
        make_df(spark, LABELLED_SCHEMA, labelled), load_pieces(), max_rows=1
    )
    assert model.languages == ["en", "ru"]

    texts = ["THEY WENT", "детьми" * 50_000, "the " * 2000 + "погода " * 3000]
    texts += [None, "", "12 — 34 😀"]
    documents = with_clashing_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    predictions = [row[0] for row in documents.select(model.identify("text")).collect()]
    assert [pred.lang for pred in predictions] == [
        "en",
        "ru",
        "ru",
        "und",
        "und",
        "und",
    ]
    assert all(
        math.isclose(pred.score, pred.lang != "und", abs_tol=0.01)
        for pred in predictions
    )

    filtered_df = filter_by_language(documents, model, ["en"])
    [row] = filtered_df.collect()
    assert (
        filtered_df.columns == documents.columns
        and row.text == texts[0]
        and has_clashing_columns(row)
    )


def test_model_without_training_data_predicts_undetermined(spark):
    model = LanguageModel.fit(make_df(spark, LABELLED_SCHEMA, []), PIECES)
    documents = make_documents_df(spark, [(1, "abba"), (2, "12"), (3, None)])
    assert documents.select(model.identify("text")).first()[0] == ("und", 0.0)
    with pytest.warns(UserWarning, match="no text had a language"):
        assert filter_by_language(documents, model).collect() == [(1, "abba")]
