"""Test quality metrics against plain Python and filtering against labels. Texts are synthetic."""

import math
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import lit

from termloom.llm import queries
from termloom.llm.quality_rules import (
    LanguageReferences,
    QualityRules,
    apply_quality_rules,
)
from termloom.llm.text_measures import CHARACTER_CLASSES, class_histogram
from tests.helpers import assert_rows_equal, make_df, read_records
from tests.llm.corpora import has_clashing_columns, random_words, with_clashing_columns

SCHEMA = "doc_id bigint, text string, lang string"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
DIGITS_TO_LETTERS = str.maketrans("0123456789", "abcdefghij")


def expected_base_counts(text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    n_symbols, n_dup_lines = sum(c in "#*$%&|<>" for c in text), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


def jensen_shannon_distance(counts, reference):
    def entropy(probs):
        return -sum(x * math.log2(x) for x in probs if x)

    observed = [count / sum(counts) for count in counts]
    mixture = [(p + q) / 2 for p, q in zip(observed, reference)]
    return math.sqrt(entropy(mixture) - (entropy(observed) + entropy(reference)) / 2)


def generate_text(seed, n_words, stopwords=("the", "of", "and")):
    rare_words = [
        word.translate(DIGITS_TO_LETTERS) for word in random_words(seed, n_words // 2)
    ]
    return " ".join(
        f"{stopwords[i % len(stopwords)]} {word}" for i, word in enumerate(rare_words)
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [(i, generate_text(i, 200), "en") for i in range(20)]
    rows += [(i, generate_text(i, 200, ("le", "de", "et")), None) for i in range(20)]
    rows += [
        (0, "SPAM!! " * 50_000, "en"),
        *[(0, "$$$ BUY NOW", "en")] * 100,
        (0, "few", "xx"),
    ]
    return LanguageReferences.fit(make_df(spark, SCHEMA, rows), n_common=3)


def test_quality_verdicts_match_expected_counts_and_retain_good_documents(
    spark, sample, capsys
):
    result = queries.quality_verdicts(spark, sample)
    result.explain()
    assert not regex.search("Python|Arrow|Pandas", capsys.readouterr().out)
    actual = result.select("doc_id", *COUNT_COLUMNS, "kept").collect()
    expected = [
        (row["doc_id"], *expected_base_counts(row["text"]))
        for row in read_records(sample, "documents")
    ]
    assert_rows_equal([row[:-1] for row in actual], expected)

    assert not any(row.kept for row in actual if row.base_failed)
    labels = {row["doc_id"]: row["quality"] for row in read_records(sample, "labels")}
    confusion_matrix = Counter(
        (labels.get(x.doc_id), x.kept) for x in actual if not x.base_failed
    )
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 3 * confusion_matrix[0, True]


def test_references_are_robust_to_duplicated_and_long_spam(references):
    references_by_lang = {row.lang: row for row in references.table.collect()}
    assert references_by_lang["en"].n_texts == 22
    assert references_by_lang["en"].common_words == ["the", "and", "of"]
    assert references_by_lang[None].common_words == ["le", "de", "et"]
    assert sum(references_by_lang["en"].class_shares[:2]) == pytest.approx(1)
    assert sum(references_by_lang["en"].word_shares) == pytest.approx(1)


@pytest.mark.usefixtures("any_scale")
def test_rejects_character_and_word_distribution_outliers(spark, references):
    good_text = generate_text("new", 300)
    cases = {
        "good": (good_text, "en", True),
        "shouted": (good_text.upper(), "en", False),
        "keywords": (" ".join(good_text.split()[1::2]), "en", False),
        "foreign": (good_text, None, False),
        "no language": (generate_text("new", 300, ("le", "de", "et")), None, True),
        "too short to judge": ("A B C D E F G H I J", "en", True),
        "too few texts for a reference": (good_text.upper(), "xx", True),
        "unknown language": (good_text.upper(), "yy", True),
    }
    rows = [(name, *case[:2]) for name, case in cases.items()]
    documents = make_df(spark, "id string, text string, lang string", rows)
    actual = {
        row.id: row for row in apply_quality_rules(documents, references).collect()
    }
    assert {name: row.kept for name, row in actual.items()} == {
        k: v[2] for k, v in cases.items()
    }
    assert (
        actual["too short to judge"][-2:]
        == actual["unknown language"][-2:]
        == (None, None)
    )

    english = references.table.where("lang = 'en'").first()
    class_counts = [len(good_text) - 299, 299, 0, 0, 0, 0, 0, 0]
    expected = jensen_shannon_distance(
        class_counts, english.class_shares
    ), jensen_shannon_distance([50] * 3 + [150], english[-1])
    assert actual["good"][-2:] == pytest.approx(expected)


def test_each_character_maps_to_exactly_one_class(spark):
    [counts] = (
        spark.range(1).select(class_histogram(lit("aß\n\xa0É𠮷́٣#😀.\0\x85"))).first()
    )
    expected = dict.fromkeys(CHARACTER_CLASSES, 2) | {
        "uppercase": 1,
        "digit": 1,
        "punctuation": 1,
    }
    assert counts == list(expected.values())


def test_handles_edge_case_rows(spark):
    long_words = random_words(0, 150_000)
    texts = [
        None,
        "",
        " \n\t",
        "a\n\na\n \n \na\r\na\n\xa0\n\xa0",
        "x " * 5,
        "x " * 6,
        "<𠮷>|&",
    ]
    texts += [" ".join(long_words + long_words[:7]), "1 2 3 4 5 6 7 8 9 10"]
    texts += [" ".join(long_words[:n] + long_words[:5]) for n in (44, 45)]
    rows = [(None, text, lang) for text in texts for lang in ("en", None)] + [
        (1, "a", "en")
    ] * 2
    documents = with_clashing_columns(make_df(spark, SCHEMA, rows)).selectExpr(
        "*", "'old' AS kept"
    )
    actual = apply_quality_rules(documents, rules=QualityRules(guard_texts=1)).collect()
    assert all(map(has_clashing_columns, actual))
    assert {row.kept for row in actual if row.base_failed} == {False}
    assert all(row.kept for row in actual if row.n_words == 10)
    actual_counts = [
        (*row[:3], *(row[name] for name in COUNT_COLUMNS)) for row in actual
    ]
    assert_rows_equal(
        actual_counts, [(*row, *expected_base_counts(row[1])) for row in rows]
    )


def test_handles_empty_input(spark):
    assert apply_quality_rules(make_df(spark, SCHEMA, [])).collect() == []
