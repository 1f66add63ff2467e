"""Check the source audit against a dense Python reference implementation on synthetic data."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from termloom.llm import queries, sql
from termloom.llm.copies import DeduplicatedTexts, distinct_texts
from termloom.llm.kernels.chi_square import SparseDistributions, chi_square_divergences
from termloom.llm.source_divergence import SCALE, audit_sources
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpora import run_sql, with_clashing_columns

SCHEMA = "lang string, source string, text string"
TERM_PATTERN = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(rows, top_terms=200):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_frequencies = defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM_PATTERN.findall((text or "").encode().lower())
        term_counts[lang or ""][source or ""].update(terms)
        doc_frequencies[lang or ""].update(set(terms))
    for lang, sources in term_counts.items():
        vocabulary = [term for term, df in doc_frequencies[lang].items() if df >= 3]
        lang_dist = smoothed_shares(sum(sources.values(), Counter()), vocabulary)
        source_dists = {
            source: smoothed_shares(counts, vocabulary)
            for source, counts in sources.items()
        }
        for source, p in source_dists.items():
            other_dists = {
                name.encode(): q for name, q in source_dists.items() if name != source
            }
            divergences = {
                name: sum((p[t] - q[t]) ** 2 // q[t] for t in q)
                for name, q in other_dists.items()
            }
            overrepresented = (
                t for t in vocabulary if sources[source][t] and p[t] > lang_dist[t]
            )
            terms = {
                t: (p[t] - lang_dist[t]) ** 2 // lang_dist[t] for t in overrepresented
            }
            yield from ((lang, source, "pair", *row) for row in rank_items(divergences))
            yield from (
                (lang, source, "term", *row) for row in rank_items(terms)[:top_terms]
            )


def smoothed_shares(counts, vocabulary):
    total = sum(counts[term] + 1 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}


def rank_items(scores):
    sorted_items = sorted(scores, key=lambda item: (-scores[item], item))
    return [
        (item.decode(), scores[item], rank) for rank, item in enumerate(sorted_items, 1)
    ]


def test_report_matches_reference_sql(spark, sample):
    result = queries.source_divergences(spark, sample)
    columns, expected = run_sql(sample, sql.SOURCE_DIVERGENCES)
    assert result.columns == columns
    assert_rows_equal(result, expected)


@pytest.mark.usefixtures("large_scale")
def test_duplicates_across_many_sources_with_small_tiles(spark):
    rng = random.Random(0)
    words = [a + b for a in "abcDÉ" for b in "xyZß𠮷～"]
    texts = [
        " ".join(rng.choices(words, range(30), k=rng.randint(0, 9))) for _ in range(60)
    ]
    texts += [texts[1]] * 30
    rows = [
        (rng.choice("ab"), f"s{rng.randrange(11)}", rng.choice(texts))
        for _ in range(200)
    ]
    actual = audit_sources(
        make_df(spark, SCHEMA, rows), top_terms=4, tile_sources=4, tile_terms=7
    )
    assert_rows_equal(actual, list(brute_force(rows, top_terms=4)))


def test_handles_edge_case_rows(spark):
    rows = [
        *[("en", "twin", "One two1two_É é")] * 3,
        *[("en", "Twin", "One two1two_É é")] * 3,
        ("en", None, "one " * 700_000 + "two"),
        ("en", "", "two rare"),
        ("en", "silent", None),
        (None, "a", "too few"),
        ("", "b", ""),
        *[("alone", "a", "word")] * 3,
        # The first two rows would collide if language and text were naively concatenated.
        *[("x", "a", "yz"), ("xy", "a", "z"), ("x", "b", "w"), ("xy", "b", "w")] * 3,
    ]
    documents = with_clashing_columns(make_df(spark, SCHEMA, rows)).selectExpr(
        "*", "1 AS digest"
    )
    expected = list(brute_force(rows))
    assert ("", "a", "pair", "b", 0, 1) in expected
    assert_rows_equal(audit_sources(documents), expected)


def test_handles_empty_input(spark):
    assert audit_sources(make_df(spark, SCHEMA, [])).collect() == []


def test_deduplicates_texts_per_language(spark):
    rows = [("en", source, "copied") for source in "aaabc"] + [("fr", "a", "copied")]
    documents = make_df(spark, SCHEMA, rows)
    deduplicated = DeduplicatedTexts.of(documents).texts.selectExpr(
        "lang", "sort_array(copies)"
    )
    assert_rows_equal(
        deduplicated, [("en", [("a", 3), ("b", 1), ("c", 1)]), ("fr", [("a", 1)])]
    )
    assert_rows_equal(distinct_texts(documents), [("en", "copied"), ("fr", "copied")])


def test_splits_long_source_list_across_rows(spark):
    documents = make_df(
        spark, SCHEMA, [("en", str(i), "everywhere") for i in range(200)]
    )
    source_lists = [
        row.copies
        for row in DeduplicatedTexts.of(documents, sources_per_row=20).texts.collect()
    ]
    assert max(map(len, source_lists)) < 40
    assert sorted(
        int(entry.source) for entries in source_lists for entry in entries
    ) == list(range(200))


def test_max_divergence_is_exact():
    def make_point_mass(term_id):
        return SparseDistributions(
            np.array([1]), np.array([0]), np.array([term_id]), np.array([SCALE])
        )

    contributions = (SCALE - 1) ** 2, (SCALE - 1) ** 2 // SCALE
    assert chi_square_divergences(
        make_point_mass(0), make_point_mass(1), 10**12
    ).tolist() == [[sum(contributions)]]
