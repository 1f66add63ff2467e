"""Compare named queries with pure Python reference implementations on handwritten edge cases."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from statistics import fmean

import pytest
import regex

from termloom.plans.catalog import named_queries
from termloom.plans.inputs import NEWS_QUERY
from tests import brute_force as plain
from tests.helpers import assert_rows_equal, read_records

DEFINITIONS = {}


def defines(function):
    DEFINITIONS[function.__name__] = function
    return function


def rank_top_k(scores, k=10):
    top_k = sorted(scores.items(), key=lambda item: (-round(item[1], 9), item[0]))[:k]
    return [(rank, key, score) for rank, (key, score) in enumerate(top_k, 1)]


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def load_saved_queries(data):
    rows = read_records(data, "query_files")
    return {
        row["query_id"]: regex.split("[\r\n]", row["text"])[0].split() for row in rows
    }


def compute_dot_products(vectors, query_weights):
    return {
        key: sum((w * v.get(t, 0) for t, w in query_weights), 0.0)
        for key, v in vectors.items()
    }


def compute_keyword_scores(vectors, words):
    return compute_dot_products(vectors, [(word, len(words) ** -0.5) for word in words])


def compute_document_frequencies(documents):
    return Counter(term for tokens in documents.values() for term in set(tokens))


def month(timestamp):
    return timestamp.date().replace(day=1)


def compute_review_stats(reviews):
    ratings = [row["overall"] for row in reviews if row["overall"] is not None]
    return len(reviews), fmean(ratings) if ratings else None


def group_by_product(data, table="reviews"):
    return group_by_key(
        (x for x in read_records(data, table) if x["asin"] is not None),
        lambda x: x["asin"],
    )


def get_min_prices(data):
    priced = [
        row
        for row in read_records(data, "products")
        if None not in (row["asin"], row["price"])
    ]
    return {
        row["asin"]: row["price"]
        for row in sorted(priced, key=lambda row: -row["price"])
    }


def get_product_terms(data):
    stopwords = plain.load_stopwords(data)
    return {
        asin: plain.terms(
            "\n".join(row["review_text"] or "" for row in rows), stopwords
        )
        for asin, rows in group_by_product(data).items()
    }


def get_current_document_terms(data):
    versions = [
        (row["modified_at"], -math.inf, row) for row in read_records(data, "news_files")
    ]
    versions += [
        (x["changed_at"], x["change_id"], x) for x in read_records(data, "news_changes")
    ]
    texts = {
        row["file_name"]: row["text"]
        for *_, row in sorted(versions, key=lambda x: x[:2])
    }
    stopwords = plain.load_stopwords(data)
    return {
        name: plain.terms(text, stopwords)
        for name, text in texts.items()
        if text is not None
    }


@defines
def bm25_search(data):
    docs = plain.load_news_terms(data)
    doc_freq = compute_document_frequencies(docs)
    mean_length = fmean(map(len, docs.values()))
    for query_id, words in load_saved_queries(data).items():
        scores = Counter()
        for name, tokens in docs.items():
            for word in set(words) & set(tokens):
                tf = tokens.count(word)
                idf_ratio = (len(docs) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
                length_norm = 1.2 * (0.25 + 0.75 * len(tokens) / mean_length)
                scores[name] += math.log(1 + idf_ratio) * 2.2 * tf / (tf + length_norm)
        yield from ((query_id, *hit) for hit in rank_top_k(scores))


@defines
def best_document(data):
    vectors = plain.unit_vectors(plain.token_docs(data))
    for query_id, words in load_saved_queries(data).items():
        yield query_id, *rank_top_k(
            compute_keyword_scores(
                vectors, compute_document_frequencies(vectors).keys() & words
            )
        )[0][1:]


@defines
def feedback_search(data):
    vectors = plain.unit_vectors(plain.token_docs(data))

    def search(weights):
        return [
            hit
            for hit in rank_top_k(compute_dot_products(vectors, weights))
            if round(hit[2], 9) > 0
        ]

    for query_id, words in load_saved_queries(data).items():
        known_terms = compute_document_frequencies(vectors).keys() & words
        expanded_query = Counter(
            {word: len(known_terms) ** -0.5 for word in known_terms}
        )
        for _, key, _ in (initial_hits := search(list(expanded_query.items()))):
            expanded_query.update(
                {term: 0.75 * w / len(initial_hits) for term, w in vectors[key].items()}
            )
        norm = math.hypot(*(weight for *_, weight in rank_top_k(expanded_query, 20)))
        yield from (
            (query_id, *hit)
            for hit in search(
                [(t, w / norm) for _, t, w in rank_top_k(expanded_query, 20)]
            )
        )


@defines
def phrase_search(data):
    for query_id, words in load_saved_queries(data).items():
        phrase = plain.terms(" ".join(words), plain.load_stopwords(data))
        for name, tokens in plain.load_news_terms(data).items():
            positions = [
                i for i in range(len(tokens)) if tokens[i : i + len(phrase)] == phrase
            ]
            if positions and len(phrase) > 1:
                yield query_id, name, len(positions), positions[0]


@defines
def evaluate_search(data):
    def dcg(grades):
        return sum(
            grade / math.log2(rank + 1) for rank, grade in enumerate(grades[:10], 1)
        )

    vectors = plain.unit_vectors(plain.load_news_terms(data))
    judgments = [
        row for row in read_records(data, "judgments") if row["grade"] is not None
    ]
    for query_id, words in load_saved_queries(data).items():
        query_judgments = sorted(
            (x["grade"], x["file_name"]) for x in judgments if x["query_id"] == query_id
        )
        grades = {name: grade for grade, name in query_judgments if name in vectors}
        hits = [
            name for _, name, _ in rank_top_k(compute_keyword_scores(vectors, words))
        ]
        hit_grades, idcg = [grades.get(name, 0) for name in hits], dcg(
            sorted(grades.values())[::-1]
        )
        precision = sum(grade > 0 for grade in hit_grades) / 10
        yield query_id, len(grades.keys() & hits), precision, (
            dcg(hit_grades) / idcg if idcg else 0.0
        )


@defines
def more_like_this(data):
    vectors = plain.unit_vectors(plain.load_news_terms(data))
    for _, hit, _ in rank_top_k(compute_keyword_scores(vectors, NEWS_QUERY)):
        candidates = {name: vector for name, vector in vectors.items() if name != hit}
        yield from (
            (hit, *row)
            for row in rank_top_k(
                compute_dot_products(candidates, vectors[hit].items()), 5
            )
        )


@defines
def explain_search_hits(data):
    docs = plain.load_news_terms(data)
    vectors = plain.unit_vectors(docs)
    doc_freq = compute_document_frequencies(docs)
    for query_id, words in load_saved_queries(data).items():
        for rank, name, _ in rank_top_k(compute_keyword_scores(vectors, words)):
            for word, n in Counter(words).items():
                contribution = n * vectors[name].get(word, 0) / math.sqrt(len(words))
                yield query_id, rank, name, word, docs[name].count(word), doc_freq[
                    word
                ], contribution


@defines
def search_distinct_stories(data):
    docs = plain.load_news_terms(data)
    names = list(docs)
    adjacency = plain.cosine_matrix(docs).round(9) >= 0.8
    stories = plain.connected_components(
        names, [(names[a], names[b]) for a, b in zip(*adjacency.nonzero())]
    )
    scores = compute_keyword_scores(plain.unit_vectors(docs), NEWS_QUERY)
    top_per_story = dict(
        rank_top_k({x: scores[x] for x in story})[0][1:] for story in stories.values()
    )
    return [
        (*hit, min(stories[hit[1]]), len(stories[hit[1]]))
        for hit in rank_top_k(top_per_story)
    ]


@defines
def search_corpus_lines(data):
    files = read_records(data, "news_files")
    stopwords = plain.load_stopwords(data)
    lines = {
        (x["file_name"], i): line
        for x in files
        for i, line in enumerate(plain.split_lines(x["text"]))
    }
    vectors = plain.unit_vectors(
        {key: plain.terms(line, stopwords) for key, line in lines.items()}
    )
    hits = rank_top_k(compute_keyword_scores(vectors, NEWS_QUERY))
    return [(rank, *key, lines[key], score) for rank, key, score in hits]


@defines
def search_refreshed_index(data):
    vectors = plain.unit_vectors(get_current_document_terms(data))
    for query_id, words in load_saved_queries(data).items():
        yield from (
            (query_id, *hit)
            for hit in rank_top_k(compute_keyword_scores(vectors, words))
        )


@defines
def audit_search_index(data):
    indexed = plain.load_news_terms(data)
    current = get_current_document_terms(data)
    for name in indexed.keys() | current.keys():
        old, new = Counter(indexed.get(name)), Counter(current.get(name))
        n_changed = sum(old[term] != new[term] for term in old.keys() & new.keys())
        conditions = (name not in indexed, name not in current, old != new, True)
        status = ("missing", "orphaned", "stale", "ok")[conditions.index(True)]
        yield name, status, len(new.keys() - old.keys()), len(
            old.keys() - new.keys()
        ), n_changed


@defines
def search_facets(data):
    sections = {
        row["file_name"]: row["section"] for row in read_records(data, "news_labels")
    }
    months = {
        row["file_name"]: month(row["modified_at"])
        for row in read_records(data, "news_files")
    }
    docs = {name: set(tokens) for name, tokens in plain.load_news_terms(data).items()}
    for query_id, words in load_saved_queries(data).items():
        facets = defaultdict(list, {("total", None, None): []})
        for name in (name for name, terms in docs.items() if terms & set(words)):
            section = sections.get(name)
            month_start = months[name]
            subtotals = ("section", section, None), ("month", None, month_start)
            for facet in (
                ("section_month", section, month_start),
                *subtotals,
                ("total", None, None),
            ):
                facets[facet].append(docs[name] >= set(words))
        yield from (
            (query_id, *facet, len(matches_all), sum(matches_all))
            for facet, matches_all in facets.items()
        )


@defines
def suggest_query_spelling(data):
    doc_freq = compute_document_frequencies(plain.load_news_terms(data))
    for query_id, words in load_saved_queries(data).items():
        for word in set(words) - doc_freq.keys() - plain.load_stopwords(data):
            edits, _, term = min(
                (plain.edit_distance(word.lower(), t), -doc_freq[t], t)
                for t in doc_freq
            )
            yield query_id, word, *(
                (term, edits, doc_freq[term]) if edits <= 2 else [None] * 3
            )


@defines
def frequent_phrases(data):
    lines = [
        line
        for row in read_records(data, "news_files")
        for line in plain.split_lines(row["text"])
    ]
    stopwords = plain.load_stopwords(data)
    bigrams = [
        pair for line in lines for pair in pairwise(plain.terms(line, stopwords))
    ]
    first_counts, second_counts = map(Counter, zip(*bigrams))
    for (a, b), n in Counter(bigrams).items():
        if n >= 5:
            yield a, b, n, math.log10(
                n * len(bigrams) / (first_counts[a] * second_counts[b])
            )


@defines
def trending_terms(data):
    docs = plain.load_news_terms(data)
    doc_freq = compute_document_frequencies(docs)
    files = read_records(data, "news_files")
    for month_start, rows in group_by_key(
        files, lambda row: month(row["modified_at"])
    ).items():
        month_freq = compute_document_frequencies(
            {row["file_name"]: docs[row["file_name"]] for row in rows}
        )
        scores = {
            t: n * math.log10(n * len(docs) / (len(rows) * doc_freq[t]))
            for t, n in month_freq.items()
        }
        yield from (
            (month_start, rank, term, month_freq[term], score)
            for rank, term, score in rank_top_k(scores)
        )


@defines
def stopword_audit(data):
    counts = Counter(
        term
        for row in read_records(data, "news_files")
        for term in plain.terms(row["text"])
    )
    for word, n in Counter(
        row["word"] for row in read_records(data, "stopwords")
    ).items():
        stripped = regex.sub(r"[^\p{L}\p{N}_ \t-\r]", "", word)
        yield word, stripped, n, counts[word], counts[stripped]


@defines
def validate_news_layout(data):
    for row in read_records(data, "news_files"):
        lines, labels = plain.split_lines(row["text"]), {
            0: "excerpt",
            1: "text",
            -1: "comment",
        }
        errors = (
            f"no_{x}" for i, x in labels.items() if not lines[i].startswith(x + " " * 5)
        )
        yield row["file_name"], len(lines), (
            "too_short" if len(lines) < 3 else next(errors, "ok")
        )


@defines
def top_products_per_category(data):
    prices = get_min_prices(data)
    reviews = group_by_product(data)
    counts_by_category = defaultdict(dict)
    for row in read_records(data, "products"):
        for category in {
            name for path in row["categories"] or [] for name in path or []
        } - {None}:
            if row["asin"] in prices.keys() & reviews.keys():
                counts_by_category[category][row["asin"]] = len(reviews[row["asin"]])
    for category, counts in counts_by_category.items():
        for rank, asin, _ in rank_top_k(counts):
            yield category, rank, asin, *compute_review_stats(reviews[asin]), prices[
                asin
            ]


def group_by_product_and_month(data):
    dated_reviews = (
        x for rows in group_by_product(data).values() for x in rows if x["reviewed_at"]
    )
    return group_by_key(
        dated_reviews, lambda row: (row["asin"], month(row["reviewed_at"]))
    )


@defines
def top_products_per_month(data):
    prices = get_min_prices(data)
    groups = group_by_product_and_month(data)

    def rank_products(target_month):
        counts = {
            x: len(rows)
            for (x, m), rows in groups.items()
            if m == target_month and x in prices
        }
        return {asin: rank for rank, asin, _ in rank_top_k(counts, None)}

    for (asin, month_start), rows in groups.items():
        if (rank := rank_products(month_start).get(asin, 11)) <= 10:
            previous_rank = rank_products(
                (month_start - timedelta(1)).replace(day=1)
            ).get(asin)
            yield month_start, rank, asin, *compute_review_stats(rows), prices[
                asin
            ], previous_rank


@defines
def product_rating_history(data):
    cumulative_rows = defaultdict(list)
    for (asin, month_start), rows in sorted(group_by_product_and_month(data).items()):
        cumulative_rows[asin] += rows
        yield asin, month_start, *compute_review_stats(rows), *compute_review_stats(
            cumulative_rows[asin]
        )


@defines
def top_rated_products(data):
    prices = get_min_prices(data)
    rated = [x for x in read_records(data, "reviews") if x["overall"] is not None]
    stats = {
        x: compute_review_stats(rows)
        for x, rows in group_by_key(rated, lambda x: x["asin"]).items()
        if x in prices
    }
    bayesian_avg = {
        asin: (n * mean + 10 * compute_review_stats(rated)[1]) / (n + 10)
        for asin, (n, mean) in stats.items()
    }
    return [
        (rank, asin, *stats[asin], score, prices[asin])
        for rank, asin, score in rank_top_k(bayesian_avg)
    ]


@defines
def rating_by_price_band(data):
    prices = get_min_prices(data)
    reviews = group_by_product(data)
    bands = group_by_key(
        prices,
        lambda x: 10 * sorted(prices.values()).index(prices[x]) // len(prices) + 1,
    )
    for band, asins in bands.items():
        band_prices = [prices[x] for x in asins]
        rows = [row for x in asins for row in reviews[x]]
        yield band, len(asins), min(band_prices), max(
            band_prices
        ), *compute_review_stats(rows)


@defines
def review_coverage_audit(data):
    reviews = read_records(data, "reviews")
    products = read_records(data, "products")
    priced = [row for row in products if row["price"] is not None]
    counters = [
        Counter(x["asin"] for x in rows) for rows in (reviews, products, priced)
    ]
    for asin in counters[0] | counters[1]:
        n = [counter[asin] for counter in counters]
        conditions = [asin is None, n[0] == 0, n[1] == 0, n[2] == 0, n[2] > 1, True]
        statuses = "no_asin", "unreviewed", "unlisted", "unpriced", "multiplied", "ok"
        yield asin, *n, statuses[conditions.index(True)]


@defines
def product_keywords(data):
    products = get_product_terms(data)
    idf = {
        term: math.log10(len(products) / n)
        for term, n in compute_document_frequencies(products).items()
    }
    for asin, tokens in products.items():
        weights = {
            term: (1 + math.log10(tf)) * idf[term]
            for term, tf in Counter(tokens).items()
        }
        yield from (
            (asin, rank, term, tokens.count(term), w)
            for rank, term, w in rank_top_k(weights)
        )


@defines
def term_rating_profile(data):
    reviews_by_term = defaultdict(list)
    for row in (
        row for row in read_records(data, "reviews") if row["overall"] is not None
    ):
        for term in set(
            plain.terms(row["review_text"] or "", plain.load_stopwords(data))
        ):
            reviews_by_term[term].append(row)
    for term, rows in reviews_by_term.items():
        yield term, *compute_review_stats(rows), len(
            {row["asin"] for row in rows} - {None}
        )


@defines
def search_products_by_reviews(data):
    prices = get_min_prices(data)
    reviews = group_by_product(data)
    words = ["tunbrek", "vashnol", "mirkem"]
    scores = compute_keyword_scores(plain.unit_vectors(get_product_terms(data)), words)
    hits = rank_top_k({asin: score for asin, score in scores.items() if asin in prices})
    return [
        (*hit, *compute_review_stats(reviews[hit[1]]), prices[hit[1]]) for hit in hits
    ]


@pytest.mark.parametrize("name", DEFINITIONS)
def test_matches_reference_implementation(spark, awkward, name):
    expected = list(DEFINITIONS[name](awkward))
    assert expected
    assert_rows_equal(named_queries()[name](spark, awkward), expected)


@pytest.mark.parametrize(
    "name", ["audit_search_index", "search_facets", "search_refreshed_index"]
)
def test_queries_without_sql_match_reference_on_sample_data(spark, sample, name):
    assert_rows_equal(
        named_queries()[name](spark, sample), list(DEFINITIONS[name](sample))
    )
