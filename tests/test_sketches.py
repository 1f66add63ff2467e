"""Tests comparing sketch-based estimates with exact results."""

from collections import Counter, defaultdict

import pytest
import regex

from termloom.plans import corpus, reviews
from tests import brute_force
from tests.helpers import read_records


@pytest.fixture(params=["large_sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_vocabulary_growth(spark, data_dir):
    terms_by_file = brute_force.load_news_terms(data_dir)
    docs_by_month = defaultdict(list)
    for file in read_records(data_dir, "news_files"):
        docs_by_month[file["modified_at"].date().replace(day=1)].append(
            terms_by_file[file["file_name"]]
        )
    rows = sorted(corpus.approx_vocabulary_size(spark, data_dir).collect())
    cumulative_terms = set()
    assert [row.month for row in rows] == sorted(docs_by_month)
    for row in rows:
        month_terms = set().union(*docs_by_month[row.month])
        cumulative_terms |= month_terms
        assert row.n_files == len(docs_by_month[row.month])
        assert row.month_terms == pytest.approx(len(month_terms), rel=0.03)
        assert row.total_terms == pytest.approx(len(cumulative_terms), rel=0.03)


def test_frequent_words(spark, data_dir):
    counts = Counter()
    for file in read_records(data_dir, "news_files"):
        counts.update(regex.findall(r"[\p{L}\p{N}_]+", file["text"].lower()))
    total = counts.total()
    stopwords = brute_force.load_stopwords(data_dir)
    rows = corpus.approx_frequent_words(spark, data_dir).collect()
    assert {row.word for row in rows} >= {
        word for word, n in counts.items() if n >= 0.001 * total
    }
    for word, estimate, is_stopword in rows:
        assert counts[word] >= 0.0005 * total >= abs(estimate - counts[word])
        assert is_stopword == (word in stopwords)


def test_distinct_reviewers(spark, data_dir):
    reviewers_by_asin = defaultdict(list)
    for review in read_records(data_dir, "reviews"):
        reviewers_by_asin[review["asin"]].append(review["reviewer_id"])
    rows = reviews.approx_reviewers_per_product(spark, data_dir).collect()
    assert {row.asin for row in rows} == reviewers_by_asin.keys() - {None}
    for asin, n_reviews, estimate in rows:
        assert n_reviews == len(reviewers_by_asin[asin])
        assert estimate == pytest.approx(
            len(set(reviewers_by_asin[asin]) - {None}), rel=0.1
        )


def test_price_quantiles(spark, data_dir):
    prices = defaultdict(list)
    asins_by_category = defaultdict(set)
    for product in read_records(data_dir, "products"):
        if None not in (product["asin"], product["price"]):
            prices[product["asin"]].append(product["price"])
        for path in product["categories"] or []:
            for name in set(path or []) - {None}:
                asins_by_category[name].add(product["asin"])
    rows = reviews.approx_price_quantiles(spark, data_dir).collect()
    assert {row.category for row in rows} == {
        c for c in asins_by_category if asins_by_category[c] & prices.keys()
    }
    for category, n_products, *quantiles in rows:
        min_prices = [
            min(prices[asin]) for asin in asins_by_category[category] & prices.keys()
        ]
        assert n_products == len(min_prices)
        for probability, price in zip((0.1, 0.5, 0.9), quantiles):
            assert price in min_prices
            assert (
                sum(other < price for other in min_prices)
                <= (probability + 0.01) * n_products
            )
            assert (
                sum(other <= price for other in min_prices)
                >= (probability - 0.01) * n_products
            )
