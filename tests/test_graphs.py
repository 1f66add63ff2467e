"""Check iterative algorithms and co-occurrence against Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations
from statistics import fmean

import pytest
from pyspark.sql.functions import collect_list, sort_array

from termloom.operators import graph, product_graph
from termloom.plans import reviews
from tests import brute_force
from tests.helpers import assert_rows_equal, make_df, read_records


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Provide the sample dataset with broadcast joins and the edge cases with salted joins."""
    if request.param == "awkward":
        request.getfixturevalue("large_scale")
    return request.getfixturevalue(request.param)


def test_product_pagerank(spark, data_dir):
    products = [
        row for row in read_records(data_dir, "products") if row["asin"] is not None
    ]
    links = {row["asin"]: set() for row in products}
    for row in products:
        also_bought = (row["related"] or {}).get("also_bought") or []
        links[row["asin"]] |= (links.keys() & also_bought) - {row["asin"]}
    ranks = dict.fromkeys(links, 1 / len(links))
    for _ in range(20):
        contributions = Counter()
        for node, targets in links.items():
            for target in targets or links:
                contributions[target] += ranks[node] / len(targets or links)
        ranks = {node: 0.15 / len(links) + 0.85 * contributions[node] for node in links}
    in_degrees = Counter(target for targets in links.values() for target in targets)
    expected = [(node, ranks[node], in_degrees[node]) for node in links]
    assert_rows_equal(reviews.product_link_rank(spark, data_dir), expected)


def test_bias_adjusted_ratings(spark, data_dir):
    reviews_by_id = {
        row["review_id"]: (row["asin"], row["reviewer_id"], row["overall"])
        for row in read_records(data_dir, "reviews")
    }
    ratings = [row for row in reviews_by_id.values() if None not in row]
    global_mean = fmean(rating for _, _, rating in ratings)
    ratings_by_product = defaultdict(list)
    ratings_by_author = defaultdict(list)
    for product, author, rating in ratings:
        ratings_by_product[product].append((author, rating))
        ratings_by_author[author].append((product, rating))

    def compute_biases(groups, fixed_biases):
        return {
            key: sum(
                stars - global_mean - fixed_biases.get(other_id, 0)
                for other_id, stars in group
            )
            / (len(group) + 10)
            for key, group in groups.items()
        }

    author_biases = {}
    for _ in range(10):
        product_biases = compute_biases(ratings_by_product, author_biases)
        author_biases = compute_biases(ratings_by_author, product_biases)
    expected = [
        (
            product,
            len(group),
            fmean(rating for _, rating in group),
            global_mean + product_biases[product],
        )
        for product, group in ratings_by_product.items()
    ]
    assert_rows_equal(reviews.bias_adjusted_ratings(spark, data_dir), expected)


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    edges = [*pairwise(range(300)), *[(1000, leaf) for leaf in range(1001, 1200)]]
    edges += [rng.sample(range(2000, 2300), 2) for _ in range(150)]
    expected = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    labels = graph.connected_components(make_df(spark, "a int, b int", edges)).table
    actual = (
        labels.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert_rows_equal(
        actual, {(tuple(sorted(component)),) for component in expected.values()}
    )


@pytest.mark.usefixtures("any_scale")
@pytest.mark.parametrize("prolific", [2, 20])
def test_top_co_reviewed_is_exact_for_any_prolific_threshold(spark, prolific):
    rng = random.Random(5)
    sizes = [120, 100, 80, 40, 30] + [rng.randint(1, 6) for _ in range(150)]
    baskets = [rng.sample([f"p{i}" for i in range(130)], size) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    neighbors_by_product = defaultdict(list)
    for (product, neighbor), n in pair_counts.items():
        if n >= 2:
            neighbors_by_product[product].append((-n, neighbor))
    expected = [
        (product, rank, neighbor, -n)
        for product, neighbors in neighbors_by_product.items()
        for rank, (n, neighbor) in enumerate(sorted(neighbors)[:5], 1)
    ]
    rows = [
        (f"r{i}", product) for i, basket in enumerate(baskets) for product in basket
    ]
    reviews_df = make_df(
        spark,
        "reviewer_id string, asin string",
        rows * 2 + [(None, "p1"), ("r1", None)],
    )
    assert_rows_equal(
        product_graph.top_co_reviewed(reviews_df, prolific=prolific), expected
    )


def test_many_prolific_authors_generate_no_author_pairs(spark, monkeypatch):
    """Fifty author pairs share 120 products each; every author is also sole reviewer of 120."""
    rows = [(f"r{i}", f"p{i // 2}-{n:03d}") for i in range(100) for n in range(120)]
    rows += [(f"r{i}", f"own{i}-{n}") for i in range(150) for n in range(120)]
    pair_counts = []
    original_author_pairs = product_graph._author_pairs

    def author_pairs_spy(*args):
        pair_counts.append(original_author_pairs(*args).count())
        return original_author_pairs(*args)

    monkeypatch.setattr(product_graph, "_author_pairs", author_pairs_spy)
    reviews_df = make_df(spark, "reviewer_id string, asin string", rows)
    actual = product_graph.top_co_reviewed(reviews_df, k=1, prolific=50)
    expected = [
        (f"p{i}-{n:03d}", 1, f"p{i}-{n == 0:03d}", 2)
        for i in range(50)
        for n in range(120)
    ]
    assert_rows_equal(actual, expected)
    assert pair_counts == [0]
