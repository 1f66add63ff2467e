"""Product graph metrics based on also-bought links and shared reviewers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    size,
    sort_array,
    stack,
    try_divide,
)

from termloom.operators.graph import page_rank
from termloom.operators.ranking import top_k_per_group, with_row_index
from termloom.operators.reviews import avg_rating, review_totals
from termloom.operators.skew import KeyCounts, Lookup
from termloom.runtime import materialize, materialize_with_metrics


def link_rank(
    products: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over also-bought links and return ``asin, link_rank, n_inbound``."""
    edges = products.select(
        col("asin").alias("source"),
        explode_outer("related.also_bought").alias("target"),
    )
    return page_rank(edges, iterations, damping).toDF("asin", "link_rank", "n_inbound")


def bias_adjusted_ratings(
    reviews: DataFrame, iterations: int = 10, prior: int = 10
) -> DataFrame:
    """Compute each product's mean rating, adjusted for reviewer bias.

    A rating is modelled as the global mean plus a product bias plus an author bias. The two biases
    are fitted alternately, each regularized by ``prior`` pseudo-ratings with zero residual.
    Returns ``asin, n_rated, avg_rating, adjusted_rating``.
    """
    ratings = (
        reviews.select("review_id", "asin", "reviewer_id", "overall")
        .dropna()
        .distinct()
    )
    pairs, metrics = materialize_with_metrics(
        review_totals(ratings, "asin", "reviewer_id").drop("n_reviews"),
        mean=try_divide(F.sum("rating_sum"), F.sum("n_rated")),
    )
    mean = metrics["mean"] or 0.0
    product_counts = KeyCounts.of(pairs, "asin")
    author_counts = KeyCounts.of(pairs, "reviewer_id")
    residual = col("rating_sum") - col("n_rated") * (mean + col("offset"))
    bias = (F.sum(residual) / (F.sum("n_rated") + prior)).alias("offset")

    with_author_biases = pairs.withColumn("offset", lit(0.0))
    with (
        product_counts.joining(pairs, times=iterations) as join_on_product,
        author_counts.joining(pairs, times=iterations) as join_on_author,
    ):
        for _ in range(iterations - 1):
            product_biases = with_author_biases.groupBy("asin").agg(bias)
            author_biases = (
                join_on_product(product_biases).groupBy("reviewer_id").agg(bias)
            )
            with_author_biases = join_on_author(materialize(author_biases))
    return (
        with_author_biases.groupBy("asin")
        .agg(
            F.sum("n_rated").alias("n_rated"),
            F.sum("rating_sum").alias("rating_sum"),
            bias,
        )
        .select(
            "asin",
            "n_rated",
            avg_rating(),
            (mean + col("offset")).alias("adjusted_rating"),
        )
    )


def top_co_reviewed(reviews: DataFrame, k: int = 5, prolific: int = 256) -> DataFrame:
    """For each product, find the ``k`` products sharing the most review authors (at least two).

    Returns ``asin, rank, other_asin, n_shared``; the counts are exact.

    Products with a single author cannot qualify and are filtered out first. Generating an author's
    product pairs is quadratic, so it is skipped for the most active authors with more than
    ``prolific`` products. Instead, each product stores those authors in a sorted array (its mask),
    and their contribution to a count is the size of the intersection of two masks. To limit mask
    size, an author is included only if their zero-based activity rank is below their product count.
    """
    history = materialize(reviews.select("reviewer_id", "asin").dropna().distinct())
    products = KeyCounts.of(history, "asin", at_least=2)
    history = materialize(products.join(history, products.table, "left_semi"))
    authors = KeyCounts.of(history, "reviewer_id")
    empty_mask = array().cast("array<bigint>")
    if authors.largest > prolific:
        hot_authors = authors.table.filter(col("count") > prolific).withColumn(
            "order", -col("count")
        )
        ranked = with_row_index(hot_authors, ["order", "reviewer_id"], "number").filter(
            "number < count"
        )
        mask_authors = ranked.select("reviewer_id", "number")
        mask = sort_array(collect_list("number")).alias("mask")
        masks = Lookup.of(authors.join(history, mask_authors).groupBy("asin").agg(mask))
        non_prolific = masks.join(
            authors.join(history, mask_authors, "left_anti"), "asin", "left"
        )
        non_prolific = materialize(
            non_prolific.withColumn("mask", coalesce("mask", empty_mask))
        )
        pairs = _author_pairs(
            non_prolific, KeyCounts.of(non_prolific, "reviewer_id"), prolific
        )
        pairs = pairs.union(_candidate_pairs_from_masks(masks, k, prolific))
    else:
        pairs = _author_pairs(history.withColumn("mask", empty_mask), authors, prolific)

    both_directions = stack(lit(2), "low", "high", "high", "low").alias(
        "asin", "other_asin"
    )
    counts = (
        pairs.groupBy("low", "high")
        .agg((F.sum("n_ordinary") + F.max("n_prolific")).alias("n_shared"))
        .filter(col("n_shared") >= 2)
        .select(both_directions, "n_shared")
    )
    return top_k_per_group(counts, ["asin"], [desc("n_shared"), "other_asin"], k)


def _author_pairs(
    history: DataFrame, authors: KeyCounts, rows_per_salt: int
) -> DataFrame:
    """Self-join ``history`` to get one row per non-prolific author and product pair."""
    left, right = (
        history.select(
            "reviewer_id", col("asin").alias(side), col("mask").alias(f"{side}_mask")
        )
        for side in ("low", "high")
    )
    return (
        authors.salted_join(left, right, rows_per_salt=rows_per_salt)
        .filter("low < high")
        .withColumn("n_prolific", size(array_intersect("low_mask", "high_mask")))
        .selectExpr("low", "high", "1 AS n_ordinary", "n_prolific")
    )


def _candidate_pairs_from_masks(masks: Lookup, k: int, rows_per_salt: int) -> DataFrame:
    """Return the product pairs that could reach the top ``k`` through prolific authors alone.

    Products with equal masks are interchangeable here, and ties go to the smaller id. Masks are
    therefore compared instead of products, keeping the first ``k + 1`` products per mask to allow
    for a self-match. Each pair of masks is deduplicated by keeping only the match on its first two
    shared authors.
    """

    def explode_author_pairs(df: DataFrame, mask_col: str) -> DataFrame:
        return (
            df.withColumn("lower", explode(mask_col))
            .withColumn("upper", explode(mask_col))
            .filter("lower < upper")
            .selectExpr(*df.columns, "array(lower, upper) AS authors")
        )

    eligible_products = masks.table.filter(size("mask") >= 2)
    mask_groups = materialize(
        top_k_per_group(eligible_products, ["mask"], ["asin"], k + 1)
        .groupBy("mask")
        .agg(collect_list("asin").alias("firsts"))
    )
    left = explode_author_pairs(mask_groups.select("mask"), "mask")
    right = explode_author_pairs(mask_groups.toDF("other_mask", "firsts"), "other_mask")
    candidates = (
        KeyCounts.of(left, "authors")
        .salted_join(left, right, rows_per_salt=rows_per_salt)
        .withColumn("shared", array_intersect("mask", "other_mask"))
        .filter("slice(shared, 1, 2) = authors")
        .selectExpr("mask", "explode(firsts) AS other", "size(shared) AS n_prolific")
    )
    top_candidates = top_k_per_group(
        candidates, ["mask"], [desc("n_prolific"), "other"], k + 1
    )
    return (
        Lookup.of(top_candidates)
        .join(eligible_products, "mask")
        .filter("asin != other")
        .select(least("asin", "other"), greatest("asin", "other"), lit(0), "n_prolific")
    )
