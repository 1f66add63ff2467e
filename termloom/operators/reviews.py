"""Product rankings and summary statistics based on reviews.

Reviews have ``asin`` and the rating ``overall``; the catalogue has ``asin`` and ``price``. Reviews
are always aggregated before joining the catalogue, so a hot product shuffles one row per task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_compact,
    array_distinct,
    asc,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    lit,
    trunc,
    try_divide,
    when,
)

from termloom.operators.ranking import (
    ranking_order,
    top_k,
    top_k_per_group,
    with_row_index,
)
from termloom.operators.skew import Lookup
from termloom.runtime import materialize, materialize_with_metrics

TOTAL_COLUMNS = ("n_reviews", "n_rated", "rating_sum")


def review_totals(reviews: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate reviews into :data:`TOTAL_COLUMNS`, which are additive across sets of reviews."""
    return reviews.groupBy(*group_cols).agg(
        count("*").alias("n_reviews"),
        count("overall").alias("n_rated"),
        F.sum("overall").alias("rating_sum"),
    )


def avg_rating() -> Column:
    """Compute the mean rating from :data:`TOTAL_COLUMNS`; null if no review is rated."""
    return try_divide("rating_sum", "n_rated").alias("avg_rating")


def review_stats(reviews: DataFrame) -> DataFrame:
    """Return ``n_reviews, n_rated, avg_rating`` per ``asin``, including the null ``asin``."""
    return review_totals(reviews, "asin").select(
        "asin", "n_reviews", "n_rated", avg_rating()
    )


def priced_listings(products: DataFrame) -> DataFrame:
    """Return ``asin, price`` for catalogue rows where both are non-null. Zero is a valid price."""
    return products.select("asin", "price").filter(
        "asin IS NOT NULL AND price IS NOT NULL"
    )


def lowest_prices(products: DataFrame) -> DataFrame:
    """Return the lowest listed ``price`` for each priced product."""
    return priced_listings(products).groupBy("asin").agg(F.min("price").alias("price"))


def product_categories(products: DataFrame) -> DataFrame:
    """Flatten all category paths into one row per product and distinct ``category``."""
    category = explode(array_distinct(flatten(array_compact("categories"))))
    return products.select("asin", category.alias("category")).dropna().distinct()


def priced_product_stats(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Return each priced listing of a reviewed product, with ``n_reviews`` and ``avg_rating``."""
    stats = Lookup.of(totals.select("asin", "n_reviews", avg_rating()))
    return stats.join(priced_listings(products), "asin").select(
        *stats.table.columns, "price"
    )


def top_reviewed(totals: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows of :func:`priced_product_stats` by review count, with ``rank``.

    Duplicate listings of a product are ranked separately. Only its ``k`` cheapest listings can
    reach the top ``k``, so the rest are filtered out before the join.
    """
    listings = top_k_per_group(priced_listings(products), ["asin"], ["price"], k)
    stats = totals.join(listings, "asin").select(
        "asin", "n_reviews", avg_rating(), "price"
    )
    return top_k(stats, [*_review_count_order(), "price"], k)


def category_listings(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return the priced and reviewed products in each category, with their review statistics."""
    return (
        review_totals(reviews, "asin")
        .join(lowest_prices(products), "asin")
        .join(product_categories(products), "asin")
        .select("category", "asin", "n_reviews", avg_rating(), "price")
    )


def top_per_category(reviews: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most-reviewed priced products per category."""
    return top_k_per_group(
        category_listings(reviews, products), ["category"], _review_count_order(), k
    )


def top_per_month(reviews: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most-reviewed priced products per month, with their ``previous_rank``.

    The previous rank may be far greater than ``k``. To avoid sorting whole months, it is derived by
    counting the products that outranked each top product in the previous month. There are at most
    ``k`` top products per calendar month, which bounds the broadcast size.
    """
    monthly = materialize(
        _monthly_totals(reviews)
        .join(lowest_prices(products), "asin")
        .select("month", "asin", "n_reviews", avg_rating(), "price")
    )
    top_products = top_k_per_group(monthly, ["month"], _review_count_order(), k)
    previous_keys = top_products.select(add_months("month", -1).alias("month"), "asin")
    previous_counts = monthly.join(broadcast(previous_keys), ["month", "asin"]).select(
        "month", col("asin").alias("leader"), col("n_reviews").alias("leader_reviews")
    )
    is_tied = col("n_reviews") == col("leader_reviews")
    has_more_reviews = col("n_reviews") > col("leader_reviews")
    previous_ranks = (
        monthly.join(broadcast(previous_counts), "month")
        .filter(has_more_reviews | (is_tied & (col("asin") <= col("leader"))))
        .groupBy(add_months("month", 1).alias("month"), col("leader").alias("asin"))
        .agg(count("*").alias("previous_rank"))
    )
    return top_products.join(previous_ranks, ["month", "asin"], "left").select(
        *top_products.columns, "previous_rank"
    )


def top_rated(
    reviews: DataFrame, products: DataFrame, k: int = 10, prior: int = 10
) -> DataFrame:
    """Return the top ``k`` priced products by Bayesian average rating.

    Each product's rating is smoothed with ``prior`` pseudo-ratings at the global mean.
    """
    totals = review_totals(reviews, "asin")
    global_mean = totals.agg(try_divide(F.sum("rating_sum"), F.sum("n_rated"))).scalar()
    damped_rating = (col("rating_sum") + prior * global_mean) / (col("n_rated") + prior)
    rated_products = (
        totals.filter(col("n_rated") > 0)
        .join(lowest_prices(products), "asin")
        .select(
            "asin",
            "n_rated",
            avg_rating(),
            damped_rating.alias("damped_rating"),
            "price",
        )
    )
    return top_k(rated_products, ranking_order("damped_rating", "asin"), k)


def rating_by_price_band(
    reviews: DataFrame, products: DataFrame, n_bands: int = 10
) -> DataFrame:
    """Return review count and mean rating per price quantile band. Equal prices share a band."""
    priced_products, metrics = materialize_with_metrics(
        lowest_prices(products).join(review_totals(reviews, "asin"), "asin", "left"),
        n_products=count("*"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in TOTAL_COLUMNS]
    band = expr(
        f"CAST(({n_bands} * n_cheaper) DIV {max(metrics['n_products'], 1)} + 1 AS INT)"
    )
    return (
        with_row_index(priced_products, ["price", "asin"], "position")
        .groupBy("price")
        .agg(
            F.min("position").alias("n_cheaper"),
            count("*").alias("n_products"),
            *sum_exprs,
        )
        .groupBy(band.alias("band"))
        .agg(
            F.sum("n_products").alias("n_products"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            *sum_exprs,
        )
        .fillna(0, ["n_reviews"])
        .select(
            "band", "n_products", "min_price", "max_price", "n_reviews", avg_rating()
        )
    )


def coverage_audit(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return each ``asin`` in either table, with a ``status`` showing how the ranking treats it."""
    combined = reviews.select("asin", lit(True).alias("is_review")).unionByName(
        products.select("asin", "price"), allowMissingColumns=True
    )
    status = (
        when(col("asin").isNull(), "no_asin")
        .when(col("n_reviews") == 0, "unreviewed")
        .when(col("n_listings") == 0, "unlisted")
        .when(col("n_priced") == 0, "unpriced")
        .when(col("n_priced") > 1, "multiplied")
        .otherwise("ok")
    )
    return (
        combined.groupBy("asin")
        .agg(
            count("is_review").alias("n_reviews"),
            count_if(col("is_review").isNull()).alias("n_listings"),
            count("price").alias("n_priced"),
        )
        .withColumn("status", status)
    )


def rating_history(reviews: DataFrame) -> DataFrame:
    """Return each product's monthly and cumulative review count and mean rating."""
    window = (
        Window.partitionBy("asin")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_rating = try_divide(
        F.sum("rating_sum").over(window), F.sum("n_rated").over(window)
    )
    return _monthly_totals(reviews).select(
        "asin",
        "month",
        "n_reviews",
        avg_rating(),
        F.sum("n_reviews").over(window).alias("total_reviews"),
        running_rating.alias("running_rating"),
    )


def _monthly_totals(reviews: DataFrame) -> DataFrame:
    valid_reviews = reviews.filter("asin IS NOT NULL AND reviewed_at IS NOT NULL")
    return review_totals(
        valid_reviews, "asin", trunc("reviewed_at", "month").alias("month")
    )


def _review_count_order() -> list[Column]:
    return [desc("n_reviews"), asc("asin")]
