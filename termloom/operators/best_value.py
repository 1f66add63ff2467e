"""Find the Pareto-optimal products in each category by price, rating and review count.

This is a three-dimensional skyline query (Kung, Luccio and Preparata, 1975) without a self-join:
sorted by price, an offer is dominated if the highest preceding rating is at least its own. Review
counts are compared bitwise. One count exceeds another if and only if, after a common bit prefix, it
has a 1 where the other has a 0, so one such sweep is run per prefix.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    desc,
    explode,
    expr,
    getbit,
    lit,
    sequence,
    struct,
    when,
)

from termloom.functions.weights import comparable
from termloom.operators.reviews import category_listings
from termloom.operators.running import MAX, with_running_aggregate
from termloom.operators.skew import Lookup
from termloom.runtime import materialize, materialize_with_metrics

_OFFER_COLUMNS = ("category", "n_reviews", "price", "rating")


def best_value(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return non-dominated products per category: ``category, asin, n_reviews, avg_rating, price``.

    A product dominates another if it is at least as good on price, rating and review count, and
    strictly better on at least one; tied products are all kept. Only products with a price and a
    rating are considered, each at its lowest price.
    """
    rated = category_listings(reviews, products).filter("avg_rating IS NOT NULL")
    listings = materialize(rated.withColumn("rating", comparable("avg_rating")))
    offer = struct(*_OFFER_COLUMNS).alias("offer")
    frontier = Lookup.of(
        pareto_frontier(listings.select(*_OFFER_COLUMNS).distinct()).select(offer)
    )
    return frontier.join(listings.select("*", offer), "offer", "left_semi").select(
        rated.columns
    )


def pareto_frontier(offers: DataFrame) -> DataFrame:
    """Filter distinct ``category, n_reviews, price, rating`` rows to the non-dominated ones."""
    # Most offers are dominated by one with the same review count; prune them before the bit sweeps.
    flagged = _flag_dominated(offers, ["category", "n_reviews"], lit(True))
    candidates, metrics = materialize_with_metrics(
        flagged.filter("NOT is_beaten").select(*_OFFER_COLUMNS), most=F.max("n_reviews")
    )

    bits = explode(sequence(lit(0), lit((metrics["most"] or 1).bit_length() - 1)))
    by_bit = candidates.withColumn("bit", bits).withColumn(
        "leading", expr("n_reviews >> (bit + 1)")
    )
    is_bit_set = getbit("n_reviews", col("bit")) == 1
    return (
        _flag_dominated(by_bit, ["category", "bit", "leading"], is_bit_set)
        .groupBy(*_OFFER_COLUMNS)
        .agg(bool_and(is_bit_set | ~col("is_beaten")).alias("stands"))
        .filter("stands")
        .select(*_OFFER_COLUMNS)
    )


def _flag_dominated(
    offers: DataFrame, group_cols: Sequence[str], can_dominate: Column
) -> DataFrame:
    """Flag offers that are dominated within their group as ``is_beaten``.

    The dominating offer must satisfy ``can_dominate`` and be no worse on price and rating.
    """
    order = ["price", desc("rating"), desc("n_reviews")]
    with_max_rating = with_running_aggregate(
        offers, "best", MAX, when(can_dominate, col("rating")), group_cols, order
    )
    return with_max_rating.withColumn(
        "is_beaten", (col("best") >= col("rating")).eqNullSafe(True)
    )
