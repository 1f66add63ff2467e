"""Incrementally update product rankings and daily statistics from a stream of reviews."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct, to_date, when, xxhash64

from termloom.operators.changes import summed, deduplicate_new_records
from termloom.operators.reviews import avg_rating, review_totals, top_reviewed
from termloom.operators.skew import Lookup
from termloom.runtime import materialize
from termloom.sources.store import Update
from termloom.sources.tables import read_table, stream_table
from termloom.streaming import runner

_DAILY_KEY = ["day", "asin"]


def stream_top_reviewed_products(
    spark: SparkSession,
    reviews: str,
    products: str,
    store: str,
    k: int = 10,
    interval: str | None = None,
    files_per_batch: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """Maintain a ``ranking`` table of the most-reviewed products that have a price.

    Streaming state holds one row of totals per product. There is no watermark, so late reviews are
    never dropped. Counts only increase, so each batch ranks just its updated products and the
    current ``leaders``. The full ``totals`` table is read only when catalog prices have changed.
    """

    def process_batch(batch_df: DataFrame, txn: Update) -> None:
        updated_totals = materialize(batch_df)
        catalog = read_table(txn.spark, products, "products")
        txn.append("totals", updated_totals)
        price_checksum = str(
            catalog.agg(F.sum(xxhash64("asin", "price").cast("dec(38)"))).first()[0]
        )
        if txn.properties.get("prices") == price_checksum:
            unchanged_leaders = txn.read("leaders").join(
                updated_totals, "asin", "left_anti"
            )
            candidates = Lookup.of(unchanged_leaders.unionByName(updated_totals))
        else:
            candidates = Lookup.of(_latest_totals(txn.read("totals")))
        txn.write(
            "ranking",
            top_reviewed(candidates.table, candidates.prefilter(catalog, "asin"), k),
        )
        txn.write(
            "leaders", candidates.table.join(txn.read("ranking"), "asin", "left_semi")
        )
        txn.properties["prices"] = price_checksum

    stream = stream_table(spark, reviews, "reviews", files_per_batch).dropna(
        subset=["asin"]
    )
    totals = review_totals(stream, "asin")
    return runner.run_until_terminated(
        totals, store, process_batch, interval, compact, totals=_latest_totals
    ).read("ranking")


def stream_daily_review_stats(
    spark: SparkSession,
    reviews: str,
    store: str,
    late_hours: int = 168,
    interval: str | None = None,
    files_per_batch: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """Maintain review counts and mean ratings per day and product, deduplicating redeliveries.

    Reviews loaded more than ``late_hours`` after they were written are routed to the ``late`` table
    instead. Lateness is computed from each record's timestamps rather than a watermark, so the
    result does not depend on micro-batch boundaries.
    """
    is_late = col("loaded_at") - col("reviewed_at") > expr(
        f"INTERVAL {late_hours} HOURS"
    )

    def process_batch(batch_df: DataFrame, txn: Update) -> None:
        new_reviews = deduplicate_new_records(
            batch_df, txn.get("seen"), "review_id", "loaded_at"
        )
        txn.append("seen", new_reviews.select("review_id", "loaded_at"))
        txn.append("late", new_reviews.filter(col("late").isNotNull()).select("late.*"))
        on_time_reviews = new_reviews.filter(col("late").isNull()).dropna(
            subset=_DAILY_KEY
        )
        txn.append("daily", review_totals(on_time_reviews, *_DAILY_KEY))

    # Keep the full record only for late reviews, to avoid shuffling the text of the others.
    stream = stream_table(spark, reviews, "reviews", files_per_batch).select(
        "review_id",
        "loaded_at",
        to_date("reviewed_at").alias("day"),
        "asin",
        "overall",
        when(is_late, struct("*")).alias("late"),
    )
    sum_daily = partial(summed, key=_DAILY_KEY)
    daily_totals = sum_daily(
        runner.run_until_terminated(
            stream, store, process_batch, interval, compact, daily=sum_daily
        ).read("daily")
    )
    return daily_totals.select(*_DAILY_KEY, "n_reviews", avg_rating())


def _latest_totals(totals: DataFrame) -> DataFrame:
    """Return each product's latest running totals, i.e. the row with the highest review count."""
    latest = max_by(struct(*totals.columns), "n_reviews").alias("latest")
    return totals.groupBy("asin").agg(latest).select("latest.*")
