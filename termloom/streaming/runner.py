"""Apply micro-batches to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from termloom.sources.store import Resolver, Store, Update, updating

Step = Callable[[DataFrame, Update], None]


def start(
    stream: DataFrame, store: str, process_batch: Step, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` for each micro-batch.

    The callback receives the new or updated rows and an open transaction on ``store``. The batch ID
    is committed atomically with the tables it writes, so a batch that Spark replays after a restart
    is either applied for the first time or skipped.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until it is stopped.
    Otherwise it terminates after processing all available input.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with updating(batch_df.sparkSession, store) as txn:
            if batch_id > txn.properties.get("batch", -1):
                process_batch(batch_df, txn)
                txn.properties["batch"] = batch_id
            else:
                # A streaming aggregation updates its state only if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .option("checkpointLocation", f"{store}/progress")
        .start()
    )


def run_until_terminated(
    stream: DataFrame,
    store: str,
    process_batch: Step,
    interval: str | None = None,
    compact: bool = False,
    **resolvers: Resolver,
) -> Store:
    """Like :func:`start`, but wait for the query to terminate and return the store.

    If no batch has ever been processed, ``process_batch`` gets an empty one to create its tables.
    If ``compact`` is set, the directories appended by batches are then merged using ``resolvers``.
    """
    spark = stream.sparkSession
    start(stream, store, process_batch, interval).awaitTermination()
    with updating(spark, store) as txn:
        if "batch" not in txn.properties:
            process_batch(spark.createDataFrame([], stream.schema), txn)
            txn.properties["batch"] = -1
        if compact:
            txn.compact(**resolvers)
    return Store(spark, store)
