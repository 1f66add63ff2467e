"""Jobs that maintain a corpus's version history and return point-in-time snapshots.

The store contains an append-only ``events`` table, including document text, and the validity
``periods`` derived from it. No-op events are retained because a late-arriving change with an
earlier timestamp can turn them into real changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from termloom.operators import history
from termloom.operators.changes import get_initial_versions, get_affected_versions
from termloom.operators.skew import Lookup
from termloom.runtime import materialize_as_table
from termloom.sources.files import read_corpus
from termloom.sources.sinks import output_folder, read_back, write_rows
from termloom.sources.store import Store, updating
from termloom.sources.tables import read_table


def merge_history(
    spark: SparkSession, corpus: str, changes: str, store: str
) -> DataFrame:
    """Merge changes, including late-arriving ones, into a stored history and return all versions.

    The corpus is read only to initialize an empty store. Validity periods are recomputed only for
    files with new changes. Changes already in the store are ignored.
    """
    with updating(spark, store) as txn:
        if "events" not in txn:
            initial_versions = get_initial_versions(
                read_corpus(spark, corpus, with_times=True)
            )
            txn.write(
                "events", history.as_events(initial_versions), lookup_by="file_name"
            )
            txn.write("periods", history.initial_validity_periods(txn.read("events")))
    with updating(spark, store) as txn:
        incoming = read_table(spark, changes, "news_changes")
        seen_ids = (
            get_affected_versions(incoming, txn.read("events"))
            .select("change_id")
            .dropna()
        )
        new_events = incoming.distinct().join(seen_ids, "change_id", "left_anti")
        new_events = materialize_as_table(history.as_events(new_events))
        changed_files = Lookup.of(new_events.select("file_name").distinct())
        if changed_files.n_rows:
            txn.append("events", new_events)
            rebuilt = history.build_validity_periods(
                get_affected_versions(changed_files.table, txn.read("events"))
            )
            unchanged = txn.read("periods").join(
                changed_files.hinted, "file_name", "left_anti"
            )
            txn.write("periods", unchanged.unionByName(rebuilt))
    snapshot = Store(spark, store)
    return history.with_texts(snapshot.read("periods"), snapshot.read("events"))


def corpus_as_of(
    spark: SparkSession,
    store: str,
    moment: str,
    output: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Return the corpus as of ``moment`` (UTC, e.g. ``2024-02-01 12:00``) from a stored history.

    If written to an ``output`` ending in ``.parquet``, any other job can use it as a corpus table.
    """
    snapshot = Store(spark, store)
    active = history.versions_as_of(
        snapshot.read("periods"), lit(moment).cast("timestamp_ntz")
    )
    versions = history.with_texts(active, snapshot.read("events"))
    documents = versions.selectExpr("file_name", "text", "valid_from AS modified_at")
    if output is None:
        return documents
    with output_folder(spark, output, replace) as staging_dir:
        write_rows(documents, staging_dir)
    return read_back(documents, output)
