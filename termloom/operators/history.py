"""Convert file change events into versions with validity periods (SCD Type 2).

An event has ``file_name, changed_at, change_id, text`` and the ``digest`` of that text; a null text
deletes the file. Periods are computed from digests alone, and the sort for a frequently changed
file is spread across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, struct, unhex

from termloom.operators.running import MAX, MIN, SUM, with_running_aggregate
from termloom.operators.skew import Lookup

_FILE_KEY = ["file_name"]


def as_events(changes: DataFrame) -> DataFrame:
    """Convert changes or initial versions to events with a SHA-256 ``digest`` of the text."""
    digest = unhex(sha2("text", 256)).alias("digest")
    return changes.select("file_name", "changed_at", "change_id", digest, "text")


def initial_validity_periods(initial_events: DataFrame) -> DataFrame:
    """Compute :func:`build_validity_periods` for files with one event each, without sorting."""
    return initial_events.filter("digest IS NOT NULL").selectExpr(
        "file_name",
        "1 AS version",
        "change_id",
        "changed_at AS valid_from",
        "CAST(NULL AS timestamp_ntz) AS valid_to",
    )


def build_validity_periods(events: DataFrame) -> DataFrame:
    """Build ``file_name, version, change_id, valid_from, valid_to`` from each file's full history.

    A version lasts until the text changes, so an event that repeats the text or deletes an absent
    file creates no version. Timestamp ties go to the highest ``change_id``, and an initial version
    loses them. ``valid_to`` is exclusive, and null for the current version.
    """
    deduplicated = (
        events.groupBy("file_name", col("changed_at").alias("valid_from"))
        .agg(F.max(struct("change_id", "digest")).alias("event"))
        .select("file_name", "valid_from", "event.*")
    )
    start = col("valid_from")
    state = struct("valid_from", "digest")
    transitions = with_running_aggregate(
        deduplicated, "previous", MAX, state, _FILE_KEY, [start]
    )
    transitions = transitions.filter("NOT digest <=> previous.digest").drop("previous")
    periods = with_running_aggregate(
        transitions, "valid_to", MIN, start, _FILE_KEY, [start.desc()]
    )
    versions = periods.filter("digest IS NOT NULL")
    return with_running_aggregate(
        versions, "n_earlier", SUM, lit(1), _FILE_KEY, [start]
    ).selectExpr(
        "file_name",
        "int(coalesce(n_earlier, 0) + 1) AS version",
        "change_id",
        "valid_from",
        "valid_to",
    )


def versions_as_of(versions: DataFrame, timestamp: Column) -> DataFrame:
    """Return the version valid at ``timestamp`` for each file that existed at that time."""
    is_expired = (col("valid_to") <= timestamp).eqNullSafe(True)
    return versions.filter((col("valid_from") <= timestamp) & ~is_expired)


def with_texts(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Add the originating event's ``text`` to each version from :func:`build_validity_periods`."""
    event_key = struct("file_name", "change_id").alias("event")
    version_lookup = Lookup.of(versions.select("*", event_key))
    joined = events.select(event_key, "text").join(version_lookup.hinted, "event")
    return joined.select(*versions.columns, "text")
