"""Building blocks for incrementally updating stored results from change records.

Document versions are ordered by ``changed_at``, then ``change_id``. The original file has a null
change id, so it loses ties. A delete is kept as a tombstone (a version with ``removed`` set), so
that an older, late-arriving change cannot restore the file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct

from termloom.operators.ranking import top_k_per_group
from termloom.operators.skew import Lookup
from termloom.runtime import materialize_with_metrics

VERSION_COLUMNS = ("file_name", "changed_at", "change_id", "removed")


def get_initial_versions(files: DataFrame) -> DataFrame:
    """Convert corpus rows with ``modified_at`` to initial versions, including their ``text``."""
    return files.select(
        "file_name",
        col("modified_at").alias("changed_at"),
        lit(None).cast("bigint").alias("change_id"),
        lit(False).alias("removed"),
        "text",
    )


def get_affected_versions(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return stored rows for the files in ``changes``, pruning the scan if there are only a few."""
    changed_files = Lookup.of(changes.select("file_name").distinct())
    return changed_files.prune(stored, "file_name").join(
        changed_files.hinted, "file_name", "left_semi"
    )


def summed(amounts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum all non-key columns by ``key`` across appended batches."""
    sums = [F.sum(name).alias(name) for name in amounts.columns if name not in key]
    return amounts.groupBy(*key).agg(*sums)


def newest_versions(versions: DataFrame) -> DataFrame:
    """Keep the latest version of each file, dropping those superseded by a later batch.

    Only file names and version keys are aggregated, so the other columns are not shuffled as long
    as few files have changed.
    """
    changed_files = Lookup.of(
        versions.groupBy("file_name")
        .agg(F.max(_version_key()).alias("newest"), count("*").alias("n_versions"))
        .filter("n_versions > 1")
    )
    is_latest = coalesce(col("newest") == _version_key(), lit(True))
    joined = versions.join(changed_files.hinted, "file_name", "left")
    return joined.filter(is_latest).select(versions.columns)


def get_latest_changes(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each file's latest change as a version with ``text``, if newer than all stored ones.

    Once the result is applied, calling this again returns no rows, which makes merges idempotent.
    """
    order = [desc("changed_at"), desc("change_id")]
    max_version = F.max(_version_key()).alias("stored_version")
    current_versions = (
        get_affected_versions(changes, stored).groupBy("file_name").agg(max_version)
    )
    return (
        top_k_per_group(changes, ["file_name"], order, 1)
        .join(current_versions, "file_name", "left")
        .filter(
            col("stored_version").isNull() | (_version_key() > col("stored_version"))
        )
        .withColumn("removed", col("text").isNull())
        .select(*VERSION_COLUMNS, "text")
    )


def get_current_snapshot(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all changes and return ``file_name, text, modified_at`` for the non-deleted files."""
    originals = get_initial_versions(files).select(
        "file_name", "text", "changed_at", "change_id"
    )
    versions = originals.union(changes.select(originals.columns))
    latest_versions = top_k_per_group(
        versions, ["file_name"], [_version_key().desc()], 1
    )
    active_files = latest_versions.filter("text IS NOT NULL")
    return active_files.selectExpr("file_name", "text", "changed_at AS modified_at")


def deduplicate_new_records(
    records: DataFrame, existing: DataFrame | None, id_col: str, time_col: str
) -> DataFrame:
    """Return one row for each record id that is not already in ``existing``.

    A redelivered record is an exact duplicate with the same ``time_col``, so ``existing`` is read
    only for the batch's time range, which Parquet statistics prune to the few overlapping files.
    This is exact however late a duplicate arrives, whereas a watermark would have to drop or
    double-count late records.
    """
    bound_exprs = {
        "first": F.min(time_col).cast("string"),
        "last": F.max(time_col).cast("string"),
    }
    deduplicated, time_range = materialize_with_metrics(
        records.distinct(), **bound_exprs
    )
    if existing is None:
        return deduplicated
    min_time, max_time = (
        lit(time_range[bound]).cast(records.schema[time_col].dataType)
        for bound in bound_exprs
    )
    existing_ids = existing.filter(col(time_col).between(min_time, max_time)).select(
        id_col
    )
    return deduplicated.join(existing_ids, id_col, "left_anti").select(records.columns)


def _version_key() -> Column:
    return struct("changed_at", "change_id")
