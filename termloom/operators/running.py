"""Running sum, min and max over groups of any size.

A window function sorts each group in a single task. This module range-partitions the rows so that
a large group spans many tasks, then merges in the group's aggregate from preceding partitions.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    spark_partition_id,
)

from termloom.operators.ranking import Order
from termloom.runtime import materialize


class MergeableAggregate(NamedTuple):
    """An ``aggregate`` function and a null-safe ``merge`` for two of its partial results."""

    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
MIN = MergeableAggregate(F.min, least)
MAX = MergeableAggregate(F.max, greatest)


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg: MergeableAggregate,
    value: Column,
    group_cols: Sequence[str],
    order_by: Order,
) -> DataFrame:
    """Add ``output_col``, the aggregate of ``value`` over the preceding rows in each group.

    The result is null if there is no preceding non-null value. ``group_cols`` must not contain
    nulls, and ``order_by`` must uniquely identify a row within its group.
    """

    def aggregate_preceding(
        column: str, partition_cols: Sequence[str], sort_cols: Order
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return agg.aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    partitioned = df.withColumn(output_col, value).repartitionByRange(
        *group_cols, *order_by
    )
    with_partition_id = materialize(
        partitioned.withColumn("_range", spark_partition_id())
    )
    subgroup_cols = [*group_cols, "_range"]
    # Only a partition's first group can start earlier, so this has at most one row per partition.
    prefix_aggregates = (
        with_partition_id.groupBy(*subgroup_cols)
        .agg(agg.aggregate(output_col).alias(output_col))
        .select(
            *subgroup_cols,
            aggregate_preceding(output_col, group_cols, ["_range"]).alias("_carried")
        )
        .filter("_carried IS NOT NULL")
    )
    return (
        with_partition_id.withColumn(
            output_col, aggregate_preceding(output_col, subgroup_cols, order_by)
        )
        .join(broadcast(prefix_aggregates), subgroup_cols, "left")
        .select(
            *df.columns, agg.merge(col("_carried"), col(output_col)).alias(output_col)
        )
    )
