"""Top-k selection and global row numbering without sorting a whole table in one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from termloom.functions.weights import comparable
from termloom.runtime import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row number in this many low bits, below the partition id.
_ROW_ID_BITS = 33


def ranking_order(score_col: str, *tiebreakers: str) -> list[Column | str]:
    """Return the standard ranking order: rounded score descending, then tiebreakers ascending."""
    return [comparable(score_col).desc(), *tiebreakers]


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank``. Each task emits only its own top ``k``."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark also applies a filter on ``row_number`` as a group limit before the shuffle, so a skewed
    group shuffles at most ``k`` rows per upstream task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in group_cols]
    return df.select(*group_cols, rank.alias("rank"), *other_cols).filter(
        col("rank") <= k
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row index. ``order_by`` must uniquely identify a row.

    Rows are range-partitioned and sorted within partitions, then offset by the row count of all
    preceding partitions. Only the per-partition counts are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_ID_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = expr(f"array({', '.join(f'{n}L' for n in offsets)})")[partition_id]
    return indexed_df.withColumn(
        output_col, offset + col(output_col) % (1 << _ROW_ID_BITS)
    )
