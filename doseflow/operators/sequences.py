"""`lag` and running sums over groups that are too large for one task.

A window sorts each group in a single task. Here a group is split into consecutive slices, the
window runs within each slice, and one summary row per slice carries the result across boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    when,
)

from doseflow.storage.scratch import materialize

SLICE_COLUMN = "_slice"

_SLICE_BITS = 15


def with_slice_id(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Sort by `keys` and `order_cols` and add `SLICE_COLUMN`, with at most 2^15 rows per slice.

    Range partitioning spreads a hot key across tasks. The result is materialized because Spark
    picks new range boundaries on every evaluation.
    """
    sorted_df = df.repartitionByRange(*keys, *order_cols).sortWithinPartitions(
        *keys, *order_cols
    )
    slice_id = shiftright(monotonically_increasing_id(), _SLICE_BITS)
    return materialize(sorted_df.withColumn(SLICE_COLUMN, slice_id), "slices")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the previous row's `value_col` per key, or null for the first row.

    `keys` must be non-null. Within a key, `order_cols` must be unique and `SLICE_COLUMN` must be
    non-decreasing in that order.
    """
    last_values = df.groupBy(*keys, SLICE_COLUMN).agg(
        max_by(value_col, struct(*order_cols)).alias(value_col)
    )
    previous_slice_value = lag(value_col).over(
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    )
    boundary_values = last_values.select(
        *keys, SLICE_COLUMN, previous_slice_value.alias("_carried")
    ).dropna(subset="_carried")

    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_cols)
    previous = when(
        row_number().over(slice_window) > 1, lag(value_col).over(slice_window)
    )
    return (
        df.join(boundary_values, [*keys, SLICE_COLUMN], "left")
        .withColumn(output_col, previous.otherwise(col("_carried")))
        .drop("_carried")
    )


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the running sum of `value_col` per key, including the current row.

    The input requirements are the same as for `with_previous`.
    """
    subtotals = df.groupBy(*keys, SLICE_COLUMN).agg(F.sum(value_col).alias(value_col))
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = subtotals.select(
        *keys, SLICE_COLUMN, F.sum(value_col).over(preceding_slices).alias("_carried")
    )

    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_cols)
    running_sum = F.sum(value_col).over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.join(offsets.dropna(subset="_carried"), [*keys, SLICE_COLUMN], "left")
        .withColumn(output_col, running_sum + coalesce("_carried", lit(0)))
        .drop("_carried")
    )
