"""Grouped counts and their rankings, shares and percentiles.

The window functions here expect pre-aggregated input: each window partition should be about the
size of a dimension table or a calendar, not of the raw data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    row_number,
    try_divide,
    when,
)


def count_by(
    df: DataFrame, *group_cols: Column | str, name: str = "doses"
) -> DataFrame:
    """Count the rows in each group, treating null as its own group."""
    return df.groupBy(*group_cols).agg(count("*").alias(name))


def order_by_total_desc(counts: DataFrame, total_col: str, label_col: str) -> DataFrame:
    """Sort by `total_col` descending, breaking ties deterministically by `label_col`, nulls last."""
    return counts.orderBy(desc(total_col), asc_nulls_last(label_col))


def top(counts: DataFrame, total_col: str, label_col: str, k: int) -> DataFrame:
    """Return the first `k` rows of `order_by_total_desc`. Each task keeps only its local top `k`."""
    return order_by_total_desc(counts, total_col, label_col).limit(k)


def position(total_col: str, label_col: str, *partition_cols: str) -> Column:
    """Return the 1-based row number within each partition, in `order_by_total_desc` order."""
    window = Window.partitionBy(*partition_cols).orderBy(
        desc(total_col), asc_nulls_last(label_col)
    )
    return row_number().over(window)


def share(total_col: str, *partition_cols: str) -> Column:
    """Return `total_col` as a fraction of its partition's sum, or null if that sum is 0."""
    return try_divide(
        total_col, F.sum(total_col).over(Window.partitionBy(*partition_cols))
    )


def with_cumulative_weights(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add cumulative and total weights for `percentile`. Expects one row per key and value."""
    window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "_reached": F.sum(weight_col).over(window.orderBy(value_col)),
            "_all": F.sum(weight_col).over(window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value whose cumulative weight is at least `percent`% of the total.

    Use this as an aggregate over the output of `with_cumulative_weights`.
    """
    return F.min(when(col("_reached") * 100 >= col("_all") * percent, col(value_col)))
