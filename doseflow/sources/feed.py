"""The feed: flat dose records with 51 fields plus `ord`, their arrival order.

All load rules depend on arrival order, but DataFrames are unordered. Sources therefore provide
`ord`, a unique sort key of any orderable type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import (
    IntegralType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from doseflow.model import FEED_FIELDS, RECORD_SCHEMA

FEED_SCHEMA = StructType(
    [
        StructField("ord", LongType()),
        StructField("received_at", TimestampType()),
        *RECORD_SCHEMA,
    ]
)

_POSITION_RADIX = 2**31


def validate_feed_columns(feed: DataFrame) -> DataFrame:
    """Return `feed`, raising if `ord` or any field is missing; a renamed one would load as nulls."""
    actual_columns = set(feed.columns)
    missing_columns = [
        name for name in ("ord", *FEED_FIELDS) if name not in actual_columns
    ]
    if missing_columns:
        raise ValueError(f"the feed lacks these fields: {', '.join(missing_columns)}")
    return feed


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a feed from Parquet and validate its columns."""
    return validate_feed_columns(spark.read.parquet(path))


def as_feed(records: DataFrame, source_col: str, *position_cols: str) -> DataFrame:
    """Build a feed with `ord` from `source_col` and one or two non-negative integer positions.

    An integer source is packed with the positions into one exact decimal, because Spark can use
    hash aggregation for the minimum of numbers but needs sort aggregation for structs.
    """
    if isinstance(records.schema[source_col].dataType, IntegralType):
        offset = lit(0).cast("long")
        for position_col in position_cols:
            offset = offset * _POSITION_RADIX + col(position_col)
        sort_key = (
            col(source_col).cast("decimal(38,0)")
            * _POSITION_RADIX ** len(position_cols)
            + offset
        )
    else:
        sort_key = struct(source_col, *position_cols)
    return records.select(sort_key.alias("ord"), *FEED_FIELDS)
