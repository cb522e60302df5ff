"""Performance settings for large writes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from doseflow.operators.frames import create_empty_df
from doseflow.session import create_isolated_session

# Random hex IDs have no repeated sequences for Snappy to compress, but Zstandard halves their size.
ID_COMPRESSION_OPTIONS = {"compression": "zstd"}


def with_concurrent_writers(df: DataFrame, max_partitions: int) -> DataFrame:
    """Return `df` configured to write up to `max_partitions` output partitions concurrently.

    By default each task sorts its rows by the partition columns, spilling to disk. A write takes
    its settings from the DataFrame's session, so the union with an empty DataFrame rebinds `df` to
    an isolated session. The optimizer removes the union.
    """
    settings = {"spark.sql.maxConcurrentOutputFileWriters": str(max_partitions + 1)}
    return create_empty_df(
        create_isolated_session(df.sparkSession, settings), df.schema
    ).union(df)
