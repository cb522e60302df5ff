"""Helpers for Parquet tables with multi-megabyte rows, such as whole pages and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doseflow.operators.frames import create_empty_df
from doseflow.session import create_isolated_session

# The vectorized reader defaults to 4,096 rows per batch, which would be 8 GB of full pages.
SMALL_BATCH_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "16"}

# Readers buffer a whole row group, and by default writers do not check the row group size until
# they have written 100 rows.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}


def read_large_rows(spark: SparkSession, schema: str, *paths: str) -> DataFrame:
    """Read `paths` with a small batch size, without affecting the session's other scans.

    A scan takes its batch size from the session that created it. The union with an empty DataFrame
    rebinds the result to the caller's session and is removed by the optimizer.
    """
    empty_df = create_empty_df(spark, schema)
    if not paths:
        return empty_df
    return empty_df.union(
        create_isolated_session(spark, SMALL_BATCH_SETTINGS)
        .read.schema(schema)
        .parquet(*paths)
    )
