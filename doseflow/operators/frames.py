"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of literals. Unlike `createDataFrame`, this starts no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    return create_literal_df(spark, [], schema).limit(0)


def sum_with_zero_fill(expected_groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Sum `counts` by the columns of `expected_groups`, filling missing groups with zeros."""
    totals = [
        coalesce(F.sum(col(name).cast("long")), lit(0)).alias(name)
        for name in counts.columns
        if name not in expected_groups.columns
    ]
    return (
        union_all([counts, expected_groups])
        .groupBy(*expected_groups.columns)
        .agg(*totals)
    )
