"""Deduplication and duplicate detection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, xxhash64

from doseflow.operators.frames import union_all
from doseflow.operators.joins import bloom_split_by_hash, sparse_lookup_join
from doseflow.storage.scratch import materialize


def keep_first(
    df: DataFrame, keys: Sequence[str], *order_cols: Column | str
) -> DataFrame:
    """Return the entire first row per key, ordered by `order_cols`, including any nulls.

    `dropDuplicates` would keep an arbitrary row. Spark applies a limit on `row_number` both before
    and after the shuffle, so each task shuffles one row per key regardless of skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def deduplicate_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate on all columns except `order_col`, keeping its minimum value.

    This is a hash aggregation. Running it before `keep_first` avoids sorting an entire feed that
    contains only a few thousand distinct rows.
    """
    value_cols = [name for name in df.columns if name != order_col]
    return df.groupBy(*value_cols).agg(F.min(order_col).alias(order_col))


def find_duplicate_key_rows(
    df: DataFrame, keys: Sequence[str], *, spread_by: str
) -> DataFrame:
    """Return the rows whose non-null `keys` occur more than once.

    Duplicates are detected from the keys alone, so expensive work can be limited to affected rows.
    """
    duplicate_keys = df.groupBy(*keys).count().filter(col("count") > 1).select(*keys)
    materialized_keys = materialize(duplicate_keys, "repeated-keys")
    return sparse_lookup_join(
        df, materialized_keys, keys, spread_by=spread_by, how="left_semi"
    )


def split_duplicate_candidates(
    dfs: Sequence[DataFrame], key: str
) -> list[tuple[DataFrame, DataFrame]]:
    """Split each DataFrame into possible duplicates and rows whose `key` is unique across `dfs`.

    Only key hashes are shuffled. All rows of a key fall on the same side of the split, so the
    candidates can be grouped or joined on their own. `key` must have the same type in all inputs.
    """
    key_hash = xxhash64(key)
    hashes = union_all(df.select(key_hash.alias("hash")) for df in dfs)
    duplicate_hashes = (
        hashes.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    materialized_hashes = materialize(duplicate_hashes, "repeated-hashes")
    return [bloom_split_by_hash(df, key_hash, materialized_hashes) for df in dfs]
