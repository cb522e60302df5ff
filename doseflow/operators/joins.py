"""Skew-aware joins that broadcast only tables known to be small and otherwise salt hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from doseflow.operators.frames import union_all
from doseflow.session import shuffle_partitions

# Salt buckets are hash-partitioned, so several per task are needed to balance the load.
_SALT_BUCKETS_PER_TASK = 4
_MAX_SALT_BUCKETS = 4096
_SKEW_SAMPLE_FRACTION = 0.01
_MIN_HOT_KEY_SAMPLES = 10

# A Bloom filter is worth building for a table this many times larger than the keys looked up in it.
_PREFILTER_SIZE_RATIO = 8
_BYTES_PER_FILTER_ROW = 16

_MAX_PUSHDOWN_KEYS = 256


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. It is based on file sizes and runs no job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the size of `rows` is within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_bytes(rows) <= _broadcast_threshold(rows)


def _key_hash(reference_df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash `keys` after casting to their types in `reference_df`, since hashes are type-dependent."""
    return xxhash64(
        *[col(key).try_cast(reference_df.schema[key].dataType) for key in keys]
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to a lookup `table` with few rows per key.

    A small table is broadcast. Otherwise this is a shuffle join: the rows of each hot key
    (including null) are salted with a hash of `spread_by`, and the table's rows for that key are
    replicated to every salt bucket. `spread_by` should vary within a key, as a row id does. `how`
    is "left", "inner", "left_semi" or "left_anti". Hot keys are detected in `rows`, or in `probe`
    if given, which should have a similar key distribution and be cheaper to compute.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return rows.join(broadcast(table), keys, how)

    num_buckets = min(
        _SALT_BUCKETS_PER_TASK * shuffle_partitions(rows.sparkSession),
        _MAX_SALT_BUCKETS,
    )
    key_hash = _key_hash(rows, keys)
    hot_hashes = _hot_values(rows if probe is None else probe, key_hash, num_buckets)
    if not hot_hashes:
        return rows.join(table, keys, how)

    buckets_per_key = when(key_hash.isin(hot_hashes), num_buckets).otherwise(1)
    salted = rows.withColumn(
        "_lane", pmod(xxhash64(spread_by), buckets_per_key).cast("int")
    )
    replicated = table.withColumn(
        "_lane", explode(sequence(lit(0), buckets_per_key - 1))
    )
    return salted.join(replicated, [*keys, "_lane"], how).drop("_lane")


def _hot_values(rows: DataFrame, key_hash: Column, lanes: int) -> list[int]:
    """Return the `key_hash` values that each account for more than 1/`lanes` of the rows.

    `lanes` is the number of salt buckets, and fewer than that many values can qualify. Frequencies
    are estimated from a sample; they affect only partitioning, never the join result.
    """
    sample = rows.select(key_hash.alias("key")).sample(_SKEW_SAMPLE_FRACTION, seed=0)
    counts = sample.groupBy("key").count()
    avg_bucket_size = counts.agg(F.sum("count") / lanes).scalar()
    hot_keys = counts.filter(
        col("count") > greatest(avg_bucket_size, lit(_MIN_HOT_KEY_SAMPLES))
    )
    return [row.key for row in hot_keys.collect()]


def bloom_split_by_hash(
    rows: DataFrame, row_hash: Column, lookup_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches of single-column `lookup_hashes`.

    A Bloom filter avoids shuffling `rows`. It is a table of 64-bit words, where each hash sets
    three bits in one word. Its size is bounded by the broadcast threshold regardless of the number
    of hashes; too many hashes only increase the false positive rate.
    """
    num_words = _broadcast_threshold(rows) // _BYTES_PER_FILTER_ROW
    if num_words < 1:
        return rows, rows.limit(0)

    def with_bloom_bits(hashed: DataFrame) -> DataFrame:
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))" for n in (0, 6, 12)
        )
        return hashed.selectExpr(
            "*", f"pmod(_hash >> 18, {num_words}) AS _word", f"{bitmask} AS _bits"
        )

    bloom = (
        with_bloom_bits(lookup_hashes.toDF("_hash"))
        .groupBy("_word")
        .agg(bit_or("_bits"))
    )
    bloom = broadcast(bloom.toDF("_at", "_set"))
    hashed_rows = with_bloom_bits(rows.withColumn("_hash", row_hash))
    might_contain = expr("_at = _word AND _set & _bits = _bits")
    # Use a semi join: with an inner join, the optimizer would push a later semi join below it.
    return (
        hashed_rows.join(bloom, might_contain, "left_semi").select(*rows.columns),
        hashed_rows.join(bloom, might_contain, "left_anti").select(*rows.columns),
    )


def bloom_split_by_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose `keys` may occur in `lookup_df` and definite non-matches."""
    key_hash = _key_hash(rows, keys)
    return bloom_split_by_hash(rows, key_hash, lookup_df.select(key_hash))


def sparse_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Run a `lookup_join` where most `rows` have no match, shuffling only the possible matches.

    `table` is read several times, so it should be materialized.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return lookup_join(rows, table, keys, spread_by=spread_by, how=how)
    candidates, unmatched = bloom_split_by_keys(rows, table, keys)
    joined = lookup_join(candidates, table, keys, spread_by=spread_by, how=how)
    return union_all([joined, unmatched]) if how in ("left", "left_anti") else joined


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows of `df` whose `keys` occur in `lookup_df`.

    If `df` is much larger than `lookup_df`, it is filtered with `bloom_split_by_keys` to reduce
    the shuffle in the subsequent join.
    """
    df_keys = df.select(*keys)
    lookup_keys = lookup_df.select(*keys)
    if fits_broadcast(df_keys) or estimate_size_bytes(
        df_keys
    ) < _PREFILTER_SIZE_RATIO * estimate_size_bytes(lookup_keys):
        return df
    return bloom_split_by_keys(df, lookup_df, keys)[0]


def matching(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose `keys` occur in `lookup_df`, using a null-safe semi join."""
    lookup_keys = lookup_df.select(*[col(key).alias(f"_{key}") for key in keys])
    join_conditions = [col(key).eqNullSafe(col(f"_{key}")) for key in keys]
    return prefilter_by_keys(df, lookup_df, keys).join(
        lookup_keys, join_conditions, "left_semi"
    )


def semi_join_with_pushdown(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Like `matching`, for a Parquet table whose files are sorted by the non-null `key`.

    A small key set is pushed down as a scan predicate, skipping pages that cannot contain a match.
    """
    key_rows = lookup_df.select(key).distinct().limit(_MAX_PUSHDOWN_KEYS + 1).collect()
    if len(key_rows) > _MAX_PUSHDOWN_KEYS:
        return matching(df, lookup_df, [key])
    # Parquet prunes an IN list only by its min and max, but checks each OR branch separately.
    predicates = [col(key) == row[0] for row in key_rows] or [lit(False)]
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return df.filter(predicates[0])


def anti_join(rows: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `rows` whose non-null `keys` are not in `existing`."""
    return rows.join(
        prefilter_by_keys(existing.select(*keys), rows, keys), list(keys), "left_anti"
    )


def full_outer_join(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the full outer join of two tables that each have one row per `key`.

    Spark shuffles both sides of a full outer join. If `incoming` is small and `existing` is large,
    this uses a broadcast left join instead and then appends the unmatched incoming rows.
    """
    if fits_broadcast(existing) or not fits_broadcast(incoming):
        return existing.join(incoming, key, "full")
    joined = existing.join(broadcast(incoming), key, "left")
    return union_all([joined, anti_join(incoming, existing, [key])])
