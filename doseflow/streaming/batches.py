"""Apply each micro-batch exactly once to a set of output tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from doseflow.operators.joins import semi_join_with_pushdown
from doseflow.session import create_isolated_session
from doseflow.sources.feed import FEED_SCHEMA
from doseflow.storage.files import is_file
from doseflow.storage.large_rows import SMALL_ROW_GROUP_OPTIONS
from doseflow.storage.releases import Release
from doseflow.storage.scratch import materialize, scratch_scope

# The default state store keeps all state on the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Small Parquet pages speed up key lookups, and capping the file size keeps rewrites cheap.
_APPEND_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": "2000",
    "maxRecordsPerFile": "1000000",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under one `location`."""

    input_schema: StructType | str = FEED_SCHEMA
    settings: Mapping[str, str] = _ROCKSDB_STATE_SETTINGS

    def __init__(self, location: str):
        self.location = location

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream into the input for `apply`: records, or the keys they update."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, release: Release) -> None:
        """Apply one prepared micro-batch to the tables of `release`."""

    @abstractmethod
    def result(self, spark: SparkSession) -> DataFrame:
        """Return the output as of the last committed batch. Any application can read it."""

    def tables(self, spark: SparkSession) -> Release:
        """Return the release holding the job's tables as of the last committed batch."""
        return Release(spark, self.location, f"{type(self).__name__} stream")

    def files(
        self, spark: SparkSession, path: str, per_batch: int | None = None
    ) -> DataFrame:
        """Stream existing and new Parquet files from `path`, a directory or a single file."""
        reader = create_isolated_session(spark, self.settings).readStream.schema(
            self.input_schema
        )
        if per_batch:
            reader = reader.option("maxFilesPerTrigger", per_batch)
        if not is_file(spark, path):
            return reader.parquet(path)
        # The file source rejects a plain file path, but accepts a glob that matches only that file.
        parent, separator, file_name = path.rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{file_name}}}")

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with `every` as the trigger interval, e.g. "30 seconds".

        Without an interval, the query processes all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.handle)
            .option("checkpointLocation", f"{self.location}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch's changes atomically with its batch ID.

        After a failure, Spark replays the last batch. It is skipped if already committed, and
        otherwise applied to the same table state as on the first attempt. In both cases the batch
        is evaluated exactly once, which is required to update Spark's state store.
        """
        release = self.tables(batch_df.sparkSession)
        last_batch_id = release.notes.get("batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint at {self.location} is older than its tables"
            )
        with scratch_scope():
            materialized_df = materialize(batch_df, "batch", **SMALL_ROW_GROUP_OPTIONS)
            if batch_id > last_batch_id:
                self.apply(materialized_df, release)
                release.publish(batch=batch_id)


def aggregate_updates(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute running `aggregates` for each key in a batch. `known` flags previously seen keys."""
    seen_before = F.min("batch") != F.max("batch")
    timestamped_df = stream_df.withColumn("batch", current_timestamp())
    return timestamped_df.groupBy(*keys).agg(*aggregates, seen_before.alias("known"))


def first_record_updates(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Return the record with the lowest `ord` so far for each key in a batch.

    `known` flags previously seen keys, and `brought` flags records from the current batch.
    """
    value_cols = [name for name in stream_df.columns if name not in (*keys, "ord")]
    earliest_df = aggregate_updates(
        stream_df, keys, F.min(struct("ord", "batch", *value_cols)).alias("first")
    )
    in_batch = col("first.batch") == current_timestamp()
    return earliest_df.select(
        *keys, "first.*", "known", in_batch.alias("brought")
    ).drop("batch")


def append_batch(
    release: Release,
    dataset: str,
    batch_df: DataFrame,
    compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    fan_in: int = 32,
) -> DataFrame:
    """Append `batch_df` to `dataset` and return a DataFrame that reads the appended files.

    Assumes that every batch appends to the dataset. Compaction is tiered: once a tier has `fan_in`
    directories, they are merged into one, applying `compact_fn`. After n batches there are
    O(log n) directories, and each row has been rewritten O(log n) times.
    """
    written_df = release.append(dataset, batch_df, **_APPEND_WRITE_OPTIONS)
    batch_count, span = release.number + 1, 1
    while batch_count % (span * fan_in) == 0:
        span *= fan_in
    if span > 1:
        paths = release.folders[dataset]
        older_paths = [
            path for path in paths if release.written_for(path) <= batch_count - span
        ]
        release.folders[dataset] = older_paths
        recent_df = release.spark.read.schema(batch_df.schema).parquet(
            *paths[len(older_paths) :]
        )
        release.append(dataset, compact_fn(recent_df), **_APPEND_WRITE_OPTIONS)
    return written_df


@dataclass(frozen=True)
class KeyedTable:
    """A large merge-on-read table. Each batch appends only its own rows, sorted by `key`.

    `combine` merges any subset of the table's rows, e.g. by keeping the first row per key, and must
    be associative and commutative. It runs on each batch, during compaction, and on read.
    """

    name: str
    schema: StructType | str
    key: str
    combine: Callable[[DataFrame], DataFrame]

    def read(self, release: Release) -> DataFrame:
        df = release.read(self.name, self.schema)
        return self.combine(df) if len(release.folders.get(self.name, ())) > 1 else df

    def _tidy(self, df: DataFrame) -> DataFrame:
        return self.combine(df).sortWithinPartitions(self.key)

    def add(self, release: Release, batch_df: DataFrame) -> DataFrame:
        """Apply `combine` to `batch_df`, then append and return the result."""
        return append_batch(
            release, self.name, self._tidy(batch_df), self._tidy, fan_in=4
        )

    def revise(
        self, release: Release, batch_df: DataFrame, keys_df: DataFrame
    ) -> DataFrame:
        """Like `add`, but return a changelog: `sign` is +1 for new rows and -1 for replaced rows.

        Existing rows are read only for the keys in `keys_df`; all other rows count as inserts.
        """
        existing_df = semi_join_with_pushdown(
            release.read(self.name, self.schema), keys_df, self.key
        )
        before_df = materialize(self.combine(existing_df), "recalled")
        after_df = self.combine(before_df.unionByName(self.add(release, batch_df)))
        return after_df.withColumn("sign", lit(1)).unionByName(
            before_df.withColumn("sign", lit(-1))
        )


@dataclass(frozen=True)
class RunningTotals:
    """A small table of counts per key, rewritten after each batch."""

    name: str
    schema: str
    keys: Sequence[str]

    def read(self, release: Release) -> DataFrame:
        return release.read(self.name, self.schema)

    def adjust(self, release: Release, changes_df: DataFrame) -> DataFrame:
        """Add each change's counts times its `sign`, and drop keys whose first count reaches 0."""
        existing_df = self.read(release)
        count_cols = [name for name in existing_df.columns if name not in self.keys]
        deltas_df = changes_df.select(
            *self.keys, *[(col("sign") * col(c)).alias(c) for c in count_cols]
        )
        totals_df = (
            existing_df.unionByName(deltas_df)
            .groupBy(*self.keys)
            .agg(*[F.sum(name).alias(name) for name in count_cols])
        )
        return release.replace(self.name, totals_df.filter(col(count_cols[0]) != 0))
