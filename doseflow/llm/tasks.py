"""Helpers for running NumPy and Arrow code in Spark tasks on size-limited batches of text."""

from __future__ import annotations

import ctypes
import io
import sys
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from importlib import resources
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from doseflow.storage.files import Folder
from doseflow.storage.scratch import materialize, scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_trim_heap = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)

_contexts_with_library: WeakSet = WeakSet()
_distribution_lock = threading.Lock()


def text_or_empty(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def content_hash(*columns: Column | str) -> Column:
    """Return a deterministic 128-bit hash, wide enough to avoid collisions at any corpus size."""
    return struct(
        xxhash64(lit(1), *columns).alias("high"),
        xxhash64(lit(2), *columns).alias("low"),
    )


def materialize_and_clean_shuffle(
    rows: DataFrame, label: str, **options: str
) -> DataFrame:
    """Materialize `rows`, then delete their shuffle files, which are no longer needed."""
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        return materialize(rows, label, **options)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, label, **options)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")


@contextmanager
def batches_of(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Temporarily limit the Arrow batch size, since the JVM and Python worker both hold copies."""
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(max_bytes))
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_limit)


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise keep it."""
    pa.default_memory_pool().release_unused()
    if _trim_heap:
        _trim_heap(0)


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors so that tasks can import it."""

    def add_sources(folder, prefix: str, archive: zipfile.ZipFile) -> None:
        for entry in folder.iterdir():
            if entry.is_dir():
                add_sources(entry, f"{prefix}/{entry.name}", archive)
            elif entry.name.endswith(".py"):
                archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())

    with _distribution_lock:
        if spark.sparkContext in _contexts_with_library:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            add_sources(resources.files("doseflow"), "doseflow", archive)
        folder = Folder(spark, scratch_folder(spark, "library"))
        folder.create("doseflow-tasks.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/doseflow-tasks.zip")
        _contexts_with_library.add(spark.sparkContext)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, making this library available on the executors."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    distribute_library(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def slices(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = 1 << 21,
    max_rows: int = 1 << 14,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_rows` rows and `max_bytes` of `column`.

    A value larger than `max_bytes` gets its own single-row slice.
    """
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(batch):
            limit = (end_offsets[start - 1] if start else 0) + max_bytes
            rows_within_limit = (
                int(np.searchsorted(end_offsets, limit, "right")) - start
            )
            length = min(max(rows_within_limit, 1), max_rows)
            yield batch.slice(start, length)
            start += length


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema,
    **slice_options,
) -> DataFrame:
    """Split each partition with `slices` and apply `func` to every slice."""
    return map_batches(
        rows, lambda batches: map(func, slices(batches, **slice_options)), schema
    )
