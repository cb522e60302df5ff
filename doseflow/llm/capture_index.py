"""Index each URL's capture history across many archives using an external merge sort.

Each task sorts the captures from the archives it reads and writes them as one sorted run. The key
space is then range-partitioned into ranges of bounded size, and a loser tree merges the run
segments within each range (Knuth, "The Art of Computer Programming", section 5.4.1). A heavily
captured URL can span several ranges, so one summary row per range propagates its state across
partition boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    lag,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from doseflow.llm.tasks import map_batches, materialize_and_clean_shuffle
from doseflow.storage.scratch import discard

Item = TypeVar("Item")

_SORT_COLUMNS = ["url_key", "timestamp", "tie"]
_EXHAUSTED = object()
_MAX_ID = (1 << 63) - 1
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?"  # scheme and user
    r"([^/?#]*?)(:[0-9]+)?"  # host and port
    r"(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?\z"  # path, query and fragment
)


def url_key(url: Column) -> Column:
    """An archive index's sort key: `https://www.Shop.org/a/?y&x#top` is `org,shop)/a?x&y`."""
    lowercase_url = lower(coalesce(url, lit("")))
    host, port, path, query = (
        regexp_extract(lowercase_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    host_labels = reverse(split(regexp_replace(host, r"^www[0-9]*\.|\.$", ""), r"\."))
    sorted_query = array_join(sort_array(array_remove(split(query, "&"), "")), "&")
    base_key = concat(
        array_join(host_labels, ","),
        regexp_replace(port, "^:(80|443)$", ""),
        lit(")/"),
        regexp_replace(path, "^/|/$", ""),
    )
    return concat_ws("?", base_key, nullif(sorted_query, lit("")))


def merge_sorted_runs(runs: Iterable[Iterable[Item]]) -> Iterator[Item]:
    """Perform a stable k-way merge of sorted runs using a loser tree. Ties go to the earlier run.

    Each internal node stores the run that lost the comparison at that node. After the winner is
    emitted, only the path from its leaf to the root is replayed, so each item costs one comparison
    per tree level.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]
    num_runs = len(iterators)
    losers = [0] * num_runs

    def precedes(left: int, right: int) -> bool:
        if heads[left] is _EXHAUSTED or heads[right] is _EXHAUSTED:
            return heads[right] is _EXHAUSTED
        return (
            heads[left] <= heads[right] if left < right else heads[left] < heads[right]
        )

    def build_tree(node: int) -> int:
        if node >= num_runs:
            return node - num_runs
        left = build_tree(2 * node)
        right = build_tree(2 * node + 1)
        subtree_winner, losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )
        return subtree_winner

    winner = build_tree(1)
    while num_runs and heads[winner] is not _EXHAUSTED:
        yield heads[winner]
        heads[winner] = next(iterators[winner], _EXHAUSTED)
        node = winner + num_runs
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a range partition's consecutive sorted runs and number its captures per URL."""
    if not (buffered_batches := list(batches)):
        return
    table = pa.Table.from_batches(buffered_batches)
    entries = list(
        zip(*[table[name].to_pylist() for name in _SORT_COLUMNS], range(len(table)))
    )
    run_offsets = [
        0,
        *(np.flatnonzero(np.diff(table["run"].to_numpy())) + 1),
        len(table),
    ]
    sort_indices = [
        entry[-1]
        for entry in merge_sorted_runs(
            entries[start:end] for start, end in pairwise(run_offsets)
        )
    ]
    merged = (
        table.select(["url_key", "timestamp", "digest", "row"])
        .take(sort_indices)
        .combine_chunks()
    )

    keys = merged["url_key"].to_numpy()
    row_indices = np.arange(len(merged))
    is_new_key = np.append(True, keys[1:] != keys[:-1])
    capture_numbers = row_indices - np.maximum.accumulate(row_indices * is_new_key)
    new_columns = {
        "range": np.full(len(merged), TaskContext.get().partitionId()),
        "place": row_indices,
        "number": capture_numbers,
        "previous": merged["digest"].take(pa.array(row_indices - 1, mask=is_new_key)),
    }
    yield from pa.table(
        dict(zip(merged.column_names, merged.columns)) | new_columns
    ).to_batches()


def _compute_range_offsets(merged_df: DataFrame) -> DataFrame:
    """Return each range's global row offset and the state of the previous range's last URL."""
    last_row = F.max(struct("place", "url_key", "number", "digest"))
    last_rows_df = (
        merged_df.groupBy("range").agg(last_row.alias("last")).select("range", "last.*")
    )
    running_count = F.sum(col("number") + 1).over(
        Window.partitionBy("url_key").orderBy("range")
    )
    range_window = Window.partitionBy(lit(0)).orderBy("range")
    row_offset = F.sum(col("place") + 1).over(range_window) - col("place") - 1
    url_state = struct("url_key", "so_far", "digest")
    return last_rows_df.withColumn("so_far", running_count).select(
        "range",
        row_offset.alias("before"),
        lag(url_state).over(range_window).alias("carried"),
    )


def build_capture_index(
    records_df: DataFrame, range_captures: int = 100_000
) -> DataFrame:
    """Build a globally ordered index of `records_df` (`url`, `date`, `page_id`, `payload_digest`).

    `position` is the zero-based row number ordered by `url_key`, 14-digit `timestamp` and
    `page_id`. `capture` is the zero-based row number within the URL key. `changed` is true for a
    URL's first capture and whenever the digest differs from the previous capture.

    Null URLs and dates sort first, and null IDs sort last. Rows that tie on all three sort keys get
    consecutive positions. Other columns pass through, and empty input returns no rows. Each task
    holds about `range_captures` rows in memory.
    """
    input_df = records_df.drop("url_key", "timestamp", "position", "capture", "changed")
    date_digits = regexp_replace(coalesce("date", lit("")), "[^0-9]", "")
    keyed_df = input_df.select(
        url_key(col("url")).alias("url_key"),
        substring(date_digits, 1, 14).alias("timestamp"),
        coalesce("page_id", lit(_MAX_ID)).alias("tie"),
        col("payload_digest").alias("digest"),
        struct("*").alias("row"),
    )
    id_columns = {"run": spark_partition_id(), "entry": monotonically_increasing_id()}
    runs_df = materialize_and_clean_shuffle(
        keyed_df.sortWithinPartitions(*_SORT_COLUMNS).withColumns(id_columns),
        "capture-runs",
    )

    parallelism = records_df.sparkSession.sparkContext.defaultParallelism
    num_ranges = max(math.ceil(runs_df.count() / range_captures), parallelism)
    partitioned_df = runs_df.repartitionByRange(
        num_ranges, *_SORT_COLUMNS, "entry"
    ).sortWithinPartitions("entry")
    schema = StructType(
        [runs_df.schema[name] for name in ("url_key", "timestamp", "digest", "row")]
    )
    schema = schema.add("range", "long").add("place", "long").add("number", "long")
    merged_df = materialize_and_clean_shuffle(
        map_batches(partitioned_df, _merge_range, schema.add("previous", "string")),
        "captures",
    )
    discard(runs_df)

    with_offsets_df = merged_df.join(
        materialize_and_clean_shuffle(_compute_range_offsets(merged_df), "ranges"),
        "range",
    )
    is_continuation = col("carried.url_key").eqNullSafe(col("url_key"))
    capture_number = col("number") + when(
        is_continuation, col("carried.so_far")
    ).otherwise(0)
    previous_digest = when(col("number") > 0, col("previous")).otherwise(
        col("carried.digest")
    )
    return with_offsets_df.select(
        "row.*",
        "url_key",
        "timestamp",
        (col("before") + col("place")).alias("position"),
        capture_number.alias("capture"),
        ((capture_number == 0) | ~previous_digest.eqNullSafe(col("digest"))).alias(
            "changed"
        ),
    )
