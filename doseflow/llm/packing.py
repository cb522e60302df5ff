"""Tokenize documents and pack them into fixed-length sequences.

Packing follows Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (JACM 2006). Given
N(g) open sequences with room for g more tokens, each piece is placed to minimize the sum of all
N(g)^2. This keeps many gap sizes available, so later pieces can fill them exactly.
Pieces are randomly partitioned into shards of bounded size, which are packed independently.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from doseflow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from doseflow.llm.tasks import (
    batches_of,
    map_slices,
    release_memory,
    materialize_and_clean_shuffle,
    distribute_library,
    text_or_empty,
)
from doseflow.llm.word_encoder import ID_TYPE, encoder_of
from doseflow.operators.joins import estimate_size_bytes

SEQUENCE_LENGTH = 4096

_SHARD_BYTES = 8 << 20
_SLICE_BYTES = 4 << 20

# A batch includes the row that crosses this limit, so leave headroom for it to fit in one slice.
_BATCH_BYTES = _SLICE_BYTES * 7 // 8


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split into pieces of at most `capacity` tokens.

    Each row has `doc_id`, the `piece` index, its `start` token offset in the document, its `length`
    and its `ids` encoded as little-endian uint32. Null or empty text yields one piece containing
    only `eos_id`. Duplicate rows and null ids are tokenized like any other row, and empty input
    returns no rows. The tokenizer file only needs to exist on the driver.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_path).to_str()
    )

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encoder_of(tokenizer_broadcast.value)(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        release_memory()
        token_counts = np.diff(offsets) + 1
        piece_offsets = lengths_to_offsets(-(-token_counts // capacity))
        row_indices = offsets_to_parent_indices(piece_offsets)
        piece_indices = np.arange(len(row_indices)) - piece_offsets[row_indices]
        lengths = np.minimum(
            token_counts[row_indices] - piece_indices * capacity, capacity
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": to_binary_array(
                    ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize
                ),
            }
        )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(texts, tokenize_batch, schema, max_bytes=_SLICE_BYTES)


def assign_bins_by_sum_of_squares(
    lengths: np.ndarray, capacity: int, *, open_early: bool = True
) -> np.ndarray:
    """Assign each item, in order, a zero-based bin index. Ties go to the smallest gap.

    With `open_early`, a new bin is opened whenever that gives the lowest sum of squares. Otherwise,
    one is opened only when the item fits in no existing bin.
    """
    gap_counts = np.zeros(capacity, np.int64)
    bins_by_gap: dict[int, list[int]] = defaultdict(list)
    assignments, num_bins = [], 0
    for length in lengths.tolist():
        gaps = np.flatnonzero(gap_counts[length:]) + length
        deltas = (
            1
            - 2 * gap_counts[gaps]
            + (gaps > length) * (2 * gap_counts[gaps - length] + 1)
        )
        if len(gaps) and not (
            open_early and deltas.min() > 2 * gap_counts[capacity - length] + 1
        ):
            gap = int(gaps[deltas.argmin()])
            gap_counts[gap] -= 1
            assignments.append(bins_by_gap[gap].pop())
        else:
            gap = capacity
            assignments.append(num_bins)
            num_bins += 1
        if gap > length:
            gap_counts[gap - length] += 1
            bins_by_gap[gap - length].append(assignments[-1])
    return np.array(assignments, np.int64)


def _pack_shard(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin and offset of each item. `lengths` must be sorted in descending order.

    Sum-of-squares reserves gaps for future items, which go unfilled when the input ends. Partially
    filled bins are therefore repacked with `open_early=False`, and the result with fewer bins is kept.
    """
    bins = assign_bins_by_sum_of_squares(lengths, capacity)
    is_open = np.bincount(bins, lengths) < capacity
    in_open_bin = is_open[bins]
    repacked_bins = assign_bins_by_sum_of_squares(
        lengths[in_open_bin], capacity, open_early=False
    )
    if len(np.unique(repacked_bins)) < is_open.sum():
        bins[in_open_bin] = repacked_bins + len(is_open)

    _, bins, item_counts = np.unique(bins, return_inverse=True, return_counts=True)
    order = np.argsort(bins, kind="stable")
    prefix_sums = lengths_to_offsets(lengths[order])
    offsets = np.empty_like(bins)
    offsets[order] = (
        prefix_sums[:-1] - prefix_sums[lengths_to_offsets(item_counts)[bins[order]]]
    )
    return bins, offsets


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, shard_pieces: int = 16_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    `pieces` needs `doc_id`, `piece` and a `length` from 1 to `capacity`; other columns pass through.
    Pieces of equal length are placed in (`doc_id`, `piece`) order. Every row, including duplicates,
    is placed exactly once. Each task holds about `shard_pieces` rows or 8 MB of materialized data,
    whichever is smaller, and leaves about one sequence's worth of capacity unused.
    """
    input_df = pieces.drop("sequence_id", "offset")
    indexed_df = input_df.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("n")
    )
    with batches_of(pieces.sparkSession, _BATCH_BYTES):
        materialized_df = materialize_and_clean_shuffle(indexed_df, "pieces")
    num_shards = math.ceil(
        max(
            materialized_df.count() / shard_pieces,
            estimate_size_bytes(materialized_df) / _SHARD_BYTES,
            1,
        )
    )

    def pack_group(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        table = pa.Table.from_struct_array(shard["row"]).sort_by(sort_keys)
        lengths = table["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"every piece must have from 1 to {capacity} tokens")
        bins, offsets = _pack_shard(lengths, capacity)
        release_memory()
        table = table.append_column("sequence_id", [bins * num_shards + key[0].as_py()])
        return table.append_column("offset", [offsets])

    distribute_library(pieces.sparkSession)
    schema = StructType(list(materialized_df.schema["row"].dataType))
    schema = schema.add("sequence_id", "long").add("offset", "long")
    sharded_df = materialized_df.select(
        "row", pmod(xxhash64("n"), lit(num_shards)).alias("shard")
    )
    return sharded_df.groupBy("shard").applyInArrow(pack_group, schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Build one training row per `sequence_id` with concatenated `ids`, `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
