"""Compute corpus-wide frequencies for the n-grams in each document.

Joining one row per n-gram occurrence to a count table would shuffle many times the corpus size and
skew the join by sending every occurrence of a common n-gram to one task. Instead, documents are
stored in compact blocks of a few megabytes. Each block pre-aggregates its n-grams and sends every
distinct one, with its count, to the shard that owns its hash range. The shard sums the counts and
responds to each block in request order, so responses need no keys. A hot n-gram costs one entry per
block, the shard count scales to keep shards small, and nothing is collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    shiftleft,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from doseflow.llm.arrays import (
    to_binary_array,
    arrays_to_list_array,
    to_list_array,
    lengths_to_offsets,
    to_byte_buffer,
    split_words,
)
from doseflow.llm.tasks import (
    map_batches,
    release_memory,
    slices,
    materialize_and_clean_shuffle,
    text_or_empty,
)
from doseflow.operators.frames import union_all
from doseflow.storage.large_rows import SMALL_ROW_GROUP_OPTIONS
from doseflow.storage.scratch import discard

_BLOCKS_SCHEMA = (
    "block long, n_words long, offsets array<int>, word_ids binary, vocabulary binary"
)
_COUNTS_SCHEMA = "small binary, large array<long>"
_COUNT_OVERFLOW_MARKER = 255
_ROW_BITS = 14


class Block(NamedTuple):
    """A batch of documents, ASCII-lowercased and split on ASCII whitespace.

    Document `i` has the columns `rows[i]`, the globally unique row number `first_row + i`, and the
    words `word_hashes[word_ids[offsets[i]:offsets[i + 1]]]`.
    """

    first_row: int
    rows: pa.RecordBatch
    offsets: np.ndarray
    word_ids: np.ndarray
    word_hashes: np.ndarray


# Takes a block and the responses to its previous requests. Returns its distinct keys in ascending
# order, as uniformly distributed unsigned 64-bit hashes, and a row of counts for each key.
CountRequestFn = Callable[..., tuple[np.ndarray, np.ndarray]]


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 24
    batch_slices = slices(batches, max_bytes=max_bytes, max_rows=1 << _ROW_BITS)
    for block_id, batch in enumerate(batch_slices, first_block_id):
        words = split_words(pc.ascii_lower(batch["text"]))
        delimited_vocab = pc.binary_join_element_wise(words.vocabulary, "", " ")
        # Ids are assigned in order of appearance, so a word's first occurrence can be encoded as 0.
        is_new = np.diff(np.maximum.accumulate(words.ids), prepend=-1) == 1
        codes = np.where(is_new, 0, words.ids + 1).astype("<u4")
        byte_planes = codes.view(np.uint8).reshape(-1, 4).T
        yield pa.record_batch(
            {
                "block": [block_id],
                "n_words": [len(words.ids) + len(batch)],
                "offsets": arrays_to_list_array([words.offsets], np.int32),
                "word_ids": [zstandard.compress(byte_planes.tobytes(), 1)],
                "vocabulary": [
                    zstandard.compress(to_byte_buffer(delimited_vocab)[0], 3)
                ],
                "rows": to_list_array(
                    batch.drop_columns("text").to_struct_array(), [0, len(batch)]
                ),
            }
        )


def _decode_block(table: pa.Table | pa.RecordBatch, index: int) -> Block:
    byte_planes = np.frombuffer(
        zstandard.decompress(table["word_ids"][index].as_py()), np.uint8
    )
    ids = byte_planes.reshape(4, -1).T.ravel().view("<i4") - 1
    vocabulary = zstandard.decompress(table["vocabulary"][index].as_py()).split()
    ids[ids < 0] = np.arange(len(vocabulary))
    return Block(
        table["block"][index].as_py() << _ROW_BITS,
        pa.RecordBatch.from_struct_array(table["rows"][index].values),
        table["offsets"][index].values.to_numpy().astype(np.int64),
        ids,
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        ),
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Split rows of counts at `offsets` and pack them as one byte each plus an overflow list."""
    flat_counts = counts.ravel()
    offsets = offsets * counts.shape[1]
    is_large = flat_counts >= _COUNT_OVERFLOW_MARKER
    return {
        "small": to_binary_array(
            np.minimum(flat_counts, _COUNT_OVERFLOW_MARKER).astype(np.uint8), offsets
        ),
        "large": to_list_array(
            flat_counts[is_large].astype(np.int64),
            lengths_to_offsets(is_large)[offsets],
        ),
    }


def _unpack_counts(messages: pa.Table) -> np.ndarray:
    counts = to_byte_buffer(messages["small"])[0].astype(np.int64)
    counts[counts == _COUNT_OVERFLOW_MARKER] = (
        messages["large"].combine_chunks().flatten().to_numpy()
    )
    return counts


def _sum_counts_by_key(
    requests: pa.Table, key_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum a shard's counts by key.

    Returns the totals per distinct key, each requested key's index into them, and request offsets.
    """
    data, offsets = to_byte_buffer(requests["keys"])
    keys = np.zeros((len(data) // key_bytes, 8), np.uint8)
    keys[:, :key_bytes] = data.reshape(-1, key_bytes)
    _, key_indices = np.unique(keys.view("<u8").ravel(), return_inverse=True)
    columns = _unpack_counts(requests).reshape(len(keys), -1).T
    totals = np.column_stack([np.bincount(key_indices, column) for column in columns])
    return totals.astype(np.int64), key_indices, offsets // key_bytes


class WordBlocks:
    """Stores the `text` and `passthrough_cols` of `docs` as blocks until the context exits.

    Within a shard, keys are truncated to their lowest `key_bytes` bytes, and colliding keys share
    their totals. A key's collision probability is about `shard_words / 256 ** key_bytes`,
    regardless of corpus size.
    """

    def __init__(
        self,
        docs: DataFrame,
        *passthrough_cols: Column,
        key_bytes: int,
        block_bytes: int = 1 << 22,
        shard_words: int = 1 << 20,
    ):
        texts_df = docs.select(*passthrough_cols, text_or_empty())
        schema = StructType.fromDDL(_BLOCKS_SCHEMA).add(
            "rows", ArrayType(texts_df.drop("text").schema)
        )
        blocks_df = map_batches(
            texts_df, lambda batches: _encode_blocks(batches, block_bytes), schema
        )
        self._blocks = materialize_and_clean_shuffle(
            blocks_df, "word-blocks", **SMALL_ROW_GROUP_OPTIONS
        )
        n_words = self._blocks.agg(F.sum("n_words")).first()[0] or 1
        self._shards = math.ceil(n_words / shard_words)
        self._key_bytes = key_bytes
        self._answers: list[DataFrame] = []

    def __enter__(self) -> WordBlocks:
        return self

    def __exit__(self, *_) -> None:
        discard(self._blocks, *self._answers)

    def annotate(self, add_columns: Callable[[DataFrame], DataFrame]) -> None:
        """Add passthrough columns, for example with a join, without shuffling the text in that join.

        `add_columns` receives one row per document, with its `block` and a unique `row_number`.
        """
        exploded_df = self._blocks.select("block", posexplode("rows"))
        row_number = shiftleft("block", _ROW_BITS) + col("pos")
        annotated_df = add_columns(
            exploded_df.select("block", row_number.alias("row_number"), "col.*")
        )
        row = struct(
            "row_number",
            struct(*annotated_df.drop("block", "row_number").columns).alias("row"),
        )
        rows_df = annotated_df.groupBy("block").agg(
            sort_array(collect_list(row))["row"].alias("rows")
        )
        previous_df = self._blocks
        joined_df = previous_df.drop("rows").join(rows_df.hint("merge"), "block")
        self._blocks = materialize_and_clean_shuffle(
            joined_df, "word-blocks", **SMALL_ROW_GROUP_OPTIONS
        )
        discard(previous_df)

    def apply(
        self, func: Callable[..., pa.RecordBatch], schema: str, *responses: DataFrame
    ) -> DataFrame:
        """Apply `func` to each block and return the resulting rows.

        For each of the `responses`, `func` also receives a flat array of the corpus totals for the
        counts that the block sent.
        """
        n_responses = len(responses)

        def process_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield func(_decode_block(batch, i))

        def process_block_with_totals(block: pa.Table, messages: pa.Table) -> pa.Table:
            block_responses = (
                messages.filter(pc.field("question") == i) for i in range(n_responses)
            )
            totals = [
                _unpack_counts(response.sort_by("shard"))
                for response in block_responses
            ]
            result = pa.table(func(_decode_block(block, 0), *totals))
            release_memory()
            return result

        if not responses:
            return map_batches(self._blocks, process_blocks, schema)
        responses_df = union_all(
            df.withColumn("question", lit(i)) for i, df in enumerate(responses)
        )
        cogrouped = self._blocks.groupBy("block").cogroup(responses_df.groupBy("block"))
        return cogrouped.applyInArrow(process_block_with_totals, schema)

    def _requests(
        self, request_fn: CountRequestFn, responses: tuple[DataFrame, ...]
    ) -> GroupedData:
        n_shards = self._shards
        key_bytes = self._key_bytes

        def build_requests(block: Block, *totals: np.ndarray) -> pa.RecordBatch:
            keys, counts = request_fn(block, *totals)
            shard_ids, sizes = np.unique(
                (keys >> 32) * n_shards >> 32, return_counts=True
            )
            offsets = lengths_to_offsets(sizes)
            low_bytes = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :key_bytes]
            return pa.record_batch(
                {
                    "shard": shard_ids.astype(np.int32),
                    "block": np.full(len(shard_ids), block.first_row >> _ROW_BITS),
                    "keys": to_binary_array(low_bytes.ravel(), offsets * key_bytes),
                    **_pack_counts(counts, offsets),
                }
            )

        schema = f"shard int, block long, keys binary, {_COUNTS_SCHEMA}"
        return self.apply(build_requests, schema, *responses).groupBy("shard")

    def ask(self, request_fn: CountRequestFn, *responses: DataFrame) -> DataFrame:
        """Return corpus totals for each block's `request_fn` keys, given its previous `responses`."""
        key_bytes = self._key_bytes

        def build_responses(requests: pa.Table) -> pa.Table:
            totals, key_indices, offsets = _sum_counts_by_key(requests, key_bytes)
            release_memory()
            routing_cols = {"shard": requests["shard"], "block": requests["block"]}
            return pa.table(routing_cols | _pack_counts(totals[key_indices], offsets))

        schema = f"shard int, block long, {_COUNTS_SCHEMA}"
        responses_df = self._requests(request_fn, responses).applyInArrow(
            build_responses, schema
        )
        self._answers.append(
            materialize_and_clean_shuffle(
                responses_df, "corpus-counts", **SMALL_ROW_GROUP_OPTIONS
            )
        )
        return self._answers[-1]

    def totals(self, request_fn: CountRequestFn, *responses: DataFrame) -> DataFrame:
        """Return one row per distinct key in the corpus, with its counts in the `totals` array."""
        key_bytes = self._key_bytes

        def aggregate_shard(requests: pa.Table) -> pa.Table:
            totals = _sum_counts_by_key(requests, key_bytes)[0]
            offsets = np.arange(len(totals) + 1) * totals.shape[1]
            return pa.table({"totals": to_list_array(totals.ravel(), offsets)})

        return self._requests(request_fn, responses).applyInArrow(
            aggregate_shard, "totals array<long>"
        )
