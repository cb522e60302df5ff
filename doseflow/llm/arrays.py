"""Shared NumPy and Arrow helpers for ragged arrays, tokenization and hashing."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a contiguous byte buffer and offsets for non-null string or binary values."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from `data` and byte `offsets`."""
    buffers = [
        pa.py_buffer(np.ascontiguousarray(array)) for array in (np.int32(offsets), data)
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat `values` and `offsets`."""
    return pa.ListArray.from_arrays(np.int32(offsets), values)


def arrays_to_list_array(arrays: list[np.ndarray], dtype) -> pa.ListArray:
    """Build an Arrow list array with one list per input array."""
    values = (
        np.concatenate(arrays).astype(dtype, copy=False)
        if arrays
        else np.empty(0, dtype)
    )
    return to_list_array(values, lengths_to_offsets([len(array) for array in arrays]))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text `i` has `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts on ASCII whitespace, assigning IDs in order of first appearance."""
    tokens = pc.ascii_split_whitespace(texts)
    data, byte_offsets = to_byte_buffer(tokens.flatten())
    is_word = np.diff(byte_offsets) > 0
    encoded = to_binary_array(
        data, byte_offsets[np.append(True, is_word)]
    ).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.dictionary.view(pa.string()), encoded.indices.to_numpy(), offsets
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to map distinct uint64 values to well-distributed hashes."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of `window_size` unsigned values."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = values[:num_windows].astype(np.uint64)
    for offset in range(1, window_size):
        hashes *= GOLDEN_GAMMA
        hashes += values[offset : offset + num_windows]
    return hashes
