"""Build the lattice of all segmentations of a batch of texts under a SentencePiece model.

A segmentation's probability is proportional to the product of its pieces' weights. The backward
pass converts the weights into exact transition probabilities for each node's outgoing edges, so a
path can be sampled from left to right. Texts are split into chunks at byte boundaries that no piece
can span, and the lattice of each distinct chunk is built once.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from doseflow.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_byte_buffer,
    mix64,
)

_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
# Shift parameter of the Zipf-Mandelbrot law that fits word frequencies.
_ZIPF_SHIFT = 2.7


class Vocabulary:
    """The vocabulary of a model with byte fallback, stored as a trie over UTF-8 bytes.

    Unigram scores are used directly as log weights. BPE models only provide ranks, which are
    converted to Zipf weights.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.spellings = pa.array(
            [_piece_to_bytes(processor, piece_id) for piece_id in ids],
            pa.large_binary(),
        )
        self.byte_ids = np.array(
            [piece_id for piece_id in ids if processor.is_byte(piece_id)], np.int32
        )
        if len(self.byte_ids) != 256:
            raise ValueError("the model must have byte fallback")
        self.leading_space = processor.encode("a", out_type=str)[0].startswith(
            _SPACE_MARK
        )

        normal_ids = [
            piece_id for piece_id in ids if _is_normal_piece(processor, piece_id)
        ]
        scores = np.array([processor.get_score(piece_id) for piece_id in normal_ids])
        if (scores == scores.round()).all():
            zipf_weights = 1 / (np.arange(len(normal_ids)) + 1 + _ZIPF_SHIFT)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.log_weights = np.full(len(ids), scores.min())
        self.log_weights[normal_ids] = scores

        transitions: dict[int, int] = {}
        piece_by_state: dict[int, int] = {}
        self.joins = np.zeros(1 << 16, bool)
        for piece_id in normal_ids:
            piece_bytes = self.spellings[piece_id].as_py()
            state = 0
            for byte in piece_bytes:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            for first, second in zip(piece_bytes, piece_bytes[1:]):
                self.joins[first << 8 | second] = True
            piece_by_state[state] = piece_id
        self._steps = pd.Index(list(transitions))
        self._pieces = np.full(len(transitions) + 1, -1, np.int32)
        self._pieces[list(piece_by_state)] = list(piece_by_state.values())

    def matches(
        self, data: np.ndarray, remaining_bytes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, length and id of each piece in `data` that fits in `remaining_bytes`.

        Matches are sorted by start, then by descending length. Unmatched positions use byte fallback.
        """
        results = []
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        length = 0
        unmatched = np.ones(len(data), bool)
        while len(starts):
            states = self._steps.get_indexer(states << 8 | data[starts + length]) + 1
            length += 1
            piece_ids = self._pieces[states]
            hits = np.flatnonzero(piece_ids >= 0)
            results.append(
                (starts[hits], np.full(len(hits), length, np.int32), piece_ids[hits])
            )
            unmatched[starts[hits]] = False
            active = (states > 0) & (remaining_bytes[starts] > length)
            starts, states = starts[active], states[active]
        starts = np.flatnonzero(unmatched)
        results.append(
            (starts, np.ones(len(starts), np.int32), self.byte_ids[data[starts]])
        )
        starts, lengths, piece_ids = map(np.concatenate, zip(*reversed(results)))
        order = np.argsort(starts, kind="stable")
        return starts[order], lengths[order], piece_ids[order]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added during encoding."""
        data, piece_offsets = to_byte_buffer(self.spellings.take(ids.flatten()))
        text_offsets = piece_offsets[lengths_to_offsets(ids.value_lengths().to_numpy())]
        has_prefix = (np.diff(text_offsets) > 0) & self.leading_space
        has_prefix[has_prefix] = data[text_offsets[:-1][has_prefix]] == ord(" ")
        return to_binary_array(
            np.delete(data, text_offsets[:-1][has_prefix]),
            text_offsets - lengths_to_offsets(has_prefix),
        )


def _is_normal_piece(processor: SentencePieceProcessor, piece_id: int) -> bool:
    predicates = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    return not any(predicate(piece_id) for predicate in predicates)


def _piece_to_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if processor.is_unknown(piece_id):
        return _UNKNOWN_SURFACE.encode()
    return (
        b""
        if processor.is_control(piece_id)
        else piece.replace(_SPACE_MARK, " ").encode()
    )


@cache
def vocabulary_of(model: bytes) -> Vocabulary:
    return Vocabulary(model)


class Lattice:
    """Segmentation lattices for a batch of texts, with weights raised to the power `alpha`.

    Edge `e` emits `piece[e]`, spans `length[e]` bytes and has transition probability
    `exp(log_chance[e])`.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array, alpha: float):
        data, offsets = to_byte_buffer(texts)
        needs_prefix = (np.diff(offsets) > 0) & vocabulary.leading_space
        data = np.insert(data, offsets[:-1][needs_prefix], ord(" "))
        self._offsets = offsets + lengths_to_offsets(needs_prefix)

        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joins[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[self._offsets] = True
        self._cuts = np.flatnonzero(is_boundary)
        self._chunk_texts = offsets_to_parent_indices(
            np.searchsorted(self._cuts, self._offsets)
        )
        chunks = to_binary_array(data, self._cuts).dictionary_encode()
        chunk_data, chunk_offsets = to_byte_buffer(chunks.dictionary)
        self._chunk_nodes = chunk_offsets[chunks.indices.to_numpy()]

        remaining_bytes = chunk_offsets[
            offsets_to_parent_indices(chunk_offsets) + 1
        ] - np.arange(len(chunk_data))
        self._source, self.length, self.piece = vocabulary.matches(
            chunk_data, remaining_bytes
        )
        self._first_edge = np.searchsorted(self._source, np.arange(len(chunk_data) + 1))
        ends_chunk = self.length == remaining_bytes[self._source]
        target = np.where(ends_chunk, len(chunk_data), self._source + self.length)
        self._next_edge = np.where(ends_chunk, -1, self._first_edge[target])
        self.log_chance = self._backward(
            alpha * vocabulary.log_weights[self.piece], target, remaining_bytes
        )
        self._draw_limit = self._draw_limits()

    def _backward(
        self, log_weights: np.ndarray, target: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        """Compute normalised edge log probabilities, working backward from the end of each chunk."""
        log_beta = np.zeros(len(remaining_bytes) + 1)
        log_probs = np.empty(len(log_weights))
        distances = remaining_bytes[self._source]
        order = np.argsort(distances, kind="stable")
        for edges in np.split(order, lengths_to_offsets(np.bincount(distances))[2:-1]):
            sources = self._source[edges]
            edge_scores = log_weights[edges] + log_beta[target[edges]]
            node_starts = np.flatnonzero(edges == self._first_edge[sources])
            log_beta[sources[node_starts]] = np.logaddexp.reduceat(
                edge_scores, node_starts
            )
            log_probs[edges] = edge_scores - log_beta[sources]
        return log_probs

    def _draw_limits(self) -> np.ndarray:
        """Return each edge's cumulative probability within its node, scaled to a 63-bit range."""
        cdf = np.exp(self.log_chance)
        edge_ranks = np.arange(len(cdf)) - self._first_edge[self._source]
        for rank in range(1, edge_ranks.max(initial=0) + 1):
            edges = np.flatnonzero(edge_ranks == rank)
            cdf[edges] += cdf[edges - 1]
        cdf[self._first_edge[1:] - 1] = 1
        return (cdf * 2.0**63).astype(np.uint64)

    def alternatives(self, edge: int) -> range:
        """Return all edges with the same source node as `edge`, including `edge` itself."""
        node = self._source[edge]
        return range(self._first_edge[node], self._first_edge[node + 1])

    def draw(self, prefix_lengths: np.ndarray, seeds: np.ndarray) -> list[np.ndarray]:
        """Sample a path of edges through each text, skipping its first `prefix_lengths` bytes.

        Each random draw depends only on the text's seed and the byte position within the text.
        Sampling is vectorized across all chunks.
        """
        text_indices = self._chunk_texts
        positions = np.maximum(
            self._cuts[:-1], (self._offsets[:-1] + prefix_lengths)[text_indices]
        )
        active = np.flatnonzero(positions < self._cuts[1:])
        edges = self._first_edge[
            (self._chunk_nodes + positions - self._cuts[:-1])[active]
        ]
        positions = positions[active]
        stream_seeds = (seeds - self._offsets[:-1].astype(np.uint64) * GOLDEN_GAMMA)[
            text_indices[active]
        ]

        sampled_edges = np.full(self._offsets[-1], -1, np.int32)
        while len(positions):
            draws = mix64(stream_seeds + positions.view(np.uint64) * GOLDEN_GAMMA) >> 1
            pending = np.flatnonzero(draws >= self._draw_limit[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[draws[pending] >= self._draw_limit[edges[pending]]]
            sampled_edges[positions] = edges
            positions = positions + self.length[edges]
            edges = self._next_edge[edges]
            active = np.flatnonzero(edges >= 0)
            positions = positions[active]
            edges = edges[active]
            stream_seeds = stream_seeds[active]
        starts = np.flatnonzero(sampled_edges >= 0)
        return np.split(
            sampled_edges[starts], np.searchsorted(starts, self._offsets[1:-1])
        )
