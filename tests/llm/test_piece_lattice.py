from __future__ import annotations

import struct

import numpy as np

from doseflow.llm.piece_lattice import Vocabulary

# Piece types in a SentencePiece model file.
NORMAL, UNKNOWN, BYTE = 1, 2, 6


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a synthetic model containing <unk>, the 256 byte pieces, then the given pieces."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, UNKNOWN),
        *[encode_piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)],
        *[encode_piece(text, score, NORMAL) for text, score in scores.items()],
    ]
    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    return b"".join([*pieces, encode_field(2, unigram_with_byte_fallback)])


def test_lattice_weights_match_unigram_model_scores():
    vocabulary = Vocabulary(
        build_unigram_model({"▁": -1.5, "a": -2.25, "b": -3.5, "ab": -0.75})
    )
    starts, lengths, pieces = vocabulary.matches(
        np.frombuffer(b"abc", np.uint8), np.r_[3, 2, 1]
    )
    edges = list(
        zip(starts.tolist(), lengths.tolist(), vocabulary.log_weights[pieces].tolist())
    )
    assert edges == [(0, 2, -0.75), (0, 1, -2.25), (1, 1, -3.5), (2, 1, -3.5)]
    assert pieces[-1] == vocabulary.byte_ids[ord("c")]
