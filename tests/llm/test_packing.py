from __future__ import annotations

import math
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from doseflow.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    assign_bins_by_sum_of_squares,
)
from doseflow.llm.queries import WORD_TOKENIZER, packed_pieces, get_tokenizer_path
from doseflow.llm.word_encoder import WordEncoder
from tests.comparing import assert_rows_equal, collect_tuples
from tests.llm.corpus import documents, generate_text, read_table_rows


def compute_expected_pieces(
    rows, capacity: int, tokenizer_name: str = WORD_TOKENIZER
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    pieces = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(chunk), chunk.tobytes()))
    return pieces


def count_excess_sequences(packed_df, capacity: int) -> int:
    """Assert sequences are contiguous and within capacity; return their count minus its lower bound."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths) - math.ceil(sum(sequence_lengths.values()) / capacity)


def test_pieces_match_tokenizer_output_and_packing_is_near_optimal(spark, corpus_dir):
    packed_df = packed_pieces(spark, corpus_dir)
    expected = compute_expected_pieces(read_table_rows(corpus_dir), 4096)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*row[:-1], zlib.crc32(row[-1])) for row in expected],
    )
    assert count_excess_sequences(packed_df, 4096) <= 1


@pytest.fixture(scope="module")
def encoders() -> tuple[Tokenizer, WordEncoder]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    return tokenizer, WordEncoder(tokenizer.to_str())


@settings(max_examples=500, deadline=None)
@given(
    text=st.text(
        st.sampled_from("aeTSÉßÿ×Σ'.,!1 \n\u0301\xa0") | st.characters(codec="utf-8")
    )
)
def test_word_encoder_matches_tokenizer(encoders, text):
    tokenizer, word_encoder = encoders
    assert word_encoder(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids


def test_word_cache_has_low_memory_overhead(encoders):
    word_encoder = WordEncoder(encoders[0].to_str())
    words = ["".join(letters) for letters in product("aeioustn", repeat=5)]
    texts = pa.array([" ".join(words)])
    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        word_encoder(texts)
        python_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert python_bytes + pa.total_allocated_bytes() - initial_arrow_bytes < 50 * len(
        words
    )


def test_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr("doseflow.llm.word_encoder._REMEMBERED_WORDS", 4)
    tokenizer = encoders[0]
    word_encoder = WordEncoder(tokenizer.to_str())
    for text in (
        "one two",
        "two, one. three",
        "four five! one",
        "",
        "five? " + "x" * 40,
        "one two",
    ):
        assert word_encoder(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids


def test_packing_limits_arrow_batch_size_and_restores_config(spark):
    def iter_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": [batch.nbytes], "piece": [0], "length": [1]}
            )

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    texts_df = spark.range(0, 2000, 1, 1).selectExpr("repeat('word ', 2000) AS text")
    packed_df = pack_pieces(
        texts_df.mapInArrow(iter_batch_sizes, "doc_id long, piece long, length long")
    )
    assert max(collect_tuples(packed_df, "doc_id")) <= (4 << 20,)
    assert spark.conf.get(config_key) == original_value


def test_splits_only_documents_exceeding_capacity(spark):
    docs = documents(spark, ["a " * 7, "a " * 8, "a " * 15])
    pieces_df = tokenize_into_pieces(
        docs, get_tokenizer_path(WORD_TOKENIZER), capacity=8
    ).drop("ids")
    assert_rows_equal(
        pieces_df,
        [(0, 0, 0, 8), (1, 0, 0, 8), (1, 1, 8, 1), (2, 0, 0, 8), (2, 1, 8, 8)],
    )


def test_whitespace_sensitive_tokenizer_encodes_full_texts(spark):
    rows = [(0, "two  words\n\nand more"), (1, None)]
    tokenizer_name = "byte_bpe_50k.json"
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), get_tokenizer_path(tokenizer_name)
    )
    assert_rows_equal(pieces_df, compute_expected_pieces(rows, 4096, tokenizer_name))


@given(st.lists(st.integers(1, 12), max_size=40))
def test_each_bin_assignment_minimizes_sum_of_squares(lengths):
    def compute_cost(gaps: list[int], bin_index: int, length: int) -> int:
        updated_gaps = [
            gap - length * (i == bin_index) for i, gap in enumerate([*gaps, 12])
        ]
        return sum(n**2 for gap, n in Counter(updated_gaps).items() if 0 < gap < 12)

    gaps = []
    for length, bin_index in zip(
        lengths, assign_bins_by_sum_of_squares(np.array(lengths, int), 12).tolist()
    ):
        candidate_bins = [i for i, gap in enumerate([*gaps, 12]) if gap >= length]
        assert bin_index in candidate_bins
        assert compute_cost(gaps, bin_index, length) == min(
            compute_cost(gaps, i, length) for i in candidate_bins
        )
        gaps += [12] * (bin_index == len(gaps))
        gaps[bin_index] -= length


def test_sharded_packing_produces_distinct_sequences_and_preserves_all_pieces(spark):
    rows = [(n, generate_text(n, n % 40)) for n in range(400)] + [
        (None, "a copy")
    ] * 200
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), get_tokenizer_path(WORD_TOKENIZER), capacity=64
    )
    packed_df = pack_pieces(pieces_df, capacity=64, shard_pieces=200)
    assert count_excess_sequences(packed_df, 64) <= 12

    actual = [
        (doc_id, ids[4 * start : 4 * end])
        for _, ids, doc_ids, offsets in collect_tuples(assemble_sequences(packed_df))
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 64])
    ]
    assert Counter(actual) == Counter(
        (row[0], row[-1]) for row in compute_expected_pieces(rows, 64)
    )
    with pytest.raises(Exception, match="from 1 to 8 tokens"):
        pack_pieces(pieces_df, capacity=8).collect()


def test_empty_input_returns_no_rows(spark, folder_of):
    assert packed_pieces(spark, folder_of(documents(spark, []))).isEmpty()
