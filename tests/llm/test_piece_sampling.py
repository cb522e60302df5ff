from __future__ import annotations

import math
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from doseflow.llm.piece_lattice import Lattice, vocabulary_of
from doseflow.llm.piece_sampling import (
    decode_piece_ids,
    sample_segmentations,
    search_segmentations,
)
from doseflow.llm.queries import PIECE_MODEL, sampled_segmentations, get_tokenizer_path
from tests.builders import create_dataframe
from tests.comparing import assert_rows_equal, collect_tuples
from tests.llm.corpus import documents, generate_text, read_table_rows


@pytest.fixture(scope="module")
def model() -> str:
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(model):
    return vocabulary_of(Path(model).read_bytes())


@pytest.fixture(scope="module")
def chances(model, vocabulary):
    """Return a function that computes the probability of every segmentation of a short ASCII text."""
    processor = SentencePieceProcessor(model_file=model)

    def enumerate_segmentations(suffix: str) -> list[tuple]:
        splits = [
            (processor.piece_to_id(suffix[:n]), suffix[n:])
            for n in range(1, len(suffix) + 1)
        ]
        segmentations = [
            (piece_id, *tail_ids)
            for piece_id, tail in splits
            if piece_id
            for tail_ids in enumerate_segmentations(tail)
        ]
        return segmentations if suffix else [()]

    def compute_probabilities(text: str, alpha: float) -> dict[tuple, float]:
        paths = enumerate_segmentations(f" {text}".replace(" ", "▁"))
        weights = np.exp(
            [alpha * vocabulary.log_weights[list(path)].sum() for path in paths]
        )
        return dict(zip(paths, weights / weights.sum()))

    return compute_probabilities


def test_samples_are_distinct_and_decode_to_original_text(spark, corpus_dir, model):
    processor = SentencePieceProcessor(model_file=model)
    samples_by_doc = defaultdict(set)
    rows = collect_tuples(sampled_segmentations(spark, corpus_dir))
    for (
        doc_id,
        sample_index,
        ids,
        log_probability,
        score,
        log_inclusion,
        round_trip,
    ) in rows:
        assert (
            round_trip
            and -math.inf < log_probability <= 0
            and -math.inf < log_inclusion <= 0
        )
        samples_by_doc[doc_id, processor.decode(list(ids)) if ids else ""].add(
            (sample_index, score, ids)
        )

    assert set(samples_by_doc) == {
        (row[0], row[1] or "") for row in read_table_rows(corpus_dir)
    }
    for (_, text), samples in samples_by_doc.items():
        sample_indices, scores, paths = zip(*sorted(samples))
        assert sample_indices == tuple(range(len(set(paths)))) and scores == tuple(
            sorted(scores)[::-1]
        )
        assert len(samples) == 3 or len(text) < 10


def test_returns_all_segmentations_when_sample_size_exceeds_population(
    spark, model, chances
):
    actual_df = sample_segmentations(
        documents(spark, ["to be", None]), model, samples=500
    )
    expected = [
        (0, path, math.log(probability), 0.0)
        for path, probability in chances("to be", 1).items()
    ]
    columns = "doc_id", "ids", "log_probability", "log_inclusion"
    assert_rows_equal(actual_df.select(*columns), [*expected, (1, (), 0.0, 0.0)])


def test_samples_without_replacement_with_unbiased_inclusion_weights(
    vocabulary, chances
):
    n_trials = 20_000
    exact_probabilities = chances("a cat", 0.15)
    lattice = Lattice(vocabulary, pa.array(["a cat"] * n_trials), alpha=0.15)
    first_draw_freqs = Counter()
    second_draw_freqs = Counter()
    weights = Counter()
    for search in search_segmentations(lattice, list(range(n_trials)), samples=4):
        paths = [tuple(lattice.piece[sample.edges].tolist()) for sample in search.found]
        first_draw_freqs[paths[0]] += 1 / n_trials
        second_draw_freqs[paths[1]] += 1 / n_trials
        for path, sample in zip(paths, search.found):
            weights[path] += (
                math.exp(sample.tails[0] - search.log_inclusion(sample)) / n_trials
            )

    for path, probability in exact_probabilities.items():
        second_draw_probability = sum(
            p * probability / (1 - p)
            for first_path, p in exact_probabilities.items()
            if first_path != path
        )
        sample = first_draw_freqs[path], second_draw_freqs[path], weights[path]
        assert sample == pytest.approx(
            (probability, second_draw_probability, probability), abs=0.012
        )


def test_sampling_depends_only_on_row_and_seed(spark, model):
    rows = [(n, generate_text(n % 10, 400)) for n in range(20)]
    single_partition_df = sample_segmentations(
        documents(spark, rows, partitions=1), model
    )
    multi_partition_df = sample_segmentations(
        documents(spark, rows[::-1], partitions=4), model
    )
    assert sorted(collect_tuples(single_partition_df)) == sorted(
        collect_tuples(multi_partition_df)
    )

    reseeded_df = sample_segmentations(
        documents(spark, rows, partitions=1), model, seed=1
    )
    assert single_partition_df.union(reseeded_df).select(
        "ids"
    ).distinct().count() == 2 * 3 * len(rows)


def test_decoding_inverts_sentencepiece_encoding(spark, model):
    processor = SentencePieceProcessor(model_file=model)
    texts = ["", " two  spaces ", "línea\nnueva 😀 𠜎"]
    lead_byte_id = processor.piece_to_id("<0xE2>")
    cases = [(processor.encode(text), text) for text in texts]
    cases += [
        (None, None),
        ([1, None, *processor.encode("a"), 2], "a"),
        ([lead_byte_id], "�"),
    ]
    cases_df = create_dataframe(spark, cases, "ids array<int>, text string")
    assert_rows_equal(
        cases_df.select("ids", decode_piece_ids(spark, "ids", model)), cases_df
    )


def test_empty_input_returns_no_rows(spark, model):
    assert sample_segmentations(documents(spark, []), model).isEmpty()
