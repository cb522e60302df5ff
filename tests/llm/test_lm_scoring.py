from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pytest

from doseflow.llm.lm_scoring import NgramModelConfig, compute_cross_entropy_difference
from doseflow.llm.queries import cross_entropy_scores
from tests.comparing import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)


def brute_force_scores(rows: list[tuple], config: NgramModelConfig) -> list[tuple]:
    """Score each document, excluding it and its duplicates from both models. Source 'a' is the target corpus."""
    texts = [tuple(split_words(ascii_lower(row[1]))) for row in rows]
    target = [text for text, row in zip(texts, rows) if row[3] == "a"]
    word_counts = Counter(word for text in target for word in text)
    vocabulary = {
        word for word, count in word_counts.items() if count >= config.min_count
    }
    orders = range(1, config.order + 1)

    def tokenize(text: tuple) -> tuple:
        words = [word if word in vocabulary else " unknown" for word in text]
        return (*[" start"] * config.order, *words, " end")

    @cache
    def count_ngrams(text: tuple) -> Counter:
        tokens = tokenize(text)
        ends = range(config.order, len(tokens) + 1)
        return Counter(tokens[end - n : end] for n in orders for end in ends)

    def count_tokens(corpus: list) -> int:
        return sum(len(text) + 1 for text in corpus)

    def count_corpus_ngrams(corpus: list) -> Counter:
        counts = Counter()
        for text in corpus:
            counts.update(count_ngrams(text))
        return counts

    frequent_ngrams = set()
    for corpus in (target, texts):
        scale = count_tokens(target) / count_tokens(corpus)
        frequent_ngrams |= {
            ngram
            for ngram, n in count_corpus_ngrams(corpus).items()
            if n * scale >= config.min_count
        }

    def add_pruned_counts(counts: Counter) -> Counter:
        """Add each context's total count of pruned n-grams under the key (context, None)."""
        for ngram in counts.keys() - frequent_ngrams:
            counts[(*ngram[:-1], None)] += counts[ngram]
        return counts

    def iter_losses(corpus: list) -> Iterator[float]:
        totals = add_pruned_counts(count_corpus_ngrams(corpus))
        scale = count_tokens(target) / count_tokens(corpus)
        for text in texts:
            copies, tokens, loss_bits = [text] * corpus.count(text), tokenize(text), 0.0
            held_out_counts = add_pruned_counts(count_corpus_ngrams(copies))
            denominator = (
                scale * (count_tokens(corpus) - count_tokens(copies))
                + len(vocabulary)
                + 2
            )
            for end in range(config.order + 1, len(tokens) + 1):
                unigram, *higher_order_ngrams = (tokens[end - n : end] for n in orders)
                probability = (
                    scale * (totals[unigram] - held_out_counts[unigram]) + 1
                ) / denominator
                for ngram in higher_order_ngrams:
                    keys = ngram, ngram[:-1], (*ngram[:-1], None)
                    count, context_count, pruned_count = (
                        scale * (totals[key] - held_out_counts[key]) for key in keys
                    )
                    backoff_mass = (config.prior + pruned_count) * probability
                    probability = (
                        count * (ngram in frequent_ngrams) + backoff_mass
                    ) / (context_count + config.prior)
                loss_bits -= math.log2(probability)
            yield loss_bits / (len(text) + 1)

    return [
        (
            len(text) + 1,
            tokenize(text).count(" unknown"),
            target_loss,
            general_loss,
            target_loss - general_loss,
        )
        for text, target_loss, general_loss in zip(
            texts, iter_losses(target), iter_losses(texts)
        )
    ]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_brute_force_across_blocks_and_shards(spark, order):
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (100 + n, generate_text(n, 90, "fi").title(), None, "ab"[n % 2])
            for n in range(20)
        ],
        (200, "la " * 700, None, "a"),
        (201, "LA " * 700, None, "b"),
    ]
    config = NgramModelConfig(order=order, prior=5.0)
    docs = with_conflicting_columns(documents(spark, rows))
    size_options = {"block_bytes": 2000, "shard_words": 9000}
    scored_df = compute_cross_entropy_difference(
        docs, docs.filter("source = 'a'"), config, **size_options
    )

    def sort_results(results) -> list[tuple]:
        return sorted(
            results, key=lambda row: (str(row[0]), *row[1:3], round(row[3], 6))
        )

    actual = sort_results(collect_tuples(scored_df.drop("in_target")))
    expected = sort_results(
        (row[0], *result) for row, result in zip(rows, brute_force_scores(rows, config))
    )
    assert actual == [pytest.approx(row, abs=1e-8) for row in expected]


def test_held_out_high_quality_documents_score_lower_than_low_quality(
    spark, sample_dir, folder_of
):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    folder_of(labels_df.filter("doc_id % 3 > 0"), "labels")
    data_dir = folder_of(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    scores = dict(
        collect_tuples(cross_entropy_scores(spark, data_dir), "doc_id", "score")
    )
    assert len(scores) == len(read_table_rows(sample_dir))

    held_out = [row for row in read_table_rows(sample_dir, "labels") if row[0] % 3 == 0]
    low_quality_scores, high_quality_scores = (
        np.array([scores[row[0]] for row in held_out if row[1] == q]) for q in (0, 1)
    )
    assert (low_quality_scores[:, None] > high_quality_scores).mean() >= 0.95


def test_scores_are_zero_when_target_is_empty(spark):
    scored_df = compute_cross_entropy_difference(
        documents(spark, ["a b a b", None]), documents(spark, [])
    )
    assert sorted(collect_tuples(scored_df, "doc_id", "n_tokens", "score")) == [
        (0, 5, 0.0),
        (1, 1, 0.0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert compute_cross_entropy_difference(
        documents(spark, []), documents(spark, [])
    ).isEmpty()
