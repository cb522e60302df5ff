"""Score documents by their cross-entropy difference under two n-gram models.

See Moore and Lewis, "Intelligent Selection of Language Model Training Data" (ACL 2010). The target
model is trained on the in-domain documents, and the background model on the whole corpus. To ensure
that they differ only in their training text, both use the same order, smoothing and vocabulary, and
the background counts are scaled to the size of the target instead of sampling the corpus.

Each order is interpolated with the next lower one, and unigrams use add-one smoothing. An n-gram
that is rare in both models is pruned, and its count is reassigned to the lower order. Otherwise the
models would memorize a passage shared with just one other document:

    P(word | context) = (count(context word) + (prior + pruned(context)) * P(word | shorter context))
                        / (count(context) + prior)

Scoring is leave-one-out: a document and its exact duplicates are subtracted from both models, so
its own counts cannot improve its score. The models are never collected; see `word_blocks`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, lit, when

from doseflow.llm.arrays import GOLDEN_GAMMA, offsets_to_parent_indices, mix64
from doseflow.llm.tasks import materialize_and_clean_shuffle
from doseflow.llm.word_blocks import Block, WordBlocks
from doseflow.operators.joins import lookup_join

# Special tokens. Their names contain a space to avoid colliding with real words.
_UNKNOWN, _START, _END = (
    np.uint64(xxhash.xxh3_64_intdigest(name))
    for name in (b" unknown", b" start", b" end")
)

_SCORES_SCHEMA = """doc_id long, in_target boolean, n_tokens long, n_unknown long, target_loss double,
    background_loss double, score double"""


@dataclass(frozen=True)
class _CorpusStats:
    """Vocabulary size, and (target, background) counts of texts, tokens and unknown tokens."""

    vocabulary: int
    texts: np.ndarray
    tokens: np.ndarray
    unknown: np.ndarray

    @property
    def scale(self) -> np.ndarray:
        """The factors that scale each model's counts to the size of the target."""
        return np.array([1, self.tokens[0] / self.tokens[1]])


class _BlockTokens:
    """A block's texts, flattened to indices into `keys` (sorted word and end-of-text hashes)."""

    def __init__(self, block: Block):
        self.keys, key_indices = np.unique(
            np.append(block.word_hashes, _END), return_inverse=True
        )
        self.entries = np.insert(
            key_indices[block.word_ids], block.offsets[1:], key_indices[-1]
        )
        self.offsets = block.offsets + np.arange(len(block.offsets))
        self.texts = offsets_to_parent_indices(self.offsets)
        self.in_target = block.rows["in_target"].to_numpy(zero_copy_only=False)[
            self.texts
        ]

    def own(self, ngrams: np.ndarray, mask: np.ndarray | None = None) -> np.ndarray:
        """Count each position's n-gram within its own text, optionally only where `mask` is set."""
        indices = _dense_rank_keys(ngrams + mix64(self.texts.astype(np.uint64)))
        return np.bincount(indices, mask)[indices]

    def preceding(self, values: np.ndarray, start_value) -> np.ndarray:
        shifted = np.roll(values, 1, axis=0)
        shifted[self.offsets[:-1]] = start_value
        return shifted


def _dense_rank_keys(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based dense rank, which is its index in count requests and results."""
    return np.unique(keys, return_inverse=True)[1]


def _hash_distinct_texts(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes of a block's word sequences, and each text's hash index."""
    texts = np.split(block.word_hashes[block.word_ids], block.offsets[1:-1])
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64)
    return np.unique(hashes, return_inverse=True)


def _count_text_occurrences(block: Block) -> tuple[np.ndarray, np.ndarray]:
    hashes, indices = _hash_distinct_texts(block)
    in_target = block.rows["in_target"].to_numpy(zero_copy_only=False)
    return hashes, _count_occurrences(indices, in_target, len(hashes))


def _count_occurrences(
    indices: np.ndarray, in_target: np.ndarray, n_keys: int
) -> np.ndarray:
    """Count the occurrences of each of `n_keys` keys, in the target and overall."""
    indices_by_model = indices[in_target], indices
    return np.column_stack(
        [
            np.bincount(model_indices, minlength=n_keys)
            for model_indices in indices_by_model
        ]
    )


@dataclass(frozen=True)
class NgramModelConfig:
    """Settings shared by the target and background models.

    The vocabulary contains the words seen at least `min_count` times in the target. A higher-order
    n-gram must reach the same count in either model.
    """

    order: int = 2
    min_count: int = 2
    prior: float = 200.0

    @staticmethod
    def count_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's target count, corpus count and end-of-text flag."""
        tokens = _BlockTokens(block)
        counts = _count_occurrences(tokens.entries, tokens.in_target, len(tokens.keys))
        return tokens.keys, np.column_stack([counts, tokens.keys == _END])

    def sizes(self, word_counts: DataFrame) -> _CorpusStats:
        target_count, corpus_count, end_flag = (
            col("totals")[index] for index in range(3)
        )
        in_vocab = (target_count >= self.min_count) | (end_flag > 0)
        sums = [
            coalesce(F.sum(when(condition, count)), lit(0))
            for condition in (end_flag > 0, lit(True), ~in_vocab)
            for count in (target_count, corpus_count)
        ]
        summary = materialize_and_clean_shuffle(
            word_counts.agg(array(count_if(in_vocab), *sums).alias("sizes")),
            "model-sizes",
        )
        n_in_vocab, *totals = summary.first().sizes
        return _CorpusStats(n_in_vocab + 1, *np.reshape(totals, (3, 2)))

    def _known(self, word_counts: np.ndarray) -> np.ndarray:
        return (word_counts[0::3] >= self.min_count) | (word_counts[2::3] > 0)

    def _grams(
        self, tokens: _BlockTokens, word_counts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each position, for each order starting at 1."""
        unigrams = np.where(self._known(word_counts), tokens.keys, _UNKNOWN)[
            tokens.entries
        ]
        ngrams = unigrams
        yield ngrams
        for _ in range(1, self.order):
            ngrams = tokens.preceding(ngrams, _START) * GOLDEN_GAMMA + unigrams
            yield ngrams

    def count_grams(
        self, order: int, block: Block, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        tokens = _BlockTokens(block)
        keys, indices = np.unique(
            list(self._grams(tokens, word_counts))[order - 1], return_inverse=True
        )
        return keys, _count_occurrences(indices, tokens.in_target, len(keys))

    def _is_cut(self, stats: _CorpusStats, ngram_totals: np.ndarray) -> np.ndarray:
        return (
            np.maximum(ngram_totals[0::2], ngram_totals[1::2] * stats.scale[1])
            < self.min_count
        )

    def count_cut(
        self,
        order: int,
        stats: _CorpusStats,
        block: Block,
        word_counts: np.ndarray,
        ngram_totals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the occurrences of pruned n-grams for each context."""
        tokens = _BlockTokens(block)
        lower_ngrams, ngrams = list(self._grams(tokens, word_counts))[order - 2 : order]
        is_pruned = self._is_cut(stats, ngram_totals)[_dense_rank_keys(ngrams)]
        contexts, indices = np.unique(
            tokens.preceding(lower_ngrams, _START), return_inverse=True
        )
        return contexts, _count_occurrences(
            indices[is_pruned], tokens.in_target[is_pruned], len(contexts)
        )

    def score(
        self,
        stats: _CorpusStats,
        block: Block,
        text_counts: np.ndarray,
        word_counts: np.ndarray,
        *higher_order_counts,
    ) -> pa.RecordBatch:
        tokens = _BlockTokens(block)
        n_copies = text_counts.reshape(-1, 2)[_hash_distinct_texts(block)[1]][
            tokens.texts
        ]

        def leave_one_out(totals: np.ndarray, in_doc_counts: np.ndarray) -> np.ndarray:
            return (totals - in_doc_counts[:, None] * n_copies) * stats.scale

        lengths = np.diff(tokens.offsets)
        starts = tokens.offsets[:-1]
        in_vocab = self._known(word_counts)
        word_totals = np.where(
            in_vocab[:, None], word_counts.reshape(-1, 3)[:, :2], stats.unknown
        )
        ngrams_by_order = list(self._grams(tokens, word_counts))
        counts = leave_one_out(
            word_totals[tokens.entries], tokens.own(ngrams_by_order[0])
        )
        probs = (counts + 1) / (
            leave_one_out(stats.tokens, lengths[tokens.texts]) + stats.vocabulary
        )
        for (lower_ngrams, ngrams), ngram_totals, pruned_totals in zip(
            pairwise(ngrams_by_order),
            higher_order_counts[::2],
            higher_order_counts[1::2],
        ):
            contexts = tokens.preceding(lower_ngrams, _START)
            indices = _dense_rank_keys(ngrams)
            is_pruned = self._is_cut(stats, ngram_totals)[indices]
            context_counts = tokens.preceding(
                counts, (stats.texts - n_copies[starts]) * stats.scale
            )
            pruned_counts = leave_one_out(
                pruned_totals.reshape(-1, 2)[_dense_rank_keys(contexts)],
                tokens.own(contexts, is_pruned),
            )
            counts = leave_one_out(
                ngram_totals.reshape(-1, 2)[indices], tokens.own(ngrams)
            )
            retained_counts = counts * ~is_pruned[:, None]
            probs = (retained_counts + (self.prior + pruned_counts) * probs) / (
                context_counts + self.prior
            )

        target_loss, background_loss = (
            -np.add.reduceat(np.log2(probs), starts) / lengths[:, None]
        ).T
        return pa.record_batch(
            {
                "doc_id": block.rows["doc_id"],
                "in_target": block.rows["in_target"],
                "n_tokens": lengths,
                "n_unknown": np.add.reduceat(
                    ~in_vocab[tokens.entries], starts, dtype=np.int64
                ),
                "target_loss": target_loss,
                "background_loss": background_loss,
                "score": target_loss - background_loss,
            }
        )


def compute_cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    config: NgramModelConfig = NgramModelConfig(),
    **block_sizes: int,
) -> DataFrame:
    """Score each row of `docs` (`doc_id`, `text`). A lower `score` is closer to the target.

    The target consists of the rows whose `doc_id` is in `target`. `score` is `target_loss` minus
    `background_loss`, both in bits per token. Tokens are the words, with A-Z lowercased, plus an
    end-of-text token, so a null or empty text has one token. Texts are scored without truncation.
    Duplicate rows and null ids are each counted and scored. If there is no target text, all scores
    are 0. Empty input returns no rows.
    """
    doc_id = col("doc_id").cast("long")
    target_ids = target.select(doc_id, lit(True).alias("in_target")).distinct()

    def add_target_flag(df: DataFrame) -> DataFrame:
        return lookup_join(df, target_ids, "doc_id", spread_by="row_number").fillna(
            False, "in_target"
        )

    with WordBlocks(docs, doc_id, key_bytes=6, **block_sizes) as corpus:
        corpus.annotate(add_target_flag)
        word_counts = corpus.ask(config.count_words)
        stats = config.sizes(corpus.totals(config.count_words))
        count_tables = [corpus.ask(_count_text_occurrences), word_counts]
        for order in range(2, config.order + 1):
            ngram_totals = corpus.ask(partial(config.count_grams, order), word_counts)
            count_tables += [
                ngram_totals,
                corpus.ask(
                    partial(config.count_cut, order, stats), word_counts, ngram_totals
                ),
            ]
        return materialize_and_clean_shuffle(
            corpus.apply(partial(config.score, stats), _SCORES_SCHEMA, *count_tables),
            "scores",
        )
