"""Language identification with hyperdimensional profiles.

See Joshi, Halseth and Kanerva, "Language Geometry using Random Indexing" (2016). Each letter maps
to a fixed random vector of +1 and -1. An n-gram is encoded as the element-wise product of its
letter vectors, each rotated by its position (binding). A text's profile is the sum of its n-gram
vectors (bundling), and a language's prototype is the sum of its training profiles. Each text is
assigned the language of the prototype with the highest cosine similarity.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, posexplode, sort_array, struct
from pyspark.sql.types import StructType

from doseflow.llm.arrays import GOLDEN_GAMMA, mix64, window_hashes
from doseflow.llm.tasks import map_batches, map_slices, slices, text_or_empty

UNDETERMINED = "und"

_MAX_NGRAMS_PER_BATCH = 1024
_MAX_TEXTS_PER_BATCH = 1024


@cache
def _build_letter_lookup() -> np.ndarray:
    """Map letters and marks to their lowercase code point, and all else to 0 (word separator)."""
    characters = map(chr, range(sys.maxunicode + 1))
    code_points = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
        for c in characters
    )
    return np.fromiter(code_points, np.uint32)


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as profile vectors.

    `dimensions` must be a multiple of 64. Cosine similarity error is about 1 / sqrt(dimensions).
    """

    dimensions: int = 2048
    gram: int = 3
    seed: int = 0

    def letter_bits(self, letters: np.ndarray) -> np.ndarray:
        """Return the letter vectors, packed eight elements per byte. A set bit represents -1."""
        n_words = self.dimensions // 64
        base_counters = (letters.astype(np.uint64) + (self.seed << 21)) * n_words
        counters = base_counters[:, None] + np.arange(1, n_words + 1, dtype=np.uint64)
        return mix64(counters * GOLDEN_GAMMA).view(np.uint8)

    def _bind(self, letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the vectors of the n-grams at `starts`, using XOR to multiply packed signs."""
        bits = np.zeros((len(starts), self.dimensions // 8), np.uint8)
        for offset in range(self.gram):
            bits = np.roll(bits, 1, axis=1) ^ self.letter_bits(letters[starts + offset])
        return (1 - 2 * np.unpackbits(bits, axis=1).view(np.int8)).astype(np.float32)

    def bundle(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Return a matrix whose row `g` is the sum of the n-gram vectors of all texts in group `g`.

        Each distinct n-gram is encoded once, then summed via a matrix product with the counts.
        """
        padded = [f" {text} " for text in texts.to_pylist()]
        letters = _build_letter_lookup()[
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        ]
        text_ids = np.repeat(
            np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
        )
        keep_mask = letters != 0
        keep_mask[1:] |= keep_mask[:-1] | (text_ids[1:] != text_ids[:-1])
        keep_mask[0] = True
        letters = letters[keep_mask]
        text_ids = text_ids[keep_mask]

        hashes = window_hashes(letters, self.gram)
        starts = np.flatnonzero(text_ids[: len(hashes)] == text_ids[self.gram - 1 :])
        ngrams = pa.array(hashes[starts]).dictionary_encode()
        ngram_ids = ngrams.indices.to_numpy().astype(np.int64)
        distinct_starts = np.empty(len(ngrams.dictionary), np.int64)
        distinct_starts[ngram_ids] = starts

        n_groups = int(group_ids.max()) + 1
        flat_indices = np.sort(ngram_ids * n_groups + group_ids[text_ids[starts]])
        profiles = np.zeros((n_groups, self.dimensions))
        for batch_start in range(0, len(distinct_starts), _MAX_NGRAMS_PER_BATCH):
            vectors = self._bind(
                letters,
                distinct_starts[batch_start : batch_start + _MAX_NGRAMS_PER_BATCH],
            )
            offset = batch_start * n_groups
            size = len(vectors) * n_groups
            batch_indices = flat_indices[
                slice(*np.searchsorted(flat_indices, [offset, offset + size]))
            ]
            counts = np.bincount(batch_indices - offset, minlength=size).reshape(
                -1, n_groups
            )
            profiles += counts.astype(np.float32).T @ vectors
        return profiles


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize integer-valued rows, leaving all-zero rows unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class LanguagePrototypes:
    """One unit vector per language, sorted by language name."""

    encoder: Encoder
    languages: tuple[str, ...]
    vectors: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's predicted language and cosine similarity, clipped to [0, 1]."""
        labels = pa.array([*self.languages, UNDETERMINED])
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        similarities = (
            _normalize_rows(self.encoder.bundle(texts, np.arange(len(texts))))
            @ self.vectors.T
        )
        # Round off floating-point noise, which depends on how the matrix product was blocked.
        similarities = similarities.round(9)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_indices = np.where(
            has_letter, similarities.argmax(axis=1), len(self.languages)
        )
        return labels.take(best_indices), np.where(
            has_letter, similarities.max(axis=1).clip(0, 1), 0.0
        )


def fit_prototypes(
    docs: DataFrame, encoder: Encoder = Encoder(), max_languages: int = 2000
) -> LanguagePrototypes:
    """Fit one prototype per language from the full `text` of every row with a non-null `lang`.

    Each task emits one partial sum per language, and only the final sums are collected to the
    driver. Raises `ValueError` if there are more than `max_languages`. Duplicate rows are counted
    each time; null texts contribute nothing.
    """

    def sum_partition_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(encoder.dimensions, np.int64))
        for batch in slices(batches, max_rows=_MAX_TEXTS_PER_BATCH):
            labels = batch["lang"].dictionary_encode()
            profiles = encoder.bundle(batch["text"], labels.indices.to_numpy())
            for language, profile in zip(labels.dictionary.to_pylist(), profiles):
                sums[language] += profile.astype(np.int64)
        if sums:
            yield pa.record_batch({"lang": list(sums), "profile": list(sums.values())})

    labelled_docs = docs.select(col("lang").cast("string"), text_or_empty()).dropna(
        subset="lang"
    )
    partial_sums = map_batches(
        labelled_docs, sum_partition_profiles, "lang string, profile array<long>"
    )
    by_dimension = partial_sums.select("lang", posexplode("profile")).groupBy(
        "lang", "pos"
    )
    totals = by_dimension.agg(F.sum("col").alias("total")).groupBy("lang")
    profiles = totals.agg(sort_array(collect_list(struct("pos", "total")))["total"])
    profile_rows = profiles.orderBy("lang").limit(max_languages + 1).collect()
    if len(profile_rows) > max_languages:
        raise ValueError(
            f"the column lang has more than {max_languages} different values"
        )
    vectors = np.array([row[1] for row in profile_rows], float).reshape(
        -1, encoder.dimensions
    )
    return LanguagePrototypes(
        encoder, tuple(row.lang for row in profile_rows), _normalize_rows(vectors)
    )


def _with_language(
    df: DataFrame, prototypes: LanguagePrototypes, passthrough_cols: list[str]
) -> DataFrame:
    schema = StructType([df.schema[name] for name in passthrough_cols])
    schema = schema.add("lang_pred", "string").add("score", "double")

    def predict_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        predictions = prototypes.nearest(batch["text"])
        return pa.record_batch(
            [*batch.select(passthrough_cols).columns, *predictions], schema.names
        )

    return map_slices(df, predict_batch, schema, max_rows=_MAX_TEXTS_PER_BATCH)


def identify_languages(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a `score` from 0 to 1 for each row of `docs`.

    Predictions use only `text`, without truncation. A text that is null or has no letters gets
    `und` with score 0, as does every text if no languages were fitted. Ties go to the first
    language by name. Duplicate rows and null ids are preserved. Empty input returns no rows.
    """
    return _with_language(
        docs.select("doc_id", text_or_empty()), prototypes, ["doc_id"]
    )


def filter_known_languages(
    docs: DataFrame, prototypes: LanguagePrototypes, min_score: float = 0.08
) -> DataFrame:
    """Keep the rows of `docs` that match a fitted language, and set `lang` to that language.

    The default `min_score` is over three times the cosine similarity that an unrelated text gets by
    chance. Texts with no letters are also dropped. All other columns pass through. If no languages
    were fitted, nothing can be classified and `docs` is returned unchanged.
    """
    if not prototypes.languages:
        return docs
    packed_docs = docs.select(
        struct("*").withField("text", lit("")).alias("row"), text_or_empty()
    )
    predictions = _with_language(packed_docs, prototypes, ["row", "text"])
    matched_docs = predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    )
    output_row = (
        col("row").withField("text", col("text")).withField("lang", col("lang_pred"))
    )
    return matched_docs.select(output_row.alias("row")).select("row.*")
