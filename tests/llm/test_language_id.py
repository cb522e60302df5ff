from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from doseflow.llm.language_id import (
    Encoder,
    identify_languages,
    filter_known_languages,
    fit_prototypes,
)
from doseflow.llm.queries import predicted_languages
from tests.comparing import assert_rows_equal, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

LANGUAGES = ["en", "fi", "el"]
TRAINING_ROWS = [
    (n, generate_text(n, 200, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(30)
]


def test_profile_is_sum_of_bound_letter_vectors():
    encoder = Encoder(dimensions=256)

    def encode_letter(letter: str, shift: int) -> np.ndarray:
        bits = encoder.letter_bits(np.array([0 if letter == " " else ord(letter)]))[0]
        return np.roll(1 - 2 * np.unpackbits(bits).astype(int), 8 * shift)

    def build_profile(letters: str) -> np.ndarray:
        trigrams = zip(letters, letters[1:], letters[2:])
        return sum(
            (
                encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
                for a, b, c in trigrams
            ),
            np.zeros(256),
        )

    actual = encoder.bundle(pa.array(["Été, 42 fois!", "", "?", "Ω"]), np.arange(4))
    assert np.array_equal(
        actual, [build_profile(text) for text in (" été fois ", " ", " ", " ω ")]
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    true_languages = {row[0]: row[2] for row in read_table_rows(sample_dir)}
    rows = collect_tuples(predicted_languages(spark, sample_dir))
    assert sorted(row[0] for row in rows) == sorted(true_languages)
    assert all(
        is_held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, is_held_out, *_ in rows
    )
    assert (
        np.mean(
            [
                predicted == true_languages[doc_id]
                for doc_id, is_held_out, predicted, _ in rows
                if is_held_out
            ]
        )
        >= 0.99
    )


def test_held_out_labels_do_not_leak_into_training(spark, folder_of):
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = documents(spark, TRAINING_ROWS)
    mislabelled_df = docs.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    actual_df = predicted_languages(spark, folder_of(mislabelled_df))
    assert_rows_equal(
        actual_df.select("doc_id", "lang_pred"), docs.select("doc_id", "lang")
    )


def test_edge_case_rows_are_undetermined_only_without_letters(spark, odd_dir):
    actual_df = predicted_languages(spark, odd_dir)
    expected = [
        (row[0], "en" if any(map(str.isalpha, row[1] or "")) else "und")
        for row in EDGE_CASE_ROWS
    ]
    assert_rows_equal(actual_df.select("doc_id", "lang_pred"), expected)
    assert actual_df.filter(
        "NOT score BETWEEN 0 AND 1 OR lang_pred = 'und' AND score > 0"
    ).isEmpty()


def test_filter_relabels_known_languages_and_drops_unknown(spark):
    prototypes = fit_prototypes(documents(spark, TRAINING_ROWS))
    texts = [
        generate_text(99, 40, "fi"),
        "совсем другой язык и другое письмо",
        "1 + 1",
        None,
    ]
    docs = with_conflicting_columns(
        documents(spark, [(n, t, "en") for n, t in enumerate(texts)])
    )
    expected_df = docs.filter("doc_id = 0").withColumn("lang", lit("fi"))
    assert_rows_equal(filter_known_languages(docs, prototypes), expected_df)


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    docs = documents(spark, [(0, "same text", "b"), (1, "same text", "a")])
    assert_rows_equal(
        identify_languages(docs, fit_prototypes(docs)), [(0, "a", 1.0), (1, "a", 1.0)]
    )
    with pytest.raises(ValueError, match="more than 1"):
        fit_prototypes(docs, max_languages=1)


def test_handles_empty_training_set_and_empty_input(spark):
    empty_prototypes = fit_prototypes(documents(spark, []))
    assert identify_languages(documents(spark, []), empty_prototypes).isEmpty()
    assert collect_tuples(
        identify_languages(documents(spark, ["text"]), empty_prototypes)
    ) == [(0, "und", 0.0)]
    assert (
        filter_known_languages(documents(spark, ["text"]), empty_prototypes).count()
        == 1
    )
