from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from doseflow.llm import quality_rules
from doseflow.llm.queries import quality_verdicts
from doseflow.storage.scratch import materialize
from tests.comparing import assert_rows_equal, collect_tuples
from tests.llm.corpus import (
    documents,
    build_edge_case_documents,
    generate_text,
    read_table_rows,
    split_words,
)


def compute_expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def generate_text_with_symbols(seed: int) -> str:
    return generate_text(seed, 100).replace(" ", " #", 40)


def test_base_counts_match_brute_force(spark, corpus_dir):
    expected = [
        (row[0], *compute_expected_counts(row[1]))
        for row in read_table_rows(corpus_dir)
    ]
    actual_df = quality_verdicts(spark, corpus_dir)
    assert_rows_equal(actual_df.drop("kept", "outliers"), expected)
    assert actual_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_base_rule_boundary_values(spark):
    words = [f"w{n}" for n in range(50)]
    texts = [
        " ".join(words[:49]),
        " ".join(words),
        " ".join(["a"] * 25 + words[:25]),
        " ".join(["a"] * 26 + words[:24]),
        "a b c\na b c\r\n \n \na b c",
    ]
    metrics_df = quality_rules.compute_quality_metrics(
        documents(spark, texts), "doc_id"
    )
    actual_df = metrics_df.select(
        "doc_id", "n_repeat_words", "n_dup_lines", "base_failed"
    )
    assert_rows_equal(
        actual_df,
        [
            (0, 0, 0, True),
            (1, 0, 0, False),
            (2, 25, 0, False),
            (3, 26, 0, True),
            (4, 9, 1, True),
        ],
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    n_words = 300_000
    trigram = [concat(lit("w"), col("id") + offset) for offset in range(3)]
    assert (
        spark.range(n_words - 2).select(F.hash(*trigram)).distinct().count()
        < n_words - 2
    )

    text = " ".join(f"w{n}" for n in range(n_words))
    metrics_df = quality_rules.compute_quality_metrics(
        documents(spark, [text, f"{text} w7 w8 w9"]), "doc_id"
    )
    assert_rows_equal(metrics_df.select("doc_id", "n_repeat_words"), [(0, 0), (1, 6)])


def test_filter_decisions_match_quality_labels(spark, sample_dir):
    quality_labels = {
        doc_id: bool(quality)
        for doc_id, quality, _ in read_table_rows(sample_dir, "labels")
    }
    decisions = collect_tuples(
        quality_verdicts(spark, sample_dir).where("NOT base_failed"), "doc_id", "kept"
    )
    outcomes = Counter(
        (quality_labels[doc_id], is_kept)
        for doc_id, is_kept in decisions
        if doc_id in quality_labels
    )
    assert set(outcomes) == {(True, True), (False, False)}


def test_thresholds_are_per_source_with_language_fallback_for_small_groups(
    spark, no_broadcast
):
    baseline_rows = [
        *[(n, generate_text(n, 100), "en", "news") for n in range(200)],
        *[(200 + n, generate_text_with_symbols(n), "en", None) for n in range(40)],
        *[(300 + n, generate_text_with_symbols(n), None, "forum") for n in range(35)],
    ]
    groups = [("en", "news"), ("en", None), ("en", "tiny"), (None, "tiny")]
    probe_rows = [
        (-1 - n, generate_text_with_symbols(999), *group)
        for n, group in enumerate(groups)
    ]
    evaluated_df = quality_rules.evaluate_quality(
        documents(spark, baseline_rows + probe_rows)
    )
    rejected_df = evaluated_df.where("NOT kept").select("doc_id", "outliers")
    assert_rows_equal(rejected_df, [(-1, "symbols"), (-3, "symbols")])


def test_filter_preserves_full_rows_without_python_udfs(spark, capsys):
    docs = build_edge_case_documents(spark)
    filtered_df = quality_rules.filter_by_quality(docs)
    assert_rows_equal(filtered_df, docs.where("size(split(text, ' ')) >= 50"))
    filtered_df.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    assert quality_rules.evaluate_quality(documents(spark, [])).isEmpty()


def test_rows_with_duplicate_ids_are_evaluated_independently(
    spark, no_broadcast, capsys
):
    def generate_hashtag_text(seed: int) -> str:
        return generate_text(seed, 80).replace(" ", " #")

    plain_rows = [(n, generate_text(n, 80), "a", None) for n in range(40)]
    hashtag_rows = [(n, generate_hashtag_text(n), None, "a") for n in range(40)]
    outlier_row = (0, generate_hashtag_text(0), "a", None)
    short_row = (0, "too short", "a", None)
    docs = documents(
        spark,
        [*plain_rows, *hashtag_rows, plain_rows[0], outlier_row, short_row, short_row],
    )
    filtered_df = quality_rules.filter_by_quality(docs)
    assert_rows_equal(
        filtered_df, documents(spark, [*plain_rows, *hashtag_rows, plain_rows[0]])
    )

    filtered_df.explain()
    assert (
        "regexp" not in capsys.readouterr().out
    ), "the texts are measured a second time"


def test_filter_avoids_shuffling_text_when_many_rows_are_rejected(
    spark, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", "64k")
    clean_texts = [generate_text(n, 80) for n in range(40)]
    docs = materialize(
        documents(spark, [*clean_texts, *["too short"] * 20_000]), "documents"
    )
    filtered_df = quality_rules.filter_by_quality(docs)
    filtered_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert_rows_equal(filtered_df, documents(spark, clean_texts))
