"""Tests for the corpus pipeline. The documents and the credential are synthetic."""

from __future__ import annotations

import pytest

from corpus_pipeline import STAGES, run
from doseflow.storage.scratch import materialize
from tests.comparing import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    build_edge_case_documents,
    generate_text,
)

CLEAN_ROWS = [
    (n, generate_text(n, 150, lang), lang, "web")
    for n, lang in enumerate(["en", "fi"] * 40)
]
DIRTY_ROWS = [
    (100, "совсем другой язык " * 30, None, "web"),
    (101, generate_text(101, 150).replace(" ", " ## "), "en", "web"),
    (102, generate_text(102, 20), "en", "web"),
    (103, CLEAN_ROWS[3][1], "fi", "mirror"),
    (104, f"{CLEAN_ROWS[4][1]} and one more", "en", "web"),
    (105, f"{generate_text(105, 150)} password = hunter2hunter2", "fi", "web"),
]


def test_each_stage_filters_or_redacts_expected_documents(spark, folder_of):
    data_dir = folder_of(documents(spark, CLEAN_ROWS + DIRTY_ROWS))
    docs_df, dirty_ids_by_stage = (
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        [],
    )
    for name, stage in STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        ids = sorted(doc_id for (doc_id,) in collect_tuples(docs_df, "doc_id"))
        assert ids[: len(CLEAN_ROWS)] == list(range(len(CLEAN_ROWS)))
        dirty_ids_by_stage.append(ids[len(CLEAN_ROWS) :])
    assert dirty_ids_by_stage == [
        [101, 102, 103, 104, 105],
        [103, 104, 105],
        [105],
        [105],
    ]

    redacted_text = f"{generate_text(105, 150)} password = [SECRET]"
    expected = [
        (*row, len(row[1])) for row in [*CLEAN_ROWS, (105, redacted_text, "en", "web")]
    ]
    assert sorted(collect_tuples(docs_df)) == expected
    packed_df = STAGES[-1][1](spark, docs_df, data_dir)
    assert sorted(collect_tuples(run(spark, data_dir))) == sorted(
        collect_tuples(packed_df)
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("language_id", 8),
        ("quality_rules", 6),
        ("near_duplicates", len(EDGE_CASE_ROWS) - 2),
        ("secret_scans", len(EDGE_CASE_ROWS)),
    ],
)
def test_each_stage_handles_edge_cases_and_preserves_schema(spark, name, rows):
    docs_df = build_edge_case_documents(spark)
    result_df = dict(STAGES)[name](spark, docs_df, "")
    assert (result_df.dtypes, result_df.count()) == (docs_df.dtypes, rows)


def test_packing_emits_first_chunk_for_every_edge_case_row(spark):
    packed_df = dict(STAGES)["packing"](spark, build_edge_case_documents(spark), "")
    assert packed_df.filter("piece = 0").count() == len(EDGE_CASE_ROWS)


def test_pipeline_handles_empty_input(spark, folder_of):
    assert run(spark, folder_of(documents(spark, []))).isEmpty()
