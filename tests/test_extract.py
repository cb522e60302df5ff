from __future__ import annotations

import json
from pathlib import Path

import pytest

from doseflow.plans.extract import extract, resume, read_saved_pages, with_run_totals
from doseflow.sources.pages import page_records
from doseflow.sources.snapshots import read_snapshot, scan_array_files
from tests.builders import body, create_dataframe, build_pages, record
from tests.comparing import assert_rows_equal, collect_tuples
from tests.failures import dying_at_publish, get_file_mtimes

# Status and body of each run's page 1, with the expected outcome. Malformed bodies are synthetic.
SECOND_PAGES = [
    (500, body("x"), "http_error"),
    (200, body(), "empty"),
    (200, '{"doses_aplicadas_pni": null}', "empty"),
    (200, '{"aviso": "nada"}', "empty"),
    (None, body("x"), "failed"),
    (200, None, "failed"),
    (200, "<html>", "failed"),
    (200, body("x", "y")[:-4], "failed"),
    (200, '{"doses_aplicadas_pni": "x"}', "failed"),
    (200, '{"doses_aplicadas_pni": [{}, null]}', "failed"),
    (200, f"[{body('x')}]", "failed"),
]


def documents(spark, location) -> list[str]:
    snapshot_df = read_snapshot(spark, location).orderBy("ord")
    return [
        document_id
        for (document_id,) in collect_tuples(snapshot_df, "codigo_documento")
    ]


@pytest.fixture
def pages(spark):
    return build_pages(
        spark,
        (2, 0, 200, body("f")),
        (2, 2, 200, body("after a gap")),
        (1, 2, 200, body("d", "e")),
        (1, 1, 200, body("c")),
        (1, 1, 200, body("c")),
        (1, 0, 200, body("b", "a", "b")),
        (3, 1, 200, body("no first page")),
    )


def test_terminating_page_determines_run_outcome(spark, location, caplog):
    rows = [
        (run_id, page, *response)
        for run_id, (status, text, _) in enumerate(SECOND_PAGES)
        for page, response in enumerate(
            [(200, body("a", "b")), (status, text), (200, body("c"))]
        )
    ]
    expected = [
        (run_id, outcome, 1, 2, None if outcome == "failed" else 2)
        for run_id, (*_, outcome) in enumerate(SECOND_PAGES)
    ]
    assert_rows_equal(extract(build_pages(spark, *rows), location), expected)
    assert documents(spark, location) == ["a", "b"] * 4
    assert "7 runs failed" in caplog.text


def test_extract_preserves_record_order_and_overwrites_on_rerun(spark, pages, location):
    summary_df = extract(pages, location)
    assert_rows_equal(
        summary_df, [(1, "end", 3, 6, 6), (2, "end", 1, 1, 1), (3, "end", 0, 0, 0)]
    )
    assert documents(spark, location) == list("babcdef")

    extract(pages, location, max_pages=1)
    assert documents(spark, location) == list("babf")
    assert spark.read.json(f"{location}/records/*").count() == 4


def test_extract_reports_page_limit_and_writes_nothing_when_save_is_disabled(
    pages, location, caplog
):
    summary_df = extract(pages, location, max_pages=2, save=False)
    assert_rows_equal(summary_df.filter("run_id = 1"), [(1, "limit", 2, 4, None)])
    assert "limit of 2 pages cut 1 runs short" in caplog.text
    assert not Path(location).exists()


def test_snapshot_preserves_full_source_record(spark, location):
    source_record = record(
        doc=7, city_name="São Paulo", age=None, envio={"a": [1.5, True]}, page="%s\n"
    )
    extract(build_pages(spark, (1, 0, 200, body(source_record))), location)
    saved_json = "".join(
        file.read_text("utf-8") for file in Path(location).glob("records/*/part-*")
    )
    assert "São Paulo" in saved_json
    assert json.loads(saved_json) == {
        "run_id": 1,
        "page": 0,
        "pos": 0,
        "record": source_record,
    }


def test_json_numbers_are_preserved_verbatim(spark, location):
    numbers = "1234567.123456789012345 1e7 1E+400 -0 -0.0 1.50 30130010.50 0.0005 34.0 7".split()
    arrays = [f'[{{"codigo_documento": {number}}}]' for number in numbers]
    bodies = [f'{{"doses_aplicadas_pni": {array}}}' for array in arrays]
    pages_df = build_pages(
        spark, *[(1, page, 200, text) for page, text in enumerate(bodies)]
    )
    files_df = create_dataframe(
        spark, enumerate(arrays), "file_id long, file_text string"
    )

    assert_rows_equal(
        page_records(pages_df).select("page", "codigo_documento"), enumerate(numbers)
    )
    scanned_df = scan_array_files(files_df).records
    assert_rows_equal(
        scanned_df.select("file_id", "codigo_documento"), enumerate(numbers)
    )
    extract(pages_df, location)
    assert documents(spark, location) == numbers
    saved_json = "".join(
        file.read_text("utf-8") for file in Path(location).glob("records/*/part-*")
    )
    assert all(f'"codigo_documento":{number}}}' in saved_json for number in numbers)


def test_resumed_extraction_matches_uninterrupted_extraction(spark, pages, location):
    resume(pages, location, max_pages=2)
    initial_mtimes = get_file_mtimes(Path(location, "records"))
    with dying_at_publish():
        resume(pages, location)
    assert documents(spark, location) == list("babcf")

    resume(pages, location)
    assert documents(spark, location) == list("babcdef")
    expected = [(1, 0, 3, 3, 1), (1, 1, 1, 4, 1), (1, 2, 2, 6, 2), (2, 0, 1, 1, 1)]
    assert_rows_equal(read_saved_pages(spark, location), expected)

    final_mtimes = get_file_mtimes(location)
    resume(pages, location)
    assert initial_mtimes < final_mtimes == get_file_mtimes(location)


def test_resume_requires_only_new_pages(spark, pages, location):
    resume(pages, location)
    resume(build_pages(spark, (2, 1, 200, body("g")), (2, 2, None, None)), location)
    resume(build_pages(spark, (1, 3, 200, body("h"))), location)
    assert documents(spark, location) == list("babcdehfg")


def test_failed_run_can_resume_from_first_page(spark, location):
    extract(build_pages(spark, (1, 0, 200, body("a")), (1, 1, None, None)), location)
    resume(build_pages(spark, (1, 0, 200, body("a")), (1, 1, 200, body("b"))), location)
    assert documents(spark, location) == ["a", "b"]


def test_running_totals_handle_large_page_numbers(spark):
    counts = [
        (1, 0, 1),
        (1, 65_535, 2),
        (1, 65_536, 4),
        (1, 2**31 - 1, 8),
        (2, 70_000, 5),
    ]
    totals_df = with_run_totals(
        create_dataframe(spark, counts, "run_id bigint, page int, records bigint")
    )
    assert_rows_equal(
        totals_df, [(*row, total) for row, total in zip(counts, [1, 3, 7, 15, 5])]
    )
