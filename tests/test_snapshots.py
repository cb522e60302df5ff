from __future__ import annotations

import gzip
import json
from pathlib import Path

from doseflow.model import FEED_FIELDS
from doseflow.sources.feed import as_feed
from doseflow.sources.snapshots import (
    read_array_folder,
    read_snapshot,
    save_feed,
    scan_array_files,
)
from tests.builders import build_feed, create_dataframe, build_large_feed, record
from tests.comparing import assert_rows_equal, collect_tuples


def test_feed_snapshot_is_plain_json_and_overwritten_on_rerun(spark, location):
    feed = build_feed(
        spark, record(doc="007", city_name="São Paulo", batch=' "a"\\\n', age="")
    )
    save_feed(feed, location)
    text = "".join(
        file.read_text("utf-8") for file in Path(location).glob("feed/*/*.json")
    )
    assert "São Paulo" in text
    assert list(json.loads(text)) == ["ord", *FEED_FIELDS]
    assert_rows_equal(read_snapshot(spark, location), feed.drop("received_at"))

    save_feed(build_feed(spark, record(doc="other")), location)
    assert collect_tuples(read_snapshot(spark, location), "codigo_documento") == [
        ("other",)
    ]
    assert collect_tuples(
        spark.read.json(f"{location}/feed/*"), "codigo_documento"
    ) == [("other",)]


def test_large_feed_snapshot_is_compressed(spark, location):
    batch_expr = (
        "concat_ws('', transform(sequence(1, 8), n -> sha2(concat(id, '/', n), 512)))"
    )
    feed = build_large_feed(
        spark, 20_000, doc="id", batch=batch_expr, city_name="'São Paulo'", age="''"
    )
    save_feed(feed, location)
    files = Path(location).glob("feed/*/part-*")
    text = "".join(gzip.decompress(file.read_bytes()).decode("utf-8") for file in files)
    assert text.count("São Paulo") == 20_000
    assert list(json.loads(text.partition("\n")[0])) == ["ord", *FEED_FIELDS]
    assert sorted(read_snapshot(spark, location).collect()) == sorted(feed.collect())


def test_json_array_files_are_read_in_filename_order(spark, tmp_path, location, caplog):
    # The malformed files are synthetic.
    files = {
        "b.json": json.dumps(
            [record(doc="third"), record(doc=4, unknown={"x": 1})], indent=2
        ),
        "a.json": json.dumps(
            [record(doc="01"), record(doc="ação")], ensure_ascii=False
        ),
        "none.json": "[]",
        "cut 5% + é.json": json.dumps([record(doc="lost"), record(doc="too")])[:-5],
        "object.json": json.dumps(record(doc="alone")),
        "blank.json": "",
        "c.JSON": json.dumps([record(doc="upper")]),
        "_hidden.json": json.dumps([record(doc="unseen")]),
        "lines.jsonl": json.dumps(record(doc="line")),
        "notes.txt": json.dumps([record(doc="ignored")]),
    }
    input_dir = tmp_path / "arquivos salvos"
    input_dir.mkdir()
    for name, text in files.items():
        (input_dir / name).write_text(text, "utf-8")
    scan_result = scan_array_files(read_array_folder(spark, str(input_dir)))

    assert dict(collect_tuples(scan_result.unreadable)) == {
        "cut 5% + é.json": "broken_array",
        "object.json": "not_an_array",
        "blank.json": "no_text",
        "_hidden.json": "skipped",
        "lines.jsonl": "skipped",
    }
    assert "5 snapshot files are unreadable" in caplog.text

    save_feed(scan_result.feed, location)
    ordered_ids = collect_tuples(
        read_snapshot(spark, location).orderBy("ord"), "codigo_documento"
    )
    assert ordered_ids == [("01",), ("ação",), ("third",), ("4",), ("upper",)]


def test_arrival_order_is_preserved_at_sort_key_boundary_values(spark, location):
    max_int = 2**31 - 1
    run_ids = (-(2**63), -1, 0, 2**63 - 1)
    sort_keys = [
        (run, page, pos)
        for run in run_ids
        for page in (0, 1, max_int)
        for pos in (0, 1, max_int)
    ]
    df = create_dataframe(
        spark, sort_keys, "run_id bigint, page int, pos int"
    ).selectExpr(
        "*", *[f"concat_ws(' ', run_id, page, pos) AS {field}" for field in FEED_FIELDS]
    )
    save_feed(as_feed(df, "run_id", "page", "pos"), location)
    docs_by_ord = dict(
        collect_tuples(read_snapshot(spark, location), "ord", "codigo_documento")
    )
    assert [
        tuple(map(int, docs_by_ord[order].split())) for order in sorted(docs_by_ord)
    ] == sort_keys
