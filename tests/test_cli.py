from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from doseflow import cli
from doseflow.sources.service import Response
from tests.builders import body, build_feed, record


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a function that runs a CLI command and returns its output rows."""

    def run_command(*arguments) -> list[tuple]:
        output_path = tmp_path_factory.mktemp("output") / "rows"
        cli.main([*map(str, arguments), "--output", str(output_path)])
        return [tuple(row.values()) for row in pq.read_table(output_path).to_pylist()]

    return run_command


def test_run_command_loads_warehouse_from_service_end_to_end(
    run, tmp_path, monkeypatch
):
    common_fields = {
        "facility": "e",
        "city": "1",
        "city_name": "Ouro Preto",
        "day": "2025-01-05",
    }
    pages = [
        body(record(doc="a", **common_fields), record(doc="b", **common_fields)),
        body("b"),
        body(),
    ]

    def fake_fetch(run_id, offset, limit):
        return Response(200, pages[min(offset, 2)])

    monkeypatch.setattr(cli, "HttpGet", lambda url: fake_fetch)
    summary = run(
        "run", "https://service.invalid", tmp_path, "--pause", 0, "--run-id", 7
    )
    assert summary == [(7, "empty", 2, 3, 3)]

    warehouse_path = tmp_path / "warehouse"
    assert run(
        "report", warehouse_path, "doses_by_weekday", "--city", "Ouro Preto"
    ) == [("Domingo", 2)]
    statement = "SELECT id FROM Aplicacao WHERE id > :x"
    assert run("sql", warehouse_path, statement, "--set", "x=a") == [("b",)]
    assert run(
        "query", warehouse_path, "top_k", "--set", "column=id", "--set", "k=1"
    ) == [("a", 1)]
    extract_summary = run(
        "extract", tmp_path / "pages", tmp_path / "other", "--max-pages", 1, "--no-save"
    )
    assert extract_summary == [(7, "limit", 1, 2, None)]


def test_failed_run_exits_with_error_and_overwrites_nothing(
    run, tmp_path, monkeypatch, capsys
):
    responses = [Response(200, body("a")), Response(None, None)]
    monkeypatch.setattr(
        cli, "HttpGet", lambda url: lambda run_id, offset, limit: responses[offset]
    )
    with pytest.raises(SystemExit):
        run("run", "https://service.invalid", tmp_path, "--pause", 0, "--max-pages", 2)
    assert "nothing was replaced" in capsys.readouterr().err
    assert [folder.name for folder in tmp_path.iterdir()] == ["pages"]


def test_load_append_merge_and_maintenance_commands(run, tmp_path, location, capsys):
    for name, batch in (("first", "L1"), ("second", "L2")):
        (tmp_path / name).mkdir()
        records = [record(doc="a", batch=batch), record(doc=name)]
        (tmp_path / name / "doses.json").write_text(json.dumps(records))

    assert ("Aplicacao", 2, 25) in run(
        "load", location, "--json-folder", tmp_path / "first"
    )
    assert ("Aplicacao", 1, 13) in run(
        "append", location, "--json-folder", tmp_path / "second"
    )
    merge_summary = run(
        "merge", location, "doses", "--json-folder", tmp_path / "second"
    )
    assert sorted(merge_summary) == [("unchanged", 2), ("updated", 1)]

    capsys.readouterr()
    cli.main(["unused", location, "--keep", "0"])
    parent_dirs = [line.split("/")[-2] for line in capsys.readouterr().out.splitlines()]
    assert parent_dirs == ["_releases", "Aplicacao", "Aplicacao"]
    assert run("orphans", location) == []


def test_clone_compact_publish_and_reset_commands(
    run, awkward_dir, location, tmp_path, capsys
):
    dose_count = pq.read_table(f"{awkward_dir}/wh_aplicacao.parquet").num_rows
    cli.main(["clone", awkward_dir, location])
    cli.main(["compact", location])
    cli.main(["publish", location, str(tmp_path / "wide")])
    assert (
        pq.read_table(capsys.readouterr().out.strip().removeprefix("file:")).num_rows
        == dose_count
    )

    cli.main(["reset", location])
    assert run("sql", location, "SELECT count(*) FROM Aplicacao") == [(0,)]


def test_snapshot_validate_consolidate_and_stream_commands(spark, run, tmp_path):
    valid_record = record(
        doc="a", patient="p", facility="e", vaccine="v", day="2025-01-05", age="70"
    )
    feed_path = str(tmp_path / "feed")
    snapshot_path = str(tmp_path / "snapshot")
    build_feed(spark, valid_record, valid_record).write.parquet(feed_path)

    cli.main(["snapshot", "--feed", feed_path, snapshot_path])
    assert run("validate", "--snapshot", snapshot_path, tmp_path / "split") == [
        ("repeated_document", 1)
    ]
    assert run("validate", "--validated", tmp_path / "split", tmp_path / "again") == []
    outcome_counts = run("consolidate", "--feed", feed_path, tmp_path / "shots")
    assert sorted(outcome_counts) == [("kept", 1), ("superseded", 1)]
    assert run("stream", feed_path, tmp_path / "live", "age-bands") == [
        ("Idosos (60+)", 1)
    ]
    with pytest.raises(SystemExit):
        run("stream", tmp_path / "mistyped", tmp_path / "other", "age-bands")


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["report", "top_municipalities", "--city", "X"], "takes no city"),
        (["report", "nothing"], "invalid choice"),
        (["query", "top_k", "--set", "n=3"], "no parameter"),
        (["sql", "SELECT * FROM Nowhere"], "Nowhere"),
    ],
)
def test_usage_errors_are_reported_without_traceback(
    spark, awkward_dir, capsys, arguments, message
):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([arguments[0], awkward_dir, *arguments[1:]])
    assert exc_info.value.code == 2
    assert message in capsys.readouterr().err
