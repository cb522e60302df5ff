"""Command-line interface: `python -m doseflow <command>`."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from doseflow.catalog import get_named_queries
from doseflow.operators.counts import count_by
from doseflow.operators.frames import create_literal_df
from doseflow.plans import consolidate, dose_table, extract, load, merge
from doseflow.quality.orphans import read_orphan_report
from doseflow.quality.quarantine import read_split, split_feed
from doseflow.quality.tables import table_sizes
from doseflow.reports import dashboard
from doseflow.reports.user_sql import run_sql
from doseflow.session import get_session
from doseflow.sources import snapshots
from doseflow.sources.feed import read_feed
from doseflow.sources.page_store import fetch_until_stop
from doseflow.sources.pages import classify_pages, read_pages
from doseflow.sources.service import HttpGet, LiveService, PaginationConfig
from doseflow.sources.warehouse import clone_warehouse, open_warehouse
from doseflow.storage.releases import Release
from doseflow.storage.scratch import materialize
from doseflow.streaming.landing import DoseLoad, PageIngest
from doseflow.streaming.live_reports import (
    AgeBandReport,
    DailyCounts,
    MunicipalityRanking,
)
from doseflow.streaming.sessions import UploadSessions

Args = argparse.Namespace
Command = Callable[[SparkSession, Args], DataFrame | None]

_MERGES = {"doses": merge.apply_dose_corrections, "patients": merge.update_patients}
_STREAMS = {
    "pages": lambda args: PageIngest(args.location),
    "doses": lambda args: DoseLoad(args.location),
    "age-bands": lambda args: AgeBandReport(args.location),
    "municipalities": lambda args: MunicipalityRanking(args.location, args.warehouse),
    "daily": lambda args: DailyCounts(args.location),
    "sessions": lambda args: UploadSessions(
        args.location, timedelta(minutes=args.gap_minutes)
    ),
}


def _fetch_run_pages(spark: SparkSession, args: Args, location: str) -> DataFrame:
    """Fetch one run from the live service and return its stored pages."""
    run_id = int(time.time()) if args.run_id is None else args.run_id
    pages_df = fetch_until_stop(
        LiveService(HttpGet(args.url), args.connections),
        create_literal_df(spark, [(run_id,)], "run_id bigint"),
        location,
        PaginationConfig(args.max_pages, args.page_size, args.offset_step, args.pause),
        args.wave,
        args.retry,
    )
    return pages_df.filter(col("run_id") == run_id)


def _feed(spark: SparkSession, args: Args) -> DataFrame:
    if args.feed:
        return read_feed(spark, args.feed)
    if args.validated:
        valid_df, _ = read_split(spark, args.validated)
        return valid_df
    if args.snapshot:
        return materialize(snapshots.read_snapshot(spark, args.snapshot), "feed")
    if args.json_folder:
        files_df = snapshots.read_array_folder(spark, args.json_folder)
    else:
        files_df = snapshots.read_array_table(spark, args.json_table)
    scan_result = snapshots.scan_array_files(files_df)
    if not scan_result.unreadable.isEmpty():
        scan_result.unreadable.orderBy("file_id").show(truncate=False)
    return scan_result.feed


def _run(spark: SparkSession, args: Args) -> DataFrame:
    """Fetch pages, save a snapshot and load the warehouse, all under one root directory."""
    pages_df = _fetch_run_pages(spark, args, f"{args.root}/pages")
    runs_df = extract.extract(
        pages_df, f"{args.root}/snapshot", args.max_pages, allow_empty=False
    )
    load.refresh_from_snapshot(spark, f"{args.root}/snapshot", f"{args.root}/warehouse")
    return runs_df


def _fetch(spark: SparkSession, args: Args) -> DataFrame:
    """Fetch pages from the service and store every response."""
    return classify_pages(_fetch_run_pages(spark, args, args.pages)).orderBy("page")


def _extract(spark: SparkSession, args: Args) -> DataFrame:
    """Extract records from stored pages into a JSON snapshot, and optionally load it."""
    pages_df = read_pages(spark, args.pages)
    if args.resume:
        extract.resume(pages_df, args.snapshot, args.max_pages)
        summary_df = extract.read_saved_pages(spark, args.snapshot)
    else:
        summary_df = extract.extract(
            pages_df, args.snapshot, args.max_pages, save=not args.no_save
        )
    if args.load and not args.no_save:
        load.refresh_from_snapshot(spark, args.snapshot, args.load)
    return summary_df


def _snapshot(spark: SparkSession, args: Args) -> None:
    """Save a feed as a JSON snapshot."""
    snapshots.save_feed(_feed(spark, args), args.location)


def _validate(spark: SparkSession, args: Args) -> DataFrame:
    """Split a feed into valid and quarantined records."""
    _, quarantined_df = split_feed(_feed(spark, args), args.location)
    return count_by(quarantined_df, "reasons", name="records").orderBy(desc("records"))


def _load(spark: SparkSession, args: Args) -> DataFrame:
    """Run a full refresh of all 20 warehouse tables from a feed."""
    options = {"resume": args.resume, "allow_empty": args.allow_empty}
    warehouse = load.refresh(_feed(spark, args), args.warehouse, **options)
    return (
        dashboard.build_chart_data(warehouse)
        if args.reports
        else table_sizes(warehouse).orderBy("tabela")
    )


def _append(spark: SparkSession, args: Args) -> DataFrame:
    """Append the feed rows whose keys are not yet in the warehouse."""
    return table_sizes(load.add_new_rows(_feed(spark, args), args.warehouse)).orderBy(
        "tabela"
    )


def _merge(spark: SparkSession, args: Args) -> DataFrame:
    """Merge a feed's latest records into the stored doses, the patients, or all tables."""
    if args.table == "all":
        return merge.merge_feed_with_audit(_feed(spark, args), args.warehouse).orderBy(
            "write_no"
        )
    return count_by(
        _MERGES[args.table](_feed(spark, args), args.warehouse), "outcome", name="rows"
    )


def _orphans(spark: SparkSession, args: Args) -> DataFrame:
    """List the references without a parent that the last merge introduced, resolved or left."""
    return read_orphan_report(spark, args.warehouse)


def _consolidate(spark: SparkSession, args: Args) -> DataFrame:
    """Deduplicate a feed to one record per administered dose, tracking each record's outcome."""
    outcomes_df = consolidate.consolidate(_feed(spark, args), args.location)
    return count_by(outcomes_df, "fate", name="records")


def _clone(spark: SparkSession, args: Args) -> None:
    """Create a warehouse from another warehouse or a flat export, without copying dose data."""
    clone_warehouse(spark, args.source, args.warehouse)


def _compact(spark: SparkSession, args: Args) -> None:
    """Compact a warehouse into one directory per dataset, sharing none with other warehouses."""
    load.rewrite_warehouse(open_warehouse(spark, args.warehouse), args.warehouse)


def _reset(spark: SparkSession, args: Args) -> None:
    """Replace the warehouse with 20 empty tables."""
    load.reset(spark, args.warehouse)


def _unused(spark: SparkSession, args: Args) -> None:
    """List paths left at a location by earlier applications that no retained release needs."""
    for path in Release.existing(spark, args.location).unused(args.keep):
        print(path)


def _publish(spark: SparkSession, args: Args) -> None:
    """Publish the denormalized dose table for analysts and print its path."""
    print(dose_table.publish(open_warehouse(spark, args.warehouse), args.location))


def _report(spark: SparkSession, args: Args) -> DataFrame:
    """Run one of the dashboard's reports."""
    return dashboard.report(
        open_warehouse(spark, args.warehouse), args.name, args.city, args.top
    )


def _sql(spark: SparkSession, args: Args) -> DataFrame:
    """Run a SQL statement on the warehouse tables; --set binds its :name parameters."""
    return run_sql(
        open_warehouse(spark, args.warehouse), args.statement, dict(args.set)
    )


def _stream(spark: SparkSession, args: Args) -> DataFrame:
    """Run a streaming job that updates its result as Parquet files arrive in a directory."""
    if args.job == "municipalities" and not args.warehouse:
        raise ValueError("the municipalities stream needs --warehouse")
    job = _STREAMS[args.job](args)
    job.start(
        job.files(spark, args.source, args.files_per_batch), args.every
    ).awaitTermination()
    return job.result(spark)


def _query(spark: SparkSession, args: Args) -> DataFrame:
    """Run a named query on a data directory or a warehouse; --set overrides its parameters."""
    query = get_named_queries()[args.name]
    defaults = _get_query_defaults(query)
    overrides = {}
    for name, text in args.set:
        if name not in defaults:
            raise ValueError(f"{args.name} has no parameter {name!r}")
        parse_value = {date: date.fromisoformat, int: int, float: float}.get(
            type(defaults[name]), str
        )
        overrides[name] = parse_value(text)
    return query(spark, args.data, **overrides)


def _get_query_defaults(query: Callable) -> dict[str, object]:
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _format_query_listing() -> str:
    lines = ["queries:"]
    for name, query in get_named_queries().items():
        defaults = "".join(
            f" [{key}={value}]" for key, value in _get_query_defaults(query).items()
        )
        lines.append(f"  {name}{defaults}\n      {inspect.getdoc(query)}")
    return "\n".join(lines)


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_result_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--show", type=int, default=100, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--output", help="write the whole result to this new folder instead"
    )
    parser.add_argument(
        "--format", choices=["parquet", "json", "csv"], default="parquet"
    )
    return parser


def _build_feed_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--feed", help="flat records in Parquet")
    source_group.add_argument(
        "--validated", help="the sound records that validate set apart"
    )
    source_group.add_argument(
        "--snapshot", help="a snapshot saved by extract or snapshot"
    )
    source_group.add_argument("--json-folder", help="a folder of JSON array files")
    source_group.add_argument(
        "--json-table", help="a Parquet table with one JSON array file per row"
    )
    return parser


def _build_service_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("url", help="the service's address, without limit and offset")
    parser.add_argument(
        "--run-id", type=int, help="name an earlier run to go on with it"
    )
    parser.add_argument(
        "--retry", action="store_true", help="ask again for its stop page"
    )
    parser.add_argument(
        "--max-pages", type=int, help="by default, fetch up to the stop page"
    )
    parser.add_argument(
        "--wave", type=int, default=100, help="pages between saves of progress"
    )
    parser.add_argument("--page-size", type=int, default=PaginationConfig.page_size)
    parser.add_argument("--offset-step", type=int, default=PaginationConfig.offset_step)
    parser.add_argument(
        "--pause",
        type=float,
        default=PaginationConfig.pause,
        help="seconds per request",
    )
    parser.add_argument("--connections", type=int, default=LiveService.connections)
    return parser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="doseflow", description="Vaccination doses on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    result_parser = _build_result_parser()
    feed_parser = _build_feed_parser()
    service_parser = _build_service_parser()
    set_kwargs = {
        "type": _parse_assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    def add_command(
        name: str, handler: Command, *positionals: str, parents=()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("run", _run, "root", parents=[service_parser, result_parser])
    add_command("fetch", _fetch, "pages", parents=[service_parser, result_parser])

    subparser = add_command(
        "extract", _extract, "pages", "snapshot", parents=[result_parser]
    )
    subparser.add_argument("--max-pages", type=int)
    subparser.add_argument(
        "--load", metavar="WAREHOUSE", help="then load this warehouse from it"
    )
    mode_group = subparser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--resume", action="store_true", help="add to what is already saved"
    )
    mode_group.add_argument("--no-save", action="store_true", help="only count")

    add_command("snapshot", _snapshot, "location", parents=[feed_parser])
    add_command("validate", _validate, "location", parents=[feed_parser, result_parser])

    subparser = add_command(
        "load", _load, "warehouse", parents=[feed_parser, result_parser]
    )
    subparser.add_argument(
        "--resume", action="store_true", help="finish a load that had stopped"
    )
    subparser.add_argument(
        "--allow-empty", action="store_true", help="accept a feed without doses"
    )
    subparser.add_argument(
        "--reports", action="store_true", help="then run the dashboard's reports"
    )

    add_command("append", _append, "warehouse", parents=[feed_parser, result_parser])
    subparser = add_command(
        "merge", _merge, "warehouse", parents=[feed_parser, result_parser]
    )
    subparser.add_argument("table", choices=[*_MERGES, "all"])
    add_command("orphans", _orphans, "warehouse", parents=[result_parser])
    add_command(
        "consolidate", _consolidate, "location", parents=[feed_parser, result_parser]
    )

    add_command("clone", _clone, "source", "warehouse")
    add_command("compact", _compact, "warehouse")
    add_command("reset", _reset, "warehouse")
    subparser = add_command("unused", _unused, "location")
    subparser.add_argument(
        "--keep", type=int, default=1, help="superseded releases to keep readable"
    )
    add_command("publish", _publish, "warehouse", "location")

    subparser = add_command("report", _report, "warehouse", parents=[result_parser])
    subparser.add_argument("name", choices=dashboard.REPORT_NAMES)
    subparser.add_argument("--city", help="a municipality's exact name")
    subparser.add_argument("--top", type=int, metavar="K")

    subparser = add_command(
        "sql", _sql, "warehouse", "statement", parents=[result_parser]
    )
    subparser.add_argument("--set", **set_kwargs)

    subparser = add_command(
        "stream", _stream, "source", "location", parents=[result_parser]
    )
    subparser.add_argument("job", choices=_STREAMS)
    subparser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '30 seconds'"
    )
    subparser.add_argument("--files-per-batch", type=int)
    subparser.add_argument(
        "--warehouse", help="for municipalities: where the facilities are stored"
    )
    subparser.add_argument("--gap-minutes", type=int, default=30, help="for sessions")

    subparser = add_command("query", _query, "data", parents=[result_parser])
    subparser.add_argument("name", choices=get_named_queries(), metavar="name")
    subparser.add_argument("--set", **set_kwargs)
    subparser.epilog, subparser.formatter_class = (
        _format_query_listing(),
        argparse.RawDescriptionHelpFormatter,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result_df = args.run(get_session(), args)
        if result_df is not None and args.output:
            result_df.write.save(args.output, args.format, header=True)
        elif result_df is not None:
            result_df.show(args.show, truncate=False)
    except (AnalysisException, FileNotFoundError, ValueError) as exc:
        parser.exit(2, f"doseflow: {exc}\n")
