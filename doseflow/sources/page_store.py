"""Ingest pages from a paginated API into a store that checkpoints each run's progress.

Requests are sent in batches (waves), each published together with its checkpoint. A crash loses
at most one batch, and resuming never refetches a stored page unless `retry` is set. A retry
replaces the previous response: the store holds one response per run and page.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, max_by, when

from doseflow.operators.joins import lookup_join
from doseflow.sources.pages import (
    FAILURES,
    GOOD,
    HTTP_OK,
    PAGE_KEY,
    PAGE_SCHEMA,
    PAGE_STORE,
    RESPONSES,
    read_latest_responses,
    with_page_kind,
)
from doseflow.sources.service import PaginationConfig, PageService
from doseflow.storage.files import Folder
from doseflow.storage.large_rows import SMALL_ROW_GROUP_OPTIONS, read_large_rows
from doseflow.storage.releases import Release
from doseflow.storage.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# Checkpoint per run: the number of pages requested, and whether the last met the stop condition.
_PROGRESS = "asked"
_PROGRESS_SCHEMA = "run_id bigint, pages int, stopped boolean"

# Log of all requests, backed by the response files and the files for absent pages.
_REQUESTS = "requests"
_REQUEST_SCHEMA = (
    "run_id bigint, page int, status int, outcome string, records bigint, wave int"
)
_ABSENT, _BAD, _UNREAD = "absent", "bad", "unread"


class _PageCollector:
    """Fetches and stores pages for the given `runs` during a single ingestion call."""

    def __init__(
        self,
        service: PageService,
        runs: DataFrame,
        location: str,
        paging: PaginationConfig,
        wave: int,
    ):
        if wave < 1:
            raise ValueError("a wave needs at least one page")
        self.service = service
        self.paging = paging
        self.wave = wave
        self.release = Release(runs.sparkSession, location, PAGE_STORE)
        self.runs = runs.select(col("run_id").cast("long")).distinct()

    def progress(self) -> DataFrame:
        checkpoints = self.runs.join(
            self.release.read(_PROGRESS, _PROGRESS_SCHEMA), "run_id", "left"
        )
        return checkpoints.fillna({"pages": 0, "stopped": False})

    @scratch_scope()
    def go_on(self, progress: DataFrame, until_stop: bool) -> bool:
        """Fetch and publish these runs' next batch. Return whether the page limit allows another."""
        last_page = least(col("pages") + self.wave, lit(self.paging.max_pages)) - 1
        next_ranges = progress.select(
            "run_id", col("pages").alias("first"), last_page.alias("last")
        )
        ranges = materialize(next_ranges.filter("first <= last"), "ranges")
        (min_last_page,) = ranges.agg(F.min("last")).first()
        if min_last_page is not None:
            requests = self.ask(ranges, until_stop)
            stopped = max_by(col("outcome").isin(_ABSENT, _BAD), "page")
            updated = requests.groupBy("run_id").agg(F.max("page") + 1, stopped)
            unchanged = self.release.read(_PROGRESS, _PROGRESS_SCHEMA).join(
                ranges, "run_id", "left_anti"
            )
            self.release.replace(_PROGRESS, unchanged.union(updated))
            self.release.publish()
        return min_last_page is not None and min_last_page + 1 != self.paging.max_pages

    def ask(self, ranges: DataFrame, until_stop: bool) -> DataFrame:
        """Fetch `ranges`, store the responses in a single write, and return the requests made."""
        responses = self.service.answer(ranges, self.paging, until_stop)
        if until_stop:
            responses = with_page_kind(responses)
            ok_outcome = when(col("kind") == GOOD, GOOD)
        else:
            ok_outcome = when(col("status") == HTTP_OK, _UNREAD)
        outcome = when(col("absent"), _ABSENT).otherwise(
            coalesce(ok_outcome, lit(_BAD))
        )
        partition = (
            when(col("absent"), _ABSENT)
            .when(outcome == _BAD, FAILURES)
            .otherwise(RESPONSES)
        )
        metadata = {
            "outcome": outcome,
            "wave": lit(self.release.number + 1),
            "part": partition,
        }

        spark = self.release.spark
        folders = self.release.folders
        folder = self.release.new_folder(_REQUESTS)
        writer = responses.withColumns(metadata).write.options(
            **SMALL_ROW_GROUP_OPTIONS
        )
        writer.parquet(folder, partitionBy="part")
        for partition_dir in Folder(spark, folder).matching("part=*"):
            for dataset in (_REQUESTS, partition_dir.removeprefix("part=")):
                folders.setdefault(dataset, []).append(f"{folder}/{partition_dir}")
        return spark.read.schema(_REQUEST_SCHEMA).parquet(folder)

    def failures(self) -> DataFrame:
        folders = self.release.folders.get(FAILURES, ())
        return read_large_rows(self.release.spark, PAGE_SCHEMA, *folders)

    def forget(self, pages: DataFrame) -> None:
        """Remove the failed responses for `pages`, effective in the next release."""
        remaining = lookup_join(
            self.failures(), pages, PAGE_KEY, spread_by="page", how="left_anti"
        )
        self.release.replace(FAILURES, remaining, **SMALL_ROW_GROUP_OPTIONS)


def scan_pages(
    service: PageService,
    runs: DataFrame,
    location: str,
    paging: PaginationConfig,
    wave: int = 100,
    retry: bool = False,
) -> DataFrame:
    """Fetch all pages up to the limit for each `run_id` in `runs`; return all stored responses.

    There is no stop condition and bodies are not parsed. Failures are stored like any other
    response; `retry` first refetches the pages with no response or a status other than 200.
    """
    if paging.max_pages is None:
        raise ValueError("a scan has no stop rule, so it needs a page limit")
    collector = _PageCollector(service, runs, location, paging, wave)
    if retry:
        failed = collector.failures().join(collector.runs, "run_id", "left_semi")
        failed = materialize(failed.select(*PAGE_KEY), "failed-pages")
        collector.forget(failed)
        collector.ask(
            failed.selectExpr("run_id", "page AS first", "page AS last"), False
        )
        collector.release.publish()
    while collector.go_on(collector.progress(), until_stop=False):
        pass
    return read_latest_responses(collector.release)


def fetch_until_stop(
    service: PageService,
    runs: DataFrame,
    location: str,
    paging: PaginationConfig = PaginationConfig(),
    wave: int = 100,
    retry: bool = False,
) -> DataFrame:
    """Fetch each run's pages in order, stopping at the first that is absent or not `good`.

    `retry` resumes stopped runs from the page that stopped them. Logs a warning if the page limit
    truncates any runs. Returns all stored responses.
    """
    collector = _PageCollector(service, runs, location, paging, wave)
    active_runs = collector.progress()
    if retry:
        active_runs = active_runs.withColumn(
            "pages", col("pages") - col("stopped").cast("int")
        )
        below_limit = coalesce(col("pages") < lit(paging.max_pages), lit(True))
        stop_pages = active_runs.filter(col("stopped") & below_limit).selectExpr(
            "run_id", "pages AS page"
        )
        collector.forget(stop_pages)
    else:
        active_runs = active_runs.filter("NOT stopped")
    while collector.go_on(active_runs, until_stop=True):
        active_runs = collector.progress().filter("NOT stopped")
    if paging.max_pages is not None and (
        num_truncated := collector.progress().filter("NOT stopped").count()
    ):
        log.warning(
            "the limit of %d pages cut %d runs short", paging.max_pages, num_truncated
        )
    return read_latest_responses(collector.release)


def request_history(spark: SparkSession, location: str) -> DataFrame:
    """Return each requested page's `requests` count and latest `outcome`, `status` and `records`.

    The outcome is `good`, `bad` or `absent`, or `unread` for an unparsed 200 response in a scan.
    """
    requests = Release(spark, location, PAGE_STORE).read(_REQUESTS, _REQUEST_SCHEMA)
    latest = [
        max_by(name, "wave").alias(name) for name in ("outcome", "status", "records")
    ]
    return requests.groupBy(*PAGE_KEY).agg(
        count("*").cast("int").alias("requests"), *latest
    )
