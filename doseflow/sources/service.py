"""Fetch pages from a paginated JSON API on the executors."""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doseflow.model import PAGE_RECORDS_KEY
from doseflow.operators.joins import lookup_join
from doseflow.sources.pages import (
    GOOD,
    HTTP_OK,
    PAGE_KEY,
    PAGE_SCHEMA,
    classify_pages,
    deduplicate_pages,
)
from doseflow.storage.scratch import materialize

RESPONSE_SCHEMA = f"{PAGE_SCHEMA}, absent boolean"


@dataclass(frozen=True)
class PaginationConfig:
    """Pagination and rate limit settings.

    Page n is requested with offset `n * offset_step`: leave the step at 1 for a service whose
    offset counts pages, and set it to `page_size` for one whose offset counts records. The rate
    limit is one request per `pause` seconds across the cluster. By default there is no page limit.
    """

    max_pages: int | None = None
    page_size: int = 1000
    offset_step: int = 1
    pause: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.max_pages or 0, self.pause) < 0
            or min(self.page_size, self.offset_step) < 1
        ):
            raise ValueError(f"impossible paging: {self}")


class Response(NamedTuple):
    """An HTTP response. Both fields are None if no response was received."""

    status: int | None
    body: str | None


# Called on the executors with a run id, an offset and a limit. Returns None for an absent page.
FetchFn = Callable[[int, int, int], Response | None]


@dataclass(frozen=True)
class HttpGet:
    """Fetches `url?limit=...&offset=...`. Failures are returned rather than raised or retried."""

    url: str
    timeout: float = 60.0

    def __call__(self, run_id: int, offset: int, limit: int) -> Response:
        query = urllib.parse.urlencode({"limit": limit, "offset": offset})
        request_url = f"{self.url}{'&' if '?' in self.url else '?'}{query}"
        request = urllib.request.Request(
            request_url, headers={"Accept": "application/json"}
        )
        try:
            with self._open(request) as response:
                return Response(
                    response.status, response.read().decode("utf-8-sig", "replace")
                )
        except (OSError, http.client.HTTPException):
            return Response(None, None)

    def _open(self, request: urllib.request.Request):
        try:
            return urllib.request.urlopen(request, timeout=self.timeout)
        except urllib.error.HTTPError as http_error:
            return http_error


class PageService(Protocol):
    def answer(
        self, ranges: DataFrame, paging: PaginationConfig, until_stop: bool
    ) -> DataFrame:
        """Fetch pages `first` through `last` for each `run_id` range.

        Returns one `RESPONSE_SCHEMA` row per request made. With `until_stop`, each range is fetched
        in order, stopping at the first page that is absent or not `good`.
        """


def _explode_page_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.select("run_id", explode(sequence("first", "last")).alias("page"))


@dataclass(frozen=True)
class LiveService:
    """Calls `fetch` once per request, using up to `connections` parallel tasks.

    Task starts are staggered by `pause`, and each task sleeps `pause * num_tasks` between requests,
    so additional connections hide the service's latency without exceeding the rate limit.
    """

    fetch: FetchFn
    connections: int = 4

    def answer(
        self, ranges: DataFrame, paging: PaginationConfig, until_stop: bool
    ) -> DataFrame:
        if not until_stop:
            ranges = _explode_page_ranges(ranges).selectExpr(
                "run_id", "page AS first", "page AS last"
            )
        fetch = self.fetch
        num_tasks = max(ranges.limit(self.connections).count(), 1)
        pause = paging.pause
        offset_step = paging.offset_step
        page_size = paging.page_size
        schema = StructType.fromDDL(RESPONSE_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def has_records(status: int | None, body: str | None) -> bool:
            try:
                records = (
                    json.loads(body)[PAGE_RECORDS_KEY] if status == HTTP_OK else None
                )
            except (KeyError, RecursionError, TypeError, ValueError):
                return False
            return type(records) is list and set(map(type, records)) == {dict}

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pause_multiplier = None
            for page_range in (row for batch in batches for row in batch.to_pylist()):
                for page in range(page_range["first"], page_range["last"] + 1):
                    time.sleep(pause * (pause_multiplier or page_range["task"]))
                    pause_multiplier = num_tasks
                    requested_at = datetime.now(timezone.utc)
                    response = fetch(
                        page_range["run_id"], page * offset_step, page_size
                    )
                    status, body = response or (None, None)
                    row = (
                        page_range["run_id"],
                        page,
                        status,
                        requested_at,
                        body,
                        response is None,
                    )
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(schema.names, row))], arrow_schema
                    )
                    if until_stop and not has_records(status, body):
                        break

        partitioned = ranges.repartition(num_tasks).sortWithinPartitions(
            "first", "run_id"
        )
        return partitioned.withColumn("task", spark_partition_id() + 1).mapInArrow(
            fetch_partition, schema
        )


@dataclass(frozen=True)
class RecordedService:
    """Replays responses from stored `pages`. Makes no external requests, so has no rate limit.

    The ranges (one per run) are broadcast, so bodies are only shuffled when there are many runs.
    """

    pages: DataFrame

    def answer(
        self, ranges: DataFrame, paging: PaginationConfig, until_stop: bool
    ) -> DataFrame:
        available = self.pages.where(col("page") % paging.offset_step == 0)
        available = available.withColumn(
            "page", (col("page") / paging.offset_step).cast("int")
        )

        def filter_to_ranges(page_ranges: DataFrame) -> DataFrame:
            joined = lookup_join(
                available, page_ranges, "run_id", spread_by="page", how="inner"
            )
            return joined.where("page BETWEEN first AND last").drop("first", "last")

        if until_stop:
            good_pages = classify_pages(filter_to_ranges(ranges)).where(
                col("kind") == GOOD
            )
            stop_pages = _explode_page_ranges(ranges).join(
                good_pages, PAGE_KEY, "left_anti"
            )
            bounds = ranges.unionByName(
                stop_pages.selectExpr("run_id", "page AS first", "page AS last")
            )
            min_bounds = [F.min(bound).alias(bound) for bound in ("first", "last")]
            ranges = materialize(bounds.groupBy("run_id").agg(*min_bounds), "ranges")
        present = filter_to_ranges(ranges)
        absent = _explode_page_ranges(ranges).join(present, PAGE_KEY, "left_anti")
        return (
            deduplicate_pages(present)
            .withColumn("absent", lit(False))
            .unionByName(
                absent.withColumn("absent", lit(True)), allowMissingColumns=True
            )
        )
