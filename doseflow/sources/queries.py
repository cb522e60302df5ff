"""Named queries that read and write raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from doseflow.sources import inputs
from doseflow.sources.page_store import scan_pages
from doseflow.sources.pages import PAGE_KEY, page_records
from doseflow.sources.service import PaginationConfig, RecordedService
from doseflow.sources.snapshots import read_snapshot, save_feed, scan_array_files
from doseflow.storage.scratch import scratch_folder


def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay 100 pages of each recorded run, store the responses and return their checksums."""
    recorded_pages = inputs.pages(spark, data_dir)
    responses = scan_pages(
        RecordedService(recorded_pages),
        runs=recorded_pages,
        location=scratch_folder(spark, "responses"),
        paging=PaginationConfig(max_pages=100, pause=0),
    )
    return responses.select(
        *PAGE_KEY,
        "status",
        length("body").cast("long").alias("body_chars"),
        sha2("body", 256).alias("body_sha256"),
    )


def unnest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened records of all `good` pages, with their page and position."""
    return page_records(inputs.pages(spark, data_dir))


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened records of all readable JSON array files, with file and position."""
    return scan_array_files(inputs.read_array_files(spark, data_dir)).records


def unreadable_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON array files that cannot be loaded, with the reason for each."""
    return scan_array_files(inputs.read_array_files(spark, data_dir)).unreadable


def snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as a JSON snapshot and read it back."""
    location = scratch_folder(spark, "snapshot")
    save_feed(inputs.feed(spark, data_dir), location)
    return read_snapshot(spark, location)
