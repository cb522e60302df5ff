"""Named queries that run a streaming job over an entire table and return its final result."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from doseflow.sources import inputs
from doseflow.storage.scratch import scratch_folder
from doseflow.streaming.batches import StreamJob
from doseflow.streaming.landing import DoseLoad, PageIngest
from doseflow.streaming.live_reports import (
    AgeBandReport,
    DailyCounts,
    MunicipalityRanking,
)
from doseflow.streaming.sessions import UploadSessions


def _run_to_completion(
    spark: SparkSession, job: StreamJob, source_path: str
) -> DataFrame:
    job.start(job.files(spark, source_path)).awaitTermination()
    return job.result(spark)


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest records from incoming pages exactly once and quarantine invalid pages."""
    job = PageIngest(scratch_folder(spark, "page-ingest"))
    return _run_to_completion(spark, job, f"{data_dir}/{inputs.PAGES}")


def stream_dose_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the dose table from the feed, keeping the first record per dose."""
    job = DoseLoad(scratch_folder(spark, "dose-load"))
    return _run_to_completion(spark, job, f"{data_dir}/{inputs.FEED}")


def stream_age_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the age-band report from the feed."""
    job = AgeBandReport(scratch_folder(spark, "age-bands"))
    return _run_to_completion(spark, job, f"{data_dir}/{inputs.FEED}")


def stream_top_municipalities(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Incrementally rank the top `k` municipalities from the feed and the stored facilities."""
    job = MunicipalityRanking(scratch_folder(spark, "municipalities"), data_dir, k)
    return _run_to_completion(spark, job, f"{data_dir}/{inputs.FEED}")


def stream_daily_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily counts per state, revising past days when late records arrive."""
    job = DailyCounts(scratch_folder(spark, "daily-counts"))
    return _run_to_completion(spark, job, f"{data_dir}/{inputs.FEED}")


def stream_upload_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Group each facility's incoming records into upload sessions."""
    job = UploadSessions(
        scratch_folder(spark, "sessions"), timedelta(minutes=gap_minutes)
    )
    return _run_to_completion(spark, job, f"{data_dir}/{inputs.FEED}")
