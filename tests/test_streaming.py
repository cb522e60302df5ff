"""Tests that each streaming job matches its SQL definition despite out-of-order batches and restarts."""

from __future__ import annotations

import shutil
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5

from doseflow.operators.joins import semi_join_with_pushdown
from doseflow.storage.releases import Release
from doseflow.streaming.batches import KeyedTable
from doseflow.streaming.landing import DoseLoad, PageIngest
from doseflow.streaming.live_reports import (
    AgeBandReport,
    DailyCounts,
    MunicipalityRanking,
)
from doseflow.streaming.sessions import UploadSessions
from tests.builders import build_feed, record
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_tuples
from tests.failures import dying_at_publish

STREAMS = {
    "stream_page_ingest": (
        "api_pages",
        lambda location, warehouse_dir: PageIngest(location),
    ),
    "stream_dose_load": (
        "dose_feed",
        lambda location, warehouse_dir: DoseLoad(location),
    ),
    "stream_age_band_report": (
        "dose_feed",
        lambda location, warehouse_dir: AgeBandReport(location),
    ),
    "stream_top_municipalities": ("dose_feed", MunicipalityRanking),
    "stream_daily_doses": (
        "dose_feed",
        lambda location, warehouse_dir: DailyCounts(location),
    ),
    "stream_upload_sessions": (
        "dose_feed",
        lambda location, warehouse_dir: UploadSessions(location),
    ),
}
NUM_PARTS = 5


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_independent_of_batching_and_restarts(
    spark, awkward_dir, tmp_path, location, name
):
    table_name, make_job = STREAMS[name]
    data_dir = tmp_path / "data"
    shutil.copytree(
        awkward_dir, data_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
    )
    input_dir = data_dir / f"{table_name}.parquet"
    input_dir.mkdir()
    source_table = pq.read_table(Path(awkward_dir, f"{table_name}.parquet"))

    def ingest_parts(*parts: int):
        for part in parts:
            pq.write_table(source_table[part::NUM_PARTS], input_dir / f"{part}.parquet")
        job = make_job(location, awkward_dir)
        job.start(job.files(spark, str(input_dir), per_batch=1)).awaitTermination()
        return job.result(spark)

    initial_rows = collect_tuples(ingest_parts(0))
    assert_matches_sql(
        make_job(location, awkward_dir).result(spark), name, str(data_dir)
    )
    with dying_at_publish():
        ingest_parts(1)
    assert_rows_equal(make_job(location, awkward_dir).result(spark), initial_rows)
    with dying_at_publish(after=True):
        ingest_parts()

    assert_matches_sql(ingest_parts(2, 3, 4), name, awkward_dir)
    assert Release(spark, location).number == NUM_PARTS
    assert Release(spark, location).unused(keep=1) == []


def test_running_stream_picks_up_new_files(spark, tmp_path, location):
    input_dir = str(tmp_path / "arrivals")
    job = DoseLoad(location)
    build_feed(spark, record(ord=2, doc="d", batch="later")).write.parquet(input_dir)
    query = job.start(job.files(spark, input_dir), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_tuples(job.result(spark), "lote") == [("later",)]
        build_feed(spark, record(ord=1, doc="d", batch="first")).write.parquet(
            input_dir, "append"
        )
        # The first call may return based on a directory listing that started before the write finished.
        query.processAllAvailable()
        query.processAllAvailable()
        assert collect_tuples(job.result(spark), "lote") == [("first",)]
    finally:
        query.stop()


def run_micro_batch(spark, job, input_dir: Path, *records: dict):
    """Process `records` as a single micro-batch and return the job's result."""
    build_feed(spark, *records).write.parquet(str(input_dir), "append")
    job.start(job.files(spark, str(input_dir))).awaitTermination()
    return job.result(spark)


def test_published_files_contain_no_duplicate_doses(spark, tmp_path, location):
    job = DoseLoad(location)
    input_dir = tmp_path / "arrivals"
    initial_records = [
        record(ord=100 + n, doc=f"d{n}", batch="early") for n in range(200)
    ]
    files_before = set(
        run_micro_batch(spark, job, input_dir, *initial_records).inputFiles()
    )
    late_records = [
        record(ord=1, doc="d0", batch="first"),
        record(ord=900, doc="d1"),
        record(doc="new"),
    ]
    files_after = set(
        run_micro_batch(spark, job, input_dir, *late_records).inputFiles()
    )

    published_df = spark.read.parquet(
        *Release(spark, location).folders["doses"]
    ).select("id", "lote")
    unchanged_rows = [(f"d{n}", "early") for n in range(1, 200)]
    assert_rows_equal(published_df, [("d0", "first"), ("new", None), *unchanged_rows])
    assert len(files_before) > 1 and len(files_before - files_after) == 1


def test_out_of_order_record_reassigns_dose_age_band(spark, tmp_path, location):
    job = AgeBandReport(location)
    batches = [
        (record(ord=5, doc="d", patient="p", age="70"), [("Idosos (60+)", 1)]),
        (record(ord=4, patient="p", age="x"), [("Não Informado", 1)]),
        (record(ord=3, doc="d"), []),
    ]
    for new_record, expected in batches:
        assert (
            collect_tuples(
                run_micro_batch(spark, job, tmp_path / "arrivals", new_record)
            )
            == expected
        )

    with pytest.raises(RuntimeError, match="older than its tables"):
        job.handle(job.prepare(build_feed(spark)), 0)


def test_late_record_merges_two_sessions(spark, location):
    job = UploadSessions(location)
    start = datetime(1969, 12, 31, 23, 30)
    times = [start + timedelta(minutes=30 * n) for n in range(3)]
    after_gap = times[2] + timedelta(minutes=30, microseconds=1)

    def run_batch(batch_id: int, *timestamps: datetime):
        rows = [
            record(facility="", received_at=ts.replace(tzinfo=timezone.utc))
            for ts in timestamps
        ]
        job.handle(job.prepare(build_feed(spark, *rows, record(facility=""))), batch_id)
        return job.result(spark)

    assert run_batch(0, times[0], times[2], after_gap).count() == 3
    assert_rows_equal(
        run_batch(1, times[1]),
        [("", times[0], times[2], 3), ("", after_gap, after_gap, 1)],
    )


def test_keyed_table_compaction_limits_directory_count(spark, location):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = KeyedTable("sums", "id bigint, n bigint", "id", sum_by_id)
    dir_counts = []
    release = Release(spark, location)
    for batch_id in range(17):
        table.add(release, spark.range(0, 2, 1, 1).withColumn("n", lit(2**batch_id)))
        release.publish()
        dir_counts.append(len(release.folders["sums"]))
    assert dir_counts == [1, 2, 3, 1, 2, 3, 4, 2, 3, 4, 5, 3, 4, 5, 6, 1, 2]
    assert_rows_equal(
        table.read(Release(spark, location)), [(0, 2**17 - 1), (1, 2**17 - 1)]
    )
    assert len(list(Path(location).glob("sums/*"))) == 2


def test_semi_join_on_few_keys_avoids_full_table_scan(spark, location, configure):
    table = KeyedTable("doses", "id string", "id", lambda df: df)
    release = Release(spark, location)
    ids_df = spark.range(0, 200_000, 1, 2).select(
        md5(col("id").cast("string")).alias("id")
    )
    stored_df = table.add(release, ids_df)

    configure("spark.sql.adaptive.enabled", "false")
    matched_df = semi_join_with_pushdown(stored_df, ids_df.limit(3), "id")
    assert len(matched_df.collect()) == 3
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 15_000
