"""Sessionization of each facility's uploads by record arrival time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, unix_micros

from doseflow.storage.releases import Release
from doseflow.streaming.batches import KeyedTable, StreamJob

_FACILITY = "estabelecimento"
_SCHEMA = f"{_FACILITY} string, first_at timestamp, last_at timestamp, records bigint"


def _aggregate_spans(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("records").alias("records"),
    )


def merge_sessions(spans_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each facility's time spans that overlap or are at most `gap` apart.

    Spans that start in the same time bucket of length `gap` always merge, so they are
    pre-aggregated. This limits the window to one row per bucket, regardless of record volume.
    """
    gap_micros = gap // timedelta(microseconds=1)
    bucket_start = expr(
        f"(unix_micros(first_at) - pmod(unix_micros(first_at), {gap_micros}))"
    )
    buckets_df = _aggregate_spans(
        spans_df.groupBy(_FACILITY, bucket_start.alias("slot"))
    )

    window = Window.partitionBy(_FACILITY).orderBy("slot")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = unix_micros("first_at") - unix_micros(previous_end) > gap_micros
    sessionized_df = buckets_df.withColumn("opens", is_new_session).withColumn(
        "session", count_if("opens").over(window)
    )
    return _aggregate_spans(sessionized_df.groupBy(_FACILITY, "session")).drop(
        "session"
    )


class UploadSessions(StreamJob):
    """Maintains all upload sessions, including open ones. A late record may merge two sessions."""

    def __init__(self, location: str, gap: timedelta = timedelta(minutes=30)):
        if gap <= timedelta(0):
            raise ValueError("the gap must be positive")
        super().__init__(location)
        self._sessions = KeyedTable(
            "sessions",
            _SCHEMA,
            _FACILITY,
            lambda spans_df: merge_sessions(spans_df, gap),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            col("codigo_cnes_estabelecimento").alias(_FACILITY),
            col("received_at").alias("first_at"),
            col("received_at").alias("last_at"),
            lit(1).alias("records"),
        )

    def apply(self, batch_df: DataFrame, release: Release) -> None:
        self._sessions.add(release, batch_df.dropna())

    def result(self, spark: SparkSession) -> DataFrame:
        return self._sessions.read(self.tables(spark))
