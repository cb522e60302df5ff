"""Streaming ingestion jobs for pages and doses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    lit,
    substring_index,
)
from pyspark.sql.types import StructType

from doseflow.model import DOSES, RECORD_SCHEMA
from doseflow.operators.frames import create_empty_df, union_all
from doseflow.operators.joins import lookup_join, semi_join_with_pushdown
from doseflow.plans.normalize import candidates
from doseflow.sources.pages import PAGE_KEY, PAGE_SCHEMA, page_records
from doseflow.storage.files import Folder
from doseflow.storage.large_rows import SMALL_BATCH_SETTINGS, read_large_rows
from doseflow.storage.releases import Release
from doseflow.storage.scratch import materialize
from doseflow.streaming.batches import StreamJob, append_batch, first_record_updates

_POSITION_SCHEMA = (
    StructType().add("run_id", "long").add("page", "integer").add("pos", "integer")
)
_LANDED_SCHEMA = StructType([*_POSITION_SCHEMA, *RECORD_SCHEMA])


def _join_page_keys(batch_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return lookup_join(
        batch_df,
        materialize(keys_df, "page-keys"),
        PAGE_KEY,
        spread_by="fetched_at",
        how=how,
    )


def _page_keys(pages: DataFrame) -> DataFrame:
    return pages.select(*PAGE_KEY).distinct().orderBy(*PAGE_KEY)


class PageIngest(StreamJob):
    """Ingest records from valid pages and quarantine the rest, handling each page exactly once."""

    input_schema = PAGE_SCHEMA
    settings = SMALL_BATCH_SETTINGS

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*PAGE_KEY, "status", "fetched_at", "body")

    def apply(self, batch_df: DataFrame, release: Release) -> None:
        # Pages arrive roughly in order, so filtering on the batch's key ranges skips most files.
        processed_df = release.read("handled", "run_id bigint, page int")
        keys_df = batch_df.select(*PAGE_KEY)
        key_ranges = keys_df.agg(
            *[array(F.min(name), F.max(name)) for name in PAGE_KEY]
        ).first()
        for name, bounds in zip(PAGE_KEY, key_ranges):
            processed_df = processed_df.filter(col(name).between(*bounds))
        new_pages_df = _join_page_keys(
            batch_df, processed_df.join(keys_df, PAGE_KEY, "left_semi"), "left_anti"
        )

        new_keys_df = append_batch(
            release, "handled", _page_keys(new_pages_df), _page_keys
        )
        valid_keys_df = (
            append_batch(release, "records", page_records(new_pages_df))
            .select(*PAGE_KEY)
            .distinct()
        )
        # Every valid page has a record, so an anti join finds invalid pages without reparsing them.
        invalid_df = _join_page_keys(
            batch_df,
            new_keys_df.join(valid_keys_df, PAGE_KEY, "left_anti"),
            "left_semi",
        )
        append_batch(release, "quarantine", invalid_df.dropDuplicates(PAGE_KEY))

    def records(self, spark: SparkSession) -> DataFrame:
        """Return the ingested records: `run_id`, `page`, `pos` and the 51 fields."""
        return self.tables(spark).read("records", _LANDED_SCHEMA)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Return the quarantined pages with their status and body."""
        folders = self.tables(spark).folders.get("quarantine", ())
        return read_large_rows(spark, PAGE_SCHEMA, *folders)

    def result(self, spark: SparkSession) -> DataFrame:
        """Return each page's `outcome` and its counts of `records` and distinct `documents`."""
        ingested_df = self.records(spark).withColumn("outcome", lit("landed"))
        quarantined_df = self.quarantine(spark).withColumn(
            "outcome", lit("quarantined")
        )
        return (
            union_all([ingested_df, quarantined_df])
            .groupBy(*PAGE_KEY, "outcome")
            .agg(
                count("pos").alias("records"),
                count_distinct("codigo_documento").alias("documents"),
            )
        )


class DoseLoad(StreamJob):
    """Upsert doses so that the published table has one row per ID after each batch.

    The record with the lowest `ord` is kept, even if it arrives last. New doses are appended, and
    updates are copy-on-write: only files that contain a superseded dose are rewritten.
    """

    _schema = DOSES.schema.add("ord", "long")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return first_record_updates(
            candidates(stream_df, DOSES).drop("side"), "id"
        ).filter("brought")

    def apply(self, batch_df: DataFrame, release: Release) -> None:
        updated_ids_df = batch_df.filter("known").select("id")
        unchanged_df = self._withdraw_files(release, updated_ids_df).join(
            updated_ids_df, "id", "left_anti"
        )
        merged_df = unchanged_df.unionByName(
            batch_df.select(*self._schema.names)
        ).sortWithinPartitions("id")
        append_batch(release, "doses", merged_df, lambda df: df.orderBy("id"), fan_in=8)

    def _withdraw_files(self, release: Release, ids_df: DataFrame) -> DataFrame:
        """Remove files containing any of the given IDs from the release, and return their rows."""
        if ids_df.isEmpty():
            return create_empty_df(release.spark, self._schema)
        path_col = substring_index("_metadata.file_path", "/", -3).alias("name")
        matched_df = semi_join_with_pushdown(
            release.read("doses", self._schema).select("id", path_col), ids_df, "id"
        )
        file_rows = matched_df.select("name").distinct().collect()
        stale_files = {f"{release.root.uri}/{row.name}" for row in file_rows}
        affected_folders = {file.rpartition("/")[0] for file in stale_files}

        def expand_path(path: str) -> list[str]:
            if path not in affected_folders:
                return [path]
            files = Folder(release.spark, path).names()
            return [f"{path}/{file}" for file in files if file.startswith("part-")]

        expanded_paths = [
            entry for path in release.folders["doses"] for entry in expand_path(path)
        ]
        release.folders["doses"] = [
            path for path in expanded_paths if path not in stale_files
        ]
        return release.spark.read.schema(self._schema).parquet(*stale_files)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.tables(spark).read("doses", self._schema)
