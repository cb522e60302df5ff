"""Last-write-wins upserts, for warehouses that need to reflect source corrections.

Each merge rewrites one table and returns its rows with an `outcome`: `inserted`, `updated` or
`unchanged`. Keys are validated before publishing, and `quality.orphans` reports any orphaned
foreign keys. `merge_feed_with_audit` also inserts the missing parent rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, max_by, nvl2, struct, when

from doseflow.model import DOSES, PATIENTS, Table
from doseflow.operators.frames import union_all
from doseflow.operators.joins import fits_broadcast, full_outer_join
from doseflow.operators.keyed import keep_first, split_duplicate_candidates
from doseflow.plans.load import add_new_rows
from doseflow.plans.normalize import candidates, cast_to_schema
from doseflow.quality.orphans import orphan_counts, read_orphan_report, publish_audited
from doseflow.sources.warehouse import warehouse_release, write_dataset
from doseflow.storage.files import Folder
from doseflow.storage.releases import Release
from doseflow.storage.writing import ID_COMPRESSION_OPTIONS, with_concurrent_writers


def apply_dose_corrections(feed: DataFrame, location: str) -> DataFrame:
    """Upsert doses, taking all columns from each document's latest record. No rows are deleted.

    For a large feed, only incoming and existing rows with a possibly duplicated ID are shuffled.
    """

    def join_incoming(existing_df: DataFrame) -> DataFrame:
        incoming_df = candidates(feed, DOSES)
        unmatched_dfs = []
        if not fits_broadcast(incoming_df):
            (existing_df, unchanged_df), (incoming_df, new_df) = (
                split_duplicate_candidates([existing_df, incoming_df], "id")
            )
            unmatched_dfs = [unchanged_df, _pack_attributes(new_df, DOSES, "incoming")]
        latest_df = keep_first(incoming_df, ["id"], desc("ord"))
        return union_all(
            [
                full_outer_join(
                    existing_df, _pack_attributes(latest_df, DOSES, "incoming"), "id"
                ),
                *unmatched_dfs,
            ]
        )

    def resolve_column(name: str) -> Column:
        return nvl2("incoming", f"incoming.{name}", f"stored.{name}")

    return _merge_table(
        warehouse_release(feed.sparkSession, location),
        DOSES,
        join_incoming,
        resolve_column,
    )


def update_patients(feed: DataFrame, location: str) -> DataFrame:
    """Upsert patients with each attribute's latest non-null value. Nulls never overwrite values."""
    columns = [attribute.name for attribute in PATIENTS.attributes]
    latest_non_null = [
        max_by(name, when(col(name).isNotNull(), col("ord"))).alias(name)
        for name in columns
    ]
    latest_df = (
        cast_to_schema(candidates(feed, PATIENTS), PATIENTS)
        .groupBy("id")
        .agg(*latest_non_null)
    )

    def join_incoming(existing_df: DataFrame) -> DataFrame:
        return full_outer_join(
            existing_df, _pack_attributes(latest_df, PATIENTS, "incoming"), "id"
        )

    def resolve_column(name: str) -> Column:
        return coalesce(f"incoming.{name}", f"stored.{name}")

    return _merge_table(
        warehouse_release(feed.sparkSession, location),
        PATIENTS,
        join_incoming,
        resolve_column,
    )


def merge_feed_with_audit(feed: DataFrame, location: str) -> DataFrame:
    """Upsert doses, upsert patients and insert the remaining new rows, in three audited writes.

    Save each write's orphan report under `<location>/audit` and return their `orphan_counts`.
    """
    spark, counts = feed.sparkSession, []
    audit_release = Release(spark, f"{location}/audit", "merge audit", keep=0)
    insert_new_rows = partial(add_new_rows, audit=True, mostly_stored=True)
    for write_no, write in enumerate(
        (apply_dose_corrections, update_patients, insert_new_rows), 1
    ):
        write(feed, location)
        report = audit_release.replace(
            f"write-{write_no}",
            read_orphan_report(spark, location),
            **ID_COMPRESSION_OPTIONS,
        )
        counts.append(
            orphan_counts(report).select(lit(write_no).alias("write_no"), "*")
        )
    audit_release.publish()
    return union_all(counts)


def _pack_attributes(df: DataFrame, table: Table, struct_name: str) -> DataFrame:
    """Select the key of `table` and pack its other columns into a struct named `struct_name`."""
    attributes = struct(*[attribute.name for attribute in table.attributes])
    return df.select(table.key.name, attributes.alias(struct_name))


def _merge_table(
    release: Release,
    table: Table,
    join_incoming: Callable[[DataFrame], DataFrame],
    resolve_column: Callable[[str], Column],
) -> DataFrame:
    """Merge incoming rows into `table`, publish it, and return its rows with their `outcome`.

    `join_incoming` adds each key's `incoming` struct; `resolve_column` returns a merged value.
    """
    key = table.key.name
    columns = [attribute.name for attribute in table.attributes]
    joined_df = join_incoming(
        _pack_attributes(release.read(table.name, table.schema), table, "stored")
    )
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(col("merged") == col("stored"), "unchanged")
        .otherwise("updated")
    )
    merged_df = joined_df.withColumn(
        "merged", struct(*[resolve_column(name).alias(name) for name in columns])
    )
    result_df = merged_df.select(key, "merged.*", outcome.alias("outcome"))

    # `outcome` is a partition column, so the data files contain only the table's own columns.
    folder = release.new_folder(table.name)
    with_concurrent_writers(result_df, 3).write.parquet(
        folder, partitionBy="outcome", **ID_COMPRESSION_OPTIONS
    )
    partition_paths = [
        f"{folder}/{name}"
        for name in Folder(release.spark, folder).matching("outcome=*")
    ]
    release.folders[table.name] = partition_paths or [
        write_dataset(release, table.name, result_df.limit(0))
    ]
    publish_audited(release)
    return release.spark.read.schema(result_df.schema).parquet(folder)
