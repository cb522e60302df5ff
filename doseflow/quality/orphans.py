"""Audit writes to stored tables and report the orphans they introduce or resolve.

An orphan is a row's key paired with a foreign key value that has no parent. Stored data may already
contain orphans, and a correction may arrive before its patient, so orphans never block a write.
They are reported in the same release as the write itself.

Published files are immutable, so audits are incremental. Each one checks the tables that the write
changed. For other tables it only rechecks known orphans, whose parent may have since arrived.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, create_map, lit, when

from doseflow.model import DATASETS, MAIN_TABLES, TABLES, get_dataset_name
from doseflow.operators.frames import create_empty_df, sum_with_zero_fill, union_all
from doseflow.operators.joins import sparse_lookup_join
from doseflow.quality.keys import (
    ORPHAN_SCHEMA,
    key_problems,
    orphan_rows,
    foreign_key_definitions,
    raise_on_key_problems,
)
from doseflow.sources.warehouse import from_folders, warehouse_release
from doseflow.storage.releases import Release
from doseflow.storage.scratch import materialize, scratch_scope
from doseflow.storage.writing import ID_COMPRESSION_OPTIONS

log = logging.getLogger(__name__)

_REPORT_DATASET = "orphans"
_ORPHAN_COLUMNS = ["tabela", "row_key", "coluna", "value"]
_SCHEMA = f"{ORPHAN_SCHEMA}, change string"


def _changed_tables(published: Release, pending: Release) -> list[str]:
    """Return the tables whose dataset the `pending` release has rewritten or appended rows to."""

    def has_changed(dataset: str) -> bool:
        old_folders, new_folders = (
            set(release.folders.get(dataset, ())) for release in (published, pending)
        )
        if old_folders < new_folders:
            appended = from_folders(
                pending.spark, {dataset: sorted(new_folders - old_folders)}
            )
            return not appended.dataset(dataset).isEmpty()
        return old_folders != new_folders

    changed_datasets = set(filter(has_changed, DATASETS))
    return [table for table in TABLES if get_dataset_name(table) in changed_datasets]


def _get_audit_results(published: Release) -> tuple[DataFrame, DataFrame]:
    """Return the orphans and primary key violations of a published warehouse."""
    if published.notes.get("audited"):
        orphans = (
            published.read(_REPORT_DATASET, _SCHEMA)
            .filter("change != 'resolved'")
            .drop("change")
        )
        return orphans, create_empty_df(
            published.spark, "tabela string, key string, problem string"
        )
    warehouse = from_folders(published.spark, published.folders)
    problems = materialize(key_problems(warehouse), "key-problems")
    orphans = materialize(
        orphan_rows(warehouse, problems), "orphans", **ID_COMPRESSION_OPTIONS
    )
    return orphans, problems.filter("problem != 'missing'")


def _parent_table() -> Column:
    """Map an orphan's `coluna` to its parent table. Columns with the same name share a parent."""
    parent_by_column = {
        c.name: c.parent for child in MAIN_TABLES for c in child.foreign_keys
    }
    return create_map(*[lit(x) for pair in parent_by_column.items() for x in pair])[
        col("coluna")
    ]


def _diff_orphans(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare the changed tables' previous and current orphans and label each with its `change`."""
    flagged_dfs = [previous.withColumn("was", lit(1)), current.withColumn("is", lit(1))]
    change = when(count("was") == 0, "introduced").when(count("is") == 0, "resolved")
    return (
        union_all(flagged_dfs)
        .groupBy(*_ORPHAN_COLUMNS)
        .agg(change.otherwise("unchanged").alias("change"))
    )


def _carry_forward_orphans(
    orphans: DataFrame, problems: DataFrame, changed_tables: Sequence[str]
) -> DataFrame:
    """Add `change` to the orphans of unchanged tables. Only a changed parent can resolve them."""
    children = [child for child in MAIN_TABLES if child.name not in changed_tables]
    changed_parents = [
        c.parent
        for child in children
        for c in child.foreign_keys
        if c.parent in changed_tables
    ]
    if not changed_parents:
        return orphans.withColumn("change", lit("unchanged"))
    missing_keys = problems.filter("problem = 'missing'").filter(
        col("tabela").isin(changed_parents)
    )
    joined = sparse_lookup_join(
        orphans.withColumn("parent", _parent_table()),
        missing_keys.withColumnsRenamed({"tabela": "parent", "key": "value"}),
        ["parent", "value"],
        spread_by="row_key",
    )
    is_resolved = col("parent").isin(changed_parents) & col("problem").isNull()
    change = when(is_resolved, "resolved").otherwise("unchanged")
    return joined.select(*_ORPHAN_COLUMNS, change.alias("change"))


@scratch_scope()
def publish_audited(release: Release) -> None:
    """Publish a warehouse write with its orphan report, or raise on a primary key violation.

    The write may insert and update rows but must keep every stored key, as merges and appends do.
    """
    published = warehouse_release(release.spark, release.root.uri)
    previous_orphans, previous_violations = _get_audit_results(published)
    changed_tables = _changed_tables(published, release)
    in_changed_table = col("tabela").isin(changed_tables)

    new_warehouse = from_folders(release.spark, release.folders)
    orphan_references = previous_orphans.filter(~in_changed_table).select(
        _parent_table().alias("tabela"), col("value").alias("key")
    )
    problems = materialize(
        key_problems(
            new_warehouse, changed_tables, orphan_references.filter(in_changed_table)
        ),
        "key-problems",
    )
    violations = problems.filter(in_changed_table).filter("problem != 'missing'")
    raise_on_key_problems(
        union_all([violations, previous_violations.filter(~in_changed_table)])
    )

    orphan_diff = _diff_orphans(
        previous_orphans.filter(in_changed_table),
        orphan_rows(new_warehouse, problems, changed_tables),
    )
    report = union_all(
        [
            orphan_diff,
            _carry_forward_orphans(
                previous_orphans.filter(~in_changed_table), problems, changed_tables
            ),
        ]
    )
    report = release.replace(_REPORT_DATASET, report, **ID_COMPRESSION_OPTIONS)
    introduced_count = report.filter("change = 'introduced'").count()
    release.publish(audited=True)
    if introduced_count:
        log.warning(
            "the write introduced %d references without a parent", introduced_count
        )


def read_orphan_report(spark: SparkSession, location: str) -> DataFrame:
    """Read the orphans the last write `introduced`, `resolved` or left `unchanged`, if audited."""
    release = warehouse_release(spark, location)
    if not release.notes.get("audited"):
        return create_empty_df(spark, _SCHEMA)
    return release.read(_REPORT_DATASET, _SCHEMA)


def orphan_counts(report: DataFrame) -> DataFrame:
    """Count `introduced`, `resolved` and `remaining` orphans for each of the 20 foreign keys."""
    flags = report.selectExpr(
        "tabela",
        "coluna",
        "change = 'introduced' AS introduced",
        "change = 'resolved' AS resolved",
        "change != 'resolved' AS remaining",
    )
    return sum_with_zero_fill(
        foreign_key_definitions(report.sparkSession).drop("parent"), flags
    )
