"""Full and incremental warehouse loads.

A load is published atomically, after all 20 tables have been written.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from doseflow.model import (
    CODES,
    DATASETS,
    DOSES,
    FEED_FIELDS,
    PATIENTS,
    TABLES,
    get_dataset_keys,
    get_dataset_name,
)
from doseflow.operators.frames import create_empty_df
from doseflow.operators.joins import anti_join, bloom_split_by_keys
from doseflow.plans.extract import extract
from doseflow.plans.normalize import build_table, candidates, normalize
from doseflow.quality.keys import validate_key_constraints
from doseflow.quality.orphans import publish_audited
from doseflow.session import run_concurrently
from doseflow.sources.snapshots import read_snapshot, scan_array_files
from doseflow.sources.warehouse import (
    Warehouse,
    append_dataset,
    from_folders,
    warehouse_release,
    write_dataset,
)
from doseflow.storage.files import Folder
from doseflow.storage.scratch import materialize

_LOADS_DIR = "_loads"

# The datasets in each group depend only on those in earlier groups.
LOAD_ORDER = (
    (CODES, "UF"),
    ("Municipio", "Vacina"),
    ("Paciente", "Estabelecimento"),
    ("Aplicacao",),
)


def fingerprint(feed: DataFrame) -> list[int]:
    """Return the feed's row count and content hash, independent of its storage layout."""
    # xxhash64 skips nulls, so also hash a null indicator for each field.
    hash_inputs = ", ".join(f"{field}, {field} IS NULL" for field in FEED_FIELDS)
    return list(
        feed.selectExpr("count(*)", f"bit_xor(xxhash64(ord, {hash_inputs}))").first()
    )


class FullRefresh:
    """A single attempt to rebuild all tables at `location` from `feed`.

    The feed's fingerprint and each completed dataset are checkpointed under `_loads`. With
    `resume`, datasets completed by earlier unpublished attempts on the same feed are reused.
    """

    def __init__(self, feed: DataFrame, location: str, resume: bool = False):
        self._feed, self._tables = feed, normalize(feed)
        self._release = warehouse_release(feed.sparkSession, location)
        self._replaces_tables = bool(self._release.folders)
        self._release.folders.clear()

        root = self._release.root
        attempts_glob = f"{_LOADS_DIR}/r{self._release.number + 1}-*"
        self.attempt = len(root.matching(f"{attempts_glob}/start.json")) + 1
        self.finished: dict[str, dict] = {}
        for fingerprint_path in (
            root.matching(f"{attempts_glob}/feed.json") if resume else ()
        ):
            if root.read_json(fingerprint_path) == self._fingerprint:
                for checkpoint in root.matching(
                    fingerprint_path.replace("feed.json", "table-*.json")
                ):
                    self.finished.update(root.read_json(checkpoint))
        self._notes = Folder(feed.sparkSession, self._release.new_folder(_LOADS_DIR))
        self._notes.create_json("start.json", self.attempt)

    @cached_property
    def _fingerprint(self) -> list[int]:
        return fingerprint(self._feed)

    def write(self, datasets: Sequence[str] = tuple(DATASETS)) -> None:
        """Write any of `datasets` that are not yet complete, without publishing them."""
        tasks = [
            partial(self._write, name) for name in datasets if name not in self.finished
        ]
        run_concurrently(
            self._release.spark, lambda task: task(), [self._note_feed, *tasks]
        )

    def _note_feed(self) -> None:
        if not self._notes.exists("feed.json"):
            self._notes.create_json("feed.json", self._fingerprint)

    def _write(self, dataset: str) -> None:
        folder = write_dataset(self._release, dataset, self._tables.dataset(dataset))
        checkpoint = {dataset: {"folder": folder, "attempt": self.attempt}}
        self._notes.create_json(f"table-{dataset}.json", checkpoint)
        self.finished.update(checkpoint)

    def finish(self, allow_empty: bool = False) -> Warehouse:
        """Write the remaining datasets, validate key constraints, then publish the new tables.

        A feed without doses usually indicates a failed extraction, so it can only replace an
        existing warehouse when `allow_empty` is set.
        """
        self.write()
        release = self._release
        release.folders = {
            dataset: [entry["folder"]] for dataset, entry in self.finished.items()
        }
        warehouse = from_folders(release.spark, release.folders)
        if (
            self._replaces_tables
            and not allow_empty
            and warehouse["Aplicacao"].isEmpty()
        ):
            raise ValueError(
                "refusing to replace the warehouse from a feed without doses"
            )
        validate_key_constraints(warehouse)
        release.publish()
        return warehouse


def refresh(
    feed: DataFrame, location: str, *, resume: bool = False, allow_empty: bool = False
) -> Warehouse:
    """Run a full refresh of the warehouse at `location` from `feed`.

    Doses, patients, codes and the small tables each scan their own feed columns, and the
    fingerprint scans them all. The feed is not cached, so `materialize` an expensive one first.
    """
    return FullRefresh(feed, location, resume).finish(allow_empty)


def refresh_from_snapshot(
    spark: SparkSession, snapshot: str, location: str, **options: bool
) -> Warehouse:
    """Run a full refresh from a JSON Lines snapshot, parsing it only once."""
    return refresh(
        materialize(read_snapshot(spark, snapshot), "feed"), location, **options
    )


def refresh_from_array_files(
    files: DataFrame, location: str, **options: bool
) -> tuple[Warehouse, DataFrame]:
    """Run a full refresh from JSON array files. Return the warehouse and the unreadable files."""
    scan_result = scan_array_files(files)
    return refresh(scan_result.feed, location, **options), scan_result.unreadable


def refresh_from_pages(
    pages: DataFrame,
    snapshot: str,
    location: str,
    max_pages: int | None = None,
    **options: bool,
) -> tuple[Warehouse, DataFrame]:
    """Extract `pages` to `snapshot` and load from it. Return the warehouse and the run summary."""
    run_summary = extract(pages, snapshot, max_pages)
    return (
        refresh_from_snapshot(pages.sparkSession, snapshot, location, **options),
        run_summary,
    )


def _find_new_rows(
    feed: DataFrame, existing_df: DataFrame, table_name: str
) -> DataFrame:
    """Return the doses or patients in `feed` missing from `existing_df`, comparing keys only."""
    table = TABLES[table_name]
    key = table.key.name
    source_field = table.key.field
    incoming_keys = candidates(feed, table).select(key).distinct()
    new_keys = materialize(anti_join(incoming_keys, existing_df, [key]), "new-keys")
    records = feed.withColumn(source_field, col(source_field).cast("string"))
    possible_matches, _ = bloom_split_by_keys(
        records, new_keys.toDF(source_field), [source_field]
    )
    return build_table(possible_matches, table).join(new_keys, key, "left_semi")


def add_new_rows(
    feed: DataFrame, location: str, audit: bool = False, mostly_stored: bool = False
) -> Warehouse:
    """Insert the rows of `feed` with new keys into each table, and return only the inserted rows.

    Existing rows take precedence and their files are not rewritten, so the load is idempotent. It
    cannot violate key constraints; `audit` validates them anyway and reports resolved orphans.
    `mostly_stored` is only an optimization: it compares keys first, which is faster if few are new.
    """
    spark = feed.sparkSession
    release = warehouse_release(spark, location)
    existing = from_folders(spark, release.folders)
    incoming = normalize(feed)

    def append_new_rows(dataset: str) -> tuple[str, list[str]]:
        existing_df = existing.dataset(dataset)
        if mostly_stored and dataset in (DOSES.name, PATIENTS.name):
            new_df = _find_new_rows(feed, existing_df, dataset)
        else:
            new_df = anti_join(
                incoming.dataset(dataset), existing_df, get_dataset_keys(dataset)
            )
        return dataset, [append_dataset(release, dataset, new_df)]

    new_folders = dict(
        pair
        for group in LOAD_ORDER
        for pair in run_concurrently(spark, append_new_rows, group)
    )
    if audit:
        publish_audited(release)
    else:
        release.publish()
    return from_folders(spark, new_folders)


def append_rows(df: DataFrame, table: str, location: str) -> Warehouse:
    """Append `df` to `table` by column name. Publish nothing if a key constraint is violated."""
    release = warehouse_release(df.sparkSession, location)
    aligned_df = df.select(*TABLES[table].schema.names, lit(table).alias("tabela"))
    append_dataset(release, get_dataset_name(table), aligned_df)
    warehouse = from_folders(release.spark, release.folders)
    validate_key_constraints(warehouse, [table])
    release.publish()
    return warehouse


def rewrite_warehouse(source: Warehouse, location: str) -> Warehouse:
    """Write `source` to `location` with one folder per dataset.

    Rewriting a warehouse to its own location compacts the small files left by incremental loads.
    """
    release = warehouse_release(source.spark, location)
    release.folders.clear()
    run_concurrently(
        source.spark,
        lambda name: append_dataset(release, name, source.dataset(name)),
        [*DATASETS],
    )
    release.publish()
    return from_folders(source.spark, release.folders)


def reset(spark: SparkSession, location: str) -> Warehouse:
    """Replace the warehouse at `location` with 20 empty tables."""
    return rewrite_warehouse(
        Warehouse(spark, lambda name: create_empty_df(spark, DATASETS[name])), location
    )
