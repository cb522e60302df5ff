"""Read and write the 20 Parquet-backed warehouse tables as DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from doseflow.model import CODE_TABLES, CODES, DATASETS, TABLES, get_dataset_name
from doseflow.operators.frames import create_empty_df, union_all
from doseflow.storage.addresses import update_addresses
from doseflow.storage.files import Folder
from doseflow.storage.releases import Release


class Warehouse:
    """A consistent view of the 20 tables, indexed by name, e.g. `warehouse["Aplicacao"]`.

    `dataset_loader` is called on demand to get the DataFrame for each of the model's `DATASETS`.
    """

    def __init__(self, spark: SparkSession, dataset_loader: Callable[[str], DataFrame]):
        self.spark = spark
        self.dataset = dataset_loader

    def __getitem__(self, table: str) -> DataFrame:
        if get_dataset_name(table) == CODES:
            return self.dataset(CODES).filter(col("tabela") == table).drop("tabela")
        return self.dataset(table)

    def pick(self, table: str, **aliases: str) -> DataFrame:
        """Select and rename columns of a table, e.g. `pick("Paciente", paciente_fk="id")`."""
        return self[table].select(
            *[col(name).alias(alias) for alias, name in aliases.items()]
        )

    def tagged(self, dataset: str) -> DataFrame:
        """Return a dataset with a `tabela` column holding each row's table name."""
        df = self.dataset(dataset)
        return df if dataset == CODES else df.withColumn("tabela", lit(dataset))

    def create_views(self) -> None:
        """Register each of the 20 tables as a temporary view of the same name.

        The projection makes the views read-only: Spark allows INSERT into a plain file-backed view.
        """
        for table in TABLES:
            self[table].select("*").createOrReplaceTempView(table)


def from_folders(
    spark: SparkSession, folders: Mapping[str, Sequence[str]]
) -> Warehouse:
    """Build a warehouse from Parquet paths. Each dataset's files are listed on first use."""
    paths = {dataset: list(folders.get(dataset, ())) for dataset in DATASETS}

    @cache
    def read_dataset(dataset: str) -> DataFrame:
        schema = DATASETS[dataset]
        if not paths[dataset]:
            return create_empty_df(spark, schema)
        if dataset != CODES:
            return spark.read.schema(schema).parquet(*paths[dataset])
        # Partition discovery supports only one root path at a time.
        dfs = (spark.read.schema(schema).parquet(path) for path in paths[dataset])
        is_known_table = col("tabela").isin([table.name for table in CODE_TABLES])
        return union_all(dfs).filter(is_known_table).select(*schema.names)

    return Warehouse(spark, read_dataset)


class _WarehouseRelease(Release):
    """A release that also updates the pointer file of each of the 20 tables."""

    def publish(self, **notes) -> None:
        # A flat export has all code tables in one file, but pointer files need per-table paths.
        if any(path.endswith(".parquet") for path in self.folders.get(CODES, ())):
            codes_df = from_folders(
                self.spark, {CODES: self.folders.pop(CODES)}
            ).dataset(CODES)
            append_dataset(self, CODES, codes_df)
        super().publish(**notes)

    def announce(self) -> None:
        table_paths = {table: list(self.folders.get(table, ())) for table in TABLES}
        for folder in self.folders.get(CODES, ()):
            existing_names = Folder(self.spark, folder).names()
            for table in CODE_TABLES:
                if (partition := f"tabela={table.name}") in existing_names:
                    table_paths[table.name].append(f"{folder}/{partition}")
        update_addresses(self.root, table_paths)


def warehouse_release(spark: SparkSession, location: str) -> Release:
    """Return the release at `location`, falling back to a flat export if none is published."""
    release = _WarehouseRelease(spark, location, "warehouse")
    if not release.number and release.root.last_matching("wh_*.parquet"):
        for dataset in DATASETS:
            release.folders[dataset] = [
                f"{release.root.uri}/wh_{dataset.lower()}.parquet"
            ]
    return release


def _resolve_dataset_folders(
    spark: SparkSession, location: str
) -> dict[str, list[str]]:
    folders = warehouse_release(spark, location).folders
    if not folders:
        raise FileNotFoundError(f"there is no warehouse at {location}")
    return folders


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open the current warehouse at `location`. The view is stable while its release is retained.

    `location` is either the output of a load or a flat export: a directory with
    `wh_aplicacao.parquet` and so on, and all code tables in `wh_codigo.parquet`.
    """
    return from_folders(spark, _resolve_dataset_folders(spark, location))


def open_previous(spark: SparkSession, location: str) -> Warehouse | None:
    """Open the previous release at `location`, or return None if it is missing or purged."""
    release = warehouse_release(spark, location)
    folders = release.folders_of(release.number - 1)
    return None if folders is None else from_folders(spark, folders)


def clone_warehouse(spark: SparkSession, source: str, location: str) -> Warehouse:
    """Create a shallow clone of the `source` warehouse at `location`, copying no large tables.

    The clone references the source's files. Loads only add files under `location`, so the source
    is never modified, but it must be retained for as long as the clone references its files.
    """
    release = warehouse_release(spark, location)
    release.folders = _resolve_dataset_folders(spark, source)
    warehouse_release(spark, source).share()
    release.publish()
    return from_folders(spark, release.folders)


def write_dataset(release: Release, dataset: str, df: DataFrame) -> str:
    """Cast `df` to the dataset's schema by name, write it to a new directory and return the path.

    Every code table gets its own partition directory, even if it is empty.
    """
    folder = release.new_folder(dataset)
    conformed_df = df.select(*[col(f.name).cast(f.dataType) for f in DATASETS[dataset]])
    conformed_df.write.parquet(
        folder, partitionBy="tabela" if dataset == CODES else None
    )
    if dataset == CODES and not release.folders.get(CODES):
        existing_partitions = Folder(release.spark, folder).matching("tabela=*")
        for table in CODE_TABLES:
            if f"tabela={table.name}" not in existing_partitions:
                create_empty_df(release.spark, table.schema).write.parquet(
                    f"{folder}/tabela={table.name}"
                )
    return folder


def append_dataset(release: Release, dataset: str, df: DataFrame) -> str:
    """Append `df` to a dataset of `release` and return the path of the new directory."""
    folder = write_dataset(release, dataset, df)
    release.folders[dataset] = [*release.folders.get(dataset, ()), folder]
    return folder
