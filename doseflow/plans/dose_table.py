"""A denormalized dose table that lets analysts run common queries without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from doseflow.operators.joins import lookup_join
from doseflow.reports.doses import doses_with_date, site_labels
from doseflow.sources.warehouse import Warehouse
from doseflow.storage.addresses import update_addresses
from doseflow.storage.files import Folder
from doseflow.storage.releases import Release

TABLE_NAME = "dose_table"
NULL_DATE_PARTITION = "sem_data"

_RELEASE_KIND = "dose table"
_DOSES = "doses"
_SCHEMA = (
    "id string, dia date, idade int, vacina string, municipio string, uf string, "
    "residencia string, local_anatomico string, mes string"
)


class _DoseTableRelease(Release):
    def announce(self) -> None:
        update_addresses(self.root, {TABLE_NAME: self.folders[_DOSES]})


def denormalize_doses(warehouse: Warehouse) -> DataFrame:
    """Return one row per dose with its date, age, vaccine, locations and anatomical site.

    Attributes are null where a foreign key has no match.
    """
    select_from = warehouse.pick
    # Detect hot keys on the raw doses: sampling the dated ones would parse all dates each time.
    doses = warehouse["Aplicacao"]
    denormalized = doses_with_date(warehouse)
    for dimension in (
        select_from(
            "Paciente", paciente_fk="id", idade="idade", residencia_fk="municipio_fk"
        ),
        select_from(
            "Estabelecimento", estabelecimento_fk="id", municipio_fk="municipio_fk"
        ),
        select_from("Vacina", vacina_fk="id", vacina="descricao"),
        site_labels(warehouse),
    ):
        denormalized = lookup_join(
            denormalized,
            dimension,
            on=dimension.columns[0],
            spread_by="id",
            probe=doses,
        )
    for municipalities in (
        select_from(
            "Municipio", municipio_fk="codigo", municipio="nome", uf="uf_sigla"
        ),
        select_from("Municipio", residencia_fk="codigo", residencia="nome"),
    ):
        denormalized = lookup_join(
            denormalized, municipalities, on=municipalities.columns[0], spread_by="id"
        )
    return denormalized.select(
        "id",
        "dia",
        "idade",
        "vacina",
        "municipio",
        "uf",
        "residencia",
        "local_anatomico",
    )


def publish(warehouse: Warehouse, location: str) -> str:
    """Overwrite the table at `location`, partitioned by month with one partition for null dates.

    Returns the base directory, which any Parquet reader can open and the table's stable address
    points to. Rebalancing writes a small month as one file and splits a large month across tasks.
    """
    month = coalesce(
        col("dia").cast("string").substr(1, len("YYYY-MM")), lit(NULL_DATE_PARTITION)
    )
    release = _DoseTableRelease(warehouse.spark, location, _RELEASE_KIND)
    doses_by_month = (
        denormalize_doses(warehouse).withColumn("mes", month).hint("rebalance", "mes")
    )
    release.replace(_DOSES, doses_by_month, partition_by=["mes"])
    (folder,) = release.folders[_DOSES]
    if not Folder(warehouse.spark, folder).last_matching("mes=*"):
        doses_by_month.drop("mes").limit(0).write.parquet(
            f"{folder}/mes={NULL_DATE_PARTITION}"
        )
    release.publish()
    return folder


def read_dose_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the published table. Filtering on `mes` (e.g. '2025-03') enables partition pruning."""
    return Release.existing(spark, location, _RELEASE_KIND).read(_DOSES, _SCHEMA)
