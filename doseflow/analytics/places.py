"""Geographic analytics by facility location and patient residence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    lit,
    when,
)

from doseflow.operators.counts import count_by, position, share
from doseflow.operators.joins import lookup_join
from doseflow.reports.doses import (
    count_doses_by_patient,
    count_doses_by_facility,
    sum_doses,
    with_facility,
    with_place,
)
from doseflow.sources.warehouse import Warehouse

_LEVELS = {
    "estabelecimento": "estabelecimento_fk",
    "municipio": "municipio_fk",
    "uf": "uf_sigla",
}


def rollup_by_location(warehouse: Warehouse) -> DataFrame:
    """Roll up doses and distinct patients by facility, municipality, state and total (`nivel`)."""
    level_labels = [
        when(grouping(column) == 0, level) for level, column in _LEVELS.items()
    ]
    hierarchy = list(reversed(_LEVELS.values()))
    doses_per_patient = count_by(
        with_place(warehouse["Aplicacao"], warehouse), *hierarchy, "paciente_fk"
    )
    return (
        doses_per_patient.rollup(*hierarchy)
        .agg(
            coalesce(*level_labels, lit("total")).alias("nivel"),
            F.sum("doses").alias("doses"),
            count_distinct("paciente_fk").alias("patients"),
        )
        .select("nivel", *hierarchy, "doses", "patients")
    )


def get_top_municipalities_per_state(warehouse: Warehouse, k: int = 10) -> DataFrame:
    """Return each state's top `k` municipalities (keyed by code) by doses, with their share."""
    counts = sum_doses(
        count_doses_by_facility(warehouse["Aplicacao"], warehouse),
        "uf_sigla",
        col("municipio_fk").alias("codigo"),
        col("municipio").alias("nome"),
    )
    return (
        counts.withColumn("pos", position("doses", "codigo", "uf_sigla"))
        .withColumn("share", share("doses", "uf_sigla"))
        .filter(col("pos") <= k)
        .join(warehouse.pick("UF", uf_sigla="sigla", estado="nome"), "uf_sigla", "left")
        .select("uf_sigla", "estado", "pos", "codigo", "nome", "doses", "share")
    )


def flows(warehouse: Warehouse) -> DataFrame:
    """Count doses and patients by residence (`origem`) and facility (`destino`) municipality."""
    doses = with_facility(warehouse["Aplicacao"], warehouse)
    flow_counts = (
        count_doses_by_patient(doses, warehouse, "municipio_fk")
        .groupBy(
            col("residencia_fk").alias("origem"), col("municipio_fk").alias("destino")
        )
        .agg(F.sum("doses").alias("doses"), count("*").alias("patients"))
    )
    origins = warehouse.pick("Municipio", origem="codigo", uf_origem="uf_sigla")
    destinations = warehouse.pick("Municipio", destino="codigo", uf_destino="uf_sigla")
    flow_counts = lookup_join(
        flow_counts, destinations, "destino", spread_by="origem", how="inner"
    )
    return flow_counts.join(origins, "origem").select(
        "origem",
        "destino",
        "doses",
        "patients",
        share("doses", "origem").alias("share"),
        (col("uf_origem") == col("uf_destino")).alias("same_state"),
    )
