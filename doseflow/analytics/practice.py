"""Vaccine administration analytics: anatomical sites, co-administration and batches."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    posexplode,
    rank,
    size,
    sort_array,
    translate,
    trim,
)

from doseflow.operators.counts import count_by, share
from doseflow.reports.doses import (
    doses_with_date,
    recorded_site_labels,
    sum_doses,
    with_facility,
)
from doseflow.sources.warehouse import Warehouse
from doseflow.storage.scratch import materialize


def rank_administration_sites(warehouse: Warehouse) -> DataFrame:
    """Rank recorded sites by their share of doses per vaccine and route. Ties get the same rank."""
    group_cols = ["vacina_fk", "via_administracao_fk"]
    counts = count_by(warehouse["Aplicacao"], *group_cols, "local_aplicacao_fk")
    labelled_counts = counts.join(recorded_site_labels(warehouse), "local_aplicacao_fk")
    routes = warehouse.pick(
        "ViaAdministracao", via_administracao_fk="codigo", via="descricao"
    )
    return (
        sum_doses(labelled_counts, *group_cols, "local_anatomico")
        .join(routes, "via_administracao_fk", "left")
        .select(
            *group_cols,
            "local_anatomico",
            "via",
            "doses",
            share("doses", *group_cols).alias("share"),
            rank()
            .over(Window.partitionBy(*group_cols).orderBy(desc("doses")))
            .alias("pos"),
        )
    )


def find_coadministered_vaccines(warehouse: Warehouse) -> DataFrame:
    """Return vaccine pairs administered in the same visit (patient and date), with their lift.

    Visits are pre-aggregated by distinct vaccine set, whose size is bounded by the number of
    vaccines. Pairs are then generated once per set rather than once per visit.
    """
    visits = (
        doses_with_date(warehouse)
        .dropna(subset=["paciente_fk", "vacina_fk", "dia"])
        .groupBy("paciente_fk", "dia")
        .agg(sort_array(collect_set("vacina_fk")).alias("vaccines"))
    )
    vaccine_sets = materialize(
        count_by(visits, "vaccines", name="visits"), "vaccine-sets"
    )
    exploded_sets = vaccine_sets.select(
        "*", posexplode("vaccines").alias("pos", "vacina_a")
    )

    remaining_vaccines = F.slice("vaccines", col("pos") + 2, size("vaccines"))
    pairs = (
        exploded_sets.select(
            "vacina_a", explode(remaining_vaccines).alias("vacina_b"), "visits"
        )
        .groupBy("vacina_a", "vacina_b")
        .agg(F.sum("visits").alias("visits"))
    )
    visits_per_vaccine = exploded_sets.groupBy("vacina_a").agg(
        F.sum("visits").cast("double")
    )
    total_visits = vaccine_sets.agg(F.sum("visits").cast("double")).scalar()
    lift = col("visits") * total_visits / (col("visits_a") * col("visits_b"))
    return (
        pairs.join(visits_per_vaccine.toDF("vacina_a", "visits_a"), "vacina_a")
        .join(visits_per_vaccine.toDF("vacina_b", "visits_b"), "vacina_b")
        .select("vacina_a", "vacina_b", "visits", lift.alias("lift"))
    )


def summarize_vaccine_batches(warehouse: Warehouse) -> DataFrame:
    """Summarize doses, patients, locations and dates per vaccine batch, to support recalls.

    Batch numbers are entered manually, so they are trimmed and ASCII letters are uppercased.
    No other normalization is applied.
    """
    normalized_batch = translate(
        trim("lote"), string.ascii_lowercase, string.ascii_uppercase
    )
    doses = doses_with_date(warehouse).filter(trim("lote") != "")
    return (
        with_facility(doses, warehouse, how="left")
        .groupBy("vacina_fk", normalized_batch.alias("lote"))
        .agg(
            count("*").alias("doses"),
            count_distinct("paciente_fk").alias("patients"),
            count_distinct("estabelecimento_fk").alias("facilities"),
            count_distinct("municipio_fk").alias("municipalities"),
            F.min("dia").alias("first_used"),
            F.max("dia").alias("last_used"),
        )
    )
