"""Checks for name collisions, spelling variants, exclusions and duplicates in dashboard counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)

from doseflow.model import UNRECORDED_SITE
from doseflow.operators.counts import count_by, share
from doseflow.operators.frames import union_all
from doseflow.operators.keyed import find_duplicate_key_rows
from doseflow.reports.doses import (
    doses_with_date,
    count_doses_by_facility,
    site_labels,
    sum_doses,
)
from doseflow.sources.warehouse import Warehouse

# Accented uppercase Portuguese letters and their unaccented equivalents.
_ACCENTED = "ÁÀÂÃÉÊÍÓÔÕÚÜÇ"
_UNACCENTED = "AAAAEEIOOOUUC"


def _named_municipality_doses(warehouse: Warehouse) -> DataFrame:
    """Return the municipalities that have a non-null name, with their `doses` count."""
    facility_counts = count_doses_by_facility(warehouse["Aplicacao"], warehouse)
    municipality_counts = sum_doses(
        facility_counts, col("municipio_fk").alias("codigo")
    )
    municipalities = warehouse["Municipio"].dropna(subset="nome")
    return municipalities.join(municipality_counts, "codigo", "left").fillna(
        {"doses": 0}
    )


def namesakes(warehouse: Warehouse) -> DataFrame:
    """Return municipalities with duplicate names, with each one's share of that name's doses."""
    return (
        _named_municipality_doses(warehouse)
        .select(
            "codigo",
            "nome",
            "uf_sigla",
            count("*").over(Window.partitionBy("nome")).alias("namesakes"),
            "doses",
            share("doses", "nome").alias("share"),
        )
        .filter(col("namesakes") > 1)
    )


def spellings(warehouse: Warehouse) -> DataFrame:
    """Return municipality names that differ only in case, accents or spacing (same `plain` value).

    Reports match names exactly, so `missed_doses` counts what a city filter on one spelling omits.
    """
    unaccented_name = translate(
        upper(regexp_replace("nome", r"\p{M}", "")), _ACCENTED, _UNACCENTED
    )
    normalized_name = trim(regexp_replace(unaccented_name, " +", " ")).alias("plain")
    name_window = Window.partitionBy("plain")
    return (
        sum_doses(_named_municipality_doses(warehouse), normalized_name, "nome")
        .withColumn("spellings", count("*").over(name_window))
        .withColumn("missed_doses", F.sum("doses").over(name_window) - col("doses"))
        .filter(col("spellings") > 1)
    )


def attrition(warehouse: Warehouse) -> DataFrame:
    """Count the included and excluded doses for each report type, by first exclusion reason."""

    def classify_doses(
        report: str, exclusion_reason: Column, **lookups: DataFrame
    ) -> DataFrame:
        """Label dose counts as counted or with their exclusion reason.

        Each lookup is left-joined on its first column, adding a match flag named after its keyword.
        """
        join_keys = [lookup_df.columns[0] for lookup_df in lookups.values()]
        counts = count_by(warehouse["Aplicacao"], join_keys[0])
        for join_key, (flag_name, lookup_df) in zip(
            join_keys, lookups.items(), strict=True
        ):
            counts = counts.join(
                lookup_df.withColumn(flag_name, lit(True)), join_key, "left"
            )
        return counts.select(
            lit(report).alias("report"),
            exclusion_reason.otherwise("counted").alias("fate"),
            "doses",
        )

    select_columns = warehouse.pick
    reports = [
        classify_doses(
            "age_band",
            when(isnull("patient"), "no_patient"),
            patient=select_columns("Paciente", paciente_fk="id"),
        ),
        classify_doses(
            "municipality",
            when(isnull("facility"), "no_facility").when(
                isnull("place"), "no_municipality"
            ),
            facility=select_columns(
                "Estabelecimento", estabelecimento_fk="id", municipio_fk="municipio_fk"
            ),
            place=select_columns("Municipio", municipio_fk="codigo"),
        ),
        classify_doses(
            "site",
            when(isnull("site"), "no_site")
            .when(isnull("local_anatomico"), "null_label")
            .when(col("local_anatomico") == UNRECORDED_SITE, "unrecorded"),
            site=site_labels(warehouse),
        ),
    ]
    totals = sum_doses(union_all(reports), "report", "fate")
    return totals.withColumn("share", share("doses", "report"))


def find_duplicate_shots(warehouse: Warehouse) -> DataFrame:
    """Return shots (same patient, vaccine, dose type and date) recorded in multiple documents."""
    shot_keys = ["paciente_fk", "vacina_fk", "dose_fk", "dia"]
    return (
        find_duplicate_key_rows(doses_with_date(warehouse), shot_keys, spread_by="id")
        .groupBy(*shot_keys)
        .agg(
            count("*").alias("documents"),
            F.min("id").alias("first_id"),
            count_distinct("estabelecimento_fk").alias("facilities"),
            count_distinct("sistema_origem_fk").alias("systems"),
        )
    )
