"""Dashboard reports. They count doses rather than people, regardless of dose status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, lit

from doseflow.functions.days import weekday_name
from doseflow.operators.counts import count_by, order_by_total_desc, position, top
from doseflow.operators.frames import union_all
from doseflow.reports.doses import (
    dose_weekday,
    doses_in_city,
    count_doses_by_patient,
    count_doses_by_facility,
    recorded_site_labels,
    sum_doses,
    with_place,
)
from doseflow.sources.warehouse import Warehouse

# Defaults for the dashboard's city filter and its two top-N limits.
DEFAULT_CITY = "BELO HORIZONTE"
TOP_MUNICIPALITIES = 10
TOP_SITES = 15


def _age_counts(warehouse: Warehouse, city: str | None) -> DataFrame:
    counts = count_doses_by_patient(doses_in_city(warehouse, city), warehouse)
    return sum_doses(counts, "faixa_etaria", name="total_aplicacoes")


def _weekday_counts(facility_counts: DataFrame) -> DataFrame:
    return sum_doses(
        facility_counts,
        weekday_name("weekday").alias("dia_semana"),
        name="total_aplicacoes",
    )


def age_bands(warehouse: Warehouse, city: str | None = None) -> DataFrame:
    """Count doses by patient age band, optionally filtered to facilities in `city`."""
    return order_by_total_desc(
        _age_counts(warehouse, city), "total_aplicacoes", "faixa_etaria"
    )


def weekdays(warehouse: Warehouse, city: str | None = None) -> DataFrame:
    """Count doses by weekday at facilities with a known municipality, optionally only in `city`."""
    facility_counts = count_doses_by_facility(
        doses_in_city(warehouse, city), warehouse, dose_weekday()
    )
    return order_by_total_desc(
        _weekday_counts(facility_counts), "total_aplicacoes", "dia_semana"
    )


def rank_municipalities(
    dose_counts: DataFrame, k: int = TOP_MUNICIPALITIES
) -> DataFrame:
    """Sum `doses` by `municipio` and return the top `k` municipality names."""
    return top(
        sum_doses(dose_counts, "municipio", name="total_doses"),
        "total_doses",
        "municipio",
        k,
    )


def leading_municipalities(
    warehouse: Warehouse, k: int = TOP_MUNICIPALITIES
) -> DataFrame:
    """Return the top `k` municipalities by dose count, merging those that share a name."""
    return rank_municipalities(
        count_doses_by_facility(warehouse["Aplicacao"], warehouse), k
    )


def leading_sites(warehouse: Warehouse, k: int = TOP_SITES) -> DataFrame:
    """Return the top `k` recorded anatomical sites by dose count, merging codes by label."""
    counts = count_by(warehouse["Aplicacao"], "local_aplicacao_fk")
    labelled = counts.join(recorded_site_labels(warehouse), "local_aplicacao_fk")
    totals = sum_doses(labelled, "local_anatomico", name="total_aplicacoes")
    return top(totals, "total_aplicacoes", "local_anatomico", k)


def leading_facilities(warehouse: Warehouse, k: int = 10) -> DataFrame:
    """Return the top `k` facilities by dose count, with patient counts and share of all doses.

    Counting distinct patients is expensive, so the top `k` are broadcast to filter the doses first.
    """
    doses = warehouse.pick(
        "Aplicacao", id="estabelecimento_fk", paciente_fk="paciente_fk"
    )
    counts = count_by(doses, "id").join(warehouse["Estabelecimento"], "id")
    top_facilities = top(counts, "doses", "id", k).withColumn(
        "pos", position("doses", "id")
    )
    patient_counts = (
        doses.join(broadcast(top_facilities), "id", "left_semi")
        .groupBy("id")
        .agg(count_distinct("paciente_fk").alias("patients"))
    )
    municipality_names = warehouse.pick(
        "Municipio", municipio_fk="codigo", municipio="nome"
    )
    share = (col("doses") / counts.agg(F.sum("doses")).scalar()).alias("share")
    return (
        top_facilities.join(patient_counts, "id")
        .join(municipality_names, "municipio_fk", "left")
        .select("pos", "id", "nome_fantasia", "municipio", "doses", "patients", share)
        .orderBy("pos")
    )


# Report functions by name. `CITY_REPORTS` accept a city filter and `RANKINGS` accept a limit.
CITY_REPORTS = {"doses_by_age_band": age_bands, "doses_by_weekday": weekdays}
RANKINGS = {
    "top_municipalities": leading_municipalities,
    "top_anatomical_sites": leading_sites,
    "top_facilities": leading_facilities,
}
REPORT_NAMES = (*CITY_REPORTS, *RANKINGS)


def report(
    warehouse: Warehouse, name: str, city: str | None = None, k: int | None = None
) -> DataFrame:
    """Build the named report. Raise `ValueError` for an unknown name or unsupported option."""
    if name not in REPORT_NAMES:
        raise ValueError(
            f"unknown report {name!r}; choose from {', '.join(REPORT_NAMES)}"
        )
    if name in CITY_REPORTS:
        if k is not None:
            raise ValueError(f"{name} takes no limit")
        return CITY_REPORTS[name](warehouse, city)
    if city is not None:
        raise ValueError(f"{name} takes no city")
    return RANKINGS[name](warehouse) if k is None else RANKINGS[name](warehouse, k)


def build_chart_data(warehouse: Warehouse, city: str = DEFAULT_CITY) -> DataFrame:
    """Union the six chart reports into one table of `report`, `pos`, `label` and `total`.

    Three of them reuse the same counts by facility and weekday, which Spark computes once.
    """
    facility_counts = count_doses_by_facility(
        warehouse["Aplicacao"], warehouse, dose_weekday()
    )
    reports = {
        "doses_by_age_band": _age_counts(warehouse, None),
        "doses_by_age_band_city": _age_counts(warehouse, city),
        "doses_by_weekday": _weekday_counts(facility_counts),
        "doses_by_weekday_city": _weekday_counts(
            facility_counts.filter(col("municipio") == city)
        ),
        "top_municipalities": rank_municipalities(facility_counts),
        "top_anatomical_sites": leading_sites(warehouse),
    }
    combined = union_all(
        counts.toDF("label", "total").withColumn("report", lit(name))
        for name, counts in reports.items()
    )
    pos = position("total", "label", "report").alias("pos")
    return combined.select("report", pos, "label", "total")


def build_all_city_reports(warehouse: Warehouse) -> DataFrame:
    """Build the age-band and weekday reports for all named cities, in one pass per report."""
    doses = warehouse["Aplicacao"]
    age_counts = count_doses_by_patient(
        with_place(doses, warehouse), warehouse, "municipio"
    )
    weekday_counts = count_doses_by_facility(doses, warehouse, dose_weekday())
    labelled = union_all(
        counts.select(
            "municipio", lit(name).alias("report"), label.alias("label"), "doses"
        )
        for name, counts, label in (
            ("age_band", age_counts, col("faixa_etaria")),
            ("weekday", weekday_counts, weekday_name("weekday")),
        )
    )
    city_counts = labelled.filter(col("municipio").isNotNull())
    return sum_doses(city_counts, "municipio", "report", "label", name="total")
