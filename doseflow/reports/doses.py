"""Joins from doses to the patient, location and site dimensions, shared by reports and analyses.

Joins are inner by default, so unmatched doses are dropped. Where possible, callers pre-aggregate
by foreign key to avoid skew: a hot patient or facility key then contributes one row to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from doseflow.functions.ages import age_band
from doseflow.functions.days import dose_day, weekday_number
from doseflow.model import UNRECORDED_SITE
from doseflow.operators.counts import count_by
from doseflow.operators.joins import fits_broadcast, lookup_join
from doseflow.sources.warehouse import Warehouse
from doseflow.storage.scratch import materialize


def doses_with_date(warehouse: Warehouse) -> DataFrame:
    """Return the doses with their UTC date as `dia`, which is null for unparseable dates.

    Spark inlines a plain column's expression into every filter and join that references it.
    Wrapping it in a single-row generator ensures each date is parsed only once.
    """
    return warehouse["Aplicacao"].withColumn(
        "dia", explode(array(dose_day("data_aplicacao")))
    )


def dose_weekday() -> Column:
    """Return the dose's day-of-week number as a `weekday` column."""
    return weekday_number(dose_day("data_aplicacao")).alias("weekday")


def patients(warehouse: Warehouse) -> DataFrame:
    """Return patients keyed by `paciente_fk`, with age band and residence (`residencia_fk`)."""
    column_mapping = {"id": "paciente_fk", "municipio_fk": "residencia_fk"}
    patients_df = warehouse["Paciente"].withColumnsRenamed(column_mapping)
    return patients_df.withColumn("faixa_etaria", age_band("idade"))


def count_doses_by_patient(
    doses: DataFrame, warehouse: Warehouse, *group_cols: str
) -> DataFrame:
    """Count `doses` by patient and `group_cols`, then inner join the patient attributes."""
    return count_by(doses, "paciente_fk", *group_cols).join(
        patients(warehouse), "paciente_fk"
    )


def facilities(warehouse: Warehouse) -> DataFrame:
    """The `municipio_fk` and `tipo_fk` of each `estabelecimento_fk`."""
    return warehouse.pick(
        "Estabelecimento",
        estabelecimento_fk="id",
        municipio_fk="municipio_fk",
        tipo_fk="tipo_fk",
    )


def with_facility(
    doses: DataFrame, warehouse: Warehouse, how: str = "inner"
) -> DataFrame:
    """Add the columns of `facilities` to each dose."""
    lookup = facilities(warehouse)
    probe = warehouse["Aplicacao"]
    return lookup_join(
        doses, lookup, "estabelecimento_fk", spread_by="id", how=how, probe=probe
    )


def _with_municipality(
    df: DataFrame, warehouse: Warehouse, spread_by: str
) -> DataFrame:
    municipalities = warehouse.pick(
        "Municipio", municipio_fk="codigo", municipio="nome", uf_sigla="uf_sigla"
    )
    return lookup_join(
        df, municipalities, "municipio_fk", spread_by=spread_by, how="inner"
    )


def with_place(doses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add each dose's facility location: `municipio_fk`, its name `municipio`, and `uf_sigla`."""
    return _with_municipality(
        with_facility(doses, warehouse), warehouse, spread_by="id"
    )


def with_place_for_counts(counts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the `with_place` columns to per-facility counts, where the key is no longer skewed."""
    joined = counts.join(facilities(warehouse), "estabelecimento_fk")
    return _with_municipality(joined, warehouse, spread_by="estabelecimento_fk")


def count_doses_by_facility(
    doses: DataFrame, warehouse: Warehouse, *group_cols: Column | str
) -> DataFrame:
    """Count `doses` by facility and `group_cols`, then add the facility's location."""
    return with_place_for_counts(
        count_by(doses, "estabelecimento_fk", *group_cols), warehouse
    )


def doses_in_city(warehouse: Warehouse, city: str | None) -> DataFrame:
    """Return doses given in municipalities named exactly `city`, in any state, or all if None.

    The city's facilities are resolved first, so other doses are filtered out as they are read.
    """
    doses = warehouse["Aplicacao"]
    if city is None:
        return doses
    municipalities = warehouse.pick("Municipio", municipio_fk="codigo", nome="nome")
    matched = municipalities.filter(col("nome") == city)
    facility_keys = (
        facilities(warehouse)
        .join(matched, "municipio_fk", "semi")
        .select("estabelecimento_fk")
    )
    if not fits_broadcast(facility_keys):
        # Spark's size estimate ignores the filter. Materialize to expose the actual, smaller size.
        facility_keys = materialize(facility_keys, "city-facilities")
    return lookup_join(
        doses, facility_keys, "estabelecimento_fk", spread_by="id", how="left_semi"
    )


def site_labels(warehouse: Warehouse) -> DataFrame:
    """The label `local_anatomico` of each `local_aplicacao_fk`."""
    return warehouse.pick(
        "LocalAplicacao", local_aplicacao_fk="codigo", local_anatomico="descricao"
    )


def recorded_site_labels(warehouse: Warehouse) -> DataFrame:
    """Return `site_labels`, excluding null labels and the "not recorded" sentinel."""
    return site_labels(warehouse).filter(col("local_anatomico") != UNRECORDED_SITE)


def sum_doses(
    counts: DataFrame, *group_cols: Column | str, name: str = "doses"
) -> DataFrame:
    """Sum the `doses` column by `group_cols`."""
    return counts.groupBy(*group_cols).agg(F.sum("doses").alias(name))
