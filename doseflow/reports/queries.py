"""Named queries for the dashboard's reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doseflow.reports import dashboard
from doseflow.reports.dashboard import DEFAULT_CITY
from doseflow.reports.user_sql import run_sql
from doseflow.sources import inputs

FACILITY_TYPES_IN_CITY_SQL = """
    SELECT kind.descricao AS tipo,
           nature.descricao AS natureza,
           sum(given.doses) AS doses,
           count(*) AS facilities
    FROM (SELECT estabelecimento_fk, count(*) AS doses FROM Aplicacao GROUP BY 1) given
    JOIN Estabelecimento facility ON facility.id = given.estabelecimento_fk
    JOIN Municipio place ON place.codigo = facility.municipio_fk
    LEFT JOIN TipoEstabelecimento kind ON kind.codigo = facility.tipo_fk
    LEFT JOIN NaturezaEstabelecimento nature ON nature.codigo = facility.natureza_fk
    WHERE place.nome = :city
    GROUP BY 1, 2
"""


def doses_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count doses by patient age band."""
    return dashboard.age_bands(inputs.warehouse(spark, data_dir))


def doses_by_age_band_city(
    spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY
) -> DataFrame:
    """Count doses by age band for the facilities in `city`."""
    return dashboard.age_bands(inputs.warehouse(spark, data_dir), city)


def doses_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count doses by day of the week."""
    return dashboard.weekdays(inputs.warehouse(spark, data_dir))


def doses_by_weekday_city(
    spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY
) -> DataFrame:
    """Count doses by day of the week for the facilities in `city`."""
    return dashboard.weekdays(inputs.warehouse(spark, data_dir), city)


def top_municipalities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` municipality names by dose count."""
    return dashboard.leading_municipalities(inputs.warehouse(spark, data_dir), k)


def top_anatomical_sites(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the top `k` anatomical sites by dose count, excluding unrecorded sites."""
    return dashboard.leading_sites(inputs.warehouse(spark, data_dir), k)


def top_facilities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` facilities by dose count, with their patient count and share."""
    return dashboard.leading_facilities(inputs.warehouse(spark, data_dir), k)


def run_report(
    spark: SparkSession,
    data_dir: str,
    name: str = "doses_by_age_band",
    city: str | None = None,
) -> DataFrame:
    """Run a report by name, optionally filtered by city."""
    return dashboard.report(inputs.warehouse(spark, data_dir), name, city)


def dashboard_reports(
    spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY
) -> DataFrame:
    """Return the data for all six dashboard charts."""
    return dashboard.build_chart_data(inputs.warehouse(spark, data_dir), city)


def reports_for_every_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the age-band and weekday reports for all cities at once."""
    return dashboard.build_all_city_reports(inputs.warehouse(spark, data_dir))


def sql_query(
    spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY
) -> DataFrame:
    """Count a city's doses by facility type and legal nature using parameterized SQL."""
    return run_sql(
        inputs.warehouse(spark, data_dir), FACILITY_TYPES_IN_CITY_SQL, {"city": city}
    )
