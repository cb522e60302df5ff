"""Named queries for individual report steps, for drilling down from a count to its doses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from doseflow.functions import days
from doseflow.operators.counts import count_by, order_by_total_desc, top
from doseflow.operators.joins import lookup_join
from doseflow.reports import doses
from doseflow.reports.dashboard import DEFAULT_CITY
from doseflow.sources import inputs
from doseflow.sources.warehouse import Warehouse

_PATIENT_COLUMNS = ["paciente_fk", "sexo", "idade"]
_PLACE_COLUMNS = ["estabelecimento_fk", "municipio_fk", "municipio", "uf_sigla"]


def _join_dimension(
    df: DataFrame, dim_df: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Inner join doses to `dim_df`, using its first column as the join key."""
    return lookup_join(
        df, dim_df, dim_df.columns[0], spread_by="id", how="inner", probe=probe
    )


def _doses_with_place(warehouse: Warehouse, city: str | None = None) -> DataFrame:
    joined = doses.with_place(doses.doses_in_city(warehouse, city), warehouse)
    return joined.select("id", "paciente_fk", *_PLACE_COLUMNS)


def join_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join doses to patients, adding sex and age."""
    warehouse = inputs.warehouse(spark, data_dir)
    patients = doses.patients(warehouse).select(*_PATIENT_COLUMNS)
    return _join_dimension(warehouse["Aplicacao"], patients).select(
        "id", *_PATIENT_COLUMNS
    )


def join_facility_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join doses to facilities and municipalities, adding the location columns."""
    return _doses_with_place(inputs.warehouse(spark, data_dir)).drop("paciente_fk")


def filter_municipio(
    spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY
) -> DataFrame:
    """Return the doses given at facilities in `city`."""
    return _doses_with_place(inputs.warehouse(spark, data_dir), city).drop(
        "paciente_fk"
    )


def join_patient_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join doses to both their patient and their facility location."""
    warehouse = inputs.warehouse(spark, data_dir)
    patients = doses.patients(warehouse).select(*_PATIENT_COLUMNS)
    joined = _join_dimension(
        _doses_with_place(warehouse), patients, probe=warehouse["Aplicacao"]
    )
    return joined.select("id", *_PATIENT_COLUMNS, *_PLACE_COLUMNS)


def join_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join doses to their anatomical site labels."""
    warehouse = inputs.warehouse(spark, data_dir)
    sites = doses.site_labels(warehouse)
    return _join_dimension(warehouse["Aplicacao"], sites).select("id", *sites.columns)


def exclude_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return doses whose site label is neither missing nor the "not recorded" sentinel."""
    warehouse = inputs.warehouse(spark, data_dir)
    sites = doses.recorded_site_labels(warehouse)
    return _join_dimension(warehouse["Aplicacao"], sites).select("id", *sites.columns)


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's age band."""
    patients = doses.patients(inputs.warehouse(spark, data_dir))
    return patients.select("paciente_fk", "idade", "faixa_etaria")


def range_predicates(
    spark: SparkSession, data_dir: str, youngest: int = 12, oldest: int = 17
) -> DataFrame:
    """Flag each patient as below, within or above an inclusive age range, such as a campaign's."""
    age = col("idade")
    return inputs.warehouse(spark, data_dir)["Paciente"].select(
        "id",
        "idade",
        (age < youngest).alias("too_young"),
        age.between(youngest, oldest).alias("in_range"),
        (age > oldest).alias("too_old"),
    )


def weekday_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dose's UTC weekday number (Sunday = 0), or null for unparseable dates."""
    doses_df = inputs.warehouse(spark, data_dir)["Aplicacao"]
    return doses_df.select("id", "data_aplicacao", doses.dose_weekday())


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dose's weekday name."""
    doses_df = weekday_number(spark, data_dir)
    return doses_df.withColumn("dia_semana", days.weekday_name("weekday")).drop(
        "weekday"
    )


def count_by_column(
    spark: SparkSession, data_dir: str, column: str = "status_documento"
) -> DataFrame:
    """Count doses by a column of the dose table."""
    return count_by(inputs.warehouse(spark, data_dir)["Aplicacao"], column)


def count_by_expression(
    spark: SparkSession, data_dir: str, expression: str = "trunc(dia, 'month')"
) -> DataFrame:
    """Count doses by a SQL expression over the dose table and its parsed date, `dia`."""
    doses_df = doses.doses_with_date(inputs.warehouse(spark, data_dir))
    return count_by(doses_df, expr(expression).alias("label"))


def sort_by_count(
    spark: SparkSession, data_dir: str, column: str = "vacina_fk"
) -> DataFrame:
    """Count doses by `column`, sorted by count in descending order."""
    return order_by_total_desc(
        count_by_column(spark, data_dir, column), "doses", column
    )


def top_k(
    spark: SparkSession, data_dir: str, column: str = "lote", k: int = 10
) -> DataFrame:
    """Return the `k` most frequent values of a column of the dose table."""
    return top(count_by_column(spark, data_dir, column), "doses", column, k)
