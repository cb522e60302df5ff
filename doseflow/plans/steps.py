"""Named queries that expose individual load steps and tables for tracing data lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doseflow.model import TABLES, Attribute, Table
from doseflow.plans.normalize import (
    build_table,
    candidates,
    cast_to_schema,
    get_first_records,
    project_to_table,
)
from doseflow.sources import inputs


def project_rename(
    spark: SparkSession, data_dir: str, table: str = "Aplicacao"
) -> DataFrame:
    """Select the feed fields for `table` and rename them to its column names."""
    return project_to_table(inputs.feed(spark, data_dir), TABLES[table]).drop("side")


def drop_null_keys(
    spark: SparkSession, data_dir: str, table: str = "Aplicacao"
) -> DataFrame:
    """Project the feed onto `table` and drop rows with a null key."""
    return candidates(inputs.feed(spark, data_dir), TABLES[table]).drop("side")


def conform_types(
    spark: SparkSession, data_dir: str, table: str = "Paciente"
) -> DataFrame:
    """Project the feed onto `table` and cast to its declared types, such as age to integer."""
    return cast_to_schema(project_rename(spark, data_dir, table), TABLES[table])


def union_ordered(
    spark: SparkSession, data_dir: str, table: str = "Municipio"
) -> DataFrame:
    """Union patient and facility location candidates; lowest (`side`, `ord`) takes precedence."""
    return candidates(inputs.feed(spark, data_dir), TABLES[table])


def keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record for each document, with all its fields."""
    return get_first_records(inputs.feed(spark, data_dir))


def extract_dimension(
    spark: SparkSession,
    data_dir: str,
    code: str = "codigo_lote_vacina",
    label: str = "descricao_vacina_fabricante",
) -> DataFrame:
    """Build a custom code table from any two feed fields, such as batch and manufacturer."""
    table = Table(code, (Attribute("codigo", code), Attribute("descricao", label)))
    return build_table(inputs.feed(spark, data_dir), table)


def dim_raca_cor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the race/colour dimension from the feed."""
    return build_table(inputs.feed(spark, data_dir), TABLES["RacaCor"])


def dim_etnia_indigena(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indigenous ethnicity dimension from the feed."""
    return build_table(inputs.feed(spark, data_dir), TABLES["EtniaIndigena"])


def dim_fabricante(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manufacturer dimension from the feed."""
    return build_table(inputs.feed(spark, data_dir), TABLES["Fabricante"])


def dim_dose_vacina(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dose type dimension from the feed."""
    return build_table(inputs.feed(spark, data_dir), TABLES["DoseVacina"])


def dim_grupo_atendimento(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service group dimension from the feed."""
    return build_table(inputs.feed(spark, data_dir), TABLES["GrupoAtendimento"])


def dim_categoria_atendimento(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service category dimension from the feed."""
    return build_table(inputs.feed(spark, data_dir), TABLES["CategoriaAtendimento"])


def dim_tipo_estabelecimento(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the facility type dimension from the feed."""
    return build_table(inputs.feed(spark, data_dir), TABLES["TipoEstabelecimento"])


def dim_natureza_estabelecimento(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the facility legal entity type dimension from the feed."""
    return build_table(inputs.feed(spark, data_dir), TABLES["NaturezaEstabelecimento"])


def dim_local_aplicacao(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the anatomical site dimension from the feed."""
    return build_table(inputs.feed(spark, data_dir), TABLES["LocalAplicacao"])


def dim_via_administracao(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the administration route dimension from the feed."""
    return build_table(inputs.feed(spark, data_dir), TABLES["ViaAdministracao"])


def dim_estrategia_vacinacao(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vaccination strategy dimension from the feed."""
    return build_table(inputs.feed(spark, data_dir), TABLES["EstrategiaVacinacao"])


def dim_condicao_maternal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the maternal condition dimension from the feed."""
    return build_table(inputs.feed(spark, data_dir), TABLES["CondicaoMaternal"])


def dim_origem_registro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the record entry method dimension from the feed."""
    return build_table(inputs.feed(spark, data_dir), TABLES["OrigemRegistro"])


def dim_sistema_origem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the source system dimension from the feed."""
    return build_table(inputs.feed(spark, data_dir), TABLES["SistemaOrigem"])
