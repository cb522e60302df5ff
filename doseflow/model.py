"""Schemas for the dose record and the 20 warehouse tables it is normalised into.

Builders, schemas and audits are all derived from these declarations. Table and column names are in
Portuguese to match the feed, and because analysts' SQL depends on them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DataType, IntegerType, StringType, StructField, StructType

# Dose record fields, spelt exactly as in the source API (including the "estalecimento" typo).
FEED_FIELDS = (
    "codigo_documento",
    "data_vacina",
    "codigo_lote_vacina",
    "status_documento",
    "codigo_paciente",
    "tipo_sexo_paciente",
    "numero_idade_paciente",
    "numero_cep_paciente",
    "descricao_nacionalidade_paciente",
    "codigo_raca_cor_paciente",
    "nome_raca_cor_paciente",
    "codigo_etnia_indigena_paciente",
    "nome_etnia_indigena_paciente",
    "codigo_municipio_paciente",
    "nome_municipio_paciente",
    "sigla_uf_paciente",
    "nome_uf_paciente",
    "codigo_cnes_estabelecimento",
    "nome_razao_social_estabelecimento",
    "nome_fantasia_estalecimento",
    "codigo_municipio_estabelecimento",
    "nome_municipio_estabelecimento",
    "sigla_uf_estabelecimento",
    "nome_uf_estabelecimento",
    "codigo_tipo_estabelecimento",
    "descricao_tipo_estabelecimento",
    "codigo_natureza_estabelecimento",
    "descricao_natureza_estabelecimento",
    "codigo_vacina",
    "descricao_vacina",
    "sigla_vacina",
    "codigo_vacina_fabricante",
    "descricao_vacina_fabricante",
    "codigo_vacina_grupo_atendimento",
    "descricao_vacina_grupo_atendimento",
    "codigo_vacina_categoria_atendimento",
    "descricao_vacina_categoria_atendimento",
    "codigo_dose_vacina",
    "descricao_dose_vacina",
    "codigo_local_aplicacao",
    "descricao_local_aplicacao",
    "codigo_via_administracao",
    "descricao_via_administracao",
    "codigo_estrategia_vacinacao",
    "descricao_estrategia_vacinacao",
    "codigo_condicao_maternal",
    "descricao_condicao_maternal",
    "codigo_origem_registro",
    "descricao_origem_registro",
    "codigo_sistema_origem",
    "descricao_sistema_origem",
)

# All fields are strings to preserve leading zeros in codes.
RECORD_SCHEMA = StructType([StructField(name, StringType()) for name in FEED_FIELDS])

# Key that holds the list of records in an API response page.
PAGE_RECORDS_KEY = "doses_aplicadas_pni"

# Placeholder label that source systems send when no anatomical site was recorded.
UNRECORDED_SITE = "Sem registro no sistema de informação de origem"

# DoseVacina codes for first and second doses.
FIRST_DOSE = "1"
SECOND_DOSE = "2"

# Each record has two locations: the patient's residence, which takes precedence, and the facility.
PLACE_ROLES = ("paciente", "estabelecimento")


@dataclass(frozen=True)
class Attribute:
    """A warehouse column, its source field and, for a foreign key, the table it references."""

    name: str
    field: str
    parent: str | None = None
    type: DataType = StringType()


@dataclass(frozen=True)
class Table:
    """A warehouse table whose first column is the primary key.

    Each record yields one candidate row per role. The role replaces `{role}` in field names.
    """

    name: str
    columns: tuple[Attribute, ...]
    roles: tuple[str, ...] = ("",)

    @property
    def key(self) -> Attribute:
        return self.columns[0]

    @property
    def attributes(self) -> tuple[Attribute, ...]:
        return self.columns[1:]

    @property
    def foreign_keys(self) -> tuple[Attribute, ...]:
        return tuple(column for column in self.columns if column.parent)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.type) for column in self.columns]
        )


def _code_table(name: str, field_suffix: str, label: str = "descricao") -> Table:
    code = Attribute("codigo", f"codigo_{field_suffix}")
    return Table(name, (code, Attribute("descricao", f"{label}_{field_suffix}")))


CODE_TABLES = (
    _code_table("RacaCor", "raca_cor_paciente", label="nome"),
    _code_table("EtniaIndigena", "etnia_indigena_paciente", label="nome"),
    _code_table("Fabricante", "vacina_fabricante"),
    _code_table("DoseVacina", "dose_vacina"),
    _code_table("GrupoAtendimento", "vacina_grupo_atendimento"),
    _code_table("CategoriaAtendimento", "vacina_categoria_atendimento"),
    _code_table("TipoEstabelecimento", "tipo_estabelecimento"),
    _code_table("NaturezaEstabelecimento", "natureza_estabelecimento"),
    _code_table("LocalAplicacao", "local_aplicacao"),
    _code_table("ViaAdministracao", "via_administracao"),
    _code_table("EstrategiaVacinacao", "estrategia_vacinacao"),
    _code_table("CondicaoMaternal", "condicao_maternal"),
    _code_table("OrigemRegistro", "origem_registro"),
    _code_table("SistemaOrigem", "sistema_origem"),
)

STATES = Table(
    "UF",
    (Attribute("sigla", "sigla_uf_{role}"), Attribute("nome", "nome_uf_{role}")),
    PLACE_ROLES,
)

MUNICIPALITIES = Table(
    "Municipio",
    (
        Attribute("codigo", "codigo_municipio_{role}"),
        Attribute("nome", "nome_municipio_{role}"),
        Attribute("uf_sigla", "sigla_uf_{role}", "UF"),
    ),
    PLACE_ROLES,
)

PATIENTS = Table(
    "Paciente",
    (
        Attribute("id", "codigo_paciente"),
        Attribute("sexo", "tipo_sexo_paciente"),
        Attribute("idade", "numero_idade_paciente", type=IntegerType()),
        Attribute("cep", "numero_cep_paciente"),
        Attribute("nacionalidade", "descricao_nacionalidade_paciente"),
        Attribute("raca_cor_fk", "codigo_raca_cor_paciente", "RacaCor"),
        Attribute("municipio_fk", "codigo_municipio_paciente", "Municipio"),
        Attribute(
            "etnia_indigena_fk", "codigo_etnia_indigena_paciente", "EtniaIndigena"
        ),
    ),
)

FACILITIES = Table(
    "Estabelecimento",
    (
        Attribute("id", "codigo_cnes_estabelecimento"),
        Attribute("razao_social", "nome_razao_social_estabelecimento"),
        Attribute("nome_fantasia", "nome_fantasia_estalecimento"),
        Attribute("municipio_fk", "codigo_municipio_estabelecimento", "Municipio"),
        Attribute("tipo_fk", "codigo_tipo_estabelecimento", "TipoEstabelecimento"),
        Attribute(
            "natureza_fk", "codigo_natureza_estabelecimento", "NaturezaEstabelecimento"
        ),
    ),
)

VACCINES = Table(
    "Vacina",
    (
        Attribute("id", "codigo_vacina"),
        Attribute("descricao", "descricao_vacina"),
        Attribute("sigla", "sigla_vacina"),
        Attribute("fabricante_fk", "codigo_vacina_fabricante", "Fabricante"),
        Attribute(
            "grupo_atendimento_fk",
            "codigo_vacina_grupo_atendimento",
            "GrupoAtendimento",
        ),
        Attribute(
            "categoria_atendimento_fk",
            "codigo_vacina_categoria_atendimento",
            "CategoriaAtendimento",
        ),
    ),
)

DOSES = Table(
    "Aplicacao",
    (
        Attribute("id", "codigo_documento"),
        Attribute("data_aplicacao", "data_vacina"),
        Attribute("lote", "codigo_lote_vacina"),
        Attribute("status_documento", "status_documento"),
        Attribute("paciente_fk", "codigo_paciente", "Paciente"),
        Attribute("vacina_fk", "codigo_vacina", "Vacina"),
        Attribute(
            "estabelecimento_fk", "codigo_cnes_estabelecimento", "Estabelecimento"
        ),
        Attribute("dose_fk", "codigo_dose_vacina", "DoseVacina"),
        Attribute("local_aplicacao_fk", "codigo_local_aplicacao", "LocalAplicacao"),
        Attribute(
            "via_administracao_fk", "codigo_via_administracao", "ViaAdministracao"
        ),
        Attribute(
            "estrategia_fk", "codigo_estrategia_vacinacao", "EstrategiaVacinacao"
        ),
        Attribute(
            "condicao_maternal_fk", "codigo_condicao_maternal", "CondicaoMaternal"
        ),
        Attribute("origem_registro_fk", "codigo_origem_registro", "OrigemRegistro"),
        Attribute("sistema_origem_fk", "codigo_sistema_origem", "SistemaOrigem"),
    ),
)

MAIN_TABLES = (STATES, MUNICIPALITIES, PATIENTS, FACILITIES, VACCINES, DOSES)

# All 20 tables by name, in dependency order (parents before children).
TABLES = {table.name: table for table in (*CODE_TABLES, *MAIN_TABLES)}

# The code tables share a schema, so they are built in one pass and stored as a single dataset
# partitioned by table. Each of the other six tables has its own dataset.
CODES = "Codigo"
CODES_SCHEMA = StructType([StructField("tabela", StringType()), *CODE_TABLES[0].schema])
DATASETS = {CODES: CODES_SCHEMA, **{table.name: table.schema for table in MAIN_TABLES}}


def get_dataset_name(table: str) -> str:
    """Return the name of the dataset that stores `table`."""
    return CODES if TABLES[table] in CODE_TABLES else table


def get_dataset_keys(dataset: str) -> list[str]:
    """Return the primary key columns of `dataset`."""
    return ["tabela", "codigo"] if dataset == CODES else [TABLES[dataset].key.name]
