"""Builders for small, inline test inputs."""

from __future__ import annotations

import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doseflow.model import DATASETS, FEED_FIELDS, PAGE_RECORDS_KEY
from doseflow.sources.feed import FEED_SCHEMA
from doseflow.sources.pages import PAGE_SCHEMA
from doseflow.sources.warehouse import Warehouse
from doseflow.storage.scratch import materialize

_FIELD_ALIASES = {
    "doc": "codigo_documento",
    "day": "data_vacina",
    "batch": "codigo_lote_vacina",
    "patient": "codigo_paciente",
    "sex": "tipo_sexo_paciente",
    "age": "numero_idade_paciente",
    "postcode": "numero_cep_paciente",
    "race": "codigo_raca_cor_paciente",
    "home": "codigo_municipio_paciente",
    "home_name": "nome_municipio_paciente",
    "facility": "codigo_cnes_estabelecimento",
    "city": "codigo_municipio_estabelecimento",
    "city_name": "nome_municipio_estabelecimento",
    "vaccine": "codigo_vacina",
    "maker": "codigo_vacina_fabricante",
    "dose": "codigo_dose_vacina",
    "site": "codigo_local_aplicacao",
    "site_name": "descricao_local_aplicacao",
}


def build_arrow_table(rows: Iterable, schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    assert all(set(row) <= set(schema.names) for row in row_dicts)
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, rows: Iterable, schema: StructType | str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(build_arrow_table(rows, struct_type), struct_type)


def record(**values) -> dict:
    """Build a dose record. Common fields accept the short names in `_FIELD_ALIASES`."""
    return {_FIELD_ALIASES.get(name, name): value for name, value in values.items()}


def build_feed(spark: SparkSession, *records: dict) -> DataFrame:
    """Build a feed DataFrame with `ord` assigned in argument order and the rows reversed."""
    rows = [{"ord": 10 * i, **values} for i, values in enumerate(records)]
    return create_dataframe(spark, reversed(rows), FEED_SCHEMA)


def build_large_feed(
    spark: SparkSession,
    num_records: int,
    default_expr: str = "NULL",
    **field_exprs: str,
) -> DataFrame:
    """Materialize a synthetic feed whose fields are SQL expressions over the row number `id`."""
    overrides = record(**field_exprs)
    select_exprs = [
        f"string({overrides.get(name, default_expr)}) AS {name}" for name in FEED_FIELDS
    ]
    return materialize(
        spark.range(0, num_records, 1, 2).selectExpr("id AS ord", *select_exprs), "feed"
    )


def body(*records: dict | str) -> str:
    """Build a valid JSON page body. A string becomes a record with only that document id."""
    page_records = [
        record(doc=item) if isinstance(item, str) else item for item in records
    ]
    return json.dumps({PAGE_RECORDS_KEY: page_records})


def build_pages(spark: SparkSession, *pages: tuple) -> DataFrame:
    """Build a DataFrame of API pages from (run_id, page, status, body) tuples."""
    columns = ("run_id", "page", "status", "body")
    return create_dataframe(
        spark, [dict(zip(columns, page)) for page in pages], PAGE_SCHEMA
    )


def build_warehouse(spark: SparkSession, **datasets: Iterable) -> Warehouse:
    """Build a warehouse from the given rows. Unspecified datasets are empty."""
    dataframes = {
        name: create_dataframe(spark, datasets.get(name, ()), DATASETS[name])
        for name in DATASETS
    }
    return Warehouse(spark, dataframes.__getitem__)


def doses(columns: str, rows: Iterable) -> list[dict]:
    """Build dose rows with the space-separated `columns` and sequential ids '0', '1', '2'..."""
    return [
        {"id": str(i), **dict(zip(columns.split(), row))} for i, row in enumerate(rows)
    ]


def write_data_folder(
    folder: Path, feed: Iterable = (), pages: Iterable = (), **datasets
) -> None:
    """Write Parquet tables from rows as given to `build_feed`, `build_pages` and `build_warehouse`."""
    records = [{"ord": 10 * i, **values} for i, values in enumerate(feed)]
    responses = [(*page[:3], None, page[3]) for page in pages]
    tables = {
        "dose_feed": build_arrow_table(reversed(records), FEED_SCHEMA),
        "api_pages": build_arrow_table(responses, StructType.fromDDL(PAGE_SCHEMA)),
        **{
            f"wh_{n.lower()}": build_arrow_table(datasets.get(n, ()), DATASETS[n])
            for n in DATASETS
        },
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
