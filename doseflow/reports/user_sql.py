"""Run user-supplied SQL against the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from doseflow.functions.ages import age_band_sql
from doseflow.functions.days import dose_day_sql
from doseflow.sources.warehouse import Warehouse

# SQLite strftime date format specifiers, so that statements written for SQLite run unchanged.
_DATE_FORMAT_EXPRESSIONS = {
    "%Y": "substr(string(day), 1, 4)",
    "%m": "substr(string(day), 6, 2)",
    "%d": "substr(string(day), 9, 2)",
    "%j": "lpad(string(dayofyear(day)), 3, '0')",
    "%w": "string(dayofweek(day) - 1)",
}


def _format_day_sql() -> str:
    format_expr = "pattern"
    for specifier, replacement in _DATE_FORMAT_EXPRESSIONS.items():
        format_expr = f"replace({format_expr}, '{specifier}', {replacement})"
    supported_chars = "".join(specifier[1] for specifier in _DATE_FORMAT_EXPRESSIONS)
    error_expr = (
        f"raise_error('strftime supports only {' '.join(_DATE_FORMAT_EXPRESSIONS)}')"
    )
    return f"if(pattern RLIKE '%(?![{supported_chars}])', {error_expr}, {format_expr})"


_SQL_FUNCTIONS = {
    "age_band(age INT) RETURNS STRING": age_band_sql("age"),
    "dose_day(written STRING) RETURNS DATE": dose_day_sql("written"),
    "format_day(pattern STRING, day DATE) RETURNS STRING": _format_day_sql(),
    "strftime(pattern STRING, written STRING) RETURNS STRING": (
        "format_day(pattern, dose_day(written))"
    ),
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register SQL UDFs `age_band`, `dose_day`, `format_day` and `strftime`. Spark inlines them."""
    for signature, body in _SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def run_sql(
    warehouse: Warehouse, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Register the 20 warehouse tables as views under their own names and run `statement`.

    Each `:name` placeholder is bound to its value in `parameters` as a literal, never parsed as SQL.
    """
    warehouse.create_views()
    register_sql_functions(warehouse.spark)
    return warehouse.spark.sql(statement, args=dict(parameters or {}))
