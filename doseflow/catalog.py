"""Catalog of named queries and their independent reference SQL.

A named query is a function that takes a SparkSession and a data directory. If its result can be
specified exactly, `sql/<name>.sql` in its package provides a reference implementation in DuckDB
SQL, written for clarity rather than scale. The tests compare the two.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_QUERY_MODULES = (
    "sources.queries",
    "plans.queries",
    "plans.steps",
    "reports.queries",
    "reports.steps",
    "quality.queries",
    "analytics.queries",
    "models.queries",
    "streaming.queries",
)

# A "-- with NAME [as ALIAS]" line includes NAME.sql in the statement as a CTE.
_INCLUDE_PATTERN = re.compile(r"^-- with (\w+)(?: as (\w+))?\n", re.MULTILINE)


def get_named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name."""
    modules = [import_module(f"doseflow.{name}") for name in _QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def _read_sql_files() -> dict[str, str]:
    packages = {name.partition(".")[0] for name in _QUERY_MODULES}
    sql_dirs = [resources.files("doseflow") / package / "sql" for package in packages]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def get_sql_definition(name: str) -> str:
    """Return the SQL for `name` as a self-contained statement, with includes expanded as CTEs.

    The statement reads from views named after the tables in the data directory.
    """
    sql = _read_sql_files()[name]
    ctes = [
        f"{alias or include_name} AS (\n{get_sql_definition(include_name)})"
        for include_name, alias in _INCLUDE_PATTERN.findall(sql)
    ]
    if not ctes:
        return sql
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{_INCLUDE_PATTERN.sub('', sql)})\n"
    )


def get_sql_definitions() -> dict[str, str]:
    """Return the reference SQL of every named query that has one, keyed by query name."""
    return {
        name: get_sql_definition(name)
        for name in get_named_queries()
        if name in _read_sql_files()
    }
