"""Helpers for comparing Spark results with expected rows, DuckDB results and exact solutions."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from doseflow.catalog import get_sql_definition

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(_normalize_value(item) for item in value.values())
    if isinstance(value, list | tuple):
        return tuple(_normalize_value(item) for item in value)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in order, converting arrays to tuples and timestamps to naive UTC."""
    selected_df = df.select(*columns) if columns else df
    return [_normalize_value(row) for row in selected_df.toArrow().to_pylist()]


def _sort_rows(rows) -> list[tuple]:
    return sorted(
        map(_normalize_value, rows),
        key=lambda row: repr([v for v in row if type(v) is not float]),
    )


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that `df` matches `expected` (rows or a DataFrame), ignoring row order."""
    actual_rows = _sort_rows(collect_tuples(df))
    expected_rows = _sort_rows(
        collect_tuples(expected) if isinstance(expected, DataFrame) else expected
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the schema and rows of `df` match the query's SQL definition run in DuckDB."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.execute(get_sql_definition(query_name))
        expected_schema = [(column[0], str(column[1])) for column in result.description]
        expected_rows = result.fetchall()
    assert df.columns == [column for column, _ in expected_schema]
    for (column, spark_type), (_, duckdb_type) in zip(df.dtypes, expected_schema):
        assert (
            spark_type.startswith("array") or spark_type == _SPARK_TYPES[duckdb_type]
        ), column
    assert_rows_equal(df, expected_rows)


def exact_pagerank(nodes: list, edges: dict[tuple, int], damping: float) -> dict:
    """Solve the PageRank equations directly."""
    num_nodes = len(nodes)
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in edges.items():
        transitions[node_index[target], node_index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(num_nodes) - damping * transitions / transitions.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(num_nodes, (1 - damping) / num_nodes)
            ),
        )
    )
