"""Normalize the flat feed into the 20 warehouse tables.

The first record for each non-null key is kept in full, including its nulls. Every table is built
from all records, so a record dropped as a duplicate document still supplies its patient, facility
and codes. Foreign keys come from the same field as their parent's key, so there are no orphans.
"""

from __future__ import annotations

from functools import cache
from itertools import zip_longest
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import IntegerType

from doseflow.functions.ages import parse_integer
from doseflow.model import (
    CODE_TABLES,
    CODES,
    DOSES,
    MAIN_TABLES,
    PATIENTS,
    TABLES,
    Table,
)
from doseflow.operators.frames import union_all
from doseflow.operators.keyed import deduplicate_rows, keep_first
from doseflow.sources.feed import validate_feed_columns
from doseflow.sources.warehouse import Warehouse
from doseflow.storage.scratch import materialize

# Low-cardinality dimensions: states, municipalities, facilities and vaccines.
SMALL_TABLES = tuple(table for table in MAIN_TABLES if table not in (DOSES, PATIENTS))

# Positional column names used while the small tables are stacked in one DataFrame.
_STACKED_COLUMNS = [
    "key",
    *[f"value_{i}" for i in range(max(len(t.attributes) for t in SMALL_TABLES))],
]


def project_to_table(feed: DataFrame, table: Table) -> DataFrame:
    """Project the feed onto the columns of `table` as strings, plus `side` and `ord`.

    `side` is the index of the table's role, in order of precedence.
    """
    return union_all(
        feed.select(
            *[
                col(c.field.format(role=role)).cast("string").alias(c.name)
                for c in table.columns
            ],
            lit(role_index).alias("side"),
            "ord",
        )
        for role_index, role in enumerate(table.roles)
    )


def candidates(feed: DataFrame, table: Table) -> DataFrame:
    """Return the projected rows with a non-null key. The empty string is a valid key."""
    return project_to_table(feed, table).filter(col(table.key.name).isNotNull())


def cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast string columns to their declared types. Invalid integers become null."""
    integer_columns = [
        column.name for column in table.columns if column.type == IntegerType()
    ]
    return df.withColumns({name: parse_integer(name) for name in integer_columns})


def build_table(feed: DataFrame, table: Table) -> DataFrame:
    """Build one warehouse table, reading only the feed fields it needs."""
    candidates_df = candidates(feed, table)
    if table not in (DOSES, PATIENTS):
        candidates_df = deduplicate_rows(candidates_df, "ord")
    return cast_to_schema(
        keep_first(candidates_df, [table.key.name], "side", "ord").drop("side", "ord"),
        table,
    )


def get_first_records(feed: DataFrame) -> DataFrame:
    """Return each document's first record with all fields, not just the 14 in the dose table."""
    return keep_first(feed.dropna(subset=DOSES.key.field), [DOSES.key.field], "ord")


def code_candidates(feed: DataFrame) -> DataFrame:
    """Unpivot each record's non-null codes into `tabela`, `codigo`, `descricao` and `ord`."""
    code_structs = [
        struct(
            *[col(c.field).cast("string").alias(c.name) for c in table.columns]
        ).alias(table.name)
        for table in CODE_TABLES
    ]
    unpivoted_df = feed.unpivot("ord", code_structs, "tabela", "pair").select(
        "tabela", "pair.*", "ord"
    )
    return unpivoted_df.filter(col("codigo").isNotNull())


def build_codes(feed: DataFrame) -> DataFrame:
    """Build the 14 code tables as one DataFrame in a single pass over the feed."""
    labels = deduplicate_rows(code_candidates(feed), "ord")
    return keep_first(labels, ["tabela", "codigo"], "ord").drop("ord")


def _small_table_candidates(feed: DataFrame) -> DataFrame:
    """Stack all `SMALL_TABLES` candidates as `tabela`, `side`, `_STACKED_COLUMNS` and `ord`."""

    def build_row_struct(table: Table, role_index: int, role: str) -> Column:
        fields = [col(column.field.format(role=role)) for column in table.columns]
        padded_fields = zip_longest(_STACKED_COLUMNS, fields, fillvalue=lit(None))
        values = [field.cast("string").alias(name) for name, field in padded_fields]
        metadata_columns = lit(table.name).alias("tabela"), lit(role_index).alias(
            "side"
        )
        return struct(*metadata_columns, *values).alias(f"{table.name}_{role_index}")

    row_structs = [
        build_row_struct(t, i, role)
        for t in SMALL_TABLES
        for i, role in enumerate(t.roles)
    ]
    unpivoted_df = feed.unpivot("ord", row_structs, "name", "row").select(
        "row.*", "ord"
    )
    return unpivoted_df.filter(col("key").isNotNull())


def build_small_tables(feed: DataFrame) -> dict[str, DataFrame]:
    """Materialize `SMALL_TABLES` to scratch in one pass over the feed and return them by name."""
    candidates_df = deduplicate_rows(_small_table_candidates(feed), "ord")
    deduplicated_df = keep_first(candidates_df, ["tabela", "key"], "side", "ord").drop(
        "side", "ord"
    )
    stacked_df = materialize(deduplicated_df, "small-tables")

    def unstack(table: Table) -> DataFrame:
        columns = [
            col(name).alias(column.name)
            for name, column in zip(_STACKED_COLUMNS, table.columns)
        ]
        return cast_to_schema(
            stacked_df.filter(col("tabela") == table.name).select(*columns), table
        )

    return {table.name: unstack(table) for table in SMALL_TABLES}


def normalize(feed: DataFrame) -> Warehouse:
    """Normalize `feed` into an unpublished warehouse. The small tables are built lazily."""
    validate_feed_columns(feed)
    get_small_tables = cache(lambda: build_small_tables(feed))
    build_lock = Lock()

    def build_dataset(name: str) -> DataFrame:
        if name == CODES:
            return build_codes(feed)
        if TABLES[name] not in SMALL_TABLES:
            return build_table(feed, TABLES[name])
        # Loads request datasets from multiple threads, so lock to build the small tables only once.
        with build_lock:
            return get_small_tables()[name]

    return Warehouse(feed.sparkSession, build_dataset)
