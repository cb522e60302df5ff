"""Checks for primary and foreign key constraints, which Parquet does not enforce.

Each audit unions the keys of all tables and counts them by table and value in one aggregation.
This takes one scan per table and one large shuffle instead of a join per key, and hot keys are
partially aggregated before the shuffle. For large writes, the audit first filters out references to
known codes and vaccines without a shuffle, and uses hashes to exclude dose ids that cannot be
duplicates. A valid dose therefore contributes only two keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, create_map, expr, lit, when

from doseflow.model import (
    CODE_TABLES,
    DATASETS,
    DOSES,
    MAIN_TABLES,
    PATIENTS,
    TABLES,
    VACCINES,
    Attribute,
    Table,
    get_dataset_keys,
    get_dataset_name,
)
from doseflow.operators.frames import (
    create_literal_df,
    create_empty_df,
    sum_with_zero_fill,
    union_all,
)
from doseflow.operators.joins import fits_broadcast, sparse_lookup_join
from doseflow.operators.keyed import split_duplicate_candidates
from doseflow.sources.warehouse import Warehouse
from doseflow.storage.scratch import materialize

ORPHAN_SCHEMA = "tabela string, row_key string, coluna string, value string"

_LOOKUP_TABLE_NAMES = {table.name for table in (*CODE_TABLES, VACCINES)}
_MAX_COLLECTED_KEYS = 2000


class KeyConstraintError(ValueError):
    """Raised when a table has null or duplicate keys, or lacks a key another table references."""


def table_names(spark: SparkSession) -> DataFrame:
    """Return the 20 table names in a `tabela` column."""
    return create_literal_df(spark, [(name,) for name in TABLES], "tabela string")


def _primary_keys(warehouse: Warehouse, tables: Iterable[str]) -> DataFrame:
    """Return `tabela`, the primary `key` and `held` = 1 for every row of `tables`."""
    names = sorted(tables)
    datasets = {get_dataset_name(name) for name in names}
    key_dfs = [
        warehouse.tagged(dataset).select(
            "tabela", col(get_dataset_keys(dataset)[-1]).alias("key")
        )
        for dataset in DATASETS
        if dataset in datasets
    ]
    keys = union_all(
        key_dfs or [create_empty_df(warehouse.spark, "tabela string, key string")]
    )
    return keys.filter(col("tabela").isin(names)).withColumn("held", lit(1))


def _primary_keys_to_check(warehouse: Warehouse, tables: set[str]) -> DataFrame:
    """Return `_primary_keys` without most known-valid dose ids, as no table references a dose."""
    if DOSES.name not in tables or fits_broadcast(warehouse[DOSES.name]):
        return _primary_keys(warehouse, tables)
    ((duplicate_candidates, unique_keys),) = split_duplicate_candidates(
        [_primary_keys(warehouse, [DOSES.name])], "key"
    )
    other_keys = _primary_keys(warehouse, tables - {DOSES.name})
    return union_all(
        [other_keys, duplicate_candidates, unique_keys.filter(col("key").isNull())]
    )


def _foreign_keys(
    df: DataFrame, columns: Iterable[Attribute], *id_cols: str
) -> DataFrame:
    """Unpivot non-null foreign key `columns` to the parent `tabela`, its `key` and `used` = 1.

    No table has two foreign keys to the same parent, so the parent identifies the column.
    """
    value_cols = [col(column.name).alias(column.parent) for column in columns]
    references = df.unpivot(list(id_cols), value_cols, "tabela", "key")
    return references.filter(col("key").isNotNull()).withColumn("used", lit(1))


def _primary_and_foreign_keys(warehouse: Warehouse, child: Table) -> DataFrame:
    """Read the primary and foreign keys of `child` in one scan. No table references itself."""
    value_cols = [
        col(c.name).alias(c.parent or child.name)
        for c in (child.key, *child.foreign_keys)
    ]
    keys = warehouse[child.name].unpivot([], value_cols, "tabela", "key")
    is_primary_key = col("tabela") == child.name
    flags = {"held": when(is_primary_key, 1), "used": when(~is_primary_key, 1)}
    return keys.filter(is_primary_key | col("key").isNotNull()).withColumns(flags)


def _foreign_keys_to_check(warehouse: Warehouse) -> DataFrame:
    """Return the doses' `_foreign_keys`, excluding most of those known to have a parent.

    If the lookup keys exceed `_MAX_COLLECTED_KEYS`, all references to uncollected keys are kept.
    """
    doses = warehouse[DOSES.name]
    if fits_broadcast(doses):
        return _foreign_keys(doses, DOSES.foreign_keys)
    column_by_parent = {
        c.parent: c.name for c in DOSES.foreign_keys if c.parent in _LOOKUP_TABLE_NAMES
    }
    lookup_keys = _primary_keys(warehouse, column_by_parent).dropna()
    keys_by_table = (
        lookup_keys.limit(_MAX_COLLECTED_KEYS)
        .groupBy("tabela")
        .agg(collect_list(F.hex("key")))
    )
    in_lists = {
        column_by_parent[table]: ", ".join(f"string(x'{key}')" for key in hex_keys)
        for table, hex_keys in keys_by_table.collect()
    }
    null_if_known = {
        name: expr(f"if({name} IN ({in_lists[name]}), NULL, {name})")
        for name in in_lists
    }
    return _foreign_keys(doses.withColumns(null_if_known), DOSES.foreign_keys)


def _count_key_usage(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count each key's occurrences as a primary key (`held`) and as a foreign key (`used`)."""
    counts = [count(name).alias(name) for name in ("held", "used")]
    return df.groupBy(*group_cols, "key").agg(*counts)


def key_problems(
    warehouse: Warehouse,
    tables: Sequence[str] = tuple(TABLES),
    extra_references: DataFrame | None = None,
) -> DataFrame:
    """Return `tabela`, `key` and `problem` for each null, duplicate or referenced but missing key.

    `extra_references` holds the `tabela` and `key` of additional references to `tables` to check.
    """
    children = [TABLES[name] for name in tables if TABLES[name].foreign_keys]
    parents = {column.parent for child in children for column in child.foreign_keys}
    combined_scan_tables = {child.name for child in children if child is not DOSES}
    primary_keys = _primary_keys_to_check(
        warehouse, {*tables, *parents} - combined_scan_tables
    )
    primary_keys = primary_keys.withColumn("used", lit(None).cast("int"))
    child_key_dfs = [
        (
            _foreign_keys_to_check(warehouse)
            if child is DOSES
            else _primary_and_foreign_keys(warehouse, child)
        )
        for child in children
    ]
    if extra_references is not None:
        child_key_dfs.append(extra_references.withColumn("used", lit(1)))
    problem = (
        when(col("key").isNull(), "null")
        .when(col("held") > 1, "repeated")
        .when(col("held") == 0, "missing")
    )
    key_counts = _count_key_usage(union_all([primary_keys, *child_key_dfs]), "tabela")
    return key_counts.select("tabela", "key", problem.alias("problem")).dropna(
        subset="problem"
    )


def raise_on_key_problems(problems: DataFrame) -> None:
    """Raise `KeyConstraintError` if the result of `key_problems` is not empty."""
    counts = problems.groupBy("tabela", "problem").count().collect()
    if messages := [f"{table}: {n} {problem}" for table, problem, n in sorted(counts)]:
        raise KeyConstraintError(f"broken keys in {'; '.join(messages)}")


def validate_key_constraints(
    warehouse: Warehouse, tables: Sequence[str] = tuple(TABLES)
) -> None:
    """Raise `KeyConstraintError` if `tables` violate a primary or foreign key constraint."""
    raise_on_key_problems(key_problems(warehouse, tables))


def foreign_key_definitions(spark: SparkSession) -> DataFrame:
    """Return the child `tabela`, its `coluna` and the `parent` for each of the 20 foreign keys."""
    definitions = [
        (child.name, column.name, column.parent)
        for child in MAIN_TABLES
        for column in child.foreign_keys
    ]
    return create_literal_df(
        spark, definitions, "tabela string, coluna string, parent string"
    )


def orphan_rows(
    warehouse: Warehouse, problems: DataFrame, tables: Sequence[str] = tuple(TABLES)
) -> DataFrame:
    """Return `tabela`, `row_key`, `coluna` and `value` for each orphaned reference in `tables`.

    The missing patient keys can be too large to broadcast. In that case they are joined separately
    to avoid shuffling the other references.
    """
    missing_keys = other_missing_keys = problems.filter("problem = 'missing'").select(
        "tabela", "key"
    )
    separate_parents = []
    if not fits_broadcast(missing_keys):
        separate_parents = [PATIENTS.name]
        # Spark's size estimate ignores the filter. Materialize the few remaining keys to fix it.
        other_missing_keys = materialize(
            missing_keys.filter(~col("tabela").isin(separate_parents)), "missing-keys"
        )

    def find_orphans(
        child: Table, foreign_keys: Sequence[Attribute], keys: DataFrame
    ) -> DataFrame:
        row_key = child.key.name
        references = _foreign_keys(warehouse[child.name], foreign_keys, row_key)
        parent_keys = keys.filter(col("tabela").isin([c.parent for c in foreign_keys]))
        orphaned = sparse_lookup_join(
            references,
            parent_keys,
            ["tabela", "key"],
            spread_by=row_key,
            how="left_semi",
        )
        column_by_parent = create_map(
            *[lit(x) for c in foreign_keys for x in (c.parent, c.name)]
        )
        result = orphaned.select(
            lit(child.name), row_key, column_by_parent[col("tabela")], "key"
        )
        return result.toDF("tabela", "row_key", "coluna", "value")

    orphan_dfs = [
        find_orphans(TABLES[name], columns, keys)
        for name in tables
        for keys, is_separate in ((missing_keys, True), (other_missing_keys, False))
        if (
            columns := [
                c
                for c in TABLES[name].foreign_keys
                if (c.parent in separate_parents) == is_separate
            ]
        )
    ]
    return union_all(orphan_dfs or [create_empty_df(warehouse.spark, ORPHAN_SCHEMA)])


def primary_key_conflicts(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count, per table, the primary key violations a plain append of `feed` would cause."""
    fields = [
        col(table.key.field.format(role=role)).cast("string").alias(table.name)
        for table in TABLES.values()
        for role in table.roles
    ]
    incoming_keys = feed.unpivot([], fields, "tabela", "key").withColumn("used", lit(1))
    key_counts = _count_key_usage(
        union_all([incoming_keys, _primary_keys(warehouse, TABLES)]), "tabela"
    )

    feed_count = col("used")
    stored_count = col("held")
    has_key = col("key").isNotNull()
    metrics = key_counts.select(
        "tabela",
        when(~has_key, feed_count).alias("null_keys"),
        (has_key & (feed_count > 1)).alias("repeated_keys"),
        when(has_key & (feed_count > 1), feed_count - 1).alias("surplus_rows"),
        (has_key & (feed_count > 0) & (stored_count > 0)).alias("already_stored"),
        (has_key & (stored_count > 1)).alias("stored_repeats"),
    )
    return sum_with_zero_fill(table_names(feed.sparkSession), metrics)


def orphans(warehouse: Warehouse) -> DataFrame:
    """Count the rows `checked`, the `orphans` and their `missing_keys` for each foreign key."""
    keys = union_all(
        df.withColumn("child", lit(child.name))
        for child in MAIN_TABLES
        if child.foreign_keys
        for df in (
            _foreign_keys(warehouse[child.name], child.foreign_keys),
            _primary_keys(warehouse, [column.parent for column in child.foreign_keys]),
        )
    )
    key_counts = _count_key_usage(keys, "child", "tabela")
    is_missing = col("held") == 0
    metrics = key_counts.select(
        col("child").alias("tabela"),
        col("tabela").alias("parent"),
        col("used").alias("checked"),
        when(is_missing, col("used")).alias("orphans"),
        is_missing.alias("missing_keys"),
    )
    definitions = foreign_key_definitions(warehouse.spark)
    totals = sum_with_zero_fill(definitions.drop("coluna"), metrics).join(
        definitions, ["tabela", "parent"]
    )
    return totals.select(*definitions.columns, "checked", "orphans", "missing_keys")
