"""Warehouse table and column statistics reported by the loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, regexp_extract, when

from doseflow.model import CODES, DATASETS, TABLES, get_dataset_keys
from doseflow.operators.counts import count_by
from doseflow.operators.frames import create_literal_df, sum_with_zero_fill, union_all
from doseflow.quality.keys import table_names
from doseflow.sources.warehouse import Warehouse


def _columns(dataset: str) -> list[str]:
    return [name for name in DATASETS[dataset].names if name != "tabela"]


def row_metrics(
    warehouse: Warehouse, row_count_col: str, null_count_col: str | None = None
) -> DataFrame:
    """Return each row's `tabela`, 1 in `row_count_col` and, optionally, its null count."""

    def select_metrics(dataset: str) -> DataFrame:
        metric_exprs = [f"1 AS {row_count_col}"]
        if null_count_col:
            null_count_expr = " + ".join(
                f"int({name} IS NULL)" for name in _columns(dataset)
            )
            metric_exprs.append(f"{null_count_expr} AS {null_count_col}")
        return warehouse.tagged(dataset).selectExpr("tabela", *metric_exprs)

    return union_all(select_metrics(dataset) for dataset in DATASETS)


def sum_metrics_by_table(*metric_dfs: DataFrame) -> DataFrame:
    """Sum `row_metrics` from one or more warehouses into one row for each of the 20 tables."""
    return sum_with_zero_fill(
        table_names(metric_dfs[0].sparkSession), union_all(metric_dfs)
    )


def table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return `row_count` and `null_cells` for each table."""
    return sum_metrics_by_table(row_metrics(warehouse, "row_count", "null_cells"))


def column_profile(warehouse: Warehouse) -> DataFrame:
    """Return the row, non-null, distinct and character counts for each of the 67 columns."""
    unpivoted = union_all(
        warehouse.tagged(dataset).unpivot(
            "tabela",
            [col(name).cast("string").alias(name) for name in _columns(dataset)],
            "coluna",
            "value",
        )
        for dataset in DATASETS
    )
    is_not_null = col("value").isNotNull()
    value_metrics = count_by(
        unpivoted, "tabela", "coluna", "value", name="row_count"
    ).select(
        "tabela",
        "coluna",
        "row_count",
        when(is_not_null, col("row_count")).alias("filled"),
        is_not_null.alias("distinct_values"),
        (length("value") * col("row_count")).alias("chars"),
    )
    declared_columns = [
        (table.name, column.name)
        for table in TABLES.values()
        for column in table.columns
    ]
    return sum_with_zero_fill(
        create_literal_df(
            warehouse.spark, declared_columns, "tabela string, coluna string"
        ),
        value_metrics,
    )


def keys_on_disk(spark: SparkSession, location: str) -> DataFrame:
    """Return `keys_on_disk` = 1 per distinct table and key in all files at `location`, live or not."""

    def read_keys(dataset: str) -> DataFrame:
        key = get_dataset_keys(dataset)[-1]
        reader = spark.read.schema(f"{key} string").option("recursiveFileLookup", True)
        partition_value = regexp_extract(
            "_metadata.file_path", r"/tabela=(\w+)/[^/]+$", 1
        )
        table = partition_value if dataset == CODES else lit(dataset)
        return (
            reader.parquet(f"{location}/{dataset}")
            .select(table, key)
            .toDF("tabela", "key")
        )

    distinct_keys = union_all(map(read_keys, DATASETS)).distinct()
    return distinct_keys.select("tabela", lit(1).alias("keys_on_disk"))
