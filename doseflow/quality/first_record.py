"""Data quality checks for values discarded by the load's keep-first deduplication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    equal_null,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from doseflow.model import DOSES, FACILITIES, FEED_FIELDS, PATIENTS, VACCINES, Table
from doseflow.operators.counts import count_by, share
from doseflow.operators.frames import create_literal_df, sum_with_zero_fill, union_all
from doseflow.operators.keyed import find_duplicate_key_rows
from doseflow.operators.sequences import with_slice_id, with_previous, with_running_sum
from doseflow.plans.normalize import (
    build_table,
    candidates,
    code_candidates,
    get_first_records,
)
from doseflow.sources.warehouse import Warehouse
from doseflow.storage.scratch import materialize


def _concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted, comma-separated list of the names whose condition is true."""
    return concat_ws(
        ",", *[when(conditions[name], name) for name in sorted(conditions)]
    )


def find_duplicate_documents(feed: DataFrame) -> DataFrame:
    """Return each duplicated document with its version count and the fields that differ."""
    key = "codigo_documento"
    versions = (
        find_duplicate_key_rows(feed, [key], spread_by="ord")
        .groupBy(*FEED_FIELDS)
        .agg(
            count("*").alias("records"),
            F.min("ord").alias("low"),
            F.max("ord").alias("high"),
        )
    )

    def has_conflict(field: str) -> Column:
        null_safe_value = coalesce(concat(lit("="), field), lit("null"))
        return F.min(null_safe_value) != F.max(null_safe_value)

    differing_fields = _concat_matching_names(
        {field: has_conflict(field) for field in FEED_FIELDS if field != key}
    )
    return versions.groupBy(key).agg(
        F.sum("records").alias("records"),
        count("*").alias("versions"),
        F.min("low").alias("first_ord"),
        F.max("high").alias("last_ord"),
        differing_fields.alias("differing_fields"),
    )


def conflicting_labels(feed: DataFrame) -> DataFrame:
    """Return all labels of codes that have more than one, flagging the label a load keeps."""
    labels = (
        code_candidates(feed)
        .groupBy("tabela", "codigo", "descricao")
        .agg(count("*").alias("records"), F.min("ord").alias("ord"))
    )
    code_window = Window.partitionBy("tabela", "codigo")
    return (
        labels.withColumn("kept", col("ord") == F.min("ord").over(code_window))
        .withColumn("labels", count("*").over(code_window))
        .filter(col("labels") > 1)
        .drop("ord", "labels")
    )


def _attribute_values(feed: DataFrame, table: Table) -> DataFrame:
    """Unpivot distinct candidate rows of `table` to `field` and `value`, with a `records` count."""
    variants = (
        candidates(feed, table)
        .groupBy(*table.schema.names)
        .agg(count("*").alias("records"), F.min("ord").alias("ord"))
    )
    fields = [
        col(attribute.name).alias(attribute.field) for attribute in table.attributes
    ]
    unpivoted = variants.unpivot(["id", "records", "ord"], fields, "field", "value")
    return unpivoted.withColumn("tabela", lit(table.name))


def count_attribute_conflicts(feed: DataFrame) -> DataFrame:
    """Count conflicts with each key's first record, per patient, facility and vaccine field."""
    entities = (PATIENTS, FACILITIES, VACCINES)
    value_counts = (
        union_all(_attribute_values(feed, table) for table in entities)
        .groupBy("tabela", "field", "id", "value")
        .agg(F.sum("records").alias("records"), F.min("ord").alias("ord"))
    )
    has_conflict = count("*") > 1
    key_metrics = value_counts.groupBy("tabela", "field", "id").agg(
        F.sum("records").alias("records"),
        (F.sum("records") - min_by("records", "ord")).alias("differing"),
        has_conflict.alias("keys_affected"),
        (has_conflict & min_by(isnull("value"), "ord")).alias("keys_fillable"),
    )
    fields = [
        (table.name, column.field) for table in entities for column in table.attributes
    ]
    declared_fields = create_literal_df(
        feed.sparkSession, fields, "tabela string, field string"
    )
    return sum_with_zero_fill(declared_fields, key_metrics.drop("id"))


def build_version_history(feed: DataFrame, table: Table = FACILITIES) -> DataFrame:
    """Build an SCD Type 2 history, merging an entity's consecutive records with equal attributes.

    A version is valid from `from_ord` up to `to_ord` (exclusive), where the next one starts.
    """
    key_cols, order_cols = ["id"], ["ord"]
    state = struct(*[attribute.name for attribute in table.attributes]).alias("state")
    records = with_slice_id(
        candidates(feed, table).select("id", "ord", state), key_cols, order_cols
    )

    is_new_version = ~col("state").eqNullSafe(col("before"))
    flagged = with_previous(
        records, key_cols, order_cols, "state", "before"
    ).withColumn("starts", is_new_version.cast("long"))
    numbered = with_running_sum(flagged, key_cols, order_cols, "starts", "version_no")
    version_starts = numbered.groupBy("id", "version_no", "state").agg(
        F.min("ord").alias("from_ord"), count("*").alias("records")
    )
    versions = materialize(version_starts, "versions")
    next_versions = versions.select(
        "id",
        (col("version_no") - 1).alias("version_no"),
        col("from_ord").alias("to_ord"),
    )
    return versions.join(next_versions, ["id", "version_no"], "left").select(
        "id", "version_no", "from_ord", "to_ord", "records", "state.*"
    )


def count_doses_by_manufacturer(feed: DataFrame) -> DataFrame:
    """Count each vaccine's doses by manufacturer, flagging the one a load assigns to them all."""
    counts = count_by(
        get_first_records(feed),
        col("codigo_vacina").alias("vacina_fk"),
        col("codigo_vacina_fabricante").alias("fabricante_fk"),
    )
    loaded_manufacturers = build_table(feed, VACCINES).select(
        col("id").alias("vacina_fk"), col("fabricante_fk").alias("loaded")
    )
    return counts.join(loaded_manufacturers, "vacina_fk").select(
        *counts.columns,
        share("doses", "vacina_fk").alias("share"),
        col("fabricante_fk").eqNullSafe(col("loaded")).alias("kept_by_load"),
    )


def preview_refresh_changes(
    feed: DataFrame, warehouse: Warehouse, table: Table = DOSES
) -> DataFrame:
    """Return the rows of `table` that a full refresh from `feed` would add, remove or change."""
    key = table.key.name
    columns = [attribute.name for attribute in table.attributes]
    old = warehouse[table.name].select(key, struct(*columns).alias("old"))
    new = build_table(feed, table).select(key, struct(*columns).alias("new"))
    outcome = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    changed_columns = _concat_matching_names(
        {name: ~equal_null(f"old.{name}", f"new.{name}") for name in columns}
    )
    return (
        old.join(new, key, "full")
        .filter(~equal_null("old", "new"))
        .select(
            key,
            outcome.alias("outcome"),
            when(outcome == "changed", changed_columns).alias("changed_columns"),
        )
    )
