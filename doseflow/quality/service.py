"""Profile the paginated API's actual behavior from its valid pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    map_entries,
    min_by,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import MapType, StringType, StructType

from doseflow.functions.json_text import blank_strings
from doseflow.model import FEED_FIELDS
from doseflow.operators.counts import count_by
from doseflow.operators.frames import sum_with_zero_fill, union_all
from doseflow.plans.extract import apply_stop_rule
from doseflow.sources.pages import (
    FAILED,
    GOOD,
    PAGE_KEY,
    filter_successful_responses,
    deduplicate_pages,
    explode_records,
    parse_pages,
    with_page_kind,
)
from doseflow.storage.scratch import materialize


def profile_json_keys(pages: DataFrame) -> DataFrame:
    """Count records and runs per top-level key and JSON type, flagging the declared fields."""
    blanked_body = when(col("kind") == GOOD, blank_strings(col("body")))
    classified = with_page_kind(deduplicate_pages(filter_successful_responses(pages)))
    parsed = parse_pages(classified, MapType(StringType(), StringType()), blanked_body)

    def format_typed_key(entry: Column) -> Column:
        value = entry["value"]
        json_type = (
            when(value.isNull(), "null")
            .when(value == "", "string")
            .when(value.isin("true", "false"), "boolean")
            .when(value.startswith("["), "array")
            .when(value.startswith("{"), "object")
            .otherwise("number")
        )
        return concat_ws(" ", json_type, entry["key"])

    # A key duplicated within a record is counted once per distinct JSON type.
    entries = explode(
        array_distinct(transform(map_entries("record"), format_typed_key))
    )
    observed_keys = explode_records(parsed).select("run_id", entries.alias("entry"))
    parts = split("entry", " ", 2)
    return (
        count_by(observed_keys, "run_id", "entry", name="records")
        .groupBy(parts[1].alias("field"), parts[0].alias("json_type"))
        .agg(F.sum("records").alias("records"), count_distinct("run_id").alias("runs"))
        .withColumn("declared", col("field").isin(*FEED_FIELDS))
    )


def count_unextracted_pages(pages: DataFrame) -> DataFrame:
    """Count, per run, the valid `pages` and their `records` past the stop page or in a failed run.

    The counts show how much data refetching each run's `stop` page could recover.
    """
    is_unextracted = (col("page") > col("stop")) | (col("outcome") == FAILED)
    unextracted_pages = apply_stop_rule(pages).pages.filter(
        (col("kind") == GOOD) & is_unextracted
    )
    return unextracted_pages.groupBy("run_id", "outcome", "stop").agg(
        count("*").alias("pages"), F.sum("records").alias("records")
    )


def overlap(pages: DataFrame) -> DataFrame:
    """Count each page's new documents and those it shares with the previous page.

    If most are shared with the previous page, the API's offset counts records, not pages.
    """
    parsed = parse_pages(
        filter_successful_responses(pages),
        StructType().add("codigo_documento", "string"),
    )
    response_documents = parsed.select(
        *PAGE_KEY,
        array_size("records").alias("records"),
        array_distinct(array_compact("records.codigo_documento")).alias("ids"),
    )
    page_documents = materialize(
        response_documents.dropDuplicates(PAGE_KEY), "page-documents"
    )
    page_documents = page_documents.dropna(subset="records")
    document_ids = page_documents.select(*PAGE_KEY, explode("ids").alias("id"))

    previous_page = document_ids.withColumn("page", col("page").cast("long") + 1)
    shared = document_ids.join(previous_page, [*PAGE_KEY, "id"], "left_semi")
    first_in_run = document_ids.groupBy("id", "run_id").agg(F.min("page").alias("page"))
    first_overall = first_in_run.groupBy("id").agg(
        F.min("run_id").alias("run_id"), min_by("page", "run_id").alias("page")
    )
    counts = [
        page_documents.select(*PAGE_KEY, "records", size("ids").alias("documents")),
        shared.select(*PAGE_KEY, lit(1).alias("shared_with_previous")),
        first_in_run.select(*PAGE_KEY, lit(1).alias("new_in_run")),
        first_overall.select(*PAGE_KEY, lit(1).alias("new_overall")),
    ]
    return sum_with_zero_fill(page_documents.select(*PAGE_KEY), union_all(counts))
