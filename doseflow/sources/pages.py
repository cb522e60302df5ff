"""Read stored responses from the paginated API and parse their records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    posexplode_outer,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from doseflow.functions.json_text import has_no_nulls, quote_numbers, with_parsed_json
from doseflow.model import PAGE_RECORDS_KEY, RECORD_SCHEMA
from doseflow.operators.joins import lookup_join
from doseflow.storage.large_rows import read_large_rows
from doseflow.storage.releases import Release
from doseflow.storage.scratch import materialize

PAGE_KEY = ["run_id", "page"]
PAGE_SCHEMA = "run_id bigint, page int, status int, fetched_at timestamp, body string"

# The output type that a scan publishes, and its datasets: final responses and retryable failures.
PAGE_STORE = "page store"
RESPONSES = "responses"
FAILURES = "failures"

# Page classifications. Only `good` pages contain records.
GOOD = "good"
EMPTY = "empty"
HTTP_ERROR = "http_error"
FAILED = "failed"

HTTP_OK = 200


def read_pages(spark: SparkSession, location: str) -> DataFrame:
    """Read responses from the page store published at `location`, falling back to plain Parquet."""
    release = Release(spark, location, PAGE_STORE)
    if release.number:
        return read_latest_responses(release)
    return read_large_rows(spark, PAGE_SCHEMA, location)


def read_latest_responses(release: Release) -> DataFrame:
    """Read the latest response for each page in a page store."""
    folders = [
        path for name in (RESPONSES, FAILURES) for path in release.folders.get(name, ())
    ]
    return read_large_rows(release.spark, PAGE_SCHEMA, *folders)


def filter_successful_responses(pages: DataFrame) -> DataFrame:
    """Keep HTTP 200 responses, using a predicate that is pushed down to the scan."""
    return pages.filter(col("status") == HTTP_OK)


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate by run and page. Rows with the same key are copies, so any one can be kept.

    Duplicates are rare and are detected from the key columns, so only their bodies are shuffled.
    """
    counts = pages.groupBy(*PAGE_KEY).count()
    duplicate_keys = materialize(
        counts.filter(col("count") > 1).select(*PAGE_KEY), "repeated-pages"
    )
    unique_pages, duplicate_pages = (
        lookup_join(pages, duplicate_keys, PAGE_KEY, spread_by="fetched_at", how=how)
        for how in ("left_anti", "left_semi")
    )
    return unique_pages.unionByName(duplicate_pages.dropDuplicates(PAGE_KEY))


def parse_pages(
    pages: DataFrame, element: DataType = RECORD_SCHEMA, body: Column | None = None
) -> DataFrame:
    """Add each page's `kind` and, for `good` pages, its `records` parsed as `element`.

    - `http_error`: the service responded with a status other than 200.
    - `good`: the body is a JSON object with a non-empty array of objects under the records key.
    - `empty`: the body is a JSON object in which that array is missing, null or empty.
    - `failed`: anything else, such as no response, truncated JSON or a maintenance page.

    `body` is the text to parse. It defaults to the response body with numbers quoted to preserve
    their original formatting.
    """
    body_schema = StructType().add(PAGE_RECORDS_KEY, ArrayType(element))
    body = quote_numbers(col("body")) if body is None else body
    json_text = when(col("status") == HTTP_OK, body)
    records = col("records")[PAGE_RECORDS_KEY]
    kind = (
        when(col("status") != HTTP_OK, HTTP_ERROR)
        .when(col("records").isNull(), FAILED)
        .when(records.isNull() | (size(records) == 0), EMPTY)
        .when(has_no_nulls(records), GOOD)
        .otherwise(FAILED)
    )
    return (
        with_parsed_json(pages, "records", json_text, body_schema)
        .withColumn("kind", kind)
        .withColumn("records", when(col("kind") == GOOD, records))
    )


def with_page_kind(pages: DataFrame) -> DataFrame:
    """Add each page's `kind` and `records` count, without deserializing the record fields."""
    parsed = parse_pages(pages, element=StructType(), body=col("body"))
    return parsed.withColumn(
        "records", coalesce(array_size("records"), lit(0)).cast("long")
    )


def classify_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page with its `kind` and `records` count, without shuffling bodies."""
    return (
        with_page_kind(pages)
        .select(*PAGE_KEY, "kind", "records")
        .dropDuplicates(PAGE_KEY)
    )


def explode_records(parsed: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per record: `run_id`, `page`, `pos` and `record`.

    With a plain `posexplode`, Spark would infer a filter on the array and push it below the parser,
    parsing every body again. `posexplode_outer` avoids that inferred filter.
    """
    records = parsed.select(
        *PAGE_KEY, posexplode_outer("records").alias("pos", "record")
    )
    return records.filter(col("pos").isNotNull())


def page_records(pages: DataFrame) -> DataFrame:
    """Flatten the records of all `good` pages into `run_id`, `page`, `pos` and the 51 fields."""
    records = explode_records(
        parse_pages(deduplicate_pages(filter_successful_responses(pages)))
    )
    return records.select(*PAGE_KEY, "pos", "record.*")
