"""Read and write JSON snapshots of raw records.

Three formats can be read, and the first two can also be written. Those two are JSON Lines, which
supports parallel reads and writes, and store the ordering columns in every line:

- a feed snapshot has `ord` and the 51 fields in each line;
- a page snapshot has `run_id`, `page`, `pos` and the full source payload under `record`;
- an array file is a single JSON array of records, as saved by single-machine collectors.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    posexplode_outer,
    substring_index,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from doseflow.functions.json_text import (
    has_no_nulls,
    quote_numbers,
    unquote_numbers,
    with_parsed_json,
)
from doseflow.model import FEED_FIELDS, RECORD_SCHEMA
from doseflow.operators.frames import union_all
from doseflow.operators.joins import estimate_size_bytes
from doseflow.sources.feed import as_feed, validate_feed_columns
from doseflow.sources.pages import PAGE_KEY, explode_records, parse_pages
from doseflow.storage.files import Folder
from doseflow.storage.large_rows import read_large_rows
from doseflow.storage.releases import Release
from doseflow.storage.scratch import materialize

log = logging.getLogger(__name__)

# The release kind, and the dataset names for feed and page snapshots.
SNAPSHOT = "snapshot"
FEED_LINES = "feed"
RECORD_LINES = "records"

ARRAY_FILE_SCHEMA = "file_id bigint, saved_at timestamp, file_text string"

# Every line repeats all field names, so uncompressed JSON is about 25 times a feed's Parquet size.
_MAX_UNCOMPRESSED_BYTES = 16 << 20

# Gzip files are not splittable, so cap the number of records per file.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "250000"}

_RECORD_LINE_TEMPLATE = '{"run_id":%s,"page":%s,"pos":%s,"record":%s}'
_RECORD_LINE_SCHEMA = (
    StructType()
    .add("run_id", "long")
    .add("page", "integer")
    .add("pos", "integer")
    .add("record", RECORD_SCHEMA)
)


def snapshot_release(spark: SparkSession, location: str) -> Release:
    """Return the snapshot release at `location`. A rerun overwrites the previous snapshot."""
    return Release(spark, location, SNAPSHOT, keep=0)


def save_feed(feed_df: DataFrame, location: str, compress: bool | None = None) -> None:
    """Overwrite the snapshot at `location` with `feed_df`, as UTF-8 JSON with explicit nulls.

    If `compress` is true, write `.json.gz` files. Compression is on by default unless Spark
    estimates the feed at 16 MB or less.
    """
    release = snapshot_release(feed_df.sparkSession, location)
    lines_df = validate_feed_columns(feed_df).select("ord", *FEED_FIELDS)
    if compress is None:
        compress = estimate_size_bytes(lines_df) > _MAX_UNCOMPRESSED_BYTES
    compression_options = _GZIP_OPTIONS if compress else {}
    release.folders.clear()
    release.replace(
        FEED_LINES, lines_df, "json", ignoreNullFields="false", **compression_options
    )
    release.publish(order_type=feed_df.schema["ord"].dataType.simpleString())


def to_record_lines(valid_pages_df: DataFrame) -> DataFrame:
    """Convert pages to snapshot lines, keeping records as JSON text to preserve unknown keys."""
    marker = uuid.uuid4().hex
    parsed_df = parse_pages(
        valid_pages_df, StringType(), quote_numbers(col("body"), marker)
    )
    line = format_string(
        _RECORD_LINE_TEMPLATE, *PAGE_KEY, "pos", unquote_numbers(col("record"), marker)
    )
    return explode_records(parsed_df).select(line.alias("value"))


def read_saved_records(release: Release) -> DataFrame:
    """Read the records of a page snapshot: `run_id`, `page`, `pos` and the 51 fields."""
    lines_df = release.read(RECORD_LINES, _RECORD_LINE_SCHEMA, "json")
    return lines_df.select(*PAGE_KEY, "pos", "record.*")


def read_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Read a feed snapshot or a page snapshot as a feed."""
    release = Release.existing(spark, location, SNAPSHOT)
    if FEED_LINES not in release.folders:
        return as_feed(read_saved_records(release), *PAGE_KEY, "pos")
    order_schema = StructType.fromDDL(f"ord {release.notes['order_type']}")
    return release.read(FEED_LINES, StructType([*order_schema, *RECORD_SCHEMA]), "json")


def read_array_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table that stores one array file per row."""
    return read_large_rows(spark, ARRAY_FILE_SCHEMA, path)


def read_array_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's `*.json` array files, using the file name as `file_id` and sort key.

    Unread files with ".json" in their name get a row with null text so that they are reported.
    These are empty files and files flagged as `skipped`: those with another extension, or with a
    leading "_" or "." that Spark treats as hidden.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.[jJ][sS][oO][nN]"
    )
    files_df = reader.load(path).select(
        substring_index("path", "/", -1).alias("file_id"),
        col("content").cast("string").alias("file_text"),
    )
    file_names = [
        name for name in Folder(spark, path).names() if ".json" in name.lower()
    ]
    listing_df = spark.createDataFrame(
        pa.table({"file_id": pa.array(file_names, pa.string())})
    )
    unread_df = listing_df.join(files_df.select("file_id"), "file_id", "left_anti")
    is_skipped = ~col("file_id").rlike(r"(?is)\A[^_.].*\.json\z")
    return union_all([files_df, unread_df.withColumn("skipped", is_skipped)])


@dataclass(frozen=True)
class ScannedFiles:
    """The result of parsing array files.

    `records` has `file_id`, `pos` and the 51 fields; `unreadable` has `file_id` and `problem`.
    """

    records: DataFrame
    unreadable: DataFrame

    @property
    def feed(self) -> DataFrame:
        return as_feed(self.records, "file_id", "pos")


def scan_array_files(files_df: DataFrame) -> ScannedFiles:
    """Parse array files once, and warn if any file is not a complete JSON array of objects.

    A malformed file yields no records, not even those that precede the error.
    """
    json_text = quote_numbers(col("file_text"))
    parsed_df = with_parsed_json(
        files_df, "records", json_text, ArrayType(RECORD_SCHEMA)
    )
    error_reason = (
        when(has_no_nulls(col("records")), None)
        .when(
            col("skipped") if "skipped" in files_df.columns else lit(False), "skipped"
        )
        .when(col("file_text").rlike(r"\A\s*\["), "broken_array")
        .when(col("file_text").rlike(r"\S"), "not_an_array")
        .otherwise("no_text")
    )
    valid_records = when(col("problem").isNull(), col("records"))
    exploded_df = parsed_df.withColumn("problem", error_reason).select(
        "file_id", "problem", posexplode_outer(valid_records).alias("pos", "record")
    )
    scanned_df = materialize(
        exploded_df.select("file_id", "problem", "pos", "record.*"), "records"
    )
    unreadable_df = scanned_df.filter(col("problem").isNotNull()).select(
        "file_id", "problem"
    )
    if unreadable_count := unreadable_df.count():
        log.warning(
            "%d snapshot files are unreadable and supply nothing", unreadable_count
        )
    return ScannedFiles(
        scanned_df.filter(col("pos").isNotNull()).drop("problem"), unreadable_df
    )
