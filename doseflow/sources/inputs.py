"""Readers for the input tables in a data directory, used by the named queries of every package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doseflow.sources.feed import read_feed
from doseflow.sources.pages import read_pages
from doseflow.sources.snapshots import read_array_table
from doseflow.sources.warehouse import Warehouse, open_warehouse

FEED = "dose_feed.parquet"
PAGES = "api_pages.parquet"
ARRAY_FILES = "snapshot_files.parquet"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, f"{data_dir}/{FEED}")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pages(spark, f"{data_dir}/{PAGES}")


def read_array_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_array_table(spark, f"{data_dir}/{ARRAY_FILES}")


def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return open_warehouse(spark, data_dir)
