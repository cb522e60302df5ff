"""Pointer files at stable paths that let external tools locate a table's current data.

`<location>/current/<table>.txt` is a plain text file with one path per line. Together these paths
hold the table's current rows as Parquet, so readers do not need this library:

    paths = [row.value for row in spark.read.text(f"{location}/current/Paciente.txt").collect()]
    patients_df = spark.read.parquet(*paths)

Pointer files are updated independently. For a consistent view across tables, read the release.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from doseflow.storage.files import Folder

_MAX_WRITERS = 5


def address_of(table: str) -> str:
    """Return the path of the table's pointer file, relative to the output location."""
    return f"current/{table}.txt"


def update_addresses(root: Folder, table_paths: Mapping[str, Sequence[str]]) -> None:
    """Write each table's data paths to its pointer file."""
    contents = [
        "".join(f"{path}\n" for path in paths).encode()
        for paths in table_paths.values()
    ]
    with ThreadPoolExecutor(_MAX_WRITERS) as pool:
        list(pool.map(root.update, map(address_of, table_paths), contents))


def read_table_at_address(
    spark: SparkSession, location: str, address: str
) -> DataFrame:
    """Read a table through its pointer file, inferring the schema as an external tool would."""
    return spark.read.parquet(
        *Folder(spark, location).read(address).decode().splitlines()
    )
