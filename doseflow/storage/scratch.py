"""Materialize intermediate tables to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from doseflow.storage.files import Folder

_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch_scope: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="doseflow-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under `spark.checkpoint.dir`, removed when the application ends."""
    return Folder(spark, _get_checkpoint_dir(spark)).create_temporary(
        f"doseflow-{label}"
    )


def materialize(
    rows: DataFrame, label: str, reader: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads it.

    This truncates the lineage like `checkpoint()`, but allows column pruning and gives Spark
    accurate size statistics. Pass `reader` to read the table in a different session.
    """
    folder = scratch_folder(rows.sparkSession, label)
    rows.write.options(**options).parquet(f"{folder}/rows")
    scratch_df = (
        (reader or rows.sparkSession).read.schema(rows.schema).parquet(f"{folder}/rows")
    )
    _table_folders[scratch_df] = folder
    _scratch_scope.get([]).append(scratch_df)
    return scratch_df


def discard(*dfs: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _table_folders.pop(df, None):
            parent, _, name = folder.rpartition("/")
            Folder(df.sparkSession, parent).remove(name)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all scratch tables that this thread materialized inside the block.

    Long-running jobs must use this to keep scratch data from accumulating.
    """
    scratch_dfs: list[DataFrame] = []
    token = _scratch_scope.set(scratch_dfs)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        discard(*scratch_dfs)
