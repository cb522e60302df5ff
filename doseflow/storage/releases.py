"""Publish multiple datasets atomically.

Spark commits one directory at a time, but a warehouse, a snapshot or a stream's output consists of
several datasets that must change together. Jobs therefore write only to new directories, and then
commit a manifest that lists the current paths:

    <location>/<dataset>/r7-<random>/part-...
    <location>/_releases/0000000007.json

Readers use the latest manifest. A failed job leaves orphaned directories that no manifest
references, so readers never see them. Each location supports one writer at a time.

After publishing, a writer deletes superseded data, retaining the `keep` previous releases for
active readers. It only deletes files written by its own application. Files left by earlier
applications are listed by `unused` for manual cleanup.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from doseflow.operators.frames import create_empty_df
from doseflow.storage.files import Folder

RETENTION_CONFIG_KEY = "spark.doseflow.keepReleases"

_RELEASES_DIR = "_releases"
_RELEASE_PATH_PATTERN = re.compile(
    rf"{_RELEASES_DIR}/([0-9]+)\.json|[^/]+/r([0-9]+)-[^/]+"
)

# Relative paths created by this application, keyed by location.
_owned_names: dict[str, set[str]] = defaultdict(set)


class Release:
    """The latest published datasets at `location`. `number` is 0 if nothing has been published.

    A writer stages changes with `replace` and `append`, then commits them with `publish`. Staged
    changes are invisible to other readers. Passing the output `kind`, such as "warehouse", prevents
    a job with a misconfigured location from reading or overwriting another job's output.
    The session setting `spark.doseflow.keepReleases` overrides `keep`.
    """

    def __init__(
        self, spark: SparkSession, location: str, kind: str | None = None, keep: int = 1
    ):
        self.spark = spark
        self.root = Folder(spark, location)
        self.keep = int(spark.conf.get(RETENTION_CONFIG_KEY, str(keep)))
        latest_manifest_path = self.root.last_matching(f"{_RELEASES_DIR}/*.json")
        manifest = (
            self.root.read_json(latest_manifest_path) if latest_manifest_path else {}
        )
        self.kind: str | None = manifest.get("kind", kind)
        if kind not in (None, self.kind):
            raise ValueError(f"{location} holds a {self.kind}, not a {kind}")
        self.number: int = manifest.get("number", 0)
        self.notes: Mapping[str, Any] = manifest.get("notes", {})
        self.folders = self._paths(manifest)

    @classmethod
    def existing(
        cls, spark: SparkSession, location: str, kind: str | None = None
    ) -> Release:
        """Load the latest release. Raise if there is none, e.g. because the path is mistyped."""
        release = cls(spark, location, kind)
        if not release.number:
            raise FileNotFoundError(f"nothing has been published at {location}")
        return release

    def _paths(self, manifest: Mapping[str, Any]) -> dict[str, list[str]]:
        return {
            dataset: [
                path if ":/" in path else f"{self.root.uri}/{path}" for path in paths
            ]
            for dataset, paths in manifest.get("folders", {}).items()
        }

    def folders_of(self, number: int) -> dict[str, list[str]] | None:
        """Return the `folders` of a published release, or None if it has been purged."""
        path = _manifest_path(number)
        return (
            self._paths(self.root.read_json(path)) if self.root.exists(path) else None
        )

    def read(
        self, dataset: str, schema: StructType | str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read `dataset`, or return an empty DataFrame if it has not been written yet."""
        folders = self.folders.get(dataset)
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(folders, file_format, schema, mode="FAILFAST")

    def new_folder(self, dataset: str) -> str:
        """Allocate a unique output path for `dataset` that cannot collide with earlier attempts."""
        relative_path = f"{dataset}/r{self.number + 1}-{uuid.uuid4().hex[:12]}"
        _owned_names[self.root.uri].add(relative_path)
        return f"{self.root.uri}/{relative_path}"

    def written_for(self, path: str) -> int:
        """Parse the release number from a path under this location."""
        match = _RELEASE_PATH_PATTERN.match(path.removeprefix(f"{self.root.uri}/"))
        return int(match[1] or match[2])

    def append(
        self, dataset: str, rows: DataFrame, file_format: str = "parquet", **options
    ) -> DataFrame:
        """Append `rows` to `dataset` in a new directory and return a DataFrame that reads it."""
        folder = self.new_folder(dataset)
        rows.write.save(folder, file_format, **options)
        self.folders[dataset] = [*self.folders.get(dataset, ()), folder]
        return self.spark.read.load(folder, file_format, rows.schema)

    def replace(
        self,
        dataset: str,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] | None = None,
        **options: str,
    ) -> DataFrame:
        """Overwrite `dataset` with `rows` and return a DataFrame that reads the new files."""
        folder = self.new_folder(dataset)
        rows.write.save(folder, file_format, partitionBy=partition_by, **options)
        self.folders[dataset] = [folder]
        return self.read(dataset, rows.schema, file_format)

    def publish(self, **notes: Any) -> None:
        """Commit all staged changes atomically. Raise if another writer has published first."""
        number = self.number + 1
        if self.root.last_matching(f"{_RELEASES_DIR}/*.json") not in (
            None,
            _manifest_path(self.number),
        ):
            raise FileExistsError(f"another writer has published at {self.root.uri}")
        folders = {
            dataset: [path.removeprefix(f"{self.root.uri}/") for path in paths]
            for dataset, paths in self.folders.items()
        }
        manifest = {
            "kind": self.kind,
            "number": number,
            "notes": notes,
            "folders": folders,
        }
        self.root.create_json(_manifest_path(number), manifest)
        _owned_names[self.root.uri].add(_manifest_path(number))
        self.number, self.notes = number, notes
        self.announce()
        self.purge(self.keep)

    def announce(self) -> None:
        """Post-commit hook that runs before older releases are purged."""

    def share(self) -> None:
        """Exempt all files written so far from purging, as another location references them."""
        _owned_names.pop(self.root.uri, None)

    def purge(self, keep: int) -> None:
        """Delete this application's files that the latest `keep` + 1 releases do not reference.

        Files staged by a running job are retained. An interrupted purge is safe to rerun.
        """
        owned_names = _owned_names[self.root.uri]
        for name in self._superseded(owned_names, keep):
            self.root.remove(name)
            owned_names.discard(name)

    def unused(self, keep: int) -> list[str]:
        """List paths from any writer that the latest `keep` + 1 releases do not reference."""
        names = [
            *self.root.matching(f"{_RELEASES_DIR}/*.json"),
            *self.root.matching("*/r[0-9]*-*"),
        ]
        expired = self._superseded(filter(_RELEASE_PATH_PATTERN.fullmatch, names), keep)
        return [f"{self.root.uri}/{name}" for name in expired]

    def _superseded(self, names: Iterable[str], keep: int) -> list[str]:
        """Return expired paths in deletion order: manifests first, to avoid dangling references."""
        if keep < 0:
            raise ValueError("the number of releases to keep cannot be negative")
        retained_numbers = range(max(self.number - keep, 1), self.number + 1)
        referenced = set(map(_manifest_path, retained_numbers))
        for number in retained_numbers:
            for paths in (self.folders_of(number) or {}).values():
                relative_paths = (
                    path.removeprefix(f"{self.root.uri}/") for path in paths
                )
                referenced.update(
                    "/".join(name.split("/")[:2]) for name in relative_paths
                )
        expired = [
            name
            for name in set(names) - referenced
            if self.written_for(name) <= self.number
        ]
        return sorted(
            expired, key=lambda name: (not name.startswith(_RELEASES_DIR), name)
        )


def _manifest_path(number: int) -> str:
    return f"{_RELEASES_DIR}/{number:010d}.json"
