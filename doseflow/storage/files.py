"""Read and write small metadata files through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import json
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def is_file(spark: SparkSession, location: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).isFile(path)


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(location))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(root).toString()

    def _path(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [
            self._name(status)
            for status in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last match for a glob pattern without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._path(pattern))
        return self._name(statuses[len(statuses) - 1]) if statuses else None

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def names(self) -> list[str]:
        """List the directory's immediate children, fetching all names from the JVM at once."""
        apache = self._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path(""))
        )
        joined_paths = apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        return f",{joined_paths}".split(f",{self.uri}/")[1:]

    def _name(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.uri}/")

    def read(self, name: str) -> bytes:
        stream = self._fs.open(self._path(name))
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        return json.loads(self.read(name))

    def create_json(self, name: str, content: Any) -> None:
        self.create(name, json.dumps(content, indent=1).encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise `FileExistsError` if it already exists."""
        target_path = self._path(name)
        temp_path = self._write_beside(target_path, content)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.uri}/{name} was created by another writer")

    def update(self, name: str, content: bytes) -> None:
        """Overwrite a small file, atomically if the file system can rename over an existing one."""
        target_path = self._path(name)
        temp_path = self._write_beside(target_path, content)
        try:
            renamed = self._fs.rename(temp_path, target_path)
        except Py4JJavaError:
            renamed = False
        if not renamed:
            self._fs.delete(temp_path, False)
            self._write(target_path, content)

    def _write_beside(self, target_path, content: bytes):
        temp_path = self._hadoop_path(
            target_path.getParent(), f".{uuid.uuid4().hex}.pending"
        )
        self._write(temp_path, content)
        return temp_path

    def _write(self, path, content: bytes) -> None:
        stream = self._fs.create(path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_temporary(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its URI."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        temp_dir = self._path(name)
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return f"{self.uri}/{name}"

    def remove(self, name: str) -> None:
        """Delete a file or subdirectory. Only pass names that this application generated."""
        self._fs.cancelDeleteOnExit(self._path(name))
        self._fs.delete(self._path(name), True)
