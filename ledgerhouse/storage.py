"""Manage small metadata files (manifests, log records) on any file system Spark supports."""

from __future__ import annotations

import json
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

from ledgerhouse.errors import ConfigurationError


def child_folder(location: str, name: str) -> str:
    """Return the path for ``name`` directly under ``location``, preventing path traversal."""
    if not name or name.startswith("."):
        raise ConfigurationError(f"{name!r} cannot name a folder")
    return f"{location.rstrip('/')}/{quote(name, safe='')}"


class Storage:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        matches = self._files.globStatus(self._path(pattern)) or []
        return sorted(match.getPath().toString() for match in matches)

    def has_match(self, pattern: str) -> bool:
        return bool(self._files.globStatus(self._path(pattern)))

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, path: str) -> None:
        """Delete a directory recursively.

        Jobs should use ``workspace.delete_owned_folder``, which checks ownership first.
        """
        self._files.delete(self._path(path), True)

    def read_json(self, path: str) -> Any:
        stream = self._files.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        """Atomically create a single-line JSON file."""
        parent_dir, _, name = path.rpartition("/")
        temp_path = f"{parent_dir}/.{name}.part"
        stream = self._files.create(self._path(temp_path), True)
        try:
            stream.write(bytearray(json.dumps(content, default=str) + "\n", "utf-8"))
        finally:
            stream.close()
        self.move(temp_path, path)
