"""Atomic overwrites: write to a standby folder, then commit.

New data is written to a folder that no reader uses and is published atomically once complete. A
failed job therefore loses no data, and a rewrite can read the rows it replaces. Folders are reused
in rotation, so a superseded version stays readable until a later write overwrites it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.sinks.folders import replace_folder
from ledgerhouse.storage import Storage
from ledgerhouse.workspace import create_small_dataframe


def write_then_switch(
    rows: DataFrame,
    standby_path: str,
    commit: Callable[[], object],
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``rows`` to ``standby_path`` and call ``commit`` only if the write succeeds."""
    output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    replace_folder(output_df, standby_path, partition_by)
    commit()


@dataclass(frozen=True)
class CommitLog:
    """A log of versioned writes to subfolders of ``folder``, each committed by a marker file."""

    spark: SparkSession
    folder: str

    def last(self) -> tuple[int, dict[str, Any]]:
        """Return the latest committed version and its metadata, or ``(0, {})`` if there is none."""
        storage = Storage(self.spark, self.folder)
        markers = {
            int(re.search(r"(\d+)\.json$", path)[1]): path
            for path in storage.glob(f"{self.folder}/*/_commit-*.json")
        }
        return (
            (max(markers), storage.read_json(markers[max(markers)]))
            if markers
            else (0, {})
        )

    def write(
        self,
        version: int,
        rows: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        **metadata: Any,
    ) -> None:
        standby_path = f"{self.folder}/{name}"
        storage = Storage(self.spark, standby_path)
        marker = f"{standby_path}/_commit-{version}.json"
        write_then_switch(
            rows,
            standby_path,
            lambda: storage.write_json(marker, metadata),
            partition_by,
        )


class VersionedFolder:
    """A dataset that is fully overwritten on each write, alternating between two subfolders."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._schema = schema
        self._commits = CommitLog(spark, folder)

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if nothing is committed yet."""
        version, _ = self._commits.last()
        if not version:
            return create_small_dataframe(self._spark, [], self._schema)
        current_path = f"{self._commits.folder}/version={version % 2}"
        return self._spark.read.schema(self._schema).parquet(current_path)

    def replace(self, rows: DataFrame) -> None:
        next_version = self._commits.last()[0] + 1
        self._commits.write(next_version, rows, f"version={next_version % 2}")
