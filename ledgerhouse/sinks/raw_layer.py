"""The raw layer: the latest copy of each extracted table and its timestamped snapshots."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.runlog import RunLog
from ledgerhouse.sinks.folders import replace_and_count
from ledgerhouse.storage import Storage, child_folder
from ledgerhouse.workspace import create_small_dataframe

# Spark skips underscore-prefixed subfolders when reading a folder's data.
_MANIFEST_PATH = "_manifest/run.json"
_MANIFEST_SCHEMA = """
    table_name string, run_id bigint, started_at timestamp_ntz, row_count bigint, columns string,
    folder string
"""
_DAY_PARTITION_GLOB = "year=*/month=*/day=*"


@dataclass(frozen=True)
class StoredRun:
    """Metadata for a folder holding one run's complete output. ``columns`` is its schema as DDL."""

    table_name: str
    run_id: int
    started_at: datetime
    row_count: int
    columns: str
    folder: str

    @property
    def order(self) -> tuple[datetime, int]:
        """The sort key that orders runs from oldest to newest."""
        return self.started_at, self.run_id

    @property
    def stamp(self) -> str:
        """The start timestamp, formatted for use in a folder name."""
        return f"{self.started_at:%Y%m%dT%H%M%S%f}"


class RawLayer:
    """Storage for raw extracts, with this layout under ``location``::

        latest/<table>/
        snapshots/<table>/year=2022/month=08/day=19/time=140509/
        logs/

    Each folder's manifest is written after its data, and folders without one are ignored. Only a
    newer run can overwrite a folder, so reruns are idempotent. If several runs start in the same
    second, the archive keeps the newest, unless ``keep_every_run`` is set, which adds the
    microseconds and run ID to the time partition.
    """

    def __init__(
        self, spark: SparkSession, location: str, keep_every_run: bool = False
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.log = RunLog(spark, f"{self.location}/logs")
        self._keep_every_run = keep_every_run
        self._storage = Storage(spark, location)

    def archive(
        self, table_name: str, df: DataFrame, run_id: int, started_at: datetime
    ) -> StoredRun:
        """Write a run's snapshot and return the run stored in that folder, which may be newer."""
        time_format = f"%H%M%S.%f-run{run_id}" if self._keep_every_run else "%H%M%S"
        partition_path = (
            f"{_day_partition_path(started_at)}/time={started_at:{time_format}}"
        )
        folder = f"{self._archive_of(table_name)}/{partition_path}"
        return self._store(df, folder, table_name, run_id, started_at)

    def update_latest(self, table_name: str) -> StoredRun:
        """Publish the newest snapshot as the table's latest copy. A snapshot must exist."""
        snapshot = self.last_snapshot(table_name)
        folder = self._latest_of(table_name)
        return self._store(
            self.read(snapshot),
            folder,
            table_name,
            snapshot.run_id,
            snapshot.started_at,
        )

    def latest(self, table_name: str) -> StoredRun | None:
        """Return the latest copy, falling back to the newest snapshot after a failed overwrite."""
        return self._stored_in(self._latest_of(table_name)) or self.last_snapshot(
            table_name
        )

    def last_snapshot(
        self, table_name: str, until: datetime = datetime.max
    ) -> StoredRun | None:
        """Return the newest snapshot as of ``until``, without reading older days' manifests."""
        day_paths = self._storage.glob(
            f"{self._archive_of(table_name)}/{_DAY_PARTITION_GLOB}"
        )
        for day_path in reversed(day_paths):
            if day_path[day_path.rindex("year=") :] <= _day_partition_path(until):
                runs = map(
                    self._describe,
                    self._storage.glob(f"{day_path}/time=*/{_MANIFEST_PATH}"),
                )
                if eligible_runs := [run for run in runs if run.started_at <= until]:
                    return max(eligible_runs, key=lambda run: run.order)
        return None

    def snapshots(self, table_name: str | None = None) -> DataFrame:
        """List completed snapshots of one or all tables, with ``StoredRun`` fields as columns."""
        archive_path = (
            self._archive_of(table_name)
            if table_name
            else f"{self.location}/snapshots/*"
        )
        manifest_glob = f"{archive_path}/{_DAY_PARTITION_GLOB}/time=*/{_MANIFEST_PATH}"
        if not self._storage.has_match(manifest_glob):
            return create_small_dataframe(self.spark, [], _MANIFEST_SCHEMA)
        manifests_df = self.spark.read.schema(_MANIFEST_SCHEMA).json(
            manifest_glob, mode="FAILFAST"
        )
        return manifests_df.withColumn(
            "folder", F.concat(F.lit(self.location), "folder")
        )

    def read(self, run: StoredRun) -> DataFrame:
        """Read a snapshot or latest copy with its recorded schema, which may vary between runs."""
        return self.spark.read.schema(run.columns).parquet(run.folder)

    def _latest_of(self, table_name: str) -> str:
        return child_folder(f"{self.location}/latest", table_name)

    def _archive_of(self, table_name: str) -> str:
        return child_folder(f"{self.location}/snapshots", table_name)

    def _store(
        self,
        df: DataFrame,
        folder: str,
        table_name: str,
        run_id: int,
        started_at: datetime,
    ) -> StoredRun:
        existing_run = self._stored_in(folder)
        if existing_run and existing_run.order >= (started_at, run_id):
            return existing_run
        manifest = {
            "table_name": table_name,
            "run_id": run_id,
            "started_at": started_at,
            "row_count": replace_and_count(df, folder),
            "columns": df.schema.toNullable().toDDL(),
        }
        relative_location = {"folder": folder.removeprefix(self.location)}
        self._storage.write_json(
            f"{folder}/{_MANIFEST_PATH}", manifest | relative_location
        )
        return StoredRun(**manifest, folder=folder)

    def _stored_in(self, folder: str) -> StoredRun | None:
        manifest_path = f"{folder}/{_MANIFEST_PATH}"
        return (
            self._describe(manifest_path)
            if self._storage.exists(manifest_path)
            else None
        )

    def _describe(self, manifest_path: str) -> StoredRun:
        manifest = self._storage.read_json(manifest_path)
        manifest["started_at"] = datetime.fromisoformat(manifest["started_at"])
        manifest["folder"] = self.location + manifest["folder"]
        return StoredRun(**manifest)


def _day_partition_path(timestamp: datetime) -> str:
    return f"year={timestamp.year:04}/month={timestamp:%m}/day={timestamp:%d}"
