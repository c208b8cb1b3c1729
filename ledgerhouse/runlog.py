"""Append-only run log with one structured record per job step."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime, timedelta, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.errors import LedgerhouseError, ValidationError
from ledgerhouse.operators.ranking import first_per_key
from ledgerhouse.sinks.folders import replace_partitions
from ledgerhouse.storage import Storage
from ledgerhouse.workspace import create_small_dataframe

_LOGGER = logging.getLogger(__name__)
# Grace period after midnight during which a host may still write to the previous day's partition.
_CLOCK_TOLERANCE = timedelta(hours=1)

RECORD_SCHEMA = """
    record_id string, job_name string, table_name string, run_id bigint, status string,
    started_at timestamp_ntz, finished_at timestamp_ntz, inputs array<string>,
    rows_read bigint, rows_written bigint, error_type string, error_text string,
    failed_checks array<string>, details map<string,string>
"""


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all warehouse timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass
class StepRecord:
    """Outcome of one step on one table. ``run_id`` identifies the extraction or delivery."""

    job_name: str
    table_name: str
    run_id: int | None = None
    status: str = "succeeded"
    started_at: datetime = field(default_factory=utc_now)
    inputs: list[str] = field(default_factory=list)
    rows_read: int | None = None
    rows_written: int | None = None
    error_type: str | None = None
    error_text: str | None = None
    failed_checks: tuple[str, ...] = ()
    details: dict[str, Any] = field(default_factory=dict)


class RunLog:
    """Step records partitioned by write date::

        recent/day=2022-08-19/<record id>.json    one file per record, to avoid write conflicts
        compacted/day=2022-08-18/                 Parquet, once the day has ended

    After a day is compacted, its JSON files are never listed or read again and can safely expire.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._storage = Storage(spark, folder)

    def append(self, record: StepRecord) -> None:
        record_id, now = uuid.uuid4().hex, utc_now()
        payload = {"record_id": record_id, **asdict(record), "finished_at": now}
        self._storage.write_json(
            f"{self.folder}/recent/day={now.date()}/{record_id}.json", payload
        )
        _LOGGER.info(json.dumps(payload, default=str))

    def compact(self) -> None:
        """Compact each closed day's records into Parquet, skipping days already compacted."""
        first_open_day = (utc_now() - _CLOCK_TOLERANCE).date()
        if days := {day for day in self._recent_days() if day < str(first_open_day)}:
            day = F.substring(F.col("finished_at").cast("string"), 1, 10)
            closed_day_records = self._read("recent", days).withColumn("day", day)
            replace_partitions(closed_day_records, f"{self.folder}/compacted", ["day"])

    @contextmanager
    def step(
        self, job_name: str, table_name: str, run_id: int | None = None
    ) -> Iterator[StepRecord]:
        """Yield a record to populate and log it on exit. Exceptions are logged and re-raised."""
        record = StepRecord(job_name, table_name, run_id)
        try:
            yield record
        except BaseException as error:
            record.status = (
                error.status if isinstance(error, LedgerhouseError) else "failed"
            )
            record.error_type = type(error).__name__
            record.error_text = str(error)
            record.failed_checks = (
                error.failed_checks if isinstance(error, ValidationError) else ()
            )
            raise
        finally:
            self.append(record)

    def records(self) -> DataFrame:
        recent_days = self._recent_days()
        compacted = self._read("compacted", self._days("compacted") - recent_days)
        return compacted.union(self._read("recent", recent_days))

    def records_of(self, job_name: str) -> DataFrame:
        return self.records().filter(F.col("job_name") == job_name)

    def latest(self) -> DataFrame:
        """Return the latest record for each job and table."""
        order_by = [F.desc("finished_at"), F.desc("record_id")]
        return first_per_key(self.records(), ["job_name", "table_name"], order_by)

    def as_job_log(self) -> DataFrame:
        """Convert the records to the start and finish events that the monitoring jobs read."""
        failed = F.col("error_type").isNotNull()
        start = F.struct(
            F.lit("INFO").alias("level"), F.lit("start").alias("event"), "inputs"
        )
        finish = F.struct(
            F.when(failed, "ERROR").otherwise("INFO").alias("level"),
            F.lit("finish").alias("event"),
            F.when(failed, "failed")
            .when(F.col("status") == "empty", "empty")
            .otherwise("succeeded")
            .alias("status"),
            F.col("rows_written").alias("rows"),
            F.col("error_text").alias("error"),
        )
        events = F.array(
            F.struct(
                F.col("started_at").alias("logged_at"),
                F.to_json(start).alias("message"),
            ),
            F.struct(
                F.col("finished_at").alias("logged_at"),
                F.to_json(finish).alias("message"),
            ),
        )
        return (
            self.records()
            .select("record_id", "job_name", "table_name", F.inline(events))
            .select(
                F.xxhash64("record_id", "message").alias("log_id"),
                F.xxhash64("record_id").alias("job_run_id"),
                "job_name",
                "table_name",
                "logged_at",
                "message",
            )
        )

    def _days(self, subfolder: str) -> set[str]:
        folders = self._storage.glob(f"{self.folder}/{subfolder}/day=*")
        return {folder.rpartition("=")[2] for folder in folders}

    def _recent_days(self) -> set[str]:
        return self._days("recent") - self._days("compacted")

    def _read(self, subfolder: str, days: set[str]) -> DataFrame:
        if not days:
            return create_small_dataframe(self.spark, [], RECORD_SCHEMA)
        reader = self.spark.read.schema(RECORD_SCHEMA).option("mode", "FAILFAST")
        folders = [f"{self.folder}/{subfolder}/day={day}" for day in days]
        return reader.load(folders, "json" if subfolder == "recent" else "parquet")
