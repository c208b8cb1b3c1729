"""Scratch storage that survives executor loss, and safe data transfer to and from the driver."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerhouse.errors import ConfigurationError
from ledgerhouse.storage import Storage

MAX_CONTROL_ROWS = 200_000
MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")

_owned_folders: list[str] = []


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every machine can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder that all machines share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerhouse-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def unique_name(prefix: str) -> str:
    """Generate a folder or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Allocate a unique folder path in shared storage, grouped by application ID for cleanup."""
    app_id = spark.sparkContext.applicationId
    folder = f"{get_shared_folder(spark)}/ledgerhouse/{app_id}/{unique_name(prefix)}"
    _owned_folders.append(folder)
    return folder


def delete_owned_folder(spark: SparkSession, folder: str, within: str = "") -> None:
    """Delete a folder this run allocated with :func:`new_folder`, or only its subfolder ``within``."""
    if folder not in _owned_folders or ".." in within.split("/"):
        raise ConfigurationError(f"{folder}/{within} was not made by this run")
    Storage(spark, folder).remove(f"{folder}/{within}")


@contextmanager
def working_folders(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that any thread of this process allocated since entry."""
    initial_count = len(_owned_folders)
    try:
        yield
    finally:
        for folder in _owned_folders[initial_count:]:
            delete_owned_folder(spark, folder)
        del _owned_folders[initial_count:]


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and return a DataFrame that reads them back.

    This truncates lineage in a way that survives executor loss. It also gives the planner the
    actual size of a derived table, so a join broadcasts it if and only if it is small.
    """
    spark = rows.sparkSession
    folder = new_folder(spark, "rows")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def collect_control_rows(
    rows: DataFrame, description: str, limit: int = MAX_CONTROL_ROWS
) -> list[Row]:
    """Collect a small set of control rows, such as a job's months or pending loads, to the driver.

    Do not use this for data that grows with history. Exceeding ``limit`` rows raises an error
    rather than truncating the result.
    """
    collected_rows = rows.limit(limit + 1).collect()
    if len(collected_rows) > limit:
        raise ConfigurationError(f"more than {limit} {description}; split the job")
    return collected_rows


def collect_distinct_values(rows: DataFrame, column: str) -> list[Any]:
    """Return the distinct values of a low-cardinality column (e.g. month), ascending, nulls first."""
    distinct_rows = collect_control_rows(
        rows.select(column).distinct(), f"values of {column}"
    )
    return sorted(
        (row[0] for row in distinct_rows), key=lambda value: (value is not None, value)
    )


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of control records whose size is known to the planner."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(list(records), schema=to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def materialize_control_dataframe(rows: DataFrame, description: str) -> DataFrame:
    """Materialize control rows on the driver for a broadcast join, enforcing the row limit."""
    records = (row.asDict() for row in collect_control_rows(rows, description))
    return create_small_dataframe(rows.sparkSession, records, rows.schema)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to independent items concurrently so small tables do not leave the cluster idle.

    Every item is attempted; the first failure is raised after all have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_jobs_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent zero-argument jobs with :func:`map_concurrently`."""
    return map_concurrently(spark, lambda job: job(), jobs)
