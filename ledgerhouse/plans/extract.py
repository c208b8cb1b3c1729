"""Extract source data into the raw layer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ledgerhouse.errors import LedgerhouseError, SourceError
from ledgerhouse.operators.conform import cast_text_columns
from ledgerhouse.sinks.folders import QuarantineSplit, write_with_quarantine
from ledgerhouse.sinks.raw_layer import RawLayer, StoredRun
from ledgerhouse.sources.catalog import DeclaredSchemas
from ledgerhouse.sources.delimited import Dialect, read_delimited
from ledgerhouse.sources.procedures import ProcedureCall
from ledgerhouse.workspace import map_concurrently


def extract_procedure(
    table_name: str, call: ProcedureCall, raw_layer: RawLayer, schemas: DeclaredSchemas
) -> StoredRun | None:
    """Cast and archive a procedure result, making it the latest copy unless a newer one exists.

    No data is written until the result is fully fetched, so a failed or empty run leaves the latest
    copy unchanged. Every outcome is logged. Failures are re-raised, and an empty run returns None.
    """
    with raw_layer.log.step("extract", table_name, call.run_id) as step:
        previous_run = raw_layer.latest(table_name)
        step.rows_written = 0
        step.details.update(
            call=call.call_text, latest_run_id=previous_run and previous_run.run_id
        )
        try:
            result = call.fetch()
        except SourceError as error:
            step.rows_read = error.rows_fetched
            raise
        step.rows_read = result.row_count
        step.details.update(columns=list(result.column_names))

        text_df = result.as_text()
        if result.is_empty:
            step.status = "empty"
            return None
        typed_df = cast_text_columns(text_df, schemas.result_types(table_name))
        snapshot = raw_layer.archive(table_name, typed_df, call.run_id, call.started_at)
        latest_run = raw_layer.update_latest(table_name)
        is_current_run = snapshot.run_id == call.run_id
        step.status = "written" if is_current_run else "superseded"
        step.rows_written = snapshot.row_count if is_current_run else 0
        step.details.update(
            latest_run_id=latest_run.run_id,
            snapshot_path=snapshot.folder,
            latest_path=latest_run.folder,
        )
        return snapshot


def extract_procedures(
    calls_by_table: Mapping[str, Sequence[ProcedureCall]],
    raw_layer: RawLayer,
    schemas: DeclaredSchemas,
) -> dict[int, LedgerhouseError]:
    """Extract all tables concurrently, running each table's calls in order.

    A failed run does not stop the others. Returns source and data errors keyed by run ID. Any
    other error, such as unreachable storage, is raised after all runs have been attempted.
    """
    failures: dict[int, Exception] = {}

    def extract_table(table_name: str) -> None:
        for call in calls_by_table[table_name]:
            try:
                extract_procedure(table_name, call, raw_layer, schemas)
            except Exception as error:
                failures[call.run_id] = error

    map_concurrently(raw_layer.spark, extract_table, calls_by_table)
    for error in failures.values():
        if not isinstance(error, LedgerhouseError):
            raise error
    return failures


def ingest_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    output_location: str,
    dialect: Dialect = Dialect(),
) -> QuarantineSplit:
    """Ingest delimited files into the raw folder in one pass, quarantining malformed records."""
    split = write_with_quarantine(
        read_delimited(spark, path, schema, dialect), output_location, "raw"
    )
    return QuarantineSplit(
        split.good.drop("record_text", "file_name"), split.quarantined
    )
