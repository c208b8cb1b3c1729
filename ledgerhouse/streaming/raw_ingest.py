"""Streaming ingestion that casts procedure result rows to their declared types."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.operators.conform import cast_and_list_failures
from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.sinks.folders import read_with_schema_of, replace_partitions
from ledgerhouse.sources.recordings import Recording, is_well_formed_run
from ledgerhouse.storage import child_folder
from ledgerhouse.streaming.job import StreamJob
from ledgerhouse.streaming.tables import LayeredTable
from ledgerhouse.workspace import collect_control_rows, map_concurrently

_METADATA_PREFIX = "ingest__"


class RawIngest(StreamJob):
    """Routes each row to its table's raw or quarantine partition, or discards it, with counts per run.

    A row is quarantined if any of its cells fails to cast, and discarded if its run is unknown,
    failed or has invalid column names. Only the runs and the catalog of ``recording`` are used.
    Tables are partitioned by batch ID, so a replayed batch overwrites its previous output::

        tables/<table>/ingest__destination=raw/ingest__batch_id=0/
        tables/<table>/ingest__destination=quarantine/ingest__batch_id=0/

    Metadata columns, such as a quarantined row's ``ingest__cells`` and ``ingest__failed_columns``,
    use the ``ingest__`` prefix. Source columns that already start with it are prefixed again to
    avoid name collisions.
    """

    input_schema = "row_id bigint, run_id bigint, cells array<string>"
    counts_schema = """
        run_id bigint, destination string, table_name string, row_count bigint, failed_cells bigint
    """

    def __init__(self, spark: SparkSession, location: str, recording: Recording):
        super().__init__(spark, location)
        self.recording = recording
        self.schemas = recording.schemas
        self.table_columns = _get_columns_by_table(recording.sound())
        self.counts = LayeredTable(
            spark,
            f"{location}/counts",
            self.counts_schema,
            condense=lambda df: df.groupBy("run_id", "destination", "table_name").agg(
                *(F.sum(name).alias(name) for name in ("row_count", "failed_cells"))
            ),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        def ingest_table(table: str) -> DataFrame:
            return self._ingest(table, batch, batch_id)

        ingested_dfs = map_concurrently(self.spark, ingest_table, self.table_columns)
        counts_df = (
            reduce(DataFrame.union, ingested_dfs, self._discarded(batch))
            .groupBy("run_id", "destination", "table_name")
            .agg(
                F.count("*").alias("row_count"),
                F.sum("failed_cells").alias("failed_cells"),
            )
        )
        self.counts.add(counts_df, batch_id)

    def read(self) -> DataFrame:
        return self.counts.read()

    def table_folder(self, table: str) -> str:
        return child_folder(f"{self.location}/tables", table)

    def _ingest(self, table: str, batch: DataFrame, batch_id: int) -> DataFrame:
        """Cast and write one table's rows in a single pass, and return each row's destination."""
        escaped_names = {
            name: _escape_column_name(name) for name in self.table_columns[table]
        }
        declared_types = self.schemas.result_types(table)
        target_types = {
            _escape_column_name(name): data_type
            for name, data_type in declared_types.items()
        }
        run_id_col, cells_col, failures_col, destination_col, batch_id_col = (
            _METADATA_PREFIX + name
            for name in ("run_id", "cells", "failed_columns", "destination", "batch_id")
        )
        text_df = (
            self.recording.sound()
            .with_rows(batch)
            .text_rows(table, escaped_names, _METADATA_PREFIX)
        )
        has_cast_failures = F.size(failures_col) > 0
        routed_df = cast_and_list_failures(
            text_df, target_types, failures_col
        ).withColumns(
            {
                cells_col: F.when(has_cast_failures, F.col(cells_col)),
                destination_col: F.when(has_cast_failures, "quarantine").otherwise(
                    "raw"
                ),
                batch_id_col: F.lit(batch_id),
            }
        )
        folder = self.table_folder(table)
        replace_partitions(
            routed_df, folder, [destination_col, batch_id_col], rebalance=False
        )
        return (
            read_with_schema_of(routed_df, folder)
            .filter(F.col(batch_id_col) == batch_id)
            .select(run_id_col, destination_col, F.lit(table), F.size(failures_col))
        )

    def _discarded(self, batch: DataFrame) -> DataFrame:
        runs_df = self.recording.runs.select(
            "run_id", "table_name", is_well_formed_run().alias("is_sound")
        )
        return (
            skew_safe_join(batch, runs_df, ["run_id"], "left")
            .filter("is_sound IS NOT TRUE")
            .selectExpr(
                "run_id",
                "'discarded' AS destination",
                "table_name",
                "0 AS failed_cells",
            )
        )


def _escape_column_name(source_column: str) -> str:
    return (
        _METADATA_PREFIX + source_column
        if source_column.startswith(_METADATA_PREFIX)
        else source_column
    )


def _get_columns_by_table(recording: Recording) -> dict[str, list[str]]:
    """Return each table's columns across all of its runs, ordered by their lowest position."""
    positions_df = (
        recording.run_columns()
        .fillna({"column_name": ""})
        .groupBy("table_name", "column_name")
        .agg(F.min("position").alias("position"))
        .select("table_name", "position", "column_name")
    )
    columns_by_table = defaultdict(list)
    for table, _, column in sorted(
        collect_control_rows(positions_df, "result columns")
    ):
        columns_by_table[table] += [column] if column else []
    return dict(columns_by_table)
