"""Incrementally extract, stage and publish only the months that changed at the source."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerhouse.functions.months import is_valid_month
from ledgerhouse.ledger import LEDGER_SCHEMA
from ledgerhouse.operators.conform import conform
from ledgerhouse.plans.publish import publish_fact_rows, delete_empty_months
from ledgerhouse.runlog import RunLog, StepRecord
from ledgerhouse.sinks.month_stage import MonthStage, month_partition_filter
from ledgerhouse.sinks.versions import VersionedFolder
from ledgerhouse.sources.procedure_client import Procedure
from ledgerhouse.sources.procedures import call_procedure
from ledgerhouse.storage import child_folder
from ledgerhouse.workspace import collect_distinct_values, materialize

_MONTH_COUNTS_SCHEMA = "month int, row_count bigint"


@dataclass(frozen=True)
class IncrementalRefresh:
    """Syncs the staged months of ``table`` and the fact table ``target_table`` with the source.

    ``build`` transforms staged rows into fact rows and must process each month independently.
    Staged data, logs and the checkpoint are stored under ``location``. The checkpoint holds the
    source row count for each month and is saved only after publishing, so the next refresh picks
    up any work left by an interrupted one.
    """

    spark: SparkSession
    table: str
    location: str
    target_table: str
    build: Callable[[DataFrame], DataFrame]
    schema: str = LEDGER_SCHEMA
    month_column: str = "process_month"

    @property
    def log(self) -> RunLog:
        return RunLog(self.spark, f"{self.location}/logs")

    def run(
        self, refresh_id: int, procedure: Procedure, month_counts_df: DataFrame
    ) -> list[int]:
        """Call ``procedure`` for each valid month whose row count changed, and return those months.

        ``month_counts_df`` has two columns: the month and its current source row count.
        """
        checkpoint = VersionedFolder(
            self.spark,
            child_folder(f"{self.location}/progress", self.table),
            _MONTH_COUNTS_SCHEMA,
        )
        with self.log.step("refresh_months", self.table, refresh_id) as step:
            typed_df = conform(
                month_counts_df.toDF("month", "row_count"), _MONTH_COUNTS_SCHEMA
            )
            valid_counts_df = materialize(typed_df.filter(is_valid_month("month")))
            changed_months = collect_distinct_values(
                valid_counts_df.subtract(checkpoint.read()), "month"
            )
            step.details["months"] = changed_months
            if changed_months:
                step.rows_read = self._stage(refresh_id, procedure, changed_months)
            if changed_months or not self.spark.catalog.tableExists(self.target_table):
                self._publish(changed_months)
                checkpoint.replace(valid_counts_df)
            return changed_months

    def staged(self) -> DataFrame:
        """Return the staged rows, including the ``year`` and ``month`` partition columns."""
        return self._month_stage.read(StructType.fromDDL(self.schema))

    @property
    def _month_stage(self) -> MonthStage:
        return MonthStage(self.spark, f"{self.location}/stage", self.table)

    def _stage(self, refresh_id: int, procedure: Procedure, months: list[int]) -> int:
        result = call_procedure(self.spark, procedure, [[month] for month in months])
        row_counts, log = result.rows_by_call(), self.log
        for call_index, month in enumerate(months):
            record = StepRecord(
                "call", self.table, refresh_id, details={"arguments": [month]}
            )
            record.rows_read = row_counts.get(call_index, 0)
            log.append(record)
        typed_df = conform(result.as_text(), self.schema)
        # Skip the rebalance: each call already wrote its month to a separate file.
        self._month_stage.replace_months(typed_df, self.month_column, rebalance=False)
        return result.row_count

    def _publish(self, months: list[int]) -> None:
        staged_df = self.staged().filter(month_partition_filter(months))
        fact_df = self.build(staged_df.drop("year", "month"))
        if not self.spark.catalog.tableExists(self.target_table):
            # Skip materializing: an initial load has no months to delete, so fact_df is used once.
            publish_fact_rows(fact_df, self.target_table, self.month_column)
            return
        fact_df = materialize(fact_df)
        publish_fact_rows(fact_df, self.target_table, self.month_column)
        delete_empty_months(fact_df, self.target_table, self.month_column, months)
