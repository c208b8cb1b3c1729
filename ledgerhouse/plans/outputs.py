"""Refresh steps that build output tables from staged data and load them into the warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.plans.changes import get_changed_months
from ledgerhouse.plans.layout import WarehouseLayout
from ledgerhouse.plans.publish import (
    publish_dimension_rows,
    publish_fact,
    delete_empty_months,
    verify_row_count,
)
from ledgerhouse.runlog import StepRecord
from ledgerhouse.sinks.folders import replace_and_count, replace_partitions
from ledgerhouse.sinks.month_stage import month_partition_filter
from ledgerhouse.sinks.warehouse import with_warehouse_types
from ledgerhouse.sources.catalog import register_folder
from ledgerhouse.workspace import collect_distinct_values, materialize


@dataclass(frozen=True)
class OutputSteps:
    """Builds and loads output tables by name. Incremental steps log the months they process."""

    spark: SparkSession
    layout: WarehouseLayout

    def build(self, name: str, step: StepRecord) -> None:
        output = self.layout.outputs[name]
        folder = self.layout.table_folder("analytics", name)
        step.inputs = [f"stage.{table}" for table in output.inputs]
        partition_by = self._partitions(name)
        if output.monthwise:
            step.details["definition"] = output.definition
            months = get_changed_months(self.layout.log(self.spark), step, "stage_load")
            if months is not None:
                rebuilt_df = materialize(self._computed(name, months))
                # A month that is now empty would leave a stale partition, so it forces a full rebuild.
                if collect_distinct_values(rebuilt_df, output.month_column) == months:
                    replace_partitions(rebuilt_df, folder, partition_by)
                    step.rows_written, step.details["months"] = (
                        rebuilt_df.count(),
                        months,
                    )
                    return
        step.rows_written = replace_and_count(
            self._computed(name), folder, partition_by
        )

    def register_built(self, name: str) -> None:
        register_folder(
            self.spark,
            self.layout.database("analytics"),
            name,
            self.layout.table_folder("analytics", name),
            self._partitions(name),
            self._computed(name).schema,
        )

    def load(self, name: str, step: StepRecord) -> None:
        """Load the months rebuilt since the last load, or do a full load, and verify row counts."""
        step.inputs = [f"analytics.{name}"]
        df = self.spark.table(self.layout.table("analytics", name))
        remote_warehouse = self.layout.outside_warehouse
        output = self.layout.outputs[name]
        step.details["definition"] = "outside" if remote_warehouse else "catalog"
        month_column, months = output.month_column, None
        if output.monthwise:
            months = get_changed_months(self.layout.log(self.spark), step, "analytics")
        if months is None:
            months = self._staged_months(name)
        else:
            df = df.filter(F.col(month_column).isin(months))
            step.details["months"] = months

        if remote_warehouse and month_column:
            step.rows_written = remote_warehouse.load_fact(
                df, name, month_column, months
            )
        elif remote_warehouse:
            step.rows_written = remote_warehouse.load_dimension(df, name)
        else:
            target_table = self.register_target(name)
            if month_column:
                publish_fact(
                    self.spark,
                    df,
                    target_table,
                    month_column,
                    rebalance=not output.monthwise,
                )
                delete_empty_months(df, target_table, month_column, months)
            else:
                publish_dimension_rows(df, target_table)
            step.rows_written = verify_row_count(df, target_table, month_column)

    def register_target(self, name: str) -> str:
        """Register the warehouse table if needed, keeping any existing data, and return its name."""
        target_table = self.layout.table("warehouse", name)
        if self.spark.catalog.tableExists(target_table):
            return target_table
        month_column = self.layout.outputs[name].month_column
        df = self.spark.table(self.layout.table("analytics", name))
        return register_folder(
            self.spark,
            self.layout.database("warehouse"),
            name,
            self.layout.table_folder("warehouse", name),
            partition_by=[month_column] if month_column else [],
            schema=with_warehouse_types(df, decode_binary=not month_column).schema,
        )

    def _partitions(self, name: str) -> list[str]:
        output = self.layout.outputs[name]
        return [output.month_column] if output.monthwise else []

    def _computed(self, name: str, months: list[int] | None = None) -> DataFrame:
        def read_staged_table(table: str) -> DataFrame:
            df = self.spark.table(self.layout.table("stage", table))
            filter_by_month = months is not None and table in self.layout.monthly_tables
            return df.filter(month_partition_filter(months)) if filter_by_month else df

        output = self.layout.outputs[name]
        return output.build(*map(read_staged_table, output.inputs))

    def _staged_months(self, name: str) -> list[int]:
        """Return the staged months an output was built from, even those that produced no rows."""
        output = self.layout.outputs[name]
        return [
            month
            for table, month_column in self.layout.monthly_tables.items()
            if table in output.inputs and month_column == output.month_column
            for month in self.layout.month_stage(self.spark, table).months()
        ]
