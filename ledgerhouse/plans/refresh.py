"""End-to-end warehouse refresh (raw, stage, analytics and load), resumable at every step."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerhouse.errors import (
    ConfigurationError,
    SchemaError,
    SourceError,
    ValidationError,
)
from ledgerhouse.operators.conform import conform
from ledgerhouse.plans.changes import have_same_rows
from ledgerhouse.plans.checks import (
    RunValidationResult,
    validate_run,
    require_checks_passed,
)
from ledgerhouse.plans.extract import extract_procedures
from ledgerhouse.plans.layout import WarehouseLayout
from ledgerhouse.plans.outputs import OutputSteps
from ledgerhouse.runlog import StepRecord
from ledgerhouse.sinks.folders import replace_and_count
from ledgerhouse.sinks.month_stage import get_valid_months
from ledgerhouse.sinks.raw_layer import StoredRun
from ledgerhouse.sources.catalog import (
    RESULT_PREFIX,
    DeclaredSchemas,
    create_database,
    define_view,
    register_folder,
)
from ledgerhouse.sources.procedures import ProcedureCall
from ledgerhouse.storage import Storage
from ledgerhouse.workspace import (
    collect_control_rows,
    collect_distinct_values,
    map_concurrently,
)

LAYERS = ("raw", "stage", "analytics", "warehouse")


class WarehouseRefresh:
    """A warehouse refresh identified by ``refresh_id``. Rerunning it resumes where it stopped.

    ``opening_tables`` provide each staged table's schema and initial data before any extraction.
    ``calls`` are the procedure runs to apply. Tables within a layer are processed concurrently, and
    each layer is registered in the catalog before the next one reads it.
    """

    def __init__(
        self,
        spark: SparkSession,
        layout: WarehouseLayout,
        refresh_id: int,
        opening_tables: Mapping[str, DataFrame],
        calls: Mapping[str, Sequence[ProcedureCall]],
        schemas: DeclaredSchemas,
    ):
        layout.check()
        self.spark = spark
        self.layout = layout
        self.refresh_id = refresh_id
        self.opening_tables = opening_tables
        self.calls = {table: calls.get(table, ()) for table in layout.extracted_tables}
        self.schemas = schemas
        self.log = layout.log(spark)
        self.raw = layout.raw_layer(spark)
        self._earlier_steps: dict[tuple[str, str], Row] = {}

    def run(self, last_layer: str = LAYERS[-1]) -> None:
        """Refresh all layers up to and including ``last_layer``.

        If a call fails, the refresh continues with the available data and raises a ``SourceError``
        at the end; a rerun retries that call and all downstream steps. If a new run fails its
        checks, a ``SchemaError`` or ``ValidationError`` is raised before anything is staged, and
        no other refresh will apply any of the new runs.
        """
        if last_layer not in LAYERS:
            raise ConfigurationError(f"{last_layer} is none of the layers {LAYERS}")
        self.log.compact()
        self.raw.log.compact()
        self._earlier_steps = self._read_earlier_steps()
        source_error = None
        try:
            self._run_layer("raw", self.calls, self._extract, self._register_raw)
        except SourceError as error:
            source_error = error
        downstream_layers = self._run_stage, self._run_analytics, self._run_load
        for run_layer in downstream_layers[: LAYERS.index(last_layer)]:
            run_layer()
        if source_error:
            raise source_error

    def _run_stage(self) -> None:
        loads = self._admitted(self._pending_runs())
        initialized_tables = collect_distinct_values(self._stage_loads(), "table_name")
        if loads:
            self._earlier_steps = {}

        def stage_table(table: str, step: StepRecord) -> None:
            step.inputs = [f"raw.{table}"] if table in self.calls else []
            table_loads = {
                run: df for run, df in loads.items() if run.table_name == table
            }
            if f"stage.{table}" not in initialized_tables or self._opening_has_changed(
                table
            ):
                table_loads = {None: self.opening_tables[table], **table_loads}
            self._apply(table, table_loads)

        self._run_layer(
            "stage", self.layout.staged_tables, stage_table, self._register_staged
        )

    def _run_analytics(self) -> None:
        steps = OutputSteps(self.spark, self.layout)
        self._run_layer(
            "analytics", self.layout.outputs, steps.build, steps.register_built
        )

    def _run_load(self) -> None:
        layout = self.layout
        remote = self.layout.outside_warehouse
        steps = OutputSteps(self.spark, layout)
        register = None if remote else steps.register_target
        self._run_layer("warehouse", layout.outputs, steps.load, register)
        for name in layout.views:
            with self.log.step("view", f"warehouse.{name}", self.refresh_id):
                if remote:
                    remote.execute(
                        f"CREATE OR REPLACE VIEW {name} AS {layout.view_sql(name)}"
                    )
                else:
                    define_view(
                        self.spark,
                        layout.table("warehouse", name),
                        layout.view_sql(name),
                    )

    def _read_earlier_steps(self) -> dict[tuple[str, str], Row]:
        """Return each step's latest record, excluding outputs built before the stage changed."""
        records = self.log.records().filter(F.col("run_id") == self.refresh_id)
        steps = {}
        for step in sorted(
            collect_control_rows(records, "steps"), key=lambda row: row.finished_at
        ):
            if step.job_name == "stage_load":
                steps = {
                    key: record
                    for key, record in steps.items()
                    if key[0] in ("raw", "stage")
                }
            steps[step.job_name, step.table_name] = step
        return steps

    def _run_layer(
        self,
        layer: str,
        tables: Iterable[str],
        process_table: Callable[[str, StepRecord], None],
        register: Callable[[str], object] | None,
    ) -> None:
        """Run the layer's steps. Any other exception takes precedence over a ``SourceError``."""

        def run_step(table: str) -> SourceError | None:
            source_error = None
            previous_step = self._earlier_steps.get((layer, f"{layer}.{table}"))
            if not (previous_step and previous_step.status == "succeeded"):
                try:
                    with self.log.step(
                        layer, f"{layer}.{table}", self.refresh_id
                    ) as step:
                        process_table(table, step)
                except SourceError as error:
                    source_error = error
            # Register even if the step already succeeded: the catalog may not survive a restart.
            if register:
                register(table)
            return source_error

        create_database(
            self.spark, self.layout.database(layer), self.layout.folder(layer)
        )
        if errors := list(filter(None, map_concurrently(self.spark, run_step, tables))):
            raise SourceError("; ".join(map(str, errors)))

    def _extract(self, table: str, step: StepRecord) -> None:
        calls, previous_step = self.calls[table], self._earlier_steps.get(
            ("raw", step.table_name)
        )
        if previous_step and "failed_runs" in previous_step.details:
            failed_run_ids = json.loads(previous_step.details["failed_runs"])
            calls = [call for call in calls if call.run_id in failed_run_ids]
        failures = extract_procedures({table: calls}, self.raw, self.schemas)
        step.details["failed_runs"] = sorted(failures)
        if failures:
            messages = (
                f"run {run_id} of {table}: {error}"
                for run_id, error in failures.items()
            )
            raise SourceError("; ".join(messages))

    def _register_raw(self, table: str) -> None:
        if latest := self.raw.latest(table):
            database = self.layout.database("raw")
            register_folder(self.spark, database, RESULT_PREFIX + table, latest.folder)

    def _opening_has_changed(self, table: str) -> bool:
        """Check whether a full-load table that is never extracted differs from its seed data."""
        if table in self.calls or table not in self.layout.whole_tables:
            return False
        seed_df = self.opening_tables[table]
        folder = self.layout.table_folder("stage", table)
        has_files = Storage(self.spark, folder).has_match(f"{folder}/part-*")
        return not (
            has_files and have_same_rows(seed_df, self.spark.read.parquet(folder))
        )

    def _stage_loads(self) -> DataFrame:
        return self.log.records_of("stage_load").filter("status = 'succeeded'")

    def _pending_runs(self) -> list[StoredRun]:
        """Return the unstaged snapshots that no other refresh has rejected, oldest first.

        The latest copy is not enough, since it contains only the months of the last run.
        """
        rejections = self.log.records_of("gate").filter(
            F.col("status").isin(SchemaError.status, ValidationError.status)
            & (F.col("run_id") != self.refresh_id)
        )
        snapshot_names = F.explode(F.from_json("details.snapshots", "array<string>"))
        processed = (
            self._stage_loads().union(rejections).select(snapshot_names.alias("name"))
        )
        pending = (
            self.raw.snapshots()
            .filter(F.col("table_name").isin(self.layout.staged_tables))
            .join(
                processed,
                F.col("folder") == F.concat(F.lit(self.raw.location), "name"),
                "anti",
            )
        )
        runs = (
            StoredRun(**run.asDict())
            for run in collect_control_rows(pending, "pending runs")
        )
        return sorted(runs, key=lambda run: run.order)

    def _snapshot_names(self, runs: Iterable[StoredRun | None]) -> list[str]:
        return [run.folder.removeprefix(self.raw.location) for run in runs if run]

    def _admitted(self, runs: Sequence[StoredRun]) -> dict[StoredRun, DataFrame]:
        """Return each run's rows to stage, raising if any run fails its table's checks."""
        valid_dfs = {}
        if runs_to_check := [
            run for run in runs if run.table_name in self.layout.checks
        ]:
            with self.log.step("gate", "stage", self.refresh_id) as step:
                step.details["snapshots"] = self._snapshot_names(runs)
                results = map_concurrently(self.spark, self._check, runs_to_check)
                step.rows_read = sum(run.row_count for run in runs_to_check)
                step.details["bad_rows"] = sum(result.bad_rows for result in results)
                require_checks_passed(results, f"refresh {self.refresh_id}")
                valid_dfs = {result.run: result.valid for result in results}
        return {
            run: (
                valid_dfs[run]
                if run in valid_dfs
                else conform(self.raw.read(run), self._schema_of(run))
            )
            for run in runs
        }

    def _check(self, run: StoredRun) -> RunValidationResult:
        checks = self.layout.checks[run.table_name]
        location = self.layout.folder("checked")
        with self.log.step("check", f"raw.{run.table_name}", self.refresh_id) as step:
            result = validate_run(self.raw, run, self._schema_of(run), checks, location)
            step.rows_read, step.rows_written = (
                run.row_count,
                run.row_count - result.bad_rows,
            )
            step.details.update(run=run.run_id, column_findings=result.column_findings)
            return result

    def _schema_of(self, run: StoredRun) -> StructType:
        return self.opening_tables[run.table_name].schema

    def _apply(self, table: str, loads: Mapping[StoredRun | None, DataFrame]) -> None:
        """Stage loads in order, or only the last for a full-load table. Key None is the seed data."""
        if month_column := self.layout.monthly_tables.get(table):
            stage = self.layout.month_stage(self.spark, table)
            for run, df in loads.items():
                with self.log.step(
                    "stage_load", f"stage.{table}", self.refresh_id
                ) as step:
                    step.details["snapshots"] = self._snapshot_names([run])
                    load_name = f"run_{run.run_id}_{run.stamp}" if run else "opening"
                    stage.replace_months(df, month_column, load_name)
                    if run:
                        step.details["months"] = get_valid_months(df, month_column)
        elif loads:
            with self.log.step("stage_load", f"stage.{table}", self.refresh_id) as step:
                step.details["snapshots"] = self._snapshot_names(loads)
                *_, df = loads.values()
                folder = self.layout.table_folder("stage", table)
                step.rows_written = replace_and_count(df, folder)

    def _register_staged(self, table: str) -> None:
        database = self.layout.database("stage")
        if table in self.layout.monthly_tables:
            stage = self.layout.month_stage(self.spark, table)
            stage.register(database, self.opening_tables[table].schema)
        else:
            register_folder(
                self.spark, database, table, self.layout.table_folder("stage", table)
            )
