"""Settings for source procedures, the tables in each layer and storage locations.

See ``config/warehouse.toml`` for a documented example.
"""

from __future__ import annotations

import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from pathlib import Path
from pkgutil import resolve_name
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from ledgerhouse.errors import ConfigurationError
from ledgerhouse.plans.checks import TableChecks
from ledgerhouse.plans.layout import STANDARD_OUTPUTS, OutputTable, WarehouseLayout
from ledgerhouse.plans.refresh import WarehouseRefresh
from ledgerhouse.runlog import utc_now
from ledgerhouse.sinks.remote import RemoteWarehouse
from ledgerhouse.sources.catalog import DeclaredSchemas
from ledgerhouse.sources.procedure_client import DatabaseProcedure
from ledgerhouse.sources.procedures import ProcedureCall, call_procedure
from ledgerhouse.sources.recordings import Recording
from ledgerhouse.sources.tables import read_table, read_tables_by_name

Section = TypeVar("Section")
_SECTIONS = {"environments", "procedures", "checks", "stage", "outputs", "views"}


@dataclass(frozen=True)
class Environment:
    """A deployment environment, such as development or production.

    ``connect`` names a function (``module:function``) that opens a DB-API connection to the source.
    If it is unset, the calls recorded in ``data_dir`` are replayed. ``warehouse`` holds the
    ``connect`` and ``copy_statement`` settings for loading an external warehouse.
    """

    name: str
    location: str
    data_dir: str
    connect: str | None = None
    max_connections: int | None = None
    catalog_database: str | None = None
    warehouse: Mapping[str, str] | None = None


@dataclass(frozen=True)
class ProcedureSettings:
    """The statement that extracts a table, and the argument lists for its parallel calls."""

    statement: str
    arguments: Sequence[Sequence[Any]] = ((),)


@dataclass(frozen=True)
class StageSettings:
    whole_tables: Sequence[str] = ()
    monthly_tables: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Settings:
    environment: Environment
    procedures: Mapping[str, ProcedureSettings]
    stage: StageSettings
    outputs: Mapping[str, OutputTable]
    checks: Mapping[str, TableChecks] = field(default_factory=dict)
    views: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.layout.check()

    @classmethod
    def load(cls, path: str | Path, environment: str) -> Settings:
        """Load settings from a TOML file, raising ``ConfigurationError`` if it is invalid."""
        try:
            config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise ConfigurationError(f"cannot read {path}: {error}") from error
        if unknown := set(config) - _SECTIONS:
            raise ConfigurationError(
                f"{path} has unknown sections: {', '.join(sorted(unknown))}"
            )
        if environment not in config.get("environments", {}):
            raise ConfigurationError(f"{path} has no environment {environment}")
        return cls(
            _parse_section(
                environment, Environment, config["environments"][environment]
            ),
            {
                table: _parse_section(table, ProcedureSettings, entries)
                for table, entries in config.get("procedures", {}).items()
            },
            _parse_section("stage", StageSettings, config.get("stage", {})),
            {
                name: _parse_output(name, entries)
                for name, entries in config.get("outputs", {}).items()
            },
            {
                table: _parse_section(table, TableChecks, entries)
                for table, entries in config.get("checks", {}).items()
            },
            config.get("views", {}),
        )

    def with_call(
        self,
        table: str,
        arguments: Sequence[Sequence[Any]] = (),
        statement: str | None = None,
    ) -> Settings:
        """Return a copy with one table's procedure arguments or statement overridden."""
        procedure_settings = (
            self.procedures.get(table) or statement and ProcedureSettings(statement)
        )
        if not procedure_settings:
            raise ConfigurationError(f"the settings have no procedure for {table}")
        updated = ProcedureSettings(
            statement or procedure_settings.statement,
            arguments or procedure_settings.arguments,
        )
        return replace(self, procedures={**self.procedures, table: updated})

    @property
    def layout(self) -> WarehouseLayout:
        warehouse_config = self.environment.warehouse
        return WarehouseLayout(
            self.environment.name,
            self.environment.location,
            extracted_tables=list(self.procedures),
            whole_tables=self.stage.whole_tables,
            monthly_tables=self.stage.monthly_tables,
            outputs=self.outputs,
            checks=self.checks,
            views=self.views,
            outside_warehouse=warehouse_config
            and _parse_section("warehouse", outside_warehouse, warehouse_config),
        )

    def schemas(self, spark: SparkSession) -> DeclaredSchemas:
        if database := self.environment.catalog_database:
            return DeclaredSchemas.from_database(spark, database)
        catalog_columns = read_table(
            spark, self.environment.data_dir, "catalog_columns"
        )
        return DeclaredSchemas.from_rows(catalog_columns)

    def calls(self, spark: SparkSession, run_id: int) -> dict[str, list[ProcedureCall]]:
        """Return each table's live call for ``run_id``, or else its unprocessed recorded calls."""
        if not self.procedures:
            return {}
        if self.environment.connect:
            return {
                table: [self._live_call(spark, table, run_id)]
                for table in self.procedures
            }
        extract_log = self.layout.raw_layer(spark).log.records_of("extract")
        processed = extract_log.filter(
            "error_type IS NULL OR error_type IN ('SourceError', 'SchemaError')"
        )
        pending_calls = (
            Recording.read(spark, self.environment.data_dir).without(processed).calls()
        )
        return {table: pending_calls.get(table, []) for table in self.procedures}

    def refresh(self, spark: SparkSession, refresh_id: int) -> WarehouseRefresh:
        layout = self.layout
        initial_tables = read_tables_by_name(
            spark, self.environment.data_dir, *layout.staged_tables
        )
        calls = self.calls(spark, refresh_id)
        return WarehouseRefresh(
            spark, layout, refresh_id, initial_tables, calls, self.schemas(spark)
        )

    def _live_call(self, spark: SparkSession, table: str, run_id: int) -> ProcedureCall:
        procedure_settings = self.procedures[table]
        environment = self.environment
        procedure = DatabaseProcedure(
            resolve_function(environment.connect), procedure_settings.statement
        )
        fetch = partial(
            call_procedure,
            spark,
            procedure,
            procedure_settings.arguments,
            environment.max_connections,
        )
        return ProcedureCall(run_id, procedure_settings.statement, utc_now(), fetch)


def _parse_section(
    name: str, factory: Callable[..., Section], entries: Mapping[str, Any]
) -> Section:
    try:
        return factory(**entries)
    except TypeError as error:
        raise ConfigurationError(f"settings of {name}: {error}") from error


def resolve_function(name: str) -> Callable[[], Any]:
    """Resolve a ``module:function`` reference to a callable."""
    try:
        return resolve_name(name)
    except (ImportError, AttributeError, ValueError) as error:
        raise ConfigurationError(f"cannot find {name}: {error}") from error


def outside_warehouse(connect: str, copy_statement: str) -> RemoteWarehouse:
    return RemoteWarehouse(
        lambda: resolve_function(connect)(),
        lambda table, folder: copy_statement.format(table=table, folder=folder),
    )


def _parse_output(name: str, entries: Mapping[str, Any]) -> OutputTable:
    if entries:
        return _parse_section(name, OutputTable.from_sql, entries)
    if name not in STANDARD_OUTPUTS:
        raise ConfigurationError(
            f"output {name} is not built in, so it needs sql and inputs"
        )
    return STANDARD_OUTPUTS[name]
