"""Define the warehouse layout: tables per layer, data quality checks and views."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.analytics.contracts import build_contract_dimension
from ledgerhouse.analytics.customers import build_customer_dimension
from ledgerhouse.analytics.fact import (
    FACT_TABLES,
    FactRules,
    FactSources,
    build_ledger_fact,
)
from ledgerhouse.errors import ConfigurationError
from ledgerhouse.operators.sql_steps import run_sql
from ledgerhouse.plans.checks import TableChecks
from ledgerhouse.runlog import RunLog
from ledgerhouse.sinks.month_stage import MonthStage
from ledgerhouse.sinks.raw_layer import RawLayer
from ledgerhouse.sinks.remote import RemoteWarehouse
from ledgerhouse.sources.catalog import qualified_table_name
from ledgerhouse.storage import child_folder

_TABLE_PLACEHOLDER_PATTERN = re.compile(r"\{([A-Za-z_]\w*)\}")


@dataclass(frozen=True)
class OutputTable:
    """An analytics table, built by passing the staged ``inputs`` to ``build`` in order.

    A table with a ``month_column`` is a fact table and is published by month; any other table is
    fully reloaded. Set ``monthwise`` if each output month depends only on the same month of its
    monthly inputs. Only changed months are then rebuilt, provided that the other inputs and the
    ``definition`` are unchanged.
    """

    inputs: Sequence[str]
    build: Callable[..., DataFrame]
    month_column: str | None = None
    monthwise: bool = False
    definition: str = ""

    @classmethod
    def from_sql(
        cls,
        sql: str,
        inputs: Sequence[str],
        month_column: str | None = None,
        monthwise: bool = False,
    ) -> OutputTable:
        def build(*input_dfs: DataFrame) -> DataFrame:
            return run_sql(input_dfs[0].sparkSession, sql, dict(zip(inputs, input_dfs)))

        return cls(inputs, build, month_column, monthwise, sql)


STANDARD_OUTPUTS = {
    "fact_ledger": OutputTable(
        FACT_TABLES,
        lambda *input_dfs: build_ledger_fact(FactSources(*input_dfs)),
        "process_month",
        monthwise=True,
        definition=repr(FactRules()),
    ),
    "dim_customer": OutputTable(
        ("customer_data", "transaction_data"), build_customer_dimension
    ),
    "dim_product": OutputTable(
        ("product_info",),
        lambda df: df.withColumnRenamed("product_year", "product_annum"),
    ),
    "dim_contract": OutputTable(
        ("customer_data", "special_customer_data", "partner_info"),
        build_contract_dimension,
    ),
}


def get_standard_outputs(*names: str) -> dict[str, OutputTable]:
    return {name: STANDARD_OUTPUTS[name] for name in names}


@dataclass(frozen=True)
class WarehouseLayout:
    """The tables in each layer and their storage locations.

    Layer L is stored under ``<location>/L`` and registered in the database ``<name>_L``. If
    ``outside_warehouse`` is set, the final layer is loaded into that remote database instead.
    ``checks`` is keyed by table name. ``views`` holds SQL queries in which a ``{name}``
    placeholder refers to an output or an earlier view.
    """

    name: str
    location: str
    extracted_tables: Sequence[str] = (
        "customer_data",
        "special_customer_data",
        "partner_info",
        "transaction_data",
    )
    whole_tables: Sequence[str] = (*FACT_TABLES[1:], "product_info")
    monthly_tables: Mapping[str, str] = field(
        default_factory=lambda: {"transaction_data": "process_month"}
    )
    outputs: Mapping[str, OutputTable] = field(
        default_factory=lambda: get_standard_outputs(
            "fact_ledger", "dim_customer", "dim_product"
        )
    )
    checks: Mapping[str, TableChecks] = field(default_factory=dict)
    views: Mapping[str, str] = field(default_factory=dict)
    outside_warehouse: RemoteWarehouse | None = None

    def check(self) -> None:
        for name, output in self.outputs.items():
            if not output.inputs or not set(output.inputs) <= set(self.staged_tables):
                raise ConfigurationError(f"the inputs of {name} must be staged tables")
            if output.monthwise and not output.month_column:
                raise ConfigurationError(
                    f"{name} is monthwise, so it needs a month_column"
                )
        for table in self.checks:
            if table not in self.extracted_tables or table not in self.staged_tables:
                raise ConfigurationError(
                    f"{table} has checks, so it must be extracted and staged"
                )
        known_names = set(self.outputs)
        for name, sql in self.views.items():
            if (
                unknown_names := set(_TABLE_PLACEHOLDER_PATTERN.findall(sql))
                - known_names
            ):
                raise ConfigurationError(
                    f"view {name} reads the unknown {', '.join(unknown_names)}"
                )
            known_names.add(name)

    def view_sql(self, name: str) -> str:
        def resolve_placeholder(match: re.Match) -> str:
            return (
                match[1]
                if self.outside_warehouse
                else self.table("warehouse", match[1])
            )

        return _TABLE_PLACEHOLDER_PATTERN.sub(resolve_placeholder, self.views[name])

    @property
    def staged_tables(self) -> list[str]:
        return [*self.monthly_tables, *self.whole_tables]

    def folder(self, layer: str) -> str:
        return f"{self.location}/{layer}"

    def table_folder(self, layer: str, table: str) -> str:
        return child_folder(self.folder(layer), table)

    def database(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def table(self, layer: str, table: str) -> str:
        return qualified_table_name(self.database(layer), table)

    def raw_layer(self, spark: SparkSession) -> RawLayer:
        return RawLayer(spark, self.folder("raw"), keep_every_run=True)

    def month_stage(self, spark: SparkSession, table: str) -> MonthStage:
        return MonthStage(spark, self.folder("stage"), table)

    def log(self, spark: SparkSession) -> RunLog:
        return RunLog(spark, self.folder("logs"))
