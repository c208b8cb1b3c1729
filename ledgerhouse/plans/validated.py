"""A load gated on data quality: ingest, cleanse, validate, publish."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerhouse.errors import SchemaError, SourceError, ValidationError
from ledgerhouse.functions.months import is_valid_month
from ledgerhouse.ledger import LEDGER_SCHEMA
from ledgerhouse.operators.cleansing import deduplicate_keep_first, trim_columns
from ledgerhouse.operators.conform import cast_text_columns, conform
from ledgerhouse.quality.rules import build_not_null_rules, with_violations
from ledgerhouse.runlog import RunLog
from ledgerhouse.sinks.folders import replace_and_count, write_with_quarantine
from ledgerhouse.sinks.warehouse import ensure_table, replace_table_partitions
from ledgerhouse.sources.procedures import ProcedureCall
from ledgerhouse.workspace import map_concurrently

_FETCH_ORDER_COLUMN = "_fetch_order"


@dataclass(frozen=True)
class LoadPolicy:
    """Schema, cleansing and validation settings for a table. The defaults are for the ledger."""

    schema: str = LEDGER_SCHEMA
    key: str = "line_id"
    month_column: str = "process_month"
    trim: tuple[str, ...] = ("customer_id",)
    required: tuple[str, ...] = (
        "line_id",
        "account_id",
        "balance_currency_id",
        "amount_balance",
    )
    max_bad_percent: int = 10


@dataclass(frozen=True)
class ValidatedLoad:
    """Loads procedure runs into a table via ``raw``, ``transformed`` and ``validated`` folders.

    Each step reads the persisted output of earlier steps, so it can be run or retried
    independently. Each step is recorded in the run log under ``location``.
    """

    spark: SparkSession
    location: str
    target_table: str
    column_types: Mapping[str, str]
    policy: LoadPolicy = LoadPolicy()

    @cached_property
    def log(self) -> RunLog:
        return RunLog(self.spark, f"{self.location}/logs")

    def run(self, calls: Sequence[ProcedureCall]) -> None:
        """Prepare all runs concurrently, then publish the valid ones in the order given."""
        schema = StructType.fromDDL(f"run_id bigint, {self.policy.schema}")
        ensure_table(self.spark, self.target_table, schema, [self.policy.month_column])
        for call, has_passed in zip(
            calls, map_concurrently(self.spark, self._prepare, calls)
        ):
            if has_passed:
                self.publish(call.run_id)

    def ingest(self, call: ProcedureCall) -> bool:
        """Write a run's typed rows and log any schema drift. Return False if the run is empty."""
        with self.log.step("ingest", self.target_table, call.run_id) as step:
            result = call.fetch()
            step.rows_read = result.row_count
            text_df = result.as_text(f"row_id AS {_FETCH_ORDER_COLUMN}")
            if result.is_empty:
                step.status = "empty"
                return False
            step.details.update(
                _detect_column_drift(result.column_names, list(self.column_types))
            )
            typed_df = cast_text_columns(text_df, self.column_types)
            step.rows_written = replace_and_count(
                typed_df, self._folder("raw", call.run_id)
            )
            if step.rows_written != step.rows_read:
                raise ValidationError(f"run {call.run_id}", ["row_count"])
            return True

    def cleanse(self, run_id: int) -> None:
        """Deduplicate by key, keeping the first fetched row, and trim the configured columns."""
        with self.log.step("cleanse", self.target_table, run_id) as step:
            deduplicated = deduplicate_keep_first(
                self._raw(run_id), self.policy.key, _FETCH_ORDER_COLUMN
            )
            cleansed = trim_columns(
                deduplicated.drop(_FETCH_ORDER_COLUMN),
                self.policy.trim,
                empty_to_null=True,
            )
            step.rows_written = replace_and_count(
                cleansed, self._folder("transformed", run_id)
            )

    def validate(self, run_id: int) -> None:
        """Quarantine bad rows. Reject the run if there are too many or counts do not reconcile."""
        with self.log.step("validate", self.target_table, run_id) as step:
            rules = {
                **build_not_null_rules(self.policy.required),
                "invalid_month": ~is_valid_month(self.policy.month_column),
            }
            cleansed = self.spark.read.schema(self.policy.schema).parquet(
                self._folder("transformed", run_id)
            )
            split = write_with_quarantine(
                with_violations(cleansed, rules), self._folder("validated", run_id)
            )
            valid_count = split.good.count()
            bad_count = split.quarantined.count()
            duplicates_expr = F.count(self.policy.key) - F.count_distinct(
                self.policy.key
            )
            raw_count, duplicate_count = (
                self._raw(run_id).select(F.count("*"), duplicates_expr).first()
            )

            step.rows_read, step.rows_written = raw_count, valid_count
            step.details.update(dropped_repeats=duplicate_count, bad_rows=bad_count)
            if raw_count != duplicate_count + bad_count + valid_count:
                raise ValidationError(f"run {run_id}", ["row_balance"])
            if (
                bad_count * 100
                > (bad_count + valid_count) * self.policy.max_bad_percent
            ):
                raise ValidationError(f"run {run_id}", ["bad_row_share"])

    def publish(self, run_id: int) -> None:
        """Overwrite the months present in the run's valid rows, if its latest validation passed."""
        with self.log.step("publish", self.target_table, run_id):
            validations = self.log.records_of("validate").filter(
                F.col("run_id") == run_id
            )
            if (
                validations.select(F.max_by("status", "finished_at")).first()[0]
                != "succeeded"
            ):
                raise ValidationError(f"run {run_id}", ["not_validated"])
            valid_df = (
                self.spark.read.schema(f"{self.policy.schema}, destination string")
                .parquet(self._folder("validated", run_id))
                .filter("destination = 'validated'")
            )
            df = valid_df.drop("destination").withColumn(
                "run_id", F.lit(run_id).cast("bigint")
            )
            replace_table_partitions(df, self.target_table, [self.policy.month_column])

    def _prepare(self, call: ProcedureCall) -> bool:
        """Ingest, cleanse and validate a run, logging any failure. Return whether it passed."""
        try:
            if not self.ingest(call):
                return False
            self.cleanse(call.run_id)
            self.validate(call.run_id)
        except (SourceError, SchemaError, ValidationError):
            return False
        return True

    def _folder(self, layer: str, run_id: int) -> str:
        return f"{self.location}/{layer}/run_id={run_id}"

    def _raw(self, run_id: int) -> DataFrame:
        raw_df = self.spark.read.parquet(self._folder("raw", run_id))
        return conform(raw_df, f"{_FETCH_ORDER_COLUMN} bigint, {self.policy.schema}")


def _detect_column_drift(
    actual: Sequence[str], expected: Sequence[str]
) -> dict[str, list[str]]:
    names = [name.lower() for name in actual]
    return {
        "missing_columns": [name for name in expected if name not in names],
        "extra_columns": [name for name in names if name not in expected],
        "moved_columns": [
            name
            for i, name in enumerate(names)
            if name in expected and expected.index(name) != i
        ],
    }
