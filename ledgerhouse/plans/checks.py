"""Declarative data quality checks that new raw-layer runs must pass before staging."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerhouse.errors import SchemaError, ValidationError
from ledgerhouse.operators.conform import conform
from ledgerhouse.quality.rules import (
    Rules,
    ledger_rules,
    build_not_null_rules,
    with_violations,
)
from ledgerhouse.sinks.folders import write_with_quarantine
from ledgerhouse.sinks.raw_layer import RawLayer, StoredRun
from ledgerhouse.storage import child_folder


@dataclass(frozen=True)
class TableChecks:
    """Data quality checks applied to each run of a table.

    If ``same_columns`` is set, a run must have exactly the staged table's columns, ignoring case
    and order. A row is invalid if a ``required`` column is null, a named SQL condition in
    ``rules`` is true, or ``ledger_rules`` is set and the row violates a built-in ledger rule.
    ``max_bad_percent`` is the maximum percentage of invalid rows allowed.
    """

    same_columns: bool = False
    required: Sequence[str] = ()
    rules: Mapping[str, str] = field(default_factory=dict)
    ledger_rules: bool = False
    max_bad_percent: float = 0

    def row_rules(self) -> Rules:
        custom_rules = {
            name: F.expr(condition) for name, condition in self.rules.items()
        }
        built_in_rules = ledger_rules() if self.ledger_rules else {}
        return {**build_not_null_rules(self.required), **built_in_rules, **custom_rules}


@dataclass(frozen=True)
class RunValidationResult:
    """A run's ``valid`` rows and any row-level or schema validation failures."""

    run: StoredRun
    valid: DataFrame
    bad_rows: int
    has_too_many_bad_rows: bool
    column_findings: Sequence[str]


def validate_run(
    raw_layer: RawLayer,
    run: StoredRun,
    schema: StructType,
    checks: TableChecks,
    location: str,
) -> RunValidationResult:
    """Conform a run to the staging ``schema`` and quarantine invalid rows with their violations."""
    raw_df = raw_layer.read(run)
    actual_columns, expected_columns = (
        {name.lower() for name in names} for names in (raw_df.columns, schema.names)
    )
    findings = [
        f"run {run.run_id} {verb} {run.table_name}.{name}"
        for verb, names in (
            ("lacks", expected_columns - actual_columns),
            ("adds", actual_columns - expected_columns),
        )
        for name in sorted(names)
        if checks.same_columns
    ]
    run_folder = f"run_id={run.run_id}/run_started={run.stamp}"
    split = write_with_quarantine(
        with_violations(conform(raw_df, schema), checks.row_rules()),
        f"{child_folder(location, run.table_name)}/{run_folder}",
    )
    bad_row_count = split.quarantined.count()
    exceeds_threshold = bad_row_count * 100 > run.row_count * checks.max_bad_percent
    return RunValidationResult(
        run, split.good, bad_row_count, exceeds_threshold, findings
    )


def require_checks_passed(results: Sequence[RunValidationResult], subject: str) -> None:
    """Raise ``SchemaError`` for column mismatches, or ``ValidationError`` for too many bad rows.

    Column mismatches take precedence and are all reported together.
    """
    if findings := [
        finding for result in results for finding in result.column_findings
    ]:
        raise SchemaError(subject, findings)
    if failed_runs := [
        result.run for result in results if result.has_too_many_bad_rows
    ]:
        run_labels = ", ".join(
            f"run {run.run_id} of {run.table_name}" for run in failed_runs
        )
        raise ValidationError(f"{subject} ({run_labels})", ["bad_row_share"])
