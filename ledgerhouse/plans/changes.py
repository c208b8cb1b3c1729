"""Detect changes so that a refresh can skip unchanged data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import row_digest
from ledgerhouse.functions.timestamps import timestamp_literal
from ledgerhouse.runlog import RunLog, StepRecord
from ledgerhouse.workspace import collect_distinct_values


def get_changed_months(
    log: RunLog, step: StepRecord, job_name: str
) -> list[int] | None:
    """Return the months that ``job_name`` changed in a step's inputs since the step last ran.

    Months are read from ``details.months`` in the log records. Returns None, meaning all months,
    if any record omits that field, the step has never run, its last run did not succeed, or its
    ``details.definition`` has changed.
    """
    previous_runs_df = log.records_of(step.job_name).filter(
        F.col("table_name") == step.table_name
    )
    last_run = previous_runs_df.orderBy(F.desc("finished_at")).first()
    if not last_run or last_run.status != "succeeded":
        return None
    if last_run.details.get("definition") != step.details.get("definition"):
        return None
    changes_df = log.records_of(job_name).filter(
        F.col("table_name").isin(step.inputs)
        & (F.col("finished_at") > timestamp_literal(last_run.started_at))
    )
    logged_months = F.from_json(
        F.coalesce("details.months", F.lit("[null]")), "array<int>"
    )
    months = collect_distinct_values(
        changes_df.select(F.explode(logged_months).alias("month")), "month"
    )
    return None if None in months else months


def have_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether two DataFrames have the same columns and rows, ignoring row order.

    Rows are compared using a 128-bit digest.
    """

    def compute_signed_digests(df: DataFrame, sign: int) -> DataFrame:
        digest_parts = (
            part.cast("decimal(20,0)") * sign for part in row_digest(df.columns)
        )
        return df.select(*digest_parts).toDF("high", "low")

    if left_df.dtypes != right_df.dtypes:
        return False
    return not any(
        compute_signed_digests(left_df, 1)
        .union(compute_signed_digests(right_df, -1))
        .groupBy()
        .sum()
        .first()
    )
