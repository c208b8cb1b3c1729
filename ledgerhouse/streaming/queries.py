"""Run the streaming jobs against a directory of static tables.

Each function takes ``(spark, data_dir)``, replays its source table in several micro-batches with a
restart in between, and returns the job's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.sources.catalog import create_unique_database
from ledgerhouse.sources.recordings import Recording
from ledgerhouse.sources.tables import read_table, read_tables
from ledgerhouse.streaming.job import replay
from ledgerhouse.streaming.ledger_jobs import (
    FactTotals,
    LineUpsert,
    MonthPublishing,
    MonthStaging,
)
from ledgerhouse.streaming.log_jobs import FailureAlarms, FailureIncidents, RunTracking
from ledgerhouse.streaming.raw_ingest import RawIngest
from ledgerhouse.workspace import new_folder


def stream_stage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each ledger line exactly once and return it with its partition label."""
    job = MonthStaging(spark, new_folder(spark, "stage"))
    return replay(read_table(spark, data_dir, "transaction_data"), job).select(
        "line_id", "folder", "posted_at", "amount_balance"
    )


def stream_fact_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals in national currency by month and account code."""
    table_names = ("transaction_data", "account_info", "exchange_rates")
    ledger_df, accounts_df, rates_df = read_tables(spark, data_dir, *table_names)
    return replay(
        ledger_df, FactTotals(spark, new_folder(spark, "totals"), accounts_df, rates_df)
    )


def stream_month_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse ledger with each reloaded month replaced by its latest delivery."""
    ledger_df, reloads_df = read_tables(
        spark, data_dir, "transaction_data", "transaction_reloads"
    )
    database = create_unique_database(spark, "warehouse")
    job = MonthPublishing(spark, new_folder(spark, "publish"), database, "ledger")
    job.open_with(ledger_df)
    return replay(reloads_df, job).select(
        "process_month", "delivery_id", "line_id", "account_id", "amount_balance"
    )


def stream_line_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each ledger line after upserting all corrections."""
    ledger_df, reloads_df = read_tables(
        spark, data_dir, "transaction_data", "transaction_reloads"
    )
    job = LineUpsert(spark, new_folder(spark, "upsert"))
    job.open_with(ledger_df)
    return replay(reloads_df, job).select(
        "line_id",
        "delivery_id",
        "process_month",
        "account_id",
        "amount_tech",
        "amount_balance",
    )


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows loaded to the raw layer, quarantined or discarded for each procedure run."""
    recording = Recording.read(spark, data_dir)
    return replay(
        recording.rows, RawIngest(spark, new_folder(spark, "ingest"), recording)
    )


def stream_failure_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts and alarm flags per job over one-hour sliding windows."""
    job = FailureAlarms(spark, new_folder(spark, "alarms"))
    return replay(read_table(spark, data_dir, "job_log"), job)


def stream_run_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each run as on time, overrun, running, lost or missing a start event."""
    job = RunTracking(spark, new_folder(spark, "tracking"))
    return replay(read_table(spark, data_dir, "job_log"), job)


def stream_failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group bursts of failures into incidents so each outage produces a single notification."""
    job = FailureIncidents(spark, new_folder(spark, "incidents"))
    return replay(read_table(spark, data_dir, "job_log"), job)
