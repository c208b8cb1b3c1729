"""Monitoring queries over a directory containing ``job_log``. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.monitoring import cost, lineage, messages, runs
from ledgerhouse.sinks.warehouse import reload_table
from ledgerhouse.sources.catalog import qualified_table_name, create_unique_database
from ledgerhouse.sources.tables import read_table


def _read_job_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_log")


def _load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.assemble_runs(_read_job_log(spark, data_dir))


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON and plain-text log messages into a single table."""
    return messages.parse_messages(_read_job_log(spark, data_dir))


def run_log_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the run log table, with one record per job run, and read it back from the catalog."""
    table = qualified_table_name(create_unique_database(spark, "monitoring"), "run_log")
    reload_table(_load_runs(spark, data_dir).drop("inputs"), table)
    return spark.table(table)


def run_log_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run for each table and whether its data is stale."""
    return runs.get_latest_runs(_read_job_log(spark, data_dir))


def run_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failed runs and runs whose row count is an outlier against the table's recent history."""
    return runs.find_anomalous_runs(_load_runs(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each table's streaks of consecutive failed runs and when they ended."""
    return runs.find_failure_streaks(_load_runs(spark, data_dir))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures by error message pattern."""
    return runs.group_errors_by_signature(_load_runs(spark, data_dir))


def job_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's daily worker time, time spent on failed runs and peak concurrent workers."""
    return cost.compute_daily_cost(_load_runs(spark, data_dir))


def stale_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful runs that read a stale or not yet refreshed input table."""
    return lineage.find_stale_inputs(_load_runs(spark, data_dir))


def lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the downstream tables affected by a change to each table."""
    return lineage.trace_impact(_read_job_log(spark, data_dir))


def refresh_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables into waves for parallel rebuilds and flag circular dependencies."""
    return lineage.assign_refresh_waves(_read_job_log(spark, data_dir))
