"""Model queries over a directory of source tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.ledger import REPORTING_PERIOD
from ledgerhouse.models import anomalies, categories, failure_risk, segments, trends
from ledgerhouse.monitoring.runs import assemble_runs
from ledgerhouse.sources.tables import read_table, read_tables

CATEGORIES_TRAINED_BEFORE = datetime(2022, 2, 1)
RISK_TRAINED_BEFORE = datetime(2022, 8, 22)


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each uncategorised or recent ledger line."""
    ledger = read_table(spark, data_dir, "transaction_data")
    return categories.predict_categories(ledger, CATEGORIES_TRAINED_BEFORE)


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast ledger line counts per company and branch for the next three months."""
    ledger = read_table(spark, data_dir, "transaction_data")
    return trends.forecast_volumes(ledger, *REPORTING_PERIOD)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by ledger behaviour."""
    return segments.segment_customers(read_table(spark, data_dir, "transaction_data"))


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all ledger lines by an anomaly score based on account, amount, contract and time."""
    tables = read_tables(spark, data_dir, "transaction_data", "account_info")
    return anomalies.score_postings(*tables)


def run_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each job's run duration as a function of rows per worker."""
    return trends.fit_run_durations(
        assemble_runs(read_table(spark, data_dir, "job_log"))
    )


def run_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent run's failure probability as of its start time."""
    runs = assemble_runs(read_table(spark, data_dir, "job_log"))
    return failure_risk.predict_failure_risk(runs, RISK_TRAINED_BEFORE)
