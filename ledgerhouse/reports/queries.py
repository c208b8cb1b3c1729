"""Report queries over a folder of source tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.analytics.build import overwrite_output
from ledgerhouse.analytics.fact import (
    FactSources,
    build_weighted_fact,
    build_ledger_fact,
)
from ledgerhouse.ledger import CONTRACT_KEY, REPORTING_PERIOD
from ledgerhouse.plans.publish import publish_dimension_rows, publish_fact_rows
from ledgerhouse.reports import balances, dashboards, portfolio, statements
from ledgerhouse.sources.catalog import qualified_table_name, create_unique_database
from ledgerhouse.sources.tables import read_table, read_tables
from ledgerhouse.workspace import new_folder


def _aggregate_fact_amounts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return the fact table's national amounts at the grain of contract, month and ``columns``."""
    grain = [*CONTRACT_KEY, "process_month", *columns]
    weighted_fact = build_weighted_fact(
        FactSources.from_folder(spark, data_dir), grain=grain
    )
    return weighted_fact.withColumn(
        "amount_national", dashboards.total_national_amount()
    )


def reporting_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table and product dimension, and return the dashboard view over them."""
    database = create_unique_database(spark, "warehouse")
    fact_table, product_table, view = (
        qualified_table_name(database, name)
        for name in ("fact_ledger", "dim_product", "business_by_risk")
    )
    publish_fact_rows(
        build_ledger_fact(FactSources.from_folder(spark, data_dir)),
        fact_table,
        "process_month",
    )
    publish_dimension_rows(read_table(spark, data_dir, "product_info"), product_table)
    dashboards.create_risk_view(spark, view, fact_table, product_table)
    return spark.table(view)


def ledger_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national amounts with subtotals by year, company, branch and account code."""
    return dashboards.build_rollup(
        build_weighted_fact(FactSources.from_folder(spark, data_dir))
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by national amount for each company and year."""
    fact = _aggregate_fact_amounts(
        spark, data_dir, "transaction_customer_id", "transaction_id"
    )
    return dashboards.rank_customers(fact)


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly movements and balances per company and account."""
    return balances.compute_account_balances(
        _aggregate_fact_amounts(spark, data_dir, "account_code")
    )


def currency_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly FX revaluation gain or loss on each company's currency balances."""
    tables = read_tables(spark, data_dir, "transaction_data", "exchange_rates")
    return balances.revalue_currencies(*tables)


def contract_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's ledger lines, numbered in posting order, with a running balance."""
    return statements.list_contract_entries(
        read_table(spark, data_dir, "transaction_data")
    )


def partner_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate contract amounts to partners without double counting."""
    tables = read_tables(spark, data_dir, "transaction_data", "partner_info")
    return statements.allocate_to_partners(*tables)


def contracts_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contracts in force at each month end of the reporting period."""
    tables = read_tables(spark, data_dir, "customer_data", "special_customer_data")
    return portfolio.count_contracts_in_force(*tables, *REPORTING_PERIOD)


def late_posting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure posting lag per month, which determines how many months a load must overwrite."""
    return portfolio.measure_posting_lag(
        read_table(spark, data_dir, "transaction_data")
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct customers from stored monthly sketches."""
    sketches = portfolio.build_customer_sketches(
        read_table(spark, data_dir, "transaction_data")
    )
    stored_sketches = overwrite_output(
        sketches, new_folder(spark, "analytics"), "customer_summaries"
    )
    return portfolio.estimate_active_customers(stored_sketches)
