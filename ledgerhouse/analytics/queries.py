"""Analytics queries over a folder of source tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.analytics import contracts, customers, rates, renewals
from ledgerhouse.analytics.build import build_dimension, build_fact, overwrite_output
from ledgerhouse.analytics.fact import FactSources, convert_to_national_currency
from ledgerhouse.ledger import CONTRACT_SCHEMA
from ledgerhouse.operators.cleansing import cleanse
from ledgerhouse.operators.conform import conform
from ledgerhouse.operators.sql_steps import run_sql
from ledgerhouse.sources.catalog import create_unique_database, register_folder
from ledgerhouse.sources.recordings import Recording
from ledgerhouse.sources.tables import read_table, read_tables, table_path
from ledgerhouse.workspace import new_folder

_CONTRACT_TABLES = ("customer_data", "special_customer_data", "partner_info")

MONTHLY_TOTALS_SQL = """
    SELECT a.account_code, t.process_month, t.currency_id,
           count(*) AS row_count, sum(t.amount_tech) AS amount_tech
    FROM t JOIN a USING (account_id, account_version)
    GROUP BY ALL
"""
ACCOUNT_TOTALS_SQL = """
    SELECT account_code, currency_id,
           count(*) AS month_count, sum(row_count) AS row_count, sum(amount_tech) AS amount_tech
    FROM t
    GROUP BY ALL
"""


def fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger fact table to the analytics layer and read it back."""
    sources = FactSources.from_folder(spark, data_dir)
    return build_fact(sources, new_folder(spark, "analytics"), "fact_ledger")


def converted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's source lines with their applied rate and national currency amount."""
    tables = read_tables(
        spark, data_dir, "transaction_data", "account_info", "exchange_rates"
    )
    return convert_to_national_currency(*tables).select(
        "line_id",
        "process_month",
        "account_code",
        "balance_currency_id",
        "amount_balance",
        "rate_basis",
        "rate_used",
        F.col("amount_national").cast("decimal(38,6)"),
    )


def all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union regular and special contracts and join them to their partners."""
    tables = read_tables(spark, data_dir, *_CONTRACT_TABLES)
    return contracts.contracts_with_partners(*tables).selectExpr(
        "customer_type",
        "company_id",
        "company_version",
        "branch_id",
        "branch_version",
        "contract_number AS contract_num",
        "contract_year",
        "0 AS offer_num",
        "0 AS territory_id",
        "start_date",
        "end_date",
        "partner_id",
    )


def dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the product dimension from the catalog to the analytics layer."""
    database = create_unique_database(spark, "stage")
    register_folder(
        spark, database, "product_info", table_path(data_dir, "product_info")
    )
    return build_dimension(
        spark,
        database,
        "product_info",
        new_folder(spark, "analytics"),
        "dim_product",
        rename={"product_year": "product_annum"},
    )


def contract_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contract dimension with one row and one surrogate key per contract."""
    dimension = contracts.build_contract_dimension(
        *read_tables(spark, data_dir, *_CONTRACT_TABLES)
    )
    return overwrite_output(dimension, new_folder(spark, "analytics"), "dim_contract")


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with one consolidated record per customer."""
    tables = read_tables(spark, data_dir, "customer_data", "transaction_data")
    dimension = customers.build_customer_dimension(*tables)
    return overwrite_output(dimension, new_folder(spark, "analytics"), "dim_customer")


def ledger_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated, trimmed ledger lines to the transformed layer and read them back."""
    cleansed = cleanse(
        read_table(spark, data_dir, "transaction_data"),
        trim=["customer_id", "transaction_nature", "payment_method", "memo"],
        rename={
            "customer_id": "transaction_customer_id",
            "product_year": "product_annum",
        },
    )
    return overwrite_output(
        cleansed, new_folder(spark, "transformed"), "transaction_data"
    ).select(
        "line_id",
        "copies",
        "transaction_customer_id",
        "transaction_nature",
        "payment_method",
        "memo",
        "product_annum",
        "was_changed",
    )


def sql_over_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by account code and currency in two SQL steps that both alias their input ``t``."""
    ledger, accounts = read_tables(spark, data_dir, "transaction_data", "account_info")
    monthly_totals = run_sql(spark, MONTHLY_TOTALS_SQL, {"t": ledger, "a": accounts})
    return run_sql(spark, ACCOUNT_TOTALS_SQL, {"t": monthly_totals})


def missing_rate_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ledger lines with a missing monthly exchange rate at the last known rate."""
    tables = read_tables(spark, data_dir, "transaction_data", "exchange_rates")
    return rates.value_at_last_known_rate(*tables)


def contract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 contract history from successful extracts of the contract table."""
    recording = Recording.read(spark, data_dir).of_tables("customer_data").sound()
    typed_rows = recording.typed_rows("customer_data")
    extracts = conform(typed_rows, f"row_id bigint, run_id bigint, {CONTRACT_SCHEMA}")
    return contracts.build_contract_history(extracts, recording.good().runs)


def contract_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each contract's lineage back to its root contract."""
    return renewals.trace_origins(read_table(spark, data_dir, "transaction_data"))


def contract_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contracts connected by any chain of renewals or transfers."""
    return renewals.group_contract_families(
        read_table(spark, data_dir, "transaction_data")
    )


def customer_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate customers by fuzzy name matching."""
    return customers.group_duplicate_customers(
        read_table(spark, data_dir, "customer_data")
    )
