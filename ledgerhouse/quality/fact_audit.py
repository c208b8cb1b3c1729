"""Audit the fact table's joins for dropped ledger rows and fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.analytics.contracts import count_contract_matches
from ledgerhouse.analytics.fact import ACCOUNT_KEY, FactRules, FactSources, fact_groups
from ledgerhouse.analytics.rates import CURRENCY_MONTH_KEY
from ledgerhouse.functions.months import is_valid_month, next_month
from ledgerhouse.ledger import CONTRACT_KEY, filter_valid_months
from ledgerhouse.operators.joins import skew_safe_join


def _with_rate_status(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``current_status`` and ``prior_status``: missing, repeated, unusable or ok."""
    status = (
        F.when(F.count("*") > 1, "repeated")
        .when(F.max("exchange_rate") > 0, "ok")
        .otherwise("unusable")
    )
    statuses = (
        rates.filter((F.col("rate_month") % 100).between(1, 12))
        .groupBy("currency_id", "rate_month")
        .agg(status.alias("status"))
    )
    current_statuses = statuses.toDF(*CURRENCY_MONTH_KEY, "current_status")
    prior_statuses = statuses.withColumn("rate_month", next_month("rate_month")).toDF(
        *CURRENCY_MONTH_KEY, "prior_status"
    )
    return (
        df.join(current_statuses, CURRENCY_MONTH_KEY, "left")
        .join(prior_statuses, CURRENCY_MONTH_KEY, "left")
        .fillna("missing", ["current_status", "prior_status"])
        .select(*df.columns, "current_status", "prior_status")
    )


def check_rate_coverage(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Check that each ledger month and currency has exactly one valid current and prior rate."""
    required_rates = (
        filter_valid_months(ledger)
        .filter("balance_currency_id IS NOT NULL")
        .groupBy("process_month", "balance_currency_id")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("amount_balance").cast("decimal(38,2)").alias("amount_balance"),
        )
    )
    return _with_rate_status(required_rates, rates).withColumn(
        "passed", F.expr("current_status = 'ok' AND prior_status = 'ok'")
    )


def reconcile_with_fact(
    ledger: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    rules: FactRules = FactRules(),
) -> DataFrame:
    """Count each ledger row exactly once, as loaded into the fact table or under its drop reason.

    The ledger is pre-aggregated by the few columns that determine the outcome.
    """
    ledger_totals = ledger.groupBy(
        *CURRENCY_MONTH_KEY, *ACCOUNT_KEY, "transaction_type"
    ).agg(
        F.count("*").alias("row_count"), F.sum("amount_balance").alias("amount_balance")
    )
    account_codes = accounts.select(
        *ACCOUNT_KEY, "account_code", F.lit(True).alias("is_listed")
    )
    account_matches = (
        skew_safe_join(ledger_totals, account_codes, ACCOUNT_KEY, "left")
        .groupBy(*ledger_totals.columns)
        .agg(
            F.count("is_listed").alias("listed"),
            F.count_if(rules.is_reported()).alias("reported"),
            F.count_if(rules.is_reported() & rules.survives_cutoff()).alias(
                "surviving"
            ),
        )
    )
    outcome = (
        F.when(~is_valid_month("process_month"), "invalid_month")
        .when(F.col("listed") == 0, "no_account")
        .when(F.col("reported") == 0, "not_reported")
        .when(F.col("surviving") == 0, "after_cutoff")
        .when(F.col("current_status") == "missing", "no_rate")
        .when(F.col("prior_status") == "missing", "no_prior_rate")
        .otherwise("loaded")
    )
    return (
        _with_rate_status(account_matches, rates)
        .groupBy("process_month", "balance_currency_id", outcome.alias("outcome"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("amount_balance").alias("amount_balance"),
        )
    )


def audit_fanout(sources: FactSources, rules: FactRules = FactRules()) -> DataFrame:
    """Find contracts that fan out in the contract or partner joins, with the overstated amount.

    Fan-out is computed from match counts, without materializing the duplicated rows.
    """
    matches = count_contract_matches(*sources.contract_tables).filter("match_count > 1")
    amounts = (
        fact_groups(sources, rules)
        .groupBy(*CONTRACT_KEY)
        .agg(
            F.count("*").alias("fact_groups"),
            F.sum("amount_national").alias("amount_once"),
        )
    )
    return matches.join(amounts, list(CONTRACT_KEY)).withColumn(
        "amount_overstated",
        F.expr("CAST(amount_once * (match_count - 1) AS decimal(38,6))"),
    )
