"""Contract statements and partner allocations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import all_not_null
from ledgerhouse.functions.months import year_of
from ledgerhouse.ledger import (
    CONTRACT_KEY,
    deduplicate_lines,
    filter_valid_months,
    with_effective_key,
)
from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.operators.ordered import (
    running_count,
    running_sum,
    with_running_aggregates,
)
from ledgerhouse.workspace import materialize


def list_contract_entries(ledger: DataFrame) -> DataFrame:
    """Return ledger lines with an entry number and running balance per contract and currency."""
    account_key = [*CONTRACT_KEY, "balance_currency_id"]
    lines = with_effective_key(ledger).filter(all_not_null(account_key))
    return with_running_aggregates(
        deduplicate_lines(lines, *account_key, "posted_at", "amount_balance"),
        account_key,
        ["posted_at", "line_id"],
        entry_no=running_count(),
        running_balance=running_sum("amount_balance"),
    ).select("line_id", *account_key, "entry_no", "amount_balance", "running_balance")


def allocate_to_partners(ledger: DataFrame, partners: DataFrame) -> DataFrame:
    """Allocate yearly contract totals to partners so that the shares reconcile to the cent.

    Each total is split equally in whole cents, and the remainder goes to the lead partner (the
    lowest partner ID). Contracts without partners are allocated to partner 0.
    """
    group_cols = ["process_year", "currency_id"]
    lines = with_effective_key(filter_valid_months(ledger)).withColumn(
        "process_year", year_of("process_month")
    )
    required_cols = [*CONTRACT_KEY, *group_cols, "amount_tech"]
    totals = (
        deduplicate_lines(lines.filter(all_not_null(required_cols)), *required_cols)
        .groupBy(*CONTRACT_KEY, *group_cols)
        .agg(F.sum("amount_tech").alias("total"))
    )
    contract_partners = (
        partners.select(*CONTRACT_KEY, "partner_id")
        .fillna({"partner_id": 0})
        .distinct()
    )
    partner_stats = contract_partners.groupBy(*CONTRACT_KEY).agg(
        F.count("*").alias("size"), F.min("partner_id").alias("lead_id")
    )
    allocations = materialize(
        skew_safe_join(totals, partner_stats, CONTRACT_KEY, "left")
        .fillna({"size": 1, "lead_id": 0})
        .withColumn("remainder", F.expr("total % (size * 0.01)"))
        .withColumn(
            "share", F.expr("CAST((total - remainder) / size AS decimal(28,2))")
        )
    )
    lead_shares = allocations.selectExpr(
        "lead_id AS partner_id", *group_cols, "share + remainder AS share"
    )
    # Use an inner join so that skew handling also covers contracts with very many partners.
    other_shares = (
        skew_safe_join(contract_partners, allocations.filter("size > 1"), CONTRACT_KEY)
        .filter("partner_id <> lead_id")
        .select(*lead_shares.columns)
    )
    return (
        lead_shares.union(other_shares)
        .groupBy("partner_id", *group_cols)
        .agg(F.count("*").alias("contract_count"), F.sum("share").alias("amount_share"))
    )
