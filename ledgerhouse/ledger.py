"""Ledger schemas, contract keys and shared transformations for ledger lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.months import is_valid_month
from ledgerhouse.workspace import collect_control_rows

# Composite key that identifies a contract.
CONTRACT_KEY = (
    "company_id",
    "company_version",
    "branch_id",
    "branch_version",
    "contract_number",
    "contract_year",
)
# The key of the contract that a line's own contract renews or derives from.
ORIGINAL_KEY = tuple(f"original_{name}" for name in CONTRACT_KEY)
# Transaction natures that are booked on the line's own contract.
OWN_CONTRACT_NATURES = ("IN", "EX", "OT")
# The first and last accounting month covered by periodic reports and forecasts.
REPORTING_PERIOD = (201907, 202206)

CONTRACT_KEY_SCHEMA = """
    company_id bigint, company_version smallint, branch_id bigint, branch_version smallint,
    contract_number bigint, contract_year smallint
"""
CONTRACT_SCHEMA = f"""
    {CONTRACT_KEY_SCHEMA}, start_date date, end_date date,
    customer_id string, customer_name string, country_id bigint
"""
LEDGER_SCHEMA = f"""
    line_id bigint, transaction_id bigint, posted_at timestamp_ntz,
    process_month int, process_number bigint, account_id bigint, account_version smallint,
    transaction_type int, transaction_nature string, payment_method string, is_capital boolean,
    policy_number bigint, claim_number bigint,
    {CONTRACT_KEY_SCHEMA},
    original_company_id bigint, original_company_version smallint,
    original_branch_id bigint, original_branch_version smallint,
    original_contract_number bigint, original_contract_year smallint,
    customer_id string, customer_type smallint, country_id bigint,
    product_id bigint, product_number bigint, product_year smallint,
    category_id bigint, subcategory_id bigint, partner_id bigint,
    currency_id bigint, balance_currency_id bigint,
    amount_tech decimal(18,2), amount_balance decimal(18,2), memo string
"""
DELIVERY_SCHEMA = f"delivery_id bigint, {LEDGER_SCHEMA}"


def with_effective_key(
    ledger_df: DataFrame, own_natures: tuple[str, ...] = OWN_CONTRACT_NATURES
) -> DataFrame:
    """Replace each line's contract key with the key of the contract it is booked on.

    Lines in ``own_natures`` keep their key. All others, including null natures, use the original.
    """
    uses_own_key = F.col("transaction_nature").isin(*own_natures)
    return ledger_df.withColumns(
        {
            key_col: F.when(uses_own_key, F.col(key_col)).otherwise(F.col(original_col))
            for key_col, original_col in zip(CONTRACT_KEY, ORIGINAL_KEY)
        }
    )


def deduplicate_lines(ledger_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per ``line_id`` with the given ``columns``.

    Rows that share an ID are exact duplicates, so only the selected columns need to be shuffled,
    and partial aggregation collapses any number of duplicates before the shuffle.
    """
    return ledger_df.select("line_id", *columns).distinct()


def filter_valid_months(ledger_df: DataFrame) -> DataFrame:
    return ledger_df.filter(is_valid_month("process_month"))


def get_latest_delivery_ids(deliveries_df: DataFrame) -> dict[int, int]:
    """Return the highest ``delivery_id`` for each valid redelivered month."""
    latest_df = (
        filter_valid_months(deliveries_df)
        .groupBy("process_month")
        .agg(F.max("delivery_id"))
    )
    return dict(collect_control_rows(latest_df, "delivered months"))


def delivery_for_month_sql(delivery_ids: Mapping[int, int]) -> str:
    """Build SQL that looks up the selected ``delivery_id`` for a row's month, or null if none."""
    map_args = ", ".join(
        f"{month}, {delivery_id}L" for month, delivery_id in delivery_ids.items()
    )
    return f"CAST(map({map_args}) AS map<int, bigint>)[process_month]"


def delivery_for_month(delivery_ids: Mapping[int, int]) -> Column:
    return F.expr(delivery_for_month_sql(delivery_ids))


def filter_selected_deliveries(
    deliveries_df: DataFrame, delivery_ids: Mapping[int, int]
) -> DataFrame:
    """Keep only the rows from each month's selected delivery."""
    return deliveries_df.filter(
        F.col("delivery_id") == delivery_for_month(delivery_ids)
    )
