"""Named row-level validation rules. A true condition is a violation; false or null passes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import matching_names, all_not_null
from ledgerhouse.functions.months import is_valid_month, month_of_date
from ledgerhouse.ledger import CONTRACT_KEY, ORIGINAL_KEY, OWN_CONTRACT_NATURES

Rules = Mapping[str, Column]

CLAIM_TYPES = (3, 4)


def ledger_rules(max_amount: int = 1_000_000) -> Rules:
    """Return the business rules for ledger lines."""
    tech = F.col("amount_tech")
    balance = F.col("amount_balance")
    month = F.col("process_month")
    is_claim = F.col("transaction_type").isin(*CLAIM_TYPES)
    has_contract = F.when(
        F.col("transaction_nature").isin(*OWN_CONTRACT_NATURES),
        all_not_null(CONTRACT_KEY),
    ).otherwise(all_not_null(ORIGINAL_KEY))
    return {
        "amount_too_large": F.abs(balance) > max_amount,
        "claim_without_number": is_claim & F.col("claim_number").isNull(),
        "incomplete_contract": ~has_contract,
        "invalid_month": ~is_valid_month(month),
        "missing_amount": tech.isNull() | balance.isNull(),
        "posted_early": is_valid_month(month) & (month > month_of_date("posted_at")),
        "sign_mismatch": ((tech > 0) & (balance < 0)) | ((tech < 0) & (balance > 0)),
    }


def build_not_null_rules(columns: Sequence[str]) -> Rules:
    """Build a ``missing_<column>`` rule for each column that must not be null."""
    return {f"missing_{name}": F.col(name).isNull() for name in columns}


def with_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Add a ``violations`` column with the names of the rules each row violates, in rule order."""
    return df.withColumn("violations", matching_names(rules))


def summarise_violations(
    df: DataFrame, rules: Rules, group_by: Sequence[str], id_col: str
) -> DataFrame:
    """Compute checked and failed counts and the lowest failing ID per group and rule in one pass."""
    rule_metrics = (
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count("*").alias("checked_rows"),
            F.count_if(is_violated).alias("failed_rows"),
            F.min(F.when(is_violated, F.col(id_col))).alias(f"first_{id_col}"),
        )
        for name, is_violated in rules.items()
    )
    return (
        df.groupBy(*group_by)
        .agg(F.array(*rule_metrics).alias("results"))
        .select(*group_by, F.inline("results"))
    )
