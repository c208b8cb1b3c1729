"""Handling of missing, zero and duplicate monthly exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.months import is_valid_month, previous_month
from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.workspace import materialize

CURRENCY_MONTH_KEY = ["balance_currency_id", "process_month"]


def get_valid_rates(rates: DataFrame) -> DataFrame:
    """Return the maximum positive ``rate`` per ``balance_currency_id`` and ``process_month``."""
    return (
        rates.filter(is_valid_month("rate_month") & (F.col("exchange_rate") > 0))
        .groupBy("currency_id", "rate_month")
        .agg(F.max("exchange_rate"))
        .toDF(*CURRENCY_MONTH_KEY, "rate")
    )


def value_at_last_known_rate(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Return lines missing a valid current or prior month rate, with forward-filled rates.

    The forward fill runs over the small set of (currency, month) pairs rather than over ledger
    lines; only lines whose pair has a missing rate are shuffled.
    """
    lines = ledger.filter(
        is_valid_month("process_month") & F.col("balance_currency_id").isNotNull()
    ).select("line_id", *CURRENCY_MONTH_KEY, "amount_balance")

    rate_struct = F.when(F.col("rate").isNotNull(), F.struct("process_month", "rate"))
    window = Window.partitionBy("balance_currency_id").orderBy("process_month")
    current = F.max(rate_struct).over(window)
    prior = F.max(rate_struct).over(window.rowsBetween(Window.unboundedPreceding, -1))
    has_current = F.col("current_from").eqNullSafe(F.col("process_month"))
    has_prior = F.col("prior_from").eqNullSafe(previous_month("process_month"))
    fallback_rates = (
        lines.select(*CURRENCY_MONTH_KEY)
        .distinct()
        .join(get_valid_rates(rates), CURRENCY_MONTH_KEY, "full")
        .select(
            *CURRENCY_MONTH_KEY,
            current["rate"].alias("current_rate"),
            current["process_month"].alias("current_from"),
            prior["rate"].alias("prior_rate"),
            prior["process_month"].alias("prior_from"),
        )
        .filter(~(has_current & has_prior))
    )
    estimated_amount = (F.col("amount_balance") * F.col("current_rate")).cast(
        "decimal(38,6)"
    )
    return (
        skew_safe_join(lines, materialize(fallback_rates), CURRENCY_MONTH_KEY)
        .distinct()
        .select(
            "line_id",
            "process_month",
            "balance_currency_id",
            "current_rate",
            "current_from",
            "prior_rate",
            "prior_from",
            estimated_amount.alias("estimated_national"),
        )
    )
