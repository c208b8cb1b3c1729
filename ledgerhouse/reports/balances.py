"""Monthly balances. Windows run over monthly totals, so each has at most one row per month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.analytics.rates import CURRENCY_MONTH_KEY, get_valid_rates
from ledgerhouse.functions.columns import all_not_null
from ledgerhouse.functions.months import (
    month_from_index,
    month_index,
    next_month,
    year_of,
)
from ledgerhouse.ledger import deduplicate_lines, filter_valid_months
from ledgerhouse.workspace import materialize_with_metrics


def compute_monthly_movements(
    df: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Sum ``amount_col`` into a monthly ``movement`` per group, filling missing months with 0.

    Each group's series runs from its own first month to the latest month across all groups.
    """
    totals, metrics = materialize_with_metrics(
        df.groupBy(*keys, "process_month").agg(F.sum(amount_col).alias("movement")),
        last_index=F.max(month_index("process_month")),
    )
    index = month_index("process_month")
    next_index = F.lead(index).over(Window.partitionBy(*keys).orderBy("process_month"))
    return (
        totals.withColumn(
            "until", F.coalesce(next_index - 1, F.lit(metrics["last_index"]))
        )
        .select(
            *keys,
            "movement",
            F.posexplode(F.sequence(index, "until")).alias("step", "index"),
        )
        .select(
            *keys,
            month_from_index("index").alias("process_month"),
            F.zeroifnull(F.when(F.col("step") == 0, F.col("movement"))).alias(
                "movement"
            ),
        )
    )


def compute_account_balances(fact: DataFrame) -> DataFrame:
    """Compute monthly movement, YTD, balance and prior-year movement per company and account."""
    keys = ["company_id", "account_code"]
    account_window = Window.partitionBy(*keys).orderBy("process_month")
    ytd_window = Window.partitionBy(*keys, year_of("process_month")).orderBy(
        "process_month"
    )
    return compute_monthly_movements(fact, keys, "amount_national").withColumns(
        {
            "year_to_date": F.sum("movement").over(ytd_window),
            "balance": F.sum("movement").over(account_window),
            "prior_year_movement": F.lag("movement", 12).over(account_window),
        }
    )


def revalue_currencies(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute the monthly FX revaluation gain or loss on each company's opening balances."""
    keys = ["company_id", "balance_currency_id"]
    lines = deduplicate_lines(
        filter_valid_months(ledger).filter(all_not_null(keys)),
        *keys,
        "process_month",
        "amount_balance",
    )
    closing_balance = F.sum("movement").over(
        Window.partitionBy(*keys).orderBy("process_month")
    )
    current_rates = get_valid_rates(rates)
    prior_rates = current_rates.withColumn("process_month", next_month("process_month"))
    return (
        compute_monthly_movements(lines, keys, "amount_balance")
        .withColumn(
            "opening_balance",
            (closing_balance - F.col("movement")).cast("decimal(38,2)"),
        )
        .join(
            current_rates.withColumnRenamed("rate", "current_rate"),
            CURRENCY_MONTH_KEY,
            "left",
        )
        .join(
            prior_rates.withColumnRenamed("rate", "prior_rate"),
            CURRENCY_MONTH_KEY,
            "left",
        )
        .selectExpr(
            *keys,
            "process_month",
            "opening_balance",
            "current_rate",
            "prior_rate",
            "CAST(opening_balance * (current_rate - prior_rate) AS decimal(38,6)) AS revaluation",
        )
    )
