"""Backfill only the fact months affected by exchange rate corrections."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.analytics.fact import FactRules, FactSources, build_ledger_fact
from ledgerhouse.functions.months import is_valid_month, next_month
from ledgerhouse.plans.publish import publish_fact_rows
from ledgerhouse.workspace import materialize_control_dataframe, collect_distinct_values


def get_affected_months(corrections_df: DataFrame) -> list[int]:
    """Return each corrected month and the following month, which uses the prior month's rate."""
    affected_month = F.explode(F.array("rate_month", next_month("rate_month"))).alias(
        "month"
    )
    return collect_distinct_values(
        corrections_df.filter(is_valid_month("rate_month")).select(affected_month),
        "month",
    )


def backfill_rates(
    sources: FactSources,
    corrections_df: DataFrame,
    fact_table: str,
    rules: FactRules = FactRules(),
) -> DataFrame:
    """Apply rate corrections to a published fact table and return monthly totals before and after.

    Rows in ``corrections_df`` replace all existing rates for the same month and currency. The
    filter on affected months is pushed down to the ledger scan, so other months are not rebuilt.
    """
    months = get_affected_months(corrections_df)
    is_affected = F.col("process_month").isin(months)
    unchanged_rates_df = sources.rates.join(
        corrections_df, ["rate_month", "currency_id"], "left_anti"
    )
    corrected_sources = replace(
        sources,
        ledger=sources.ledger.filter(is_affected),
        rates=unchanged_rates_df.unionByName(corrections_df),
    )

    def compute_monthly_totals(amount_alias: str) -> DataFrame:
        return (
            corrections_df.sparkSession.table(fact_table)
            .groupBy("process_month")
            .agg(
                F.count("*").alias("fact_rows"),
                F.sum("amount_national").alias(amount_alias),
            )
        )

    before_df = materialize_control_dataframe(
        compute_monthly_totals("amount_before"), "fact months"
    )
    publish_fact_rows(
        build_ledger_fact(corrected_sources, rules), fact_table, "process_month"
    )
    after_df = (
        compute_monthly_totals("amount_after")
        .filter(is_affected)
        .union(before_df.filter(~is_affected))
    )
    return after_df.join(before_df.drop("fact_rows"), "process_month", "left").select(
        "process_month",
        is_affected.alias("rebuilt"),
        "fact_rows",
        "amount_before",
        "amount_after",
    )
