"""Overlap and gap detection for contracts with multiple terms."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.analytics.contracts import union_contracts
from ledgerhouse.functions.columns import all_not_null
from ledgerhouse.ledger import CONTRACT_KEY
from ledgerhouse.operators.ordered import running_max, with_running_aggregates


def find_term_conflicts(
    regular_contracts: DataFrame, special_contracts: DataFrame
) -> DataFrame:
    """Find terms that ``overlap`` earlier terms of the same contract or start after a ``gap``.

    ``covered_until`` is the latest end date of the earlier terms, or null if any is open-ended.
    Terms are deduplicated, and those that have no start date or end before they start are ignored.
    """
    max_date = F.lit(date.max)
    effective_end_date = F.coalesce("end_date", max_date)
    terms = (
        union_contracts(regular_contracts, special_contracts)
        .filter(
            all_not_null(CONTRACT_KEY) & (F.col("start_date") <= effective_end_date)
        )
        .drop("customer_type")
        .distinct()
    )
    terms_with_coverage = with_running_aggregates(
        terms,
        CONTRACT_KEY,
        ["start_date", F.asc_nulls_last("end_date")],
        include_current=False,
        covered_until=running_max(effective_end_date),
    )
    days_after_end = F.datediff("start_date", "covered_until")
    conflict = F.when(days_after_end < 1, "overlap").when(days_after_end > 1, "gap")
    return (
        terms_with_coverage.withColumn("conflict", conflict)
        .filter("conflict IS NOT NULL")
        .withColumn("covered_until", F.nullif("covered_until", max_date))
    )
