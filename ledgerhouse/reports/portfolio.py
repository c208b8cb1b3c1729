"""Portfolio metrics over time: contracts in force, active customers and posting lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.analytics.contracts import REGULAR, SPECIAL, union_contracts
from ledgerhouse.analytics.customers import with_clean_customer_id
from ledgerhouse.functions.columns import all_not_null
from ledgerhouse.functions.months import month_from_index, month_index, month_of_date
from ledgerhouse.ledger import CONTRACT_KEY, deduplicate_lines, filter_valid_months
from ledgerhouse.quality.sketches import DISTINCT_PRECISION

_MONTHS_PER_MASK = 60


def count_contracts_in_force(
    regular: DataFrame, special: DataFrame, first_month: int, last_month: int
) -> DataFrame:
    """Count the distinct contracts in force at each month end, per company and branch.

    Each contract term is encoded as a bitmask of the month ends it covers. Overlapping terms are
    merged with bitwise OR, so the shuffle has one row per contract and mask instead of one per
    contract and month.
    """
    start_index = month_index(F.lit(first_month))
    end_index = month_index(F.lit(last_month))
    first_covered = month_index(month_of_date("start_date"))
    last_covered = month_index(month_of_date(F.date_add("end_date", 1))) - 1
    terms = (
        union_contracts(regular, special)
        .filter(all_not_null([*CONTRACT_KEY, "start_date"]))
        .withColumn("low", F.greatest(first_covered, start_index) - start_index)
        .withColumn("high", F.least(last_covered, end_index) - start_index)
        .filter("low <= high")
    )
    mask_offsets = F.expr(
        f"sequence(low - low % {_MONTHS_PER_MASK}, high, {_MONTHS_PER_MASK})"
    )
    mask = F.expr(f"""shiftleft(1L, least(high - base + 1, {_MONTHS_PER_MASK}))
            - shiftleft(1L, greatest(low - base, 0))""")
    customer_type = F.col("customer_type")
    return (
        terms.withColumn("base", F.explode(mask_offsets))
        .groupBy(*CONTRACT_KEY, "base")
        .agg(
            F.bit_or(F.when(customer_type == REGULAR, mask).otherwise(0)).alias(
                "regular"
            ),
            F.bit_or(F.when(customer_type == SPECIAL, mask).otherwise(0)).alias(
                "special"
            ),
        )
        .withColumn("bit", F.explode(F.expr(f"sequence(0, {_MONTHS_PER_MASK - 1})")))
        .filter("getbit(regular | special, bit) = 1")
        .withColumn(
            "report_month", month_from_index(start_index + F.col("base") + F.col("bit"))
        )
        .groupBy("report_month", "company_id", "branch_id")
        .agg(
            F.count("*").alias("contract_count"),
            F.sum(F.getbit("regular", "bit")).alias("regular_count"),
            F.sum(F.getbit("special", "bit")).alias("special_count"),
        )
    )


def measure_posting_lag(ledger: DataFrame) -> DataFrame:
    """Return line counts and their cumulative share by accounting month and lag in months."""
    lag = month_index(month_of_date("posted_at")) - month_index("process_month")
    month_window = Window.partitionBy("process_month")
    cumulative_count = F.sum("line_count").over(month_window.orderBy("lag_months"))
    return (
        deduplicate_lines(filter_valid_months(ledger), "process_month", "posted_at")
        .groupBy("process_month", lag.alias("lag_months"))
        .agg(
            F.count("*").alias("line_count"), F.max("posted_at").alias("last_posted_at")
        )
        .withColumn(
            "complete_share", cumulative_count / F.sum("line_count").over(month_window)
        )
    )


def build_customer_sketches(ledger: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of customer IDs per company and month, a few KB each."""
    return (
        with_clean_customer_id(filter_valid_months(ledger))
        .filter("company_id IS NOT NULL")
        .groupBy("company_id", "process_month")
        .agg(F.hll_sketch_agg("customer_id", DISTINCT_PRECISION).alias("sketch"))
    )


def estimate_active_customers(
    sketches: DataFrame, window_months: int = 12
) -> DataFrame:
    """Estimate distinct customers per month and over a trailing window, using only the sketches."""
    monthly_estimate = F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_months - 1)))
        )
        .withColumn(
            "process_month",
            month_from_index(month_index("process_month") + F.col("age")),
        )
        .groupBy("company_id", "process_month")
        .agg(
            F.max(monthly_estimate).alias("month_customers"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "trailing_customers"
            ),
        )
        .filter("month_customers IS NOT NULL")
    )
