"""Line-level ledger checks for double postings, reversals, outliers and out-of-term postings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.analytics.contracts import union_contracts
from ledgerhouse.functions.columns import all_not_null
from ledgerhouse.functions.months import month_of_date
from ledgerhouse.ledger import (
    CONTRACT_KEY,
    deduplicate_lines,
    filter_valid_months,
    with_effective_key,
)
from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.operators.medians import lower_median
from ledgerhouse.operators.ordered import (
    running_count,
    running_min,
    running_sum,
    with_running_aggregates,
)
from ledgerhouse.workspace import materialize

# These columns and the amount form the match key for lines that appear to be the same booking.
BOOKING_COLUMNS = (
    *CONTRACT_KEY,
    "account_id",
    "account_version",
    "transaction_type",
    "currency_id",
)


def find_double_postings(
    ledger: DataFrame, lookback: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return lines with their earliest prior match from another transaction within ``lookback``.

    To avoid a self-join, take the first matching line in each line's lookback window. If it belongs
    to another transaction, it is the match; otherwise, use the next line where the transaction ID
    changes. Both are computed as running minima in reverse chronological order.
    """
    comparable_lines = ledger.filter(_is_comparable()).select(
        F.struct(*BOOKING_COLUMNS, "amount_tech").alias("alike"),
        F.col("posted_at").alias("moment"),
        F.struct("posted_at", "line_id", "transaction_id").alias("line"),
    )
    candidates = _filter_match_candidates(comparable_lines, "line.transaction_id")
    descending_order = [F.desc("moment"), F.desc_nulls_last("line")]
    with_next = with_running_aggregates(
        candidates,
        ["alike"],
        descending_order,
        include_current=False,
        next=running_min("line"),
    )
    transaction_change = F.expr(
        "if(next.transaction_id <> line.transaction_id, next, NULL)"
    )
    # Emit each line twice: at its posting time, and as a probe at the start of its lookback window.
    lines_and_probes = with_next.select(
        "alike",
        F.stack(
            F.lit(2),
            *("moment", "line", transaction_change, F.lit(None)),
            *(F.col("moment") - lookback, F.lit(None), F.lit(None), "line"),
        ).alias("moment", "line", "change", "probe"),
    )
    probe_results = with_running_aggregates(
        lines_and_probes,
        ["alike"],
        [*descending_order, F.desc("probe")],
        first=running_min("line"),
        first_change=running_min("change"),
    )
    earliest_match = F.expr(
        "if(first.transaction_id <> probe.transaction_id, first, first_change)"
    )
    return (
        probe_results.withColumn("earlier", earliest_match)
        .filter("earlier < probe")
        .selectExpr(
            "probe.line_id",
            "probe.transaction_id",
            "alike.amount_tech",
            "earlier.line_id AS earlier_line_id",
            "earlier.posted_at AS earlier_posted_at",
        )
    )


def pair_reversals(ledger: DataFrame) -> DataFrame:
    """Pair offsetting lines, which match except for the sign of ``amount_tech``.

    A line reverses the latest unmatched earlier line of the opposite sign (LIFO), so no line is
    used twice. In a booking's running sum of signs (+1 per debit, -1 per credit), a line and its
    reversal are consecutive crossings of the same level: first away from zero, then back toward it.
    """
    match_key = [*BOOKING_COLUMNS, F.abs("amount_tech").alias("size")]
    lines = ledger.filter(_is_comparable()).select(
        F.struct(*match_key).alias("alike"), "amount_tech", "posted_at", "line_id"
    )
    order_by = ["posted_at", "line_id"]
    sign = F.signum("amount_tech").cast("int")
    levels = with_running_aggregates(
        _filter_match_candidates(lines, "amount_tech"),
        ["alike"],
        order_by,
        height=running_sum(sign),
    ).withColumn("step", F.greatest("height", F.col("height") - sign))
    crossings = with_running_aggregates(
        levels, ["alike", "step"], order_by, crossing=running_count()
    )
    line = F.struct("posted_at", "line_id", "amount_tech")
    return (
        crossings.groupBy("alike", "step", F.expr("(crossing + 1) DIV 2"))
        .agg(F.min(line).alias("first"), F.max(line).alias("reversal"))
        .filter("first <> reversal")
        .selectExpr(
            "first.line_id",
            "first.posted_at",
            "first.amount_tech",
            "reversal.line_id AS reversal_line_id",
            "reversal.posted_at AS reversed_at",
        )
    )


def _is_comparable() -> Column:
    return all_not_null(BOOKING_COLUMNS) & (F.col("amount_tech") != 0)


def _filter_match_candidates(lines: DataFrame, column: str) -> DataFrame:
    """Return deduplicated lines whose ``alike`` group has more than one value of ``column``.

    Few lines qualify, and finding them shuffles a hash instead of the full match key. A hash
    collision only retains extra candidates.
    """
    hashed = lines.withColumn("look", F.xxhash64("alike"))
    hash_groups = hashed.groupBy("look").agg(
        (F.min(column) < F.max(column)).alias("is_mixed")
    )
    candidate_hashes = materialize(hash_groups.filter("is_mixed").select("look"))
    return (
        skew_safe_join(hashed, candidate_hashes, ["look"], "left_semi")
        .drop("look")
        .distinct()
    )


def find_amount_outliers(
    ledger: DataFrame, factor: int = 100, min_lines: int = 10
) -> DataFrame:
    """Find absolute amounts over ``factor`` times the median per transaction type and currency."""
    group_by = ["transaction_type", "currency_id"]
    lines = ledger.filter(all_not_null(group_by) & (F.col("amount_tech") != 0))
    abs_amount = F.abs("amount_tech")
    medians = lower_median(
        lines.withColumn("size", abs_amount), group_by, "size", "line_id"
    )
    outliers = skew_safe_join(
        lines, materialize(medians.filter(F.col("group_size") >= min_lines)), group_by
    ).filter(abs_amount > F.col("median") * factor)
    return deduplicate_lines(
        outliers,
        *group_by,
        "amount_tech",
        F.col("median").alias("typical_amount"),
        F.col("group_size").alias("group_lines"),
    )


def find_out_of_term_postings(
    ledger: DataFrame, regular_contracts: DataFrame, special_contracts: DataFrame
) -> DataFrame:
    """Find lines booked in a month before, after or between the terms of their contract.

    Terms are truncated to months and joined to each contract's distinct months rather than its
    lines, which avoids a join explosion for contracts with many terms and many lines.
    """
    lines = with_effective_key(filter_valid_months(ledger)).filter(
        all_not_null(CONTRACT_KEY)
    )
    terms = (
        union_contracts(regular_contracts, special_contracts)
        .filter("(end_date < start_date) IS NOT TRUE")
        .select(
            *CONTRACT_KEY,
            month_of_date("start_date").alias("first_month"),
            month_of_date("end_date").alias("last_month"),
        )
        .distinct()
    )
    contract_month_key = [*CONTRACT_KEY, "process_month"]
    is_before_term = F.expr("(process_month < first_month) IS TRUE")
    is_after_term = F.expr("(process_month > last_month) IS TRUE")
    placement = (
        F.when(F.every(is_before_term), "before")
        .when(F.every(is_after_term), "after")
        .when(F.every(is_before_term | is_after_term), "between")
    )
    uncovered_months = (
        skew_safe_join(
            lines.select(*contract_month_key).distinct(), terms, CONTRACT_KEY
        )
        .groupBy(*contract_month_key)
        .agg(placement.alias("placement"))
        .filter("placement IS NOT NULL")
    )
    return deduplicate_lines(
        skew_safe_join(lines, materialize(uncovered_months), contract_month_key),
        "process_month",
        "contract_number",
        "placement",
        F.col("claim_number").isNotNull().alias("is_claim"),
    )
