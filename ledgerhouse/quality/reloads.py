"""Change detection for reloaded months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import quoted, row_digest, text_literal
from ledgerhouse.ledger import (
    delivery_for_month,
    filter_valid_months,
    get_latest_delivery_ids,
    filter_selected_deliveries,
)
from ledgerhouse.operators.changes import join_versions

_LINE_KEY = ("process_month", "line_id")


def diff_reloaded_months(ledger: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return lines each month's latest delivery adds, removes or changes, with changed columns."""
    latest_delivery_ids = get_latest_delivery_ids(deliveries)
    old_df = ledger.filter(F.col("process_month").isin(list(latest_delivery_ids)))
    new_df = filter_selected_deliveries(deliveries, latest_delivery_ids).select(
        *ledger.columns
    )

    compare_cols = sorted(set(ledger.columns) - set(_LINE_KEY))
    changed_cols_sql = ", ".join(
        f"if(old.{quoted(name)} <=> new.{quoted(name)}, NULL, {text_literal(name)})"
        for name in compare_cols
    )
    change_kind = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    balance_change = F.zeroifnull("new.amount_balance") - F.zeroifnull(
        "old.amount_balance"
    )
    return (
        join_versions(old_df, new_df, _LINE_KEY)
        .filter("NOT (old <=> new)")
        .select(
            *_LINE_KEY,
            delivery_for_month(latest_delivery_ids).alias("delivery_id"),
            change_kind.alias("change_kind"),
            F.when(
                change_kind == "changed", F.expr(f"concat_ws(',', {changed_cols_sql})")
            ).alias("changed_columns"),
            balance_change.cast("decimal(38,2)").alias("balance_change"),
        )
    )


def fingerprint_months(ledger: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Fingerprint every version of each month and flag whether it matches the previous version.

    The fingerprint is the XOR of the 128-bit digests of the month's distinct rows, so row order and
    duplicates do not affect it, and only digests are shuffled. It detects accidental changes but
    does not protect against deliberate tampering.
    """
    versions = filter_valid_months(
        ledger.unionByName(deliveries, allowMissingColumns=True)
    )
    high, low = row_digest(ledger.columns)
    fingerprint = F.format_string("%016x%016x", F.bit_xor("high"), F.bit_xor("low"))
    delivery_window = Window.partitionBy("process_month").orderBy(
        F.asc_nulls_first("delivery_id")
    )
    previous_fingerprint = F.lag("fingerprint").over(delivery_window)
    return (
        versions.select(
            "delivery_id", "process_month", high.alias("high"), low.alias("low")
        )
        .distinct()
        .groupBy("delivery_id", "process_month")
        .agg(F.count("*").alias("line_count"), fingerprint.alias("fingerprint"))
        .withColumn("same_as_previous", previous_fingerprint == F.col("fingerprint"))
    )
