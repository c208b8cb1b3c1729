"""Frequency-based anomaly scoring and ranking of ledger lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.analytics.fact import ACCOUNT_KEY
from ledgerhouse.functions.columns import row_digest
from ledgerhouse.functions.months import is_valid_month, month_index, month_of_date
from ledgerhouse.ledger import CONTRACT_KEY, deduplicate_lines, with_effective_key
from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.operators.ordered import with_row_numbers
from ledgerhouse.workspace import materialize, map_concurrently

# Maps each anomaly dimension to the feature it scores and the columns that define its peer group.
ANOMALY_DIMENSIONS = {
    "account_for_type": ("account_code", ("transaction_type",)),
    "amount_for_account": ("amount_class", ("account_code", "currency_id")),
    "currency_for_contract": ("currency_id", ("contract",)),
    "delay_for_type": ("delay", ("transaction_type",)),
    "time_for_company": ("time_class", ("company_id",)),
}


def score_postings(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each line with its ``anomaly_score``, ``main_reason`` and 1-based ``review_rank``.

    Each dimension scores a line as ``ln(mode_count / count)``, comparing its feature value with the
    most frequent one in its peer group. The anomaly score is the sum over all dimensions. It is 0
    for a line that is typical in every dimension, and small peer groups do not inflate it.
    """
    lines = materialize(_extract_features(ledger, accounts))

    def compute_rarity_scores(dimension: str) -> DataFrame:
        feature_col, peer_cols = ANOMALY_DIMENSIONS[dimension]
        mode_count = F.max("count").over(Window.partitionBy(*peer_cols))
        return materialize(
            lines.groupBy(*peer_cols, feature_col)
            .count()
            .select(
                _peer_feature_key(dimension).alias("case"),
                F.log(mode_count / F.col("count")).alias(dimension),
            )
            .filter(F.col(dimension) > 0)
        )

    scored = lines
    score_lookups = map_concurrently(
        ledger.sparkSession, compute_rarity_scores, ANOMALY_DIMENSIONS
    )
    for dimension, score_lookup in zip(ANOMALY_DIMENSIONS, score_lookups):
        keyed = scored.withColumn("case", _peer_feature_key(dimension))
        scored = skew_safe_join(keyed, score_lookup, ["case"], "left")

    top_reasons = (
        F.when(F.col(name) == F.greatest(*ANOMALY_DIMENSIONS), name)
        for name in ANOMALY_DIMENSIONS
    )
    scores = scored.select(
        "line_id",
        "account_code",
        "transaction_type",
        "amount_tech",
        sum(map(F.zeroifnull, ANOMALY_DIMENSIONS)).alias("anomaly_score"),
        F.coalesce(*top_reasons).alias("main_reason"),
    )
    return with_row_numbers(scores, [F.desc("anomaly_score"), "line_id"], "review_rank")


def _peer_feature_key(dimension: str) -> Column:
    """Hash a line's peer group and feature value into a null-safe join key."""
    feature_col, peer_cols = ANOMALY_DIMENSIONS[dimension]
    return row_digest([*peer_cols, feature_col])[0]


def _extract_features(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    account_codes = accounts.groupBy(*ACCOUNT_KEY).agg(
        F.min("account_code").alias("account_code")
    )
    signed_magnitude = F.signum("amount_tech") * F.ceil(
        F.log10(F.abs("amount_tech") + 1)
    )
    delay = month_index(month_of_date("posted_at")) - month_index("process_month")
    # Three-hour buckets, numbered 0 to 7 on weekdays and 8 to 15 on weekends.
    time_bucket = F.expr("hour(posted_at) div 3 + if(weekday(posted_at) >= 5, 8, 0)")
    return deduplicate_lines(
        skew_safe_join(with_effective_key(ledger), account_codes, ACCOUNT_KEY, "left"),
        "account_code",
        "transaction_type",
        "company_id",
        "currency_id",
        "amount_tech",
        F.xxhash64(*CONTRACT_KEY).alias("contract"),
        signed_magnitude.cast("int").alias("amount_class"),
        F.when(is_valid_month("process_month"), delay).alias("delay"),
        time_bucket.alias("time_class"),
    )
