"""Customer segmentation by ledger behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.analytics.customers import with_clean_customer_id
from ledgerhouse.ledger import deduplicate_lines
from ledgerhouse.models.kmeans import KMeansConfig, fit_predict_clusters
from ledgerhouse.workspace import materialize_with_metrics

FEATURES = ("activity", "magnitude", "claim_share")
# A standard deviation this small is floating-point noise on a constant feature.
_MIN_STDDEV = 1e-12


def customer_behaviour(ledger: DataFrame) -> DataFrame:
    """Compute each customer's log line count, mean log absolute amount and share of claim lines."""
    return (
        deduplicate_lines(
            with_clean_customer_id(ledger), "customer_id", "amount_tech", "claim_number"
        )
        .groupBy("customer_id")
        .agg(
            F.log(F.count("*")).alias("activity"),
            F.avg(F.log1p(F.abs(F.zeroifnull("amount_tech")))).alias("magnitude"),
            (F.count("claim_number") / F.count("*")).alias("claim_share"),
        )
    )


def segment_customers(
    ledger: DataFrame,
    num_segments: int = 4,
    seed: int = 0,
    config: KMeansConfig = KMeansConfig(),
) -> DataFrame:
    """Return each customer's features and ``segment``, using k-means on standardised features."""
    customers, metrics = materialize_with_metrics(
        customer_behaviour(ledger),
        count=F.count("*"),
        **{f"mean_{name}": F.avg(name) for name in FEATURES},
        **{f"spread_{name}": F.stddev_pop(name) for name in FEATURES},
    )
    if not metrics["count"]:
        return customers.withColumn("segment", F.lit(0))

    z_scores = {}
    for name in FEATURES:
        mean = metrics[f"mean_{name}"]
        stddev = metrics[f"spread_{name}"]
        is_constant = stddev <= _MIN_STDDEV
        z_scores[f"{name}_score"] = (
            F.lit(0.0) if is_constant else (F.col(name) - mean) / stddev
        )
    standardised = customers.withColumns(z_scores)
    labels = fit_predict_clusters(
        standardised, list(z_scores), num_segments, seed, config
    )
    return standardised.select(*customers.columns, labels.alias("segment"))
