"""SparkSession builder with settings tuned for the library's jobs.

Job results do not depend on these settings and no job modifies a setting, so any session works.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let AQE split skewed partitions: hot keys in joins and large months in writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column expression slows wide plans down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults, applied only if neither the cluster nor the caller has set a value.
RUNTIME_SETTINGS = {
    # Whole-stage codegen fuses a stage into one method. For full-width ledger rows, the JVM takes
    # many seconds to compile it, and never JIT-compiles methods over 8000 bytes. With these limits,
    # such stages fall back to small methods, while fact table lookups and aggregations stay fused.
    "spark.sql.codegen.maxFields": "36",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # AQE detects skew by compressed size, and one contract's rows compress so well that the
    # default thresholds can miss a contract that makes up a third of the ledger.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}


def build_session(
    app_name: str = "ledgerhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when ``spark-submit`` provides it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
