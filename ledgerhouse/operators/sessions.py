"""Sessionize events by inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.timestamps import time_bucket
from ledgerhouse.operators.joins import skew_safe_join


def with_session_start(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    output_col: str,
) -> DataFrame:
    """Add each event's session start as ``output_col``. Inactivity beyond ``gap`` ends a session.

    Events in the same time bucket of length ``gap`` always share a session. The window therefore
    needs only each bucket's first and last timestamp, so its size depends on the time span rather
    than the number of events.
    """
    bucketed = events.withColumn("_slot", time_bucket(time_col, gap))
    key_window = Window.partitionBy(*keys).orderBy("_slot")
    continues_session = F.lag("_last").over(key_window) + gap >= F.col("_first")
    session_starts = (
        bucketed.groupBy(*keys, "_slot")
        .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
        .withColumn(
            "_opening", F.when(continues_session, None).otherwise(F.col("_first"))
        )
        .select(*keys, "_slot", F.max("_opening").over(key_window).alias(output_col))
    )
    return skew_safe_join(bucketed, session_starts, [*keys, "_slot"]).drop("_slot")
