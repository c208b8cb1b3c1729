"""Job cost metrics, measured in worker time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.operators.ordered import running_sum, with_running_aggregates

_COST_COLUMNS = ("run_count", "billed_worker_ms", "failed_worker_ms")


def compute_daily_cost(runs: DataFrame, minimum_billed_ms: int = 60_000) -> DataFrame:
    """Compute run count, billed and failed worker time, and peak workers per job and day.

    Each run allocates workers at its start and releases them at its finish. Concurrent usage is the
    running sum of these deltas, netted per timestamp, which avoids a self-join of overlapping runs.
    """
    billed_worker_ms = F.col("workers") * F.greatest(
        "duration_ms", F.lit(minimum_billed_ms)
    )
    worker_deltas = (
        runs.filter("duration_ms > 0 AND workers > 0")
        .withColumn("billed", billed_worker_ms)
        .selectExpr(
            "job_name",
            f"""stack(2,
                    started_at, workers, 1L, billed, if(status = 'failed', billed, 0L),
                    finished_at, -workers, 0L, 0L, 0L
                ) AS (moment, taken, {", ".join(_COST_COLUMNS)})""",
        )
        .groupBy("job_name", "moment")
        .agg(*(F.sum(name).alias(name) for name in ("taken", *_COST_COLUMNS)))
    )
    return (
        with_running_aggregates(
            worker_deltas, ["job_name"], ["moment"], in_use=running_sum("taken")
        )
        .filter("run_count > 0")
        .groupBy("job_name", F.to_date("moment").alias("run_date"))
        .agg(
            *(F.sum(name).alias(name) for name in _COST_COLUMNS),
            F.max("in_use").alias("peak_workers"),
        )
    )
