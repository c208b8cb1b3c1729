"""Build one record per job run and derive table health metrics from those records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.text import collapse_spaces
from ledgerhouse.functions.timestamps import seconds_between
from ledgerhouse.monitoring.messages import with_event_fields
from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.operators.ordered import running_count, with_running_aggregates

RUN_ORDER = ("first_seen_at", "job_run_id")


def assemble_runs(job_log: DataFrame) -> DataFrame:
    """Build one record per run from its first log row, first start event and last finish event.

    These are min/max aggregates, so partial aggregation reduces even a very verbose run before
    the shuffle. A run with no finish event or no finish status is marked ``unfinished``.
    """
    order_cols = ("logged_at", "log_id")
    event = F.col("event")
    start = F.when(
        event == "start", F.struct(*order_cols, "attempt", "workers", "inputs")
    )
    finish = F.when(event == "finish", F.struct(*order_cols, "status", "rows", "error"))
    seconds = seconds_between("start.logged_at", "finish.logged_at")
    return (
        with_event_fields(job_log)
        .groupBy("job_run_id")
        .agg(
            F.min(F.struct(*order_cols, "job_name", "table_name")).alias("first"),
            F.min(start).alias("start"),
            F.max(finish).alias("finish"),
        )
        .withColumn(
            "duration_ms", F.when(seconds >= 0, F.floor(seconds * 1000).cast("bigint"))
        )
        .selectExpr(
            "job_run_id",
            "first.job_name",
            "first.table_name",
            "first.logged_at AS first_seen_at",
            "start.logged_at AS started_at",
            "start.attempt",
            "start.workers",
            "start.inputs",
            "finish.logged_at AS finished_at",
            "coalesce(finish.status, 'unfinished') AS status",
            "finish.rows AS row_count",
            "finish.error AS error_text",
            "duration_ms",
        )
    )


def get_latest_runs(
    job_log: DataFrame, stale_after: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Return each table's latest run and whether its last success is stale as of the log's end."""
    max_logged_at = job_log.select(F.max("logged_at")).scalar()
    success_at = F.when(F.col("status") == "succeeded", F.col("finished_at"))
    outcome_cols = ("job_run_id", "status", "row_count", "error_text")
    return (
        assemble_runs(job_log)
        .groupBy("table_name")
        .agg(
            F.max(F.struct("first_seen_at", *outcome_cols)).alias("latest"),
            F.count("*").alias("run_count"),
            F.max(success_at).alias("last_success_at"),
        )
        .select(
            "table_name",
            *(f"latest.{name}" for name in outcome_cols),
            "run_count",
            "last_success_at",
            F.coalesce(
                F.col("last_success_at") + stale_after < max_logged_at, F.lit(True)
            ).alias("is_stale"),
        )
    )


def find_anomalous_runs(
    runs: DataFrame, lookback: int = 7, min_samples: int = 5, num_stddevs: float = 3.0
) -> DataFrame:
    """Return runs that failed, never finished, or have outlier row counts versus recent successes.

    Successful runs are indexed per table, and each contributes its row count to the baselines of
    the next ``lookback`` indexes. A run joins to its baseline on its number of prior successes,
    which avoids sending all of a table's runs through a single window partition.
    """
    is_sample = (F.col("status") == "succeeded") & F.col("row_count").isNotNull()
    indexed_runs = with_running_aggregates(
        runs.select("table_name", *RUN_ORDER, "status", "row_count"),
        ["table_name"],
        RUN_ORDER,
        include_current=False,
        successes=running_count(is_sample),
    )
    baseline_index = F.explode(
        F.sequence(F.col("successes") + 1, F.col("successes") + lookback)
    )
    baselines = (
        indexed_runs.filter(is_sample)
        .withColumn("successes", baseline_index)
        .groupBy("table_name", "successes")
        .agg(
            F.count("*").alias("samples"),
            F.avg("row_count").alias("history_mean"),
            F.stddev_samp("row_count").alias("history_stddev"),
        )
        .filter(F.col("samples") >= min_samples)
    )
    deviation = F.expr("row_count - history_mean")
    tolerance = F.col("history_stddev") * num_stddevs
    reason = (
        F.when(F.col("status").isin("failed", "unfinished"), F.col("status"))
        .when(deviation < -tolerance, "rows_low")
        .when(deviation > tolerance, "rows_high")
    )
    return (
        skew_safe_join(indexed_runs, baselines, ["table_name", "successes"], "left")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .select(
            "job_run_id",
            "table_name",
            "reason",
            "row_count",
            "history_mean",
            "history_stddev",
        )
    )


def find_failure_streaks(runs: DataFrame) -> DataFrame:
    """Return each table's streaks of consecutive failed runs, with details of their recovery.

    The failed runs of a streak and its recovery run all have the same number of preceding
    non-failed runs, which serves as the grouping key (gaps and islands).
    """
    is_failed = F.col("status") == "failed"
    runs_with_streak = with_running_aggregates(
        runs.filter("status <> 'unfinished'").select(
            "table_name", *RUN_ORDER, "status", "attempt", "finished_at"
        ),
        ["table_name"],
        RUN_ORDER,
        include_current=False,
        streak=running_count(~is_failed),
    )
    return (
        runs_with_streak.groupBy("table_name", "streak")
        .agg(
            F.min(F.struct(*RUN_ORDER, "finished_at")).alias("first"),
            F.count_if(is_failed).alias("failed_runs"),
            F.max(F.when(is_failed, F.col("attempt"))).alias("max_attempt"),
            F.max(F.when(~is_failed, F.struct("finished_at", "attempt"))).alias(
                "recovery"
            ),
        )
        .filter("failed_runs > 0")
        .selectExpr(
            "first.job_run_id AS first_run_id",
            "table_name",
            "first.finished_at AS failing_since",
            "failed_runs",
            "max_attempt",
            "recovery.finished_at AS recovered_at",
            "(recovery.attempt > 1) IS TRUE AS recovered_by_retry",
        )
    )


def group_errors_by_signature(runs: DataFrame) -> DataFrame:
    """Group each job's failures by signature: error text with quoted names and numbers masked."""
    masked = F.regexp_replace(
        F.regexp_replace("error_text", "'[^']*'", "<name>"), "[0-9]+", "<n>"
    )
    return (
        runs.filter("status = 'failed'")
        .groupBy(
            "job_name",
            F.coalesce(collapse_spaces(masked), F.lit("")).alias("signature"),
        )
        .agg(
            F.count("*").alias("failed_runs"),
            F.count_distinct("table_name").alias("table_count"),
            F.min("finished_at").alias("first_failed_at"),
            F.max("finished_at").alias("last_failed_at"),
            F.min("job_run_id").alias("example_run_id"),
        )
    )
