"""Per-group linear regression. Least squares needs only sums, so each fit is one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import all_not_null
from ledgerhouse.functions.months import month_from_index, month_index, months_spanned
from ledgerhouse.ledger import deduplicate_lines, filter_valid_months


def fit_run_durations(runs: DataFrame, min_runs: int = 3) -> DataFrame:
    """Fit each job's run duration as startup time plus time per thousand rows per worker."""
    load = F.col("row_count") / F.col("workers") / 1000
    seconds = F.col("duration_ms") / 1000
    slope = F.regr_slope(seconds, load)
    residual_sum_squares = F.regr_syy(seconds, load) - slope * F.regr_sxy(seconds, load)
    fit_stats = {
        "startup_seconds": F.regr_intercept(seconds, load),
        "seconds_per_thousand": slope,
        "rmse_seconds": F.sqrt(
            F.greatest(residual_sum_squares, F.lit(0)) / F.count("*")
        ),
    }
    can_fit = (F.count("*") >= min_runs) & (F.min(load) < F.max(load))
    return (
        runs.filter("status = 'succeeded' AND workers > 0")
        .filter(all_not_null(["row_count", "duration_ms"]))
        .groupBy("job_name")
        .agg(
            F.count("*").alias("run_count"),
            *(F.when(can_fit, value).alias(name) for name, value in fit_stats.items()),
        )
    )


def forecast_volumes(
    ledger: DataFrame, first_month: int, last_month: int, horizon: int = 3
) -> DataFrame:
    """Forecast line counts per company and branch for ``horizon`` months after ``last_month``.

    Month indices are centred on the period's midpoint. A month without lines contributes nothing to
    either regression sum, so it counts as 0 without gap filling.
    """
    keys = ["company_id", "branch_id"]
    num_months = months_spanned(first_month, last_month)
    midpoint = (num_months - 1) / 2
    sum_squares = num_months * (num_months**2 - 1) / 12
    centred_month = (
        month_index("process_month") - month_index(F.lit(first_month)) - midpoint
    )
    period_lines = filter_valid_months(ledger).filter(
        all_not_null(keys) & F.col("process_month").between(first_month, last_month)
    )
    slope = F.zeroifnull(F.try_divide("moment", F.lit(sum_squares)))
    forecast = F.col("history_lines") / num_months + slope * (midpoint + F.col("ahead"))
    return (
        deduplicate_lines(period_lines, *keys, "process_month")
        .groupBy(*keys)
        .agg(F.count("*").alias("history_lines"), F.sum(centred_month).alias("moment"))
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            *keys,
            month_from_index(month_index(F.lit(last_month)) + F.col("ahead")).alias(
                "forecast_month"
            ),
            "history_lines",
            F.greatest(forecast, F.lit(0.0)).alias("expected_lines"),
        )
    )
