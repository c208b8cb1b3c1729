"""Failure prediction for job runs, using only information available at start time."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.timestamps import timestamp_literal
from ledgerhouse.operators.ordered import running_count, with_running_aggregates
from ledgerhouse.workspace import materialize_with_metrics

FEATURES = ("is_retry", "job_odds", "table_odds", "today_odds")
# Pseudocount used to smooth each failure rate towards that of the broader scope.
_PRIOR_RUNS = 5
_PRIOR_RATE = 0.1
_REG_PARAM = 0.005


def build_run_start_features(runs: DataFrame) -> DataFrame:
    """Build point-in-time features and the ``failed`` label for runs that started and finished.

    The features are a retry flag and the historical failure log-odds per job, per table, and per
    job and day (to capture outages). Starts and outcomes are merged into one timeline per scope.
    To prevent leakage, an outcome counts only for strictly later starts, never for its own run.
    """
    timeline = (
        runs.filter("started_at IS NOT NULL AND status <> 'unfinished'")
        .selectExpr(
            "job_run_id",
            "started_at",
            "finished_at",
            "status = 'failed' AS failed",
            "double((attempt > 1) IS TRUE) AS is_retry",
            """stack(3,
                   'job', job_name,
                   'table', table_name,
                   'today', concat(to_date(started_at), job_name)
               ) AS (scope, subject)""",
        )
        .selectExpr(
            "*",
            """stack(2, started_at, false, greatest(started_at, finished_at), true)
               AS (moment, is_outcome)""",
        )
    )
    running_counts = with_running_aggregates(
        timeline,
        ["scope", "subject"],
        ["moment", "is_outcome", "job_run_id"],
        outcomes=running_count(F.col("is_outcome")),
        failures=running_count(F.col("is_outcome") & F.col("failed")),
    )

    def smoothed_rate(scope: str, prior: Column | float) -> Column:
        def scope_count(count_col: str) -> Column:
            return F.max(F.when(F.col("scope") == scope, F.col(count_col)))

        return (scope_count("failures") + prior * _PRIOR_RUNS) / (
            scope_count("outcomes") + _PRIOR_RUNS
        )

    job_rate = smoothed_rate("job", _PRIOR_RATE)
    rates = {
        "job": job_rate,
        "table": smoothed_rate("table", job_rate),
        "today": smoothed_rate("today", job_rate),
    }
    return (
        running_counts.filter("NOT is_outcome")
        .groupBy("job_run_id", "started_at", "finished_at", "failed", "is_retry")
        .agg(
            *(
                F.log(rate / (1 - rate)).alias(f"{scope}_odds")
                for scope, rate in rates.items()
            )
        )
    )


def predict_failure_risk(runs: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Fit a logistic regression on runs finished before the cutoff; score runs started since."""
    cutoff = timestamp_literal(train_cutoff)
    is_training_row = F.greatest("started_at", "finished_at") < cutoff
    features, metrics = materialize_with_metrics(
        build_run_start_features(runs),
        examples=F.count_if(is_training_row),
        failures=F.count_if(is_training_row & F.col("failed")),
    )
    if 0 < metrics["failures"] < metrics["examples"]:
        risk = _fit_risk_model(features.filter(is_training_row))
    else:
        risk = F.lit((metrics["failures"] + 1) / (metrics["examples"] + 2))
    scoring_df = features.filter(
        (F.col("started_at") >= cutoff) & (metrics["examples"] > 0)
    )
    return scoring_df.select("job_run_id", "failed", risk.alias("failure_risk"))


def _fit_risk_model(train_df: DataFrame) -> Column:
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        train_df
    )
    model = GeneralizedLinearRegression(
        family="binomial", regParam=_REG_PARAM, tol=1e-3
    ).fit(vectors.selectExpr("features", "double(failed) AS label"))
    weighted_terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(weighted_terms, F.lit(model.intercept))))
