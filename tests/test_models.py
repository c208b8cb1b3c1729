"""Tests evaluating models against holdout data, simple baselines and synthetic patterns."""

from datetime import datetime
from decimal import Decimal
from statistics import mean

import numpy as np
import pytest

from ledgerhouse.models import (
    anomalies,
    categories,
    failure_risk,
    queries,
    segments,
    trends,
)
from ledgerhouse.models.kmeans import fit_predict_clusters
from ledgerhouse.monitoring.runs import assemble_runs
from ledgerhouse.sqltext import expand_subqueries, statement
from tests.comparing import assert_matches_sql, fetch
from tests.rows import (
    assert_rows_equal,
    event,
    create_df,
    job_log,
    ledger,
    line,
    timestamp_at_minute,
    values,
)


def test_category_accuracy_is_on_par_with_branch_and_type_mode_baseline(
    spark, sample_dir
):
    [(holdout_count, baseline_accuracy)] = fetch(
        sample_dir,
        expand_subqueries(
            """SELECT count(*), avg((category_id IS NOT DISTINCT FROM commonest)::INTEGER)
               FROM ${ledger_lines}
               LEFT JOIN (
                   SELECT branch_id, transaction_type, mode(category_id) AS commonest
                   FROM ${ledger_lines} WHERE posted_at < '2022-02-01' GROUP BY ALL
               ) USING (branch_id, transaction_type)
               WHERE posted_at >= '2022-02-01' AND category_id IS NOT NULL"""
        ),
    )
    predictions = values(queries.category_prediction(spark, sample_dir))
    is_correct = [
        prediction == label
        for _, label, prediction, _ in predictions
        if label is not None
    ]
    assert len(is_correct) == holdout_count
    assert mean(is_correct) >= baseline_accuracy - 0.01
    assert all(
        prediction is not None and 0 < confidence < 1
        for *_, prediction, confidence in predictions
    )


def test_unseen_and_null_features_fall_back_without_label_leakage(spark):
    training_fields = {"posted_at": datetime(2021, 1, 1)}
    lines = [
        line(1, category_id=7, **training_fields),
        line(2, category_id=8, branch_id=11, transaction_type=2, **training_fields),
        line(3, category_id=8, branch_id=11, transaction_type=2, **training_fields),
        line(4, **training_fields),
        line(5, category_id=9, branch_id=99),
        line(6, category_id=9, branch_id=None, transaction_type=None),
    ]
    ledger_df = ledger(spark, lines + lines[:1] * 5)
    predictions_df = categories.predict_categories(ledger_df, datetime(2022, 1, 1))
    assert_rows_equal(
        predictions_df.select("line_id", "predicted_category_id"),
        [(4, 7), (5, 7), (6, 8)],
    )
    assert categories.predict_categories(ledger_df, datetime(2020, 1, 1)).isEmpty()


def test_failure_risk_beats_training_failure_rate_baseline(spark, sample_dir):
    [(failure_rate, holdout_count)] = fetch(
        sample_dir,
        expand_subqueries(
            """SELECT avg((status = 'failed')::INTEGER)
                          FILTER (greatest(started_at, finished_at) < '2022-08-22'),
                      count(*) FILTER (started_at >= '2022-08-22')
               FROM ${job_runs} WHERE started_at IS NOT NULL AND status <> 'unfinished'"""
        ),
    )
    predictions = values(
        queries.run_failure_risk(spark, sample_dir), "failed", "failure_risk"
    )
    assert len(predictions) == holdout_count and all(
        0 < risk < 1 for _, risk in predictions
    )
    brier_score = mean((failed - risk) ** 2 for failed, risk in predictions)
    assert brier_score < mean((failed - failure_rate) ** 2 for failed, _ in predictions)


def create_consecutive_runs(spark, statuses):
    """Create one run per status, each finishing exactly when the next one starts."""
    starts = [event(run_id, run_id, "start") for run_id in range(len(statuses))]
    finishes = [
        event(run_id, run_id + 1, "finish", status=status)
        for run_id, status in enumerate(statuses)
    ]
    return assemble_runs(job_log(spark, starts + finishes))


def test_run_features_use_only_events_logged_before_run_start(spark):
    def collect_features(*statuses):
        features_df = failure_risk.build_run_start_features(
            create_consecutive_runs(spark, statuses)
        )
        return sorted(values(features_df, "job_run_id", *failure_risk.FEATURES))

    healthy = collect_features(*["succeeded"] * 4)
    failing = collect_features("succeeded", *["failed"] * 3)
    assert healthy[:3] == failing[:3]
    assert healthy[3] < failing[3]


def test_failure_risk_handles_single_class_or_empty_training_set(spark):
    runs_df = create_consecutive_runs(spark, ["succeeded", "empty", "failed"])
    [(run_id, failed, risk)] = values(
        failure_risk.predict_failure_risk(runs_df, timestamp_at_minute(2))
    )
    assert (run_id, failed) == (2, True) and 0 < risk < 0.5
    assert failure_risk.predict_failure_risk(runs_df, timestamp_at_minute(0)).isEmpty()


def squared_distances(points, labels):
    centroids = [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    return np.stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )


def compute_best_kmeans_cost(points, k):
    """Return the lowest cost over 100 random restarts of standard k-means."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(100):
        centroids = rng.choice(points, k, replace=False)
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        for _ in range(25):
            distances = squared_distances(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_segments_converge_to_near_optimal_cost(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result_df = queries.customer_segments(spark, data_dir)
    assert_matches_sql(
        result_df.drop("segment"), data_dir, statement("customer_behaviour")
    )

    customers = np.array(values(result_df, *segments.FEATURES, "segment"))
    features = customers[:, :-1]
    labels = customers[:, -1].astype(int)
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    distances = squared_distances(points, labels)
    assert set(labels) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert distances[
        np.arange(len(labels)), labels
    ].sum() <= 1.05 * compute_best_kmeans_cost(points, 4)


def test_no_empty_clusters_when_outlier_collapses_other_rows_into_one_grid_cell(spark):
    df = create_df(spark, "x double", [(1e9,), *((float(x),) for x in range(30))])
    assert df.select(fit_predict_clusters(df, ["x"], k=4)).distinct().count() == 4


def test_customers_with_identical_features_share_one_segment(spark):
    lines = [
        line(i, customer_id=customer_id)
        for i, customer_id in enumerate([" a", "A", "b", "", None])
    ]
    result_df = segments.segment_customers(ledger(spark, lines))
    assert_rows_equal(
        result_df.select("customer_id", "segment"), [("a", 0), ("A", 0), ("b", 0)]
    )


def test_forecast_includes_empty_months_and_is_non_negative(spark):
    months_by_branch = {10: [202111, 202112, 202112], 11: [202110] * 3}
    lines = [
        line(branch * 10 + i, branch_id=branch, process_month=month)
        for branch in months_by_branch
        for i, month in enumerate(months_by_branch[branch])
    ]
    forecast_df = trends.forecast_volumes(
        ledger(spark, lines * 2), 202110, 202112, horizon=1
    )
    assert_rows_equal(forecast_df, [(1, 10, 202201, 3, 3.0), (1, 11, 202201, 3, 0.0)])


def test_injected_anomalies_rank_first_with_expected_reasons(spark):
    injected = {
        "account_for_type": line(100, account_id=None),
        "amount_for_account": line(101, amount_tech=Decimal(-500_000)),
        "currency_for_contract": line(102, currency_id=2),
        "delay_for_type": line(103, process_month=201907),
        "time_for_company": line(104, posted_at=datetime(2022, 8, 7, 23)),
    }
    lines = [*map(line, range(50)), *injected.values(), *injected.values()]
    schema = "account_id bigint, account_version smallint, account_code int"
    accounts_df = create_df(spark, schema, [(1, 1, 1602)] * 2)
    scores_df = anomalies.score_postings(ledger(spark, lines), accounts_df)
    ranked = sorted(
        values(scores_df, "review_rank", "main_reason", "line_id", "anomaly_score")
    )
    assert [row[0] for row in ranked] == list(range(1, 56))
    assert {row[1]: row[2] for row in ranked[:5]} == {
        k: v["line_id"] for k, v in injected.items()
    }
    assert {(row[1], row[3]) for row in ranked[5:]} == {(None, 0)}
