"""Tests for boundary conditions in job run monitoring."""

from datetime import date

from ledgerhouse.monitoring import cost, lineage, runs
from tests.rows import assert_rows_equal, event, job_log, timestamp_at_minute

MINUTES_PER_DAY = 24 * 60


def run(
    run_id,
    start_minute,
    finish_minute,
    table="t",
    inputs=(),
    attempt=1,
    workers=1,
    **finish_fields,
):
    return [
        event(
            run_id,
            start_minute,
            "start",
            table,
            inputs=inputs,
            attempt=attempt,
            workers=workers,
        ),
        event(
            run_id,
            finish_minute,
            "finish",
            table,
            **{"status": "succeeded", **finish_fields},
        ),
    ]


def assemble_logged_runs(spark, *run_events):
    return runs.assemble_runs(job_log(spark, sum(run_events, [])))


def test_assemble_runs_uses_first_start_and_last_finish(spark):
    duplicate_run_events = run(1, 2, 9, attempt=2, status="failed") + run(1, 1, 5)
    runs_df = assemble_logged_runs(
        spark, duplicate_run_events, run(2, 0, 1)[:1], run(3, 5, 4)
    )
    assert_rows_equal(
        runs_df.select("job_run_id", "attempt", "status", "duration_ms"),
        [
            (1, 1, "failed", 480_000),
            (2, 1, "unfinished", None),
            (3, 1, "succeeded", None),
        ],
    )


def test_table_is_stale_only_after_more_than_two_days(spark):
    events = run(1, 0, 1, "old") + run(2, 0, 2, "edge")
    events += run(3, 0, 2 * MINUTES_PER_DAY + 2, "no", status="empty")
    latest_df = runs.get_latest_runs(job_log(spark, events)).select(
        "table_name", "is_stale"
    )
    assert_rows_equal(latest_df, [("old", True), ("edge", False), ("no", True)])


def test_row_count_anomalies_require_five_prior_successful_runs(spark):
    row_counts = {
        "short": [10, 10, 10, 10, 500],
        "high": [10] * 6 + [11],
        "low": [9, 11] * 3 + [0],
    }
    run_events = [
        run(
            100 * len(table) + day,
            day * MINUTES_PER_DAY,
            day * MINUTES_PER_DAY + 1,
            table,
            rows=row_count,
        )
        for table in row_counts
        for day, row_count in enumerate(row_counts[table])
    ]
    anomalies_df = runs.find_anomalous_runs(assemble_logged_runs(spark, *run_events))
    assert_rows_equal(
        anomalies_df.select("table_name", "reason", "history_mean"),
        [("high", "rows_high", 10), ("low", "rows_low", 10)],
    )


def test_unfinished_run_does_not_end_failure_streak(spark):
    streaks_df = runs.find_failure_streaks(
        assemble_logged_runs(
            spark,
            run(1, 0, 1, status="failed"),
            run(2, 2, 3)[:1],
            run(3, 4, 5, attempt=2, status="failed"),
            run(4, 6, 7, attempt=3),
            run(5, 8, 9, status="failed"),
        )
    )
    assert_rows_equal(
        streaks_df,
        [
            (1, "t", timestamp_at_minute(1), 2, 2, timestamp_at_minute(7), True),
            (5, "t", timestamp_at_minute(9), 1, 1, None, False),
        ],
    )


def test_error_signature_ignores_names_and_numbers(spark):
    errors = ["no table 'a1' after 3 s", " no  table '' after 120 s", None]
    run_events = [
        run(run_id, 0, 1, status="failed", error=error)
        for run_id, error in enumerate(errors)
    ]
    grouped_df = runs.group_errors_by_signature(
        assemble_logged_runs(spark, *run_events)
    ).select("signature", "failed_runs")
    assert_rows_equal(grouped_df, [("no table <name> after <n> s", 2), ("", 1)])


def test_workers_stay_allocated_past_midnight_until_run_finishes(spark):
    runs_df = assemble_logged_runs(
        spark,
        run(1, MINUTES_PER_DAY - 1, MINUTES_PER_DAY + 2, workers=10, status="failed"),
        run(2, MINUTES_PER_DAY + 1, MINUTES_PER_DAY + 1.5, workers=1),
        run(3, MINUTES_PER_DAY + 2, MINUTES_PER_DAY + 3, workers=5),
    )
    assert_rows_equal(
        cost.compute_daily_cost(runs_df).drop("job_name"),
        [
            (date(2022, 8, 1), 1, 1_800_000, 1_800_000, 10),
            (date(2022, 8, 2), 2, 360_000, 0, 11),
        ],
    )


def test_input_is_stale_without_successful_run_in_past_day(spark):
    start_minutes = {2: 9, 3: 10, 4: 10 + MINUTES_PER_DAY, 5: 11 + MINUTES_PER_DAY}
    readers = [
        run(run_id, start, start + 1, "reader", ["t", "t", "outside"])
        for run_id, start in start_minutes.items()
    ]
    stale_df = lineage.find_stale_inputs(
        assemble_logged_runs(spark, run(1, 0, 10), *readers)
    )
    assert_rows_equal(
        stale_df,
        [
            (2, "t", "reader", None, None),
            (5, "t", "reader", 1, timestamp_at_minute(10)),
        ],
    )
