"""Tests for streaming jobs, with a crash after each batch write to force Spark to replay it."""

from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from ledgerhouse.streaming.ledger_jobs import (
    FactTotals,
    LineUpsert,
    MonthPublishing,
    MonthStaging,
)
from ledgerhouse.streaming.log_jobs import FailureAlarms, FailureIncidents, RunTracking
from ledgerhouse.streaming.raw_ingest import RawIngest
from tests.rows import (
    assert_rows_equal,
    list_data_files,
    event,
    create_df,
    ledger,
    line,
    timestamp_at_minute,
    recording,
)


def ingest_with_crash_and_restart(job, rows):
    """Append input rows, crash the job before it commits its checkpoint, then restart it."""
    input_path = f"{job.location}/inbox"
    original_store = job.store
    create_df(job.spark, job.input_schema, rows).coalesce(1).write.parquet(
        input_path, "append"
    )

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise InterruptedError("drill")

    with patch.object(job, "store", store_and_crash):
        with pytest.raises(StreamingQueryException, match="InterruptedError: drill"):
            job.start(input_path).awaitTermination()
    job.start(input_path).awaitTermination()


def create_failure_event(run_id, minutes, table="t"):
    return event(run_id, minutes, "finish", table, status="failed")


def test_staging_deduplicates_lines_within_and_across_batches(spark, folder):
    job = MonthStaging(spark, folder)
    first_batch = [line(1), line(1), line(2, process_month=None)]
    ingest_with_crash_and_restart(job, first_batch)
    ingest_with_crash_and_restart(
        job, [*first_batch, line(0), line(3, process_month=202113)]
    )
    assert_rows_equal(
        job.read().select("line_id", "folder"),
        [
            (0, "year=2021/month=03"),
            (1, "year=2021/month=03"),
            (2, "rejected"),
            (3, "rejected"),
        ],
    )


def test_job_with_trigger_interval_stays_active(spark, folder):
    job = MonthStaging(spark, folder)
    input_path = f"{folder}/inbox"
    ledger(spark, [line(1)]).write.parquet(input_path)
    query = job.start(input_path, interval="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive and job.read().count() == 1
    finally:
        query.stop()


def test_totals_are_updated_after_each_batch(spark, folder):
    accounts_df = spark.sql(
        "SELECT 1L AS account_id, 1S AS account_version, 1602 AS account_code"
    )
    rates_df = spark.range(202102, 202104).selectExpr(
        "int(id) AS rate_month", "1L AS currency_id", "1.5000 AS exchange_rate"
    )
    job = FactTotals(spark, folder, accounts_df, rates_df)
    ingest_with_crash_and_restart(job, [line(1, posted_at=timestamp_at_minute(9))])
    assert_rows_equal(job.read(), [(202103, 1602, 1, 15, timestamp_at_minute(9))])
    ingest_with_crash_and_restart(job, [line(2), line(3, amount_balance=None)])
    assert_rows_equal(job.read(), [(202103, 1602, 3, 30, timestamp_at_minute(9))])


def test_publishes_latest_delivery_per_month_when_deliveries_are_interleaved(
    spark, folder, database
):
    job = MonthPublishing(spark, folder, database, "ledger")
    job.open_with(ledger(spark, [line(1), line(2, process_month=202104)]))
    ingest_with_crash_and_restart(job, [line(3, delivery_id=2), line(4, delivery_id=1)])
    invalid_line = line(6, delivery_id=3, process_month=0)
    ingest_with_crash_and_restart(
        job, [line(3, delivery_id=2), line(5, delivery_id=1), invalid_line]
    )
    assert_rows_equal(
        job.read().select("line_id", "delivery_id"), [(2, None), (3, 2), (3, 2)]
    )
    assert_rows_equal(job.rejected.read().select("line_id"), [(6,)])


def test_upsert_replaces_entire_rows_and_writes_only_incoming_lines(spark, folder):
    job = LineUpsert(spark, folder)
    job.open_with(ledger(spark, [line(1), line(1), line(2, process_month=202001)]))
    initial_files = list_data_files(folder)
    ingest_with_crash_and_restart(
        job, [line(1, delivery_id=2, process_month=202104, amount_tech=None)]
    )
    ingest_with_crash_and_restart(
        job, [line(1, delivery_id=1), line(3, delivery_id=1, process_month=None)]
    )
    assert_rows_equal(
        job.read().select("line_id", "delivery_id", "process_month", "amount_tech"),
        [
            (1, 2, 202104, None),
            (2, None, 202001, Decimal(10)),
            (3, 1, None, Decimal(10)),
        ],
    )
    assert initial_files and all(map(Path.exists, initial_files))
    assert spark.read.parquet(job.delivered.folder).count() == 3


def test_crash_before_switch_does_not_duplicate_months(spark, folder, database):
    job = MonthPublishing(spark, folder, database, "ledger")
    job.open_with(ledger(spark, [line(0)]))
    for batch_id in range(1, 7):
        batch_df = create_df(
            spark, job.input_schema, [line(batch_id, delivery_id=batch_id)]
        )
        with patch.object(job, "_expose", side_effect=InterruptedError):
            with pytest.raises(InterruptedError):
                job.store(batch_df, batch_id)
        assert_rows_equal(job.read().select("line_id"), [(batch_id - 1,)])
        job.store(batch_df, batch_id)
    assert_rows_equal(job.read().select("line_id"), [(6,)])


def test_raw_rows_are_cast_quarantined_or_discarded(spark, folder):
    runs = recording(
        spark,
        {"a": "int"},
        {"column_names": ["Note", "A"]},
        {"column_names": ["A"], "error_text": "link dropped"},
    )
    job = RawIngest(spark, folder, runs)
    ingest_with_crash_and_restart(
        job, [(1, 1, ["x", "1.5"]), (2, 1, ["y", "n/a"]), (3, 2, ["3"])]
    )
    ingest_with_crash_and_restart(job, [(4, 1, []), (5, 9, ["5"])])
    assert_rows_equal(
        job.read(),
        [
            (1, "raw", "t", 2, 0),
            (1, "quarantine", "t", 1, 1),
            (2, "discarded", "t", 1, 0),
            (9, "discarded", None, 1, 0),
        ],
    )
    stored_df = spark.read.parquet(job.table_folder("t"))
    columns = [
        "ingest__destination",
        "note",
        "a",
        "ingest__cells",
        "ingest__failed_columns",
    ]
    assert_rows_equal(
        stored_df.select(*columns),
        [
            ("raw", "x", 1, None, []),
            ("raw", None, None, None, []),
            ("quarantine", "y", None, ["y", "n/a"], ["a"]),
        ],
    )


def test_source_columns_do_not_collide_with_internal_columns(spark, folder):
    column_names = [
        "Batch_ID",
        "Row_ID",
        "cells",
        "positions",
        "destination",
        "ingest__batch_id",
    ]
    job = RawIngest(spark, folder, recording(spark, {}, {"column_names": column_names}))
    job.store(create_df(spark, job.input_schema, [(1, 1, list("abcdef"))]), 0)
    stored_df = spark.read.parquet(job.table_folder("t"))
    assert_rows_equal(
        stored_df.select(*column_names[:-1], "ingest__ingest__batch_id"),
        [tuple("abcdef")],
    )


def test_late_failure_triggers_alarm_in_its_event_time_window(spark, folder):
    job = FailureAlarms(spark, folder)
    ingest_with_crash_and_restart(
        job,
        [
            create_failure_event(1, 0),
            create_failure_event(2, 59),
            create_failure_event(3, 60),
            create_failure_event(4, 50_000),
        ],
    )
    assert job.read().filter("is_alarm").isEmpty()
    ingest_with_crash_and_restart(
        job, [create_failure_event(2, 59), create_failure_event(5, 14)]
    )
    assert_rows_equal(
        job.read().filter("is_alarm"), [("load", timestamp_at_minute(0), 3, 3, True)]
    )


def test_state_store_uses_configured_shuffle_partitions(spark, folder, configure):
    configure({"spark.sql.shuffle.partitions": "19"})
    create_df(
        spark, FailureAlarms.input_schema, [create_failure_event(1, 0)]
    ).write.parquet(f"{folder}/inbox")
    query = FailureAlarms(spark, folder).start(f"{folder}/inbox")
    query.awaitTermination()
    partition_counts = {
        operator.numShufflePartitions for operator in query.lastProgress.stateOperators
    }
    assert partition_counts == {19}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "19"


@pytest.mark.parametrize("kind", [FailureAlarms, RunTracking, FailureIncidents])
def test_batch_without_events_produces_empty_result(spark, folder, kind):
    job = kind(spark, folder)
    ingest_with_crash_and_restart(job, [{**event(1, 0, "start"), "message": None}])
    assert job.read().isEmpty()


def test_run_tracking_pairs_out_of_order_events_and_marks_timed_out_runs_lost(
    spark, folder
):
    job = RunTracking(spark, folder)
    ingest_with_crash_and_restart(
        job, [event(1, 10, "finish"), event(2, 0, "start"), event(3, 0, "start")]
    )
    states_df = job.read().select("job_run_id", "run_state")
    assert_rows_equal(states_df, [(1, "no_start"), (2, "running"), (3, "running")])
    ingest_with_crash_and_restart(
        job, [event(1, 0, "start"), event(2, 11, "finish"), event(4, 12, "progress")]
    )
    states_df = job.read().select("job_run_id", "run_state")
    assert_rows_equal(states_df, [(1, "on_time"), (2, "overran"), (3, "lost")])


def test_late_failure_merges_two_incidents(spark, folder):
    job = FailureIncidents(spark, folder)
    ingest_with_crash_and_restart(
        job,
        [
            create_failure_event(1, -500),
            create_failure_event(2, 0),
            create_failure_event(3, 20),
            create_failure_event(4, 80),
        ],
    )
    assert job.read().count() == 3
    ingest_with_crash_and_restart(
        job, [create_failure_event(4, 80), create_failure_event(5, 50, "other")]
    )
    assert_rows_equal(
        job.read(),
        [
            ("load", timestamp_at_minute(-500), timestamp_at_minute(-500), 1, 1),
            ("load", timestamp_at_minute(0), timestamp_at_minute(80), 4, 2),
        ],
    )
