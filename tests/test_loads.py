"""Tests for loads gated on data quality and recovery from interrupted publishes."""

from dataclasses import replace
from pathlib import Path

import pytest

from ledgerhouse.errors import ValidationError
from ledgerhouse.plans.deliveries import JournaledPublisher, apply_quality_gate
from ledgerhouse.plans.validated import LoadPolicy, ValidatedLoad
from ledgerhouse.runlog import RunLog
from ledgerhouse.sinks.warehouse import replace_table_partitions
from ledgerhouse.sources.catalog import qualified_table_name, create_unique_database
from tests.rows import (
    assert_rows_equal,
    deliveries,
    create_df,
    ledger,
    line,
    recording,
    values,
)


@pytest.fixture(scope="module")
def load(spark, tmp_path_factory):
    """Execute a load where run 1 is exactly at the bad-row threshold, 2 exceeds it, and 3 fails."""
    column_names = ["ID", "Period", "Name"]
    first_run_rows = [
        ["1", "202101", " a "],
        ["1", "202101", "b"],
        ["2", "202101", " "],
        ["3", "202102"],
    ]
    runs = recording(
        spark,
        {"id": "int", "period": "int", "name": "string"},
        {"column_names": column_names, "rows": [*first_run_rows, ["x", "202113"]]},
        {"column_names": column_names, "rows": [["4", "202101"], [None, "202101"]]},
        {
            "column_names": column_names,
            "rows": [["5", "202101"]],
            "error_text": "link dropped",
        },
        {"column_names": ["period", "id", "note"], "rows": [["202102", "6", "new"]]},
    )
    policy = LoadPolicy(
        "id int, period int, name string", "id", "period", ("name",), ("id",), 25
    )
    job = ValidatedLoad(
        spark,
        str(tmp_path_factory.mktemp("load")),
        qualified_table_name(create_unique_database(spark, "test"), "target"),
        runs.schemas.result_types("t"),
        policy,
    )
    job.run(runs.calls()["t"])
    return job


def test_valid_runs_overwrite_their_month_partitions(spark, load):
    assert_rows_equal(
        spark.table(load.target_table).select("run_id", "id", "period", "name"),
        [(1, 1, 202101, "a"), (1, 2, 202101, None), (4, 6, 202102, None)],
    )


def test_bad_rows_are_quarantined_with_all_violations(spark, load):
    validated_df = spark.read.parquet(f"{load.location}/validated")
    assert_rows_equal(
        validated_df.filter("destination = 'quarantine'").select(
            "run_id", "violations"
        ),
        [(1, ["missing_id", "invalid_month"]), (2, ["missing_id"])],
    )


def test_logs_rejected_runs_schema_drift_and_row_counts(load):
    log_df = load.log.records().filter("job_name <> 'publish'")
    assert_rows_equal(
        log_df.filter("error_type IS NOT NULL").select(
            "run_id", "error_type", "failed_checks"
        ),
        [(2, "ValidationError", ["bad_row_share"]), (3, "SourceError", [])],
    )
    details = {(row.job_name, row.run_id): row.details for row in log_df.collect()}
    assert details["validate", 1] == {"dropped_repeats": "1", "bad_rows": "1"}
    assert details["ingest", 4]["missing_columns"] == '["name"]'
    assert details["ingest", 4]["extra_columns"] == '["note"]'


def test_rejected_run_cannot_be_published_manually(load):
    with pytest.raises(ValidationError, match="not_validated"):
        load.publish(2)


def test_quality_gate_accepts_deliveries_at_thresholds_and_reports_all_failed_checks(
    spark, folder
):
    def create_delivery(delivery_id, row_count, null_count):
        overrides = [{"amount_balance": None}] * null_count + [{}] * (
            row_count - null_count
        )
        return [
            line(i, delivery_id=delivery_id, **override)
            for i, override in enumerate(overrides)
        ]

    existing_df = ledger(spark, map(line, range(200)))
    incoming_rows = [
        *create_delivery(1, 179, 10),
        line(0, delivery_id=1, process_month=0),
        *create_delivery(2, 180, 9),
    ]
    log = RunLog(spark, f"{folder}/logs")
    apply_quality_gate(
        existing_df,
        deliveries(spark, create_delivery(2, 1, 1)),
        f"{folder}/validated",
        log,
    )
    assert_rows_equal(
        apply_quality_gate(
            existing_df, deliveries(spark, incoming_rows), f"{folder}/validated", log
        ),
        [
            (1, 180, 1, 10, 1, "month,amount,volume", "ValidationError", 0),
            (2, 180, 0, 9, 0, "", None, 180),
        ],
    )
    assert [path.name for path in Path(folder, "validated").iterdir()] == [
        "delivery_id=2"
    ]


def test_publish_interrupted_after_delete_completes_exactly_once(spark, table, folder):
    initial_df = create_df(spark, "id int, period int", [(1, 1), (2, 2), (3, 2)])
    replace_table_partitions(initial_df, table, ["period"])
    incoming_rows = [
        (1, 4, 1),
        (2, 5, None),
        (2, 6, 1),
        (3, 7, 2),
        (3, 8, 3),
        (3, 8, 3),
    ]
    incoming_df = create_df(
        spark, "delivery_id bigint, id int, period int", incoming_rows
    )
    inserted_delivery_ids = []

    def interrupt_third_delivery(delivery_id):
        if delivery_id == 3:
            raise InterruptedError

    publisher = JournaledPublisher(
        table, "period", RunLog(spark, folder), inserted_delivery_ids.append
    )
    with pytest.raises(InterruptedError):
        replace(publisher, before_insert=interrupt_third_delivery).publish(incoming_df)
    assert values(spark.table(table)) == [(4, 1)]

    publisher.publish(incoming_df)
    publisher.publish(incoming_df)
    assert inserted_delivery_ids == [3]
    assert_rows_equal(spark.table(table), [(4, 1), (7, 2), (8, 3), (8, 3)])
    assert_rows_equal(
        publisher.outcomes(),
        [
            (1, "published", 1, 1, 1, 3),
            (2, "refused", 1, 0, 0, 3),
            (3, "published", 2, 2, 3, 4),
        ],
    )
