"""Test extraction into the raw layer, including the snapshot archive and run log."""

import json
from datetime import timedelta

import pytest

from ledgerhouse.errors import SchemaError, SourceError
from ledgerhouse.monitoring.runs import assemble_runs
from ledgerhouse.plans.archive import restore_as_of, build_snapshot_inventory
from ledgerhouse.plans.extract import extract_procedure, extract_procedures
from ledgerhouse.sinks.folders import replace_folder
from ledgerhouse.sinks.raw_layer import RawLayer
from ledgerhouse.sources.procedures import ProcedureCall
from tests.rows import (
    assert_rows_equal,
    list_data_files,
    timestamp_at_minute,
    recording,
    values,
)

EXTRACT_RUNS = (
    {"column_names": ["ID", "Name"], "rows": [["1", "a"], ["1", "a"], ["x", None]]},
    {"column_names": ["Extra", "id"], "rows": [[" 5 ", "2.9"]]},
    {"column_names": ["ID"], "rows": [["3"]], "error_text": "link dropped"},
    {"column_names": ["ID", "id"], "rows": [["4", "4"]]},
    {"column_names": ["ID"]},
    {"column_names": ["ID"], "rows": [["6"]], "table_name": "undeclared"},
)


@pytest.fixture(scope="module")
def runs(spark):
    return recording(
        spark, {"id": "int", "name": "string", "unsent": "date"}, *EXTRACT_RUNS
    )


@pytest.fixture(scope="module")
def extraction(spark, runs, tmp_path_factory):
    raw = RawLayer(spark, str(tmp_path_factory.mktemp("raw")))
    return raw, extract_procedures(runs.calls(), raw, runs.schemas)


@pytest.fixture
def raw(extraction):
    return extraction[0]


def test_latest_copy_has_rows_and_column_names_of_last_successful_run(raw):
    latest_df = raw.read(raw.latest("t"))
    assert latest_df.dtypes == [("Extra", "string"), ("id", "int")]
    assert_rows_equal(latest_df, [(" 5 ", 2)])
    assert_rows_equal(raw.read(raw.latest("undeclared")), [("6",)])


def test_failed_runs_return_expected_error_types(extraction):
    error_types = {run_id: type(error) for run_id, error in extraction[1].items()}
    assert error_types == {3: SourceError, 4: SchemaError}


def test_every_outcome_is_logged(raw):
    columns = ("run_id", "status", "rows_read", "rows_written", "details.latest_run_id")
    assert sorted(values(raw.log.records(), *columns)) == [
        (1, "written", 3, 3, "1"),
        (2, "written", 1, 1, "2"),
        (3, "failed", 1, 0, "2"),
        (4, "schema_error", 1, 0, "2"),
        (5, "empty", 0, 0, "2"),
        (6, "written", 1, 1, "6"),
    ]
    details = raw.log.records().filter("run_id = 1").first().details
    assert (details["call"], json.loads(details["columns"])) == (
        "EXEC t",
        ["ID", "Name"],
    )
    assert details["snapshot_path"].endswith(
        "snapshots/t/year=2022/month=08/day=01/time=000100"
    )
    assert_rows_equal(
        raw.log.latest().select("table_name", "run_id"), [("t", 5), ("undeclared", 6)]
    )


def test_log_is_compatible_with_monitoring_jobs(raw):
    status_counts_df = assemble_runs(raw.log.as_job_log()).groupBy("status").count()
    assert_rows_equal(status_counts_df, [("succeeded", 3), ("failed", 2), ("empty", 1)])


def test_only_successful_runs_are_archived(raw):
    assert_rows_equal(
        build_snapshot_inventory(raw),
        [
            ("t", timestamp_at_minute(1), 3, "ID,Name", 2),
            ("t", timestamp_at_minute(2), 1, "Extra,id", 0),
            ("undeclared", timestamp_at_minute(6), 1, "ID", 0),
        ],
    )


def test_restore_does_not_fill_missing_columns_from_other_snapshots(raw):
    restored_df = restore_as_of(
        raw,
        "t",
        [timestamp_at_minute(0), timestamp_at_minute(1), timestamp_at_minute(9)],
        "id int, name string",
    )
    first_snapshot_rows = [
        (timestamp_at_minute(1), 1, 1, "a"),
        (timestamp_at_minute(1), 1, 1, "a"),
        (timestamp_at_minute(1), 1, None, None),
    ]
    assert_rows_equal(
        restored_df, [*first_snapshot_rows, (timestamp_at_minute(9), 2, 2, None)]
    )


@pytest.mark.parametrize(("keep_every_run", "kept"), [(False, [2]), (True, [1, 2])])
@pytest.mark.parametrize("milliseconds", [0, 750])
def test_same_second_runs_respect_retention_and_reruns_are_idempotent(
    spark, folder, keep_every_run, kept, milliseconds
):
    second_run = {
        **EXTRACT_RUNS[1],
        "started_at": timestamp_at_minute(1) + timedelta(milliseconds=milliseconds),
    }
    runs = recording(spark, {}, EXTRACT_RUNS[0], second_run)
    raw = RawLayer(spark, folder, keep_every_run)
    calls = runs.calls()
    extract_procedures(calls, raw, runs.schemas)
    files_before_rerun = list_data_files(folder)
    extract_procedures({"t": calls["t"][::-1]}, raw, runs.schemas)
    assert_rows_equal(raw.snapshots("t").select("run_id"), zip(kept))
    assert raw.latest("t").run_id == 2 and list_data_files(folder) == files_before_rerun


def test_snapshots_with_same_schema_use_single_file_scan(spark, folder, capsys):
    runs = recording(
        spark, {}, *[{"column_names": ["Year", "folder"], "rows": [["1"]]}] * 3
    )
    raw = RawLayer(spark, folder)
    extract_procedures(runs.calls(), raw, runs.schemas)
    inventory_df = build_snapshot_inventory(raw)
    inventory_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert_rows_equal(
        inventory_df,
        [
            ("t", timestamp_at_minute(minute), 1, "Year,folder", 1)
            for minute in (1, 2, 3)
        ],
    )


def test_single_extraction_logs_and_raises_error(spark, runs, folder):
    raw = RawLayer(spark, folder)
    with pytest.raises(SourceError):
        extract_procedure("t", runs.calls()["t"][2], raw, runs.schemas)
    logged_errors = values(raw.log.records(), "error_type", "error_text")
    assert logged_errors == [("SourceError", "link dropped")]
    assert raw.latest("t") is None


def test_read_falls_back_to_snapshot_when_latest_copy_is_incomplete(
    spark, runs, folder
):
    raw = RawLayer(spark, folder)
    extract_procedure("t", runs.calls()["t"][1], raw, runs.schemas)
    replace_folder(spark.range(0), raw.latest("t").folder)
    assert_rows_equal(raw.read(raw.latest("t")), [(" 5 ", 2)])


def test_unexpected_error_is_raised_after_all_runs_are_attempted(spark, runs, folder):
    def raise_storage_error():
        raise OSError("storage is away")

    raw = RawLayer(spark, folder)
    calls = [
        ProcedureCall(0, "EXEC t", timestamp_at_minute(0), raise_storage_error),
        runs.calls()["t"][0],
    ]
    with pytest.raises(OSError):
        extract_procedures({"t": calls}, raw, runs.schemas)
    assert raw.latest("t").run_id == 1
