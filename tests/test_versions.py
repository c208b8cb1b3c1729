"""Tests for atomic rewrites: tables, versioned folders, layered tables and compaction."""

from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from ledgerhouse import runlog
from ledgerhouse.errors import SchemaError, ValidationError
from ledgerhouse.plans import publish
from ledgerhouse.sinks import compaction, versions
from ledgerhouse.sinks.folders import replace_folder
from ledgerhouse.sources.catalog import register_folder
from ledgerhouse.streaming.tables import LayeredTable
from tests.rows import assert_rows_equal, list_data_files, create_df, values

LINE_SCHEMA = "id int, period int"


def simulate_partial_write_failure():
    """Return a patch that makes `versions.replace_folder` write one row and then fail."""

    def write_one_row_and_fail(df, folder, partition_by):
        replace_folder(df.limit(1), folder, partition_by)
        raise InterruptedError

    return patch.object(versions, "replace_folder", write_one_row_and_fail)


@pytest.mark.parametrize(
    "load",
    [
        lambda df, table: publish.publish_fact(df.sparkSession, df, table, "period"),
        lambda df, table: publish.upsert_table(df, table, ["period"]),
    ],
    ids=["publish_fact", "upsert_table"],
)
def test_failed_write_preserves_existing_rows(spark, table, load):
    create_df(spark, LINE_SCHEMA, [(1, 202101), (2, 202102)]).write.saveAsTable(table)
    for line_id in (3, 4):
        incoming_df = create_df(spark, LINE_SCHEMA, [(line_id, 202102)])
        with simulate_partial_write_failure(), pytest.raises(InterruptedError):
            load(incoming_df, table)
        assert_rows_equal(spark.table(table), [(1, 202101), (line_id - 1, 202102)])
        load(incoming_df, table)
        assert_rows_equal(spark.table(table), [(1, 202101), (line_id, 202102)])


def test_rejects_tables_that_do_not_support_atomic_switch(spark, database, table):
    df = create_df(spark, LINE_SCHEMA, [(1, 202101)])
    df.write.partitionBy("id").saveAsTable(table)
    with pytest.raises(SchemaError, match="not partitioned by period"):
        publish.publish_fact(spark, df, table, "period")
    df.write.format("json").saveAsTable(f"{database}.text")
    df.write.bucketBy(2, "id").saveAsTable(f"{database}.bucketed")
    for target in (table, f"{database}.text", f"{database}.bucketed"):
        with pytest.raises(SchemaError, match="cannot be switched"):
            publish.upsert_table(df, target, ["id"])


def test_version_stays_readable_while_next_is_written(spark, folder):
    versioned_folder = versions.VersionedFolder(spark, folder, "id bigint")
    assert versioned_folder.read().isEmpty()
    versioned_folder.replace(spark.range(2))
    snapshot_df = versioned_folder.read()
    with simulate_partial_write_failure(), pytest.raises(InterruptedError):
        versioned_folder.replace(spark.range(5, 9))
    assert_rows_equal(versioned_folder.read(), [(0,), (1,)])
    versioned_folder.replace(snapshot_df.select((F.col("id") + 5).alias("id")))
    assert_rows_equal(
        snapshot_df.union(versioned_folder.read()), [(0,), (1,), (5,), (6,)]
    )


def test_layer_merge_bounds_layer_count_and_is_safe_to_retry(spark, folder):
    table = LayeredTable(spark, folder, LINE_SCHEMA, ["period"])
    for batch_id in range(18):
        batch_df = create_df(spark, LINE_SCHEMA, [(batch_id, 202101)])
        if batch_id == 15:
            with simulate_partial_write_failure(), pytest.raises(InterruptedError):
                table.add(batch_df, batch_id)
            assert table.read().count() == 15
        table.add(batch_df, batch_id)
        table.add(batch_df, batch_id)
    assert_rows_equal(table.read(), [(batch_id, 202101) for batch_id in range(18)])
    assert len(table.layers()) == 3 and len(list_data_files(folder)) == 7


@pytest.fixture
def scattered(spark, database, folder):
    """Create a table partitioned by day, with three files each in 'a b' and null, and one in 'c'."""
    rows = [(1, "a b"), (2, None)]
    for batch in (rows, rows, [*rows, (3, "c")]):
        create_df(spark, "id int, day string", batch).coalesce(1).write.parquet(
            folder, "append", "day"
        )
    return register_folder(spark, database, "log", folder, ["day"])


def test_reads_are_consistent_before_during_and_after_compaction(
    spark, scattered, folder
):
    expected_rows = values(spark.table(scattered))
    already_compact_files = list_data_files(f"{folder}/day=c")

    def fail_on_non_null_partition(partition):
        if partition.day is not None:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        compaction.compact_table(
            spark, scattered, before_switch=fail_on_non_null_partition
        )
    assert_rows_equal(spark.table(scattered), expected_rows)
    assert [compaction.compact_table(spark, scattered) for _ in range(2)] == [1, 0]
    assert_rows_equal(spark.table(scattered), expected_rows)

    superseded_folders = compaction.find_superseded_folders(spark, scattered)
    stale_files = set().union(
        *(list_data_files(f"{folder}/{name}") for name in superseded_folders)
    )
    active_files = list_data_files(folder) - stale_files
    input_files = spark.table(scattered).inputFiles()
    assert {file.name for file in active_files} == {
        Path(file).name for file in input_files
    }
    assert len(active_files) == 3 and already_compact_files < active_files


def test_compaction_aborts_on_row_count_mismatch(spark, scattered):
    def write_with_missing_rows(df, folder, partition_by):
        replace_folder(df.distinct(), folder, partition_by)

    with patch.object(
        compaction, "replace_folder", write_with_missing_rows
    ), pytest.raises(ValidationError):
        compaction.compact_table(spark, scattered)
    assert spark.table(scattered).count() == 7


def test_run_log_compacts_each_past_day_into_one_file(spark, folder):
    log = runlog.RunLog(spark, folder)
    now = runlog.utc_now()
    for days_ago in (3, 3, 3, 2, 2, 0):
        with patch.object(runlog, "utc_now", lambda: now - timedelta(days=days_ago)):
            log.append(
                runlog.StepRecord("load", "t", days_ago, details={"months": [1]})
            )
    expected_records = sorted(log.records().collect())
    for _ in range(2):
        log.compact()
    assert sorted(log.records().collect()) == expected_records
    assert len(log.records().inputFiles()) == 3
