"""Tests for overwriting folders, month partitions, and Spark and external warehouse tables."""

import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from ledgerhouse.errors import ConfigurationError, SchemaError, ValidationError
from ledgerhouse.plans import publish, queries, stage
from ledgerhouse.sinks.ddl import build_create_table_statement
from ledgerhouse.sinks.folders import replace_and_count, replace_folder
from ledgerhouse.sinks.month_stage import MonthStage
from ledgerhouse.sinks.remote import create_embedded_warehouse
from ledgerhouse.sinks.warehouse import replace_table_partitions
from ledgerhouse.sources.catalog import qualified_table_name
from ledgerhouse.sqltext import expand_subqueries
from ledgerhouse.storage import child_folder
from tests.comparing import assert_matches_sql
from tests.rows import assert_rows_equal, list_data_files, create_df

LINE_SCHEMA = "id int, period int"
FIRST_LOAD = [(1, 202101), (2, 202102), (3, 202102)]
SECOND_LOAD = [(4, 202102), (5, 202103), (5, 202103)]
EXPECTED_AFTER_BOTH_LOADS = [(1, 202101), *SECOND_LOAD]


def test_staging_overwrites_target_but_not_sibling_with_same_prefix(
    spark, database, folder
):
    spark.range(2).write.saveAsTable(qualified_table_name(database, "latest_partner"))
    replace_folder(spark.range(9), f"{folder}/partner")
    replace_folder(spark.range(9), f"{folder}/partner_info")
    sibling_files = list_data_files(f"{folder}/partner_info")

    staged_path = stage.stage_table(spark, database, "latest_partner", folder)
    assert staged_path == f"{folder}/partner"
    assert_rows_equal(spark.read.parquet(staged_path), [(0,), (1,)])
    assert all(
        file.name.endswith(".snappy.parquet") for file in list_data_files(staged_path)
    )
    assert list_data_files(f"{folder}/partner_info") == sibling_files


def test_task_retries_do_not_duplicate_rows(spark, folder):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    df = spark.range(0, 50_000, 1, 2).mapInArrow(fail_first_attempt, "id bigint")
    assert replace_and_count(df, folder) == spark.read.parquet(folder).count() == 50_000


def test_child_folder_prevents_path_traversal():
    assert child_folder("/stage/", "a/../../b") == "/stage/a%2F..%2F..%2Fb"
    for name in ("", ".", ".."):
        with pytest.raises(ConfigurationError):
            child_folder("/stage", name)


def test_month_stage_overwrites_only_incoming_months_and_quarantines_invalid_ones(
    spark, folder
):
    month_stage = MonthStage(spark, folder, "lines")
    month_stage.replace_months(create_df(spark, LINE_SCHEMA, FIRST_LOAD), "period")
    january_files = list_data_files(f"{month_stage.table_folder}/year=2021/month=01")

    delivery_df = create_df(spark, LINE_SCHEMA, [*SECOND_LOAD, (6, None), (7, 202113)])
    for _ in range(2):
        month_stage.replace_months(delivery_df, "period", load="second")
    assert_rows_equal(
        month_stage.read_by_folder(delivery_df.schema),
        [
            (f"year=2021/month=0{month % 10}", line_id, month)
            for line_id, month in EXPECTED_AFTER_BOTH_LOADS
        ]
        + [("rejected", 6, None), ("rejected", 7, 202113)],
    )
    assert (
        january_files
        and list_data_files(f"{month_stage.table_folder}/year=2021/month=01")
        == january_files
    )


def test_rerunning_corrected_load_clears_its_rejected_rows(spark, folder):
    month_stage = MonthStage(spark, folder, "lines")
    corrected_df = create_df(spark, LINE_SCHEMA, [(1, 202101)])
    month_stage.replace_months(
        create_df(spark, LINE_SCHEMA, [(1, None)]), "period", load="first"
    )
    month_stage.replace_months(
        create_df(spark, LINE_SCHEMA, [(2, None)]), "period", load="second"
    )
    assert month_stage.read(corrected_df.schema).isEmpty()

    month_stage.replace_months(corrected_df, "period", load="first")
    assert_rows_equal(
        month_stage.read_by_folder(corrected_df.schema),
        [("year=2021/month=01", 1, 202101), ("rejected", 2, None)],
    )


def test_month_stage_rejects_partition_column_name_collision(spark, folder):
    df = create_df(spark, "Year int, period int")
    with pytest.raises(SchemaError, match="Year"):
        MonthStage(spark, folder, "t").replace_months(df, "period")


def test_skewed_month_is_written_by_multiple_tasks(spark, configure, folder):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64kb"})
    df = spark.range(0, 80_000, 1, 8).selectExpr(
        "xxhash64(id) AS id", "202101 AS period"
    )
    MonthStage(spark, folder, "lines").replace_months(df, "period")
    assert len(list_data_files(f"{folder}/lines")) >= 4


def test_dimension_is_fully_reloaded_with_warehouse_types(spark, table):
    schema = "year smallint, grade tinyint, terms binary, codes array<string>"
    for product in ((1, 1, b"old", []), (2, 3, b"\xc3\xa9\xff", ["a", None])):
        publish.publish_dimension_rows(create_df(spark, schema, [product]), table)
    assert [dtype for _, dtype in spark.table(table).dtypes] == [
        "int",
        "tinyint",
        "string",
        "string",
    ]
    assert_rows_equal(spark.table(table), [(2, 3, "é�", '["a",null]')])

    publish.publish_dimension_rows(create_df(spark, schema), table)
    assert spark.table(table).isEmpty()


def test_publishing_products_preserves_all_values(spark, odd_dir):
    result_df = queries.dimension_publish(spark, odd_dir)
    published_rows = result_df.toArrow().sort_by("product_id").to_pylist()
    source_rows = (
        pq.read_table(f"{odd_dir}/product_info.parquet")
        .sort_by("product_id")
        .to_pylist()
    )
    for product in published_rows:
        product["cover_codes"] = json.loads(product["cover_codes"] or "null")
    for product in source_rows:
        if product["terms_blob"] is not None:
            product["terms_blob"] = product["terms_blob"].decode(errors="replace")
    assert published_rows == source_rows


def test_fact_load_overwrites_only_incoming_months(spark, table):
    for rows in (FIRST_LOAD, SECOND_LOAD, SECOND_LOAD, []):
        publish.publish_fact(
            spark, create_df(spark, LINE_SCHEMA, rows), table, "period"
        )
    assert_rows_equal(spark.table(table), EXPECTED_AFTER_BOTH_LOADS)


def test_fact_load_into_unpartitioned_table_preserves_other_rows(spark, table):
    create_df(spark, LINE_SCHEMA, [*FIRST_LOAD, (0, None)]).write.saveAsTable(table)
    for rows in (SECOND_LOAD, []):
        reordered_df = create_df(spark, LINE_SCHEMA, rows).select("period", "id")
        publish.publish_fact(spark, reordered_df, table, "period")
    assert_rows_equal(spark.table(table), [*EXPECTED_AFTER_BOTH_LOADS, (0, None)])
    with pytest.raises(SchemaError, match="not partitioned by period"):
        replace_table_partitions(
            create_df(spark, LINE_SCHEMA, FIRST_LOAD), table, ["period"]
        )


def test_fact_load_rejects_null_month_before_writing(spark, table):
    publish.publish_fact(
        spark, create_df(spark, LINE_SCHEMA, FIRST_LOAD), table, "period"
    )
    with pytest.raises(ValidationError) as exc_info:
        publish.publish_fact(
            spark,
            create_df(spark, LINE_SCHEMA, [*SECOND_LOAD, (6, None)]),
            table,
            "period",
        )
    assert exc_info.value.failed_checks == ("null_month",)
    assert_rows_equal(spark.table(table), FIRST_LOAD)


def test_row_counts_are_verified_per_month(spark, table):
    create_df(spark, LINE_SCHEMA, EXPECTED_AFTER_BOTH_LOADS).write.saveAsTable(table)
    assert (
        publish.verify_row_count(
            create_df(spark, LINE_SCHEMA, SECOND_LOAD), table, "period"
        )
        == 3
    )
    for rows, month_column in ((FIRST_LOAD, "period"), (SECOND_LOAD, None), ([], None)):
        with pytest.raises(ValidationError, match="row_count"):
            publish.verify_row_count(
                create_df(spark, LINE_SCHEMA, rows), table, month_column
            )


def test_upsert_is_idempotent(spark, table):
    create_df(spark, LINE_SCHEMA, FIRST_LOAD).write.saveAsTable(table)
    source_df = create_df(spark, LINE_SCHEMA, [(3, None), (4, 202104)])
    publish.upsert_table(source_df, table, ["id"])
    rerun_df = publish.upsert_table(source_df, table, ["id"])
    assert_rows_equal(
        rerun_df.groupBy("merge_action").count(), [("retained", 2), ("unchanged", 2)]
    )
    assert_rows_equal(spark.table(table), [*FIRST_LOAD[:2], (3, None), (4, 202104)])


def test_create_statement_preserves_decimal_precision_and_quotes_identifiers(spark):
    schema = create_df(
        spark, '`a "b` decimal(12,2), c timestamp_ntz, d array<int>, e tinyint'
    ).schema
    assert build_create_table_statement("t", schema) == (
        'CREATE TABLE IF NOT EXISTS t ("a ""b" DECIMAL(12,2), "c" TIMESTAMP, "d" VARCHAR, '
        '"e" SMALLINT)'
    )


def test_external_warehouse_overwrites_dimensions_fully_and_facts_by_month(
    spark, folder
):
    warehouse = create_embedded_warehouse(f"{folder}/warehouse.db")
    for rows in (FIRST_LOAD, SECOND_LOAD, SECOND_LOAD):
        warehouse.load_fact(create_df(spark, LINE_SCHEMA, rows), "fact", "period")
        warehouse.load_dimension(create_df(spark, LINE_SCHEMA, rows), "dimension")
    assert warehouse.load_fact(create_df(spark, LINE_SCHEMA), "fact", "period") == 0
    assert warehouse.query("FROM fact ORDER BY id") == EXPECTED_AFTER_BOTH_LOADS
    assert warehouse.query("FROM dimension ORDER BY id") == SECOND_LOAD


def test_failed_external_load_preserves_existing_rows(spark, folder):
    warehouse = create_embedded_warehouse(f"{folder}/warehouse.db")
    warehouse.load_fact(create_df(spark, LINE_SCHEMA, FIRST_LOAD), "fact", "period")
    with pytest.raises(ValidationError):
        warehouse.load_fact(
            create_df(spark, LINE_SCHEMA, [(4, 202102), (5, None)]), "fact", "period"
        )
    with pytest.raises(Exception, match="surplus"):
        extra_column_df = create_df(
            spark, f"{LINE_SCHEMA}, surplus decimal(3,1)", [(4, 202102, Decimal(1))]
        )
        warehouse.load_fact(extra_column_df, "fact", "period")
    assert warehouse.query("FROM fact ORDER BY id") == FIRST_LOAD


def test_external_warehouse_totals_match_fact_totals(spark, odd_dir):
    expected_sql = expand_subqueries(
        """SELECT 'fact_ledger' AS table_name, process_month, count(*) AS row_count,
                  sum(amount_national) AS amount_national
           FROM ${fact_build} GROUP BY ALL
           UNION ALL SELECT 'dim_product', NULL, count(*), NULL FROM product_info"""
    )
    assert_matches_sql(
        queries.remote_warehouse_load(spark, odd_dir), odd_dir, expected_sql
    )
