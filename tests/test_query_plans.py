"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.types import StructType

from ledgerhouse.analytics.fact import FactSources, build_ledger_fact
from ledgerhouse.ledger import LEDGER_SCHEMA
from ledgerhouse.registry import all_queries

# Expected (ledger scan count, shuffle count) for queries that execute as a single plan.
LEDGER_SCANS_AND_SHUFFLES = {
    "cast_to_catalog": (0, 0),
    "converted_lines": (1, 0),
    "null_check": (1, 1),
    "rule_check": (1, 1),
    "approx_distinct_profile": (1, 1),
    "approx_amount_quantiles": (1, 1),
    "volume_forecast": (1, 2),
}


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def count_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def find_table_scans(plan, table):
    return [node for node in plan.split("\n\n") if f"/{table}.parquet]" in node]


@pytest.mark.parametrize("name", LEDGER_SCANS_AND_SHUFFLES)
def test_query_has_expected_scan_and_shuffle_counts(spark, small_dir, capsys, name):
    plan = get_query_plan(all_queries()[name](spark, small_dir), capsys)
    actual_counts = (
        len(find_table_scans(plan, "transaction_data")),
        count_nodes(plan, "Exchange"),
    )
    assert actual_counts == LEDGER_SCANS_AND_SHUFFLES[name]
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|SinglePartition", plan)


def test_column_profile_reads_every_column_once(spark, small_dir, capsys):
    plan = get_query_plan(all_queries()["column_profile"](spark, small_dir), capsys)
    read_schemas = re.findall(
        r"ReadSchema: (.*)", "\n".join(find_table_scans(plan, "transaction_data"))
    )
    scanned_columns = [
        name for schema in read_schemas for name in StructType.fromDDL(schema).names
    ]
    assert sorted(scanned_columns) == sorted(StructType.fromDDL(LEDGER_SCHEMA).names)


def test_fact_pushes_filters_down_prunes_columns_and_shuffles_once(
    spark, small_dir, capsys
):
    plan = get_query_plan(
        build_ledger_fact(FactSources.from_folder(spark, small_dir)), capsys
    )
    [ledger_scan], [accounts_scan] = find_table_scans(
        plan, "transaction_data"
    ), find_table_scans(plan, "account_info")
    assert "memo" not in ledger_scan and "IsNotNull(process_month)" in ledger_scan
    assert "In(account_code" in accounts_scan
    assert len(re.findall(r"hashpartitioning\(account_code", plan)) == 1


def test_fact_joins_and_aggregates_use_whole_stage_codegen(
    spark, small_dir, capsys, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    plan = get_query_plan(
        build_ledger_fact(FactSources.from_folder(spark, small_dir)), capsys
    )
    nodes = re.findall(r"^\(\d+\) (?:\w+Join|HashAggregate).*", plan, re.MULTILINE)
    join_nodes = nodes[:3]
    aggregate_nodes = nodes[3:5]
    assert all("Join [codegen id" in node for node in join_nodes)
    assert all("HashAggregate [codegen id" in node for node in aggregate_nodes)


def test_fact_respects_broadcast_join_threshold(spark, small_dir, capsys, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    plan = get_query_plan(
        build_ledger_fact(FactSources.from_folder(spark, small_dir)), capsys
    )
    assert "Broadcast" not in plan
