"""Tests for the checked refresh, incremental refresh and star schema loads."""

import pyarrow as pa
import pytest

from ledgerhouse.errors import SourceError
from ledgerhouse.ledger import CONTRACT_KEY, CONTRACT_KEY_SCHEMA
from ledgerhouse.plans.incremental import IncrementalRefresh
from ledgerhouse.plans.queries import checked_refresh
from ledgerhouse.plans.star import StarSchema
from ledgerhouse.sources.catalog import qualified_table_name
from ledgerhouse.sqltext import expand_subqueries
from tests.comparing import open_tables
from tests.rows import (
    assert_rows_equal,
    contract,
    list_data_files,
    create_df,
    ledger,
    line,
    original,
)


def compute_expected_checked_refresh(data_dir):
    """Yield the expected checked refresh results using a plain loop over days and runs."""
    connection = open_tables(data_dir)

    def run_sql(query):
        return connection.execute(expand_subqueries(query)).fetchall()

    tables = (
        "transaction_data",
        "customer_data",
        "special_customer_data",
        "partner_info",
    )
    run_sql("CREATE TABLE lines AS FROM ${cast_to_catalog}")
    run_sql("CREATE TABLE listings AS FROM ${typed_contract_rows}")
    for table in tables:
        run_sql(f"CREATE TABLE staged AS FROM {table}; DROP VIEW {table}")
        run_sql(f"ALTER TABLE staged RENAME TO {table}")
    run_sql(f"""CREATE TABLE bad AS
            WITH transaction_data AS (SELECT * REPLACE (row_id AS line_id) FROM lines)
            SELECT line_id AS row_id FROM ${{rule_outcomes}} WHERE list_bool_or(map_values(broken))
            UNION ALL
            SELECT row_id FROM listings ANTI JOIN lines USING (row_id)
            WHERE list_count([{", ".join(CONTRACT_KEY)}]) < 6""")
    runs_by_day = run_sql(f"""SELECT started_at::DATE,
                   list((run_id, table_name, names, row_count) ORDER BY started_at, run_id)
            FROM ${{good_runs}} WHERE table_name IN {tables} GROUP BY 1 ORDER BY 1""")
    invalid_counts = dict(
        run_sql(
            "SELECT run_id, count(*) FROM bad NATURAL JOIN procedure_rows GROUP BY 1"
        )
    )
    for day, runs in runs_by_day:
        if any(
            set(columns) != set(connection.table(table).columns)
            for _, table, columns, _ in runs
        ):
            outcome = "SchemaError"
        elif any(
            10 * invalid_counts.get(run_id, 0) > row_count
            for run_id, _, _, row_count in runs
        ):
            outcome = "ValidationError"
        else:
            outcome = "published"
            for run_id, table, columns, _ in runs:
                source_table = "lines" if table == "transaction_data" else "listings"
                valid_rows_sql = f"FROM {source_table} ANTI JOIN bad USING (row_id) WHERE run_id = {run_id}"
                month_filter = (
                    f"process_month IN (SELECT process_month {valid_rows_sql})"
                )
                run_sql(
                    f"DELETE FROM {table} WHERE {month_filter if source_table == 'lines' else 'true'}"
                )
                run_sql(
                    f"INSERT INTO {table} BY NAME SELECT {', '.join(columns)} {valid_rows_sql}"
                )
        [totals] = run_sql("SELECT count(*), sum(amount_national) FROM ${fact_build}")
        row_counts = sum(run[3] for run in runs), sum(
            invalid_counts.get(run[0], 0) for run in runs
        )
        yield day, outcome, *row_counts, *totals


def test_each_daily_batch_is_fully_published_or_rejected(spark, small_dir):
    expected = list(compute_expected_checked_refresh(small_dir))
    assert {row[1] for row in expected} == {
        "published",
        "SchemaError",
        "ValidationError",
    }
    assert_rows_equal(checked_refresh(spark, small_dir), expected)


def test_fetches_only_months_with_new_rows_and_recovers_after_failure(
    spark, folder, table
):
    def compute_nonzero_totals(df):
        return (
            df.groupBy("period")
            .sum("amount")
            .toDF("period", "total")
            .filter("total <> 0")
        )

    job = IncrementalRefresh(
        spark,
        "t",
        folder,
        table,
        compute_nonzero_totals,
        "period int, amount int",
        "period",
    )

    def refresh(run_id, amounts_by_month, is_down=False):
        def fetch_month(month):
            if is_down:
                raise ConnectionError
            amounts = list(map(str, amounts_by_month[month]))
            return pa.table(
                {"Amount": amounts, "Period": [str(month)] * len(amounts)}
            ).to_reader()

        row_counts = [
            (month, len(amounts)) for month, amounts in amounts_by_month.items()
        ]
        return job.run(
            run_id, fetch_month, create_df(spark, "month int, size int", row_counts)
        )

    amounts_by_month = {202101: [1], 202102: [2], 202103: [3], 202113: [9], None: [9]}
    assert refresh(1, amounts_by_month) == [202101, 202102, 202103]
    march_files = list_data_files(
        f"{folder}/stage/t/staged_as=valid/year=2021/month=03"
    )
    amounts_by_month |= {202101: [1, 4], 202102: [2, -2]}
    with pytest.raises(SourceError):
        refresh(2, amounts_by_month, is_down=True)
    assert [refresh(3, amounts_by_month), refresh(4, amounts_by_month)] == [
        [202101, 202102],
        [],
    ]
    assert_rows_equal(
        spark.table(table).select("period", "total"), [(202101, 5), (202103, 3)]
    )
    assert march_files and march_files <= list_data_files(folder)
    calls_df = (
        job.log.records_of("call")
        .filter("run_id = 3")
        .select("details.arguments", "rows_read")
    )
    assert_rows_equal(calls_df, [("[202101]", 2), ("[202102]", 2)])


def test_surrogate_keys_are_stable_and_each_fact_matches_one_dimension_row(
    spark, database
):
    star = StarSchema(
        spark,
        qualified_table_name(database, "contracts"),
        qualified_table_name(database, "lines"),
    )
    listed_contracts_df = create_df(
        spark, f"contract_sk long, {CONTRACT_KEY_SCHEMA}", [contract(5, contract_sk=1)]
    )
    first_batch = [
        line(line_id, contract_number=number)
        for line_id, number in enumerate([9, 5, 7, None])
    ]
    second_batch = [
        line(4, process_month=202201, transaction_nature="RC", **original(2))
    ]
    for batch in (first_batch * 2, second_batch, first_batch):
        star.open_with(listed_contracts_df)
        star.load(ledger(spark, batch))
    assert spark.table(star.dimension).count() == 5
    assert_rows_equal(
        star.joined().select(
            "line_id", "contract_sk", "member_kind", "contract_number"
        ),
        [
            (0, 3, "inferred", 9),
            (1, 1, "listed", 5),
            (2, 2, "inferred", 7),
            (3, 0, "unknown", None),
            (4, 4, "inferred", 2),
        ],
    )
